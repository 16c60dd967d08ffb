"""Tests for bills of materials with shared parts, cycles, deep hierarchies and too many paths to enumerate."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from itertools import pairwise

import pytest

from stockwright.analytics import bom, demand, planning
from stockwright.operators.joins import BROADCAST_LIMIT_SETTING
from stockwright.session import run_in_parallel
from tests.support import day, values

DIAMOND = [("A", "B", 2), ("A", "C", 1), ("B", "D", 3), ("C", "D", 1)]


@pytest.fixture
def graph(table):
    """Return a factory that builds ``bom`` and ``parts`` DataFrames from (parent, child, quantity) edges.

    ``A`` is the finished good. IDs containing ``?`` are omitted from ``parts``.
    """

    def build(edges):
        ids = sorted({id_ for edge in edges for id_ in edge[:2] if "?" not in id_})
        bom_rows = [
            {"parent_part_id": a, "child_part_id": b, "quantity_required": Decimal(q)}
            for a, b, q in edges
        ]
        part_rows = [
            {
                "part_id": id_,
                "part_type": "finished_good" if id_ == "A" else "component",
            }
            for id_ in ids
        ]
        return table("bom", *bom_rows), table("parts", *part_rows)

    return build


def test_bom_tree_lists_shared_parts_per_path_and_terminates_on_cycles(graph):
    tree_df = bom.bom_tree(
        *graph([*DIAMOND, ("D", "A", 1), ("D", "D", 1), ("A", "B", 1), ("A", "D", 0)]),
        "A",
    )
    assert values(tree_df, "dependency_path", "level", "cumulative_quantity") == [
        ("A -> B", 1, 2),
        ("A -> B -> D", 2, 6),
        ("A -> C", 1, 1),
        ("A -> C -> D", 2, 1),
    ]


def test_unknown_ids_appear_only_as_intermediate_path_nodes(graph):
    tree_df = bom.bom_tree(*graph([("A", "?", 2), ("?", "B", "0.25")]), "A")
    assert values(tree_df, "dependency_path", "cumulative_cost") == [
        ("A -> ? -> B", Decimal("0.50"))
    ]


def test_root_id_is_safe_from_sql_injection(graph):
    assert bom.bom_tree(*graph(DIAMOND), "A' OR 'x' = 'x").isEmpty()


def test_small_intermediate_quantities_are_not_rounded(graph):
    edges = [
        ("A", "B", "0.001"),
        ("B", "C", "0.001"),
        ("C", "D", "0.001"),
        ("D", "E", 7_000_000),
    ]
    requirements_df = bom.requirements(*graph(edges)).filter("part_id = 'E'")
    assert values(requirements_df, "total_quantity", "total_cost") == [
        (Decimal("0.007"), Decimal("0.01"))
    ]


def test_fractional_quantities_on_long_paths_are_exact_in_every_report(
    spark, graph, table
):
    quantities_by_leaf = {
        "X": ["0.005"] * 5 + [1000] * 3,
        "Y": ["0.001"] * 5 + [1000] * 5,
        "Z": [1000] * 4 + [1] * 4 + ["0.001"] * 5,
        "W": ["0.001"] * 6 + ["999999999.999"] * 2 + ["1.005"],
    }
    bom_df, _ = tables = graph(
        [
            (*endpoints, quantity)
            for leaf, quantities in quantities_by_leaf.items()
            for endpoints, quantity in zip(
                pairwise(
                    ["A", *(f"{leaf}?{n}" for n in range(1, len(quantities))), leaf]
                ),
                quantities,
            )
        ]
    )
    parts_df = tables[1].withColumn(
        "unit_cost", (tables[1].unit_cost * 100).cast("decimal(12,2)")
    )
    exact_totals = sorted(
        (leaf, math.prod(map(Decimal, quantities)))
        for leaf, quantities in quantities_by_leaf.items()
    )
    expected = [
        (leaf, round(q, 6), (q * 100).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for leaf, q in exact_totals
    ]
    sales_df = table("sales_orders", {"product_id": "A"})
    cumulative_columns = ["cumulative_quantity", "cumulative_cost"]
    *reports, summary, composition = run_in_parallel(
        spark,
        [
            lambda: values(
                bom.bom_tree(bom_df, parts_df, "A"), "part_id", *cumulative_columns
            ),
            lambda: values(
                bom.explode_all_boms(bom_df, parts_df).filter("root_part_id = 'A'"),
                "part_id",
                *cumulative_columns,
            ),
            lambda: values(
                bom.requirements(bom_df, parts_df),
                "part_id",
                "total_quantity",
                "total_cost",
            ),
            lambda: values(
                demand.material_demand(sales_df, bom_df, parts_df).drop(
                    "month", "product_count"
                )
            ),
            lambda: values(bom.root_summary(bom_df, parts_df), "leaf_cost"),
            lambda: values(
                bom.cost_composition(bom_df, parts_df).filter("depth = 0"), "cost"
            ),
        ],
    )
    assert reports == [expected] * 4 and summary == composition == [
        sum(cost for *_, cost in expected)
    ]


def test_single_root_report_matches_filtered_full_report(spark, graph):
    bom_df, parts_df = graph([*DIAMOND, ("D", "B", 1), ("E", "B", 5), ("E", "F", 1)])
    parts_df = parts_df.replace("component", "assembly")
    assert values(bom.get_valid_edges(bom_df, "B")) == [("B", "D", 3), ("D", "B", 1)]

    def matches_full_report(report):
        return (
            values(report(bom_df, parts_df, "A"))
            == values(report(bom_df, parts_df).filter("root_part_id = 'A'"))
            != []
        )

    reports = (
        bom.requirements,
        bom.root_summary,
        bom.cost_composition,
        bom.dependency_graph,
    )
    assert all(
        run_in_parallel(
            spark, [partial(matches_full_report, report) for report in reports]
        )
    )


def test_requirements_are_netted_per_level_without_double_counting_stock(graph, table):
    bom_df, parts_df = graph(
        [*DIAMOND, ("A", "?", "0.5"), ("?", "D", "0.25"), ("D", "E", 1), ("E", "D", 1)]
    )
    sales_rows = [
        {"order_id": f"O{n}", "product_id": "A", "order_date": day(n), "quantity": 4}
        for n in (6, 7, 7, 20, 21)
    ]
    stock = [
        ("A", 3, 3),
        ("B", 19, 500),
        ("B", 20, 25),
        ("C", 20, 99),
        ("D", 20, 8),
        ("E", 20, -5),
    ]
    open_po_rows = [
        {"po_id": f"O{n}", "part_id": "B", "status": "open", "promised_date": day(n)}
        for n in (20, 21, 34, 34, 35)
    ]
    inventory_rows = [
        {"part_id": part, "stock_date": day(n), "closing_stock": units}
        for part, n, units in stock
    ]
    plan_df = planning.net_requirements(
        table("sales_orders", *sales_rows),
        bom_df,
        parts_df,
        table("inventory", *inventory_rows),
        table("purchase_orders", *open_po_rows),
    )
    assert values(plan_df) == [
        ("A", 8, 0, 10, 3, 0, 15),
        ("B", 0, 30, 10, 25, 2, 13),
        ("C", 0, 15, 10, 99, 0, 0),
        ("D", 0, 13 * 3 + 8 * Decimal("0.25"), 10, 8, 0, 43),
        ("E", 0, 0, 10, 0, 0, 10),
    ]
    assert [dtype for _, dtype in plan_df.dtypes[1:]] == [
        "bigint",
        "decimal(38,3)",
        "int",
        "int",
        "bigint",
        "decimal(38,0)",
    ]


def test_leaf_cost_excludes_subassemblies(graph):
    assert values(bom.root_summary(*graph(DIAMOND))) == [("A", 4, 3, 2, 10, 7)]


def test_depth_is_not_limited(graph):
    edges = [
        (parent, child, 1)
        for parent, child in pairwise(["A", *(f"N{n}" for n in range(130))])
    ]
    assert values(
        bom.explode_all_boms(*graph(edges)).filter("root_part_id = 'A'"), "level"
    ) == list(range(1, 131))


@pytest.mark.parametrize(("seed", "broadcast_limit"), [(1, "1000000"), (2, "0")])
def test_cycles_low_level_codes_and_lead_times_match_brute_force(
    graph, settings, seed, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    rng = random.Random(seed)
    ids = rng.sample("ABCDEFGHIJKLMN", 14)
    forward_edges = [
        (parent, rng.choice(ids[i + 1 :][:3]))
        for i, parent in enumerate(ids[:-1])
        for _ in range(2)
    ]
    edges = {
        *forward_edges,
        *((child, parent) for parent, child in rng.sample(forward_edges[6:], 4)),
    }

    def iter_paths(path):
        yield path
        for parent, child in edges:
            if parent == path[-1] and child not in path:
                yield from iter_paths(path + child)

    all_paths = [path for id_ in ids for path in iter_paths(id_)]
    reachable_pairs = {(path[0], path[-1]) for path in all_paths}
    scc_by_part = {
        a: [b for b in ids if (a, b) in reachable_pairs and (b, a) in reachable_pairs]
        for a in ids
    }
    cyclic_parts = {a: scc for a, scc in scc_by_part.items() if len(scc) > 1}
    reachable_from_cycle = {b for a, b in reachable_pairs if a in cyclic_parts}
    tables = graph([(*edge, 1) for edge in edges])

    assert values(bom.find_cyclic_parts(tables[0])) == sorted(
        (a, min(scc), len(scc)) for a, scc in cyclic_parts.items()
    )
    assert dict(values(bom.low_level_codes(*tables), "part_id", "low_level_code")) == {
        id_: (
            None
            if id_ in reachable_from_cycle
            else max(len(path) - 1 for path in all_paths if path[-1] == id_)
        )
        for id_ in ids
    }
    assert dict(
        values(bom.cumulative_lead_time(*tables), "part_id", "cumulative_lead_days")
    ) == {id_: max(len(path) for path in all_paths if path[0] == id_) for id_ in ids}
