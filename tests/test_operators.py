"""Test the generic operators against pure Python reference implementations on skewed data."""

import random
import statistics
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import (
    extended_cost,
    percentage,
    precise_product,
    rounded_ratio,
)
from stockwright.operators import running
from stockwright.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    materialize_with_size,
    filter_by_keys,
)
from stockwright.operators.medians import exact_medians, integer_medians, value_counts
from stockwright.operators.ranking import top_n_rows
from stockwright.sources.records import records_to_dataframe
from tests.support import values


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    return [
        (rng.choice(["hot", "hot", None, f"g{seq % 40}"]), seq, rng.randint(-9, 8))
        for seq in range(3000)
    ]


@pytest.fixture
def event_frame(spark, events):
    return records_to_dataframe(
        spark,
        random.Random(4).sample(events, len(events)),
        "owner string, place int, amount bigint",
    )


def test_totals_before_carry_across_slices(events, event_frame):
    totals, expected = {}, []
    for owner, seq, amount in events:
        expected.append((seq, totals.get(owner, 0)))
        totals[owner] = totals.get(owner, 0) + amount
    result_df = running.totals_before(
        event_frame, ["owner"], ["place"], {"before": F.col("amount")}
    )
    assert values(result_df, "place", "before") == expected


def test_totals_before_are_independent_of_slice_boundaries(event_frame):
    def compute_totals(sample_df):
        sliced = running.slice_by_quantiles(event_frame, ["owner", "place"], sample_df)
        return values(
            running.totals_before(sliced, ["owner"], ["place"], {"n": F.lit(1)})
        )

    assert (
        compute_totals(event_frame.filter("place < 50"))
        == compute_totals(event_frame.filter("false"))
        == compute_totals(None)
    )


def test_hot_key_is_spread_across_slices(event_frame):
    hot_key_df = running.slice_by_quantiles(
        event_frame, ["owner", "place"]
    ).frame.filter("owner = 'hot'")
    sizes = values(hot_key_df.groupBy(running.SLICE).count(), "count")
    assert len(sizes) > 8 and max(sizes) < sum(sizes) / 3


def test_row_numbers_are_contiguous(events, event_frame):
    numbered_df = running.with_row_numbers(
        event_frame, [], ["amount", "place"], "number", first=101
    )
    sorted_events = sorted(events, key=lambda event: (event[2], event[1]))
    assert values(numbered_df, "number", "place") == [
        (101 + n, event[1]) for n, event in enumerate(sorted_events)
    ]


@pytest.mark.parametrize("opening", [-5, 40])
def test_floored_balance_matches_reference(events, event_frame, opening):
    balances, expected = {}, []
    for owner, seq, amount in events:
        balance_before = balances.get(owner, opening)
        balances[owner] = max(0, balance_before + amount)
        expected.append((seq, balance_before, balances[owner]))
    input_df = event_frame.withColumn("opening", F.lit(opening))
    result_df = running.with_floored_balance(
        input_df, ["owner"], ["place"], "opening", "amount"
    )
    assert values(result_df, "place", "balance_before", "balance_after") == expected


def test_top_n_rows_overall_and_per_group(events, event_frame):
    assert values(
        top_n_rows(event_frame, [F.desc("place")], 2), "list_rank", "place"
    ) == [(1, 2999), (2, 2998)]
    first_seq_by_owner = {owner: seq for owner, seq, _ in reversed(events)}
    assert (
        dict(
            values(
                top_n_rows(event_frame, ["place"], 1, per=["owner"]), "owner", "place"
            )
        )
        == first_seq_by_owner
    )


@pytest.mark.parametrize("size", [1, 2, 7, 500])
def test_medians_are_exact(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.random(), rng.randint(0, 2), rng.randint(-(2**31), 2**31 - 1), None)
        for _ in range(size)
    ]
    df = records_to_dataframe(
        spark, [*rows, (None,) * 4], "fine double, tied int, wide int, absent int"
    )
    expected = {
        name: statistics.median(row[n] for row in rows)
        for n, name in enumerate(df.columns[:3])
    }
    assert dict(values(exact_medians(value_counts(df, df.columns)))) == expected
    del expected["fine"]
    assert df.select(integer_medians(df, df.columns[1:])).first()[0] == expected


def test_ratios_round_half_away_from_zero(spark):
    # As a double, 201 / 200 is slightly less than 1.005.
    ratios = [
        rounded_ratio("201", "200"),
        rounded_ratio("-201", "200"),
        percentage("1", "32"),
        percentage("0", "0"),
    ]
    assert values(spark.range(1).selectExpr(*ratios)) == [
        (Decimal("1.01"), Decimal("-1.01"), Decimal("3.13"), None)
    ]


def test_precise_product_keeps_twelve_decimals_at_any_magnitude(spark):
    rng = random.Random(5)
    with localcontext(prec=80):
        factors = [
            Decimal(rng.randrange(10 ** rng.randint(1, 24))).scaleb(-12)
            for _ in range(400)
        ]
        pairs = list(
            zip(factors, [-factor for factor in reversed(factors)], strict=True)
        )
        expected = sorted(
            (a * b).quantize(Decimal("1e-12"), ROUND_HALF_UP) for a, b in pairs
        )
    df = records_to_dataframe(spark, pairs, "a decimal(37,12), b decimal(37,12)")
    assert (
        values(df.select(precise_product("a", "b").alias("product")), "product")
        == expected
    )


def test_cost_is_rounded_once(spark):
    # 0.00499999 would round up to 0.01 if it were first rounded to six decimals.
    df = records_to_dataframe(
        spark,
        [(Decimal("0.499999"), Decimal("0.01"))],
        "q decimal(38,6), unit_cost decimal(12,2)",
    )
    assert df.select(extended_cost("q")).first()[0] == 0


def test_join_side_is_broadcast_only_below_limit(events, event_frame, settings):
    assert materialize_with_size(event_frame).is_small
    settings(
        {BROADCAST_LIMIT_SETTING: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    matched_df = filter_by_keys(
        event_frame, event_frame.filter("owner = 'hot'"), ["owner"]
    )
    assert "Broadcast" not in matched_df._jdf.queryExecution().executedPlan().toString()
    assert matched_df.count() == sum(owner == "hot" for owner, _, _ in events)


@pytest.mark.parametrize(("note_length", "is_small"), [(10, True), (1000, False)])
def test_strings_in_nested_structs_count_towards_broadcast_limit(
    spark, settings, note_length, is_small
):
    settings({BROADCAST_LIMIT_SETTING: "5000"})
    inner = F.struct(F.repeat(F.lit("x"), note_length).alias("a note")).alias("inner")
    outer = F.when(F.col("id") > 0, F.struct("id", inner)).alias("outer")
    assert (
        materialize_with_size(spark.range(10).select("id", outer)).is_small == is_small
    )
