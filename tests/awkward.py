"""Small synthetic tables that satisfy the source extracts' guarantees but violate every other assumption.

The data is skewed: one supplier, one part and one duplicated row each account for about a third of their table.
Values have low cardinality, so ties and boundary cases are common.
"""

from __future__ import annotations

import random
from decimal import Decimal

from tests.support import day, instant

MAX_INT = 2**31 - 1
SUPPLIER_IDS = [f"S{number}" for number in range(1, 19)]
# The last two IDs sort differently by code point than by UTF-16 code unit.
PART_IDS = [f"P{number:02}" for number in range(1, 23)] + ["p01", "Ｐ", "\U0001f529"]
# Synthetic malformed CSV, with one type of defect per line.
MALFORMED_EXPORT_LINES = [
    "",
    " ",
    "D1,S1,P01",
    "D2,S1,P01,2026-01-01,2026-01-05,,1,1.00,open,extra",
    'D3,S"1,P01,2026-01-01,2026-01-05,,1,1.00,open',
    '"D4"x,S1,P01,2026-01-01,2026-01-05,,1,1.00,open',
    'D5,S1,P01,2026-01-01,2026-01-05,,1,1.00,"open',
    "D6,S1,P01,2026-01-01,2026-01-05,,1234567890,1.00,open",
    "D7,S1,P01,2026-01-01,2026-01-05,,1,1.005,open",
    "D8,S1,P01,2026-01-01,2026-01-05,,١,1.00,open",
    "D9,S1,P01,2026-02-30,2026-1-5,0000-01-01,1,1,open",
    'D10,"",P01,2026-01-01,2026-01-05, ,"-7","",""""',
    ",,,,,,,,",
    'D11,S1,P01,2026-01-01,2026-01-05,,1,1.00,"' + 'a,""' * 2000 + '"',
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_value(typical, *edge_cases):
        return typical if rng.random() < 0.85 else rng.choice(edge_cases)

    def sample_supplier_id():
        return (
            "S1"
            if rng.random() < 1 / 3
            else sample_value(rng.choice(SUPPLIER_IDS), None, "s1", "S1 ", "")
        )

    def sample_part_id():
        return (
            "P09"
            if rng.random() < 1 / 3
            else sample_value(rng.choice(PART_IDS[:17]), "gone", " P01")
        )

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def make_purchase_order(po_id):
        order_day = rng.randint(-20, 40)
        promised_day = order_day + sample_value(rng.randint(0, 25), -3)
        return {
            "po_id": po_id,
            "supplier_id": sample_supplier_id(),
            "part_id": sample_part_id(),
            "order_date": day(order_day),
            "promised_date": day(promised_day),
            "actual_delivery_date": sample_value(
                day(promised_day + rng.randint(-4, 4)),
                None,
                day(order_day - 9),
                day(promised_day + 400),
            ),
            "quantity": sample_value(rng.randint(1, 9), None, 0, -4, MAX_INT),
            "unit_price": sample_value(
                Decimal(rng.randint(0, 999)) / 100, None, Decimal("-0.01")
            ),
            "status": sample_value(
                rng.choice(["delivered", "delivered", "open"]),
                "cancelled",
                "Delivered",
                "open ",
            ),
        }

    def make_bom_edge():
        parent_index = rng.randrange(len(PART_IDS) - 1)
        child_id = rng.choice(PART_IDS[parent_index + 1 :])
        return {
            "parent_part_id": sample_value(PART_IDS[parent_index], "gone"),
            "child_part_id": sample_value(
                child_id,
                "gone",
                PART_IDS[parent_index],
                PART_IDS[max(0, parent_index - 2)],
            ),
            "quantity_required": sample_value(
                Decimal(rng.choice(["1", "2", "0.5", "1.5"])),
                None,
                Decimal(0),
                Decimal(-1),
            ),
        }

    def make_inventory_row(part_id, day_number):
        return {
            "part_id": part_id,
            "stock_date": day(day_number),
            "opening_stock": sample_value(rng.randint(8, 10), -1, MAX_INT),
            "received_quantity": (
                None if part_id == "P03" else sample_value(rng.randint(0, 3), None, -2)
            ),
            "consumed_quantity": (
                None if part_id == "P02" else sample_value(rng.randint(0, 3), None, 30)
            ),
            "closing_stock": sample_value(rng.randint(4, 30), 0, -3, MAX_INT),
        }

    def make_po_change(change_id):
        changed_at = instant(rng.randint(41, 44))
        recorded_at = instant(rng.randint(44, 50), rng.randint(0, 23))
        cdc_metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "recorded_at": recorded_at,
            "is_deleted": sample_value(False, True),
        }
        return cdc_metadata | make_purchase_order(
            sample_value(f"O{rng.randint(260, 330)}", "O1")
        )

    def make_stock_movement(movement_id):
        day_number = rng.randint(38, 47)
        hours = rng.choice([0, 6, 23.999])
        return {
            "movement_id": movement_id,
            "part_id": sample_part_id(),
            "moved_at": instant(day_number, hours),
            "recorded_at": instant(
                day_number, hours + rng.choice([0, 24, 24.0001, 300])
            ),
            "movement_type": sample_value(
                rng.choice(["issue", "receipt"]), "ISSUE", "count"
            ),
            "quantity": sample_value(rng.randint(0, 14), None, -5),
        }

    export_lines = [
        ",".join(
            "" if value is None else str(value)
            for value in make_purchase_order(f"O{rng.randint(280, 340)}").values()
        )
        for _ in range(150)
    ]
    cycle_edges = [
        ("P03", "P05"),
        ("P05", "P04"),
        ("P04", "P03"),
        ("P05", "P03"),
        ("P19", "P20"),
        ("P20", "P19"),
    ]
    return {
        "suppliers": [
            {
                "supplier_id": supplier_id,
                "supplier_name": sample_value(
                    "Forge", "", 'A "B", C', "\U0001f529" * 150, "n" * 151
                ),
                "region": sample_value(
                    rng.choice(["North", "South"]), None, "north", "North "
                ),
            }
            for supplier_id in SUPPLIER_IDS
        ],
        "parts": [
            {
                "part_id": part_id,
                "part_name": sample_value(
                    rng.choice(["Bolt", "Nut"]), '3/8" bore', "two\r\nlines\\", " "
                ),
                "part_type": sample_value(
                    rng.choice(["finished_good", "assembly", "component"]), "Assembly"
                ),
                "category": sample_value(
                    rng.choice(["seals", "bolts"]), None, "seals "
                ),
                "unit_cost": sample_value(
                    Decimal(rng.randint(1, 999)) / 100, None, Decimal("-0.05")
                ),
                "lead_time_days": sample_value(rng.randint(0, 9), None, -2, MAX_INT),
                "safety_stock": sample_value(rng.randint(0, 12), None, -1),
                "supplier_id": sample_supplier_id(),
            }
            for part_id in PART_IDS
        ],
        "bom": with_duplicates(
            [make_bom_edge() for _ in range(55)]
            + [{"parent_part_id": a, "child_part_id": b} for a, b in cycle_edges]
        ),
        "purchase_orders": with_duplicates(
            [make_purchase_order(f"O{number}") for number in range(300)]
            + [make_purchase_order("O" * 31)]
        ),
        "inventory": with_duplicates(
            [
                make_inventory_row(part_id, day_number)
                for part_id in [*PART_IDS[:16], "gone"]
                for day_number in range(sample_value(1, 39, 40), sample_value(41, 20))
                if rng.random() < 0.9
            ]
        ),
        "sales_orders": with_duplicates(
            [
                {
                    "order_id": f"C{number}",
                    "product_id": sample_part_id(),
                    "order_date": sample_value(day(rng.randint(1, 40)), None),
                    "quantity": sample_value(rng.randint(1, 9), None, 0, -1, MAX_INT),
                }
                for number in range(120)
            ]
        ),
        "stock_movements": with_duplicates(
            [make_stock_movement(number) for number in range(400)]
        ),
        "po_changes": with_duplicates(
            [make_po_change(number) for number in range(200)]
        ),
        "po_export_lines": [
            {
                "line_id": number,
                "file_name": f"file{number // 60}.csv",
                "line_no": number % 60 + 1,
                "line_text": text,
            }
            for number, text in enumerate(export_lines + MALFORMED_EXPORT_LINES)
        ],
        "part_removals": with_duplicates(
            [
                {"part_id": part_id}
                for part_id in ["P01", "gone", "nothing", *PART_IDS[16:21]]
            ]
        ),
    }
