"""Schemas, primary keys and foreign keys of the six ERP extracts and the incremental feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# Maps column names in the ERP system's native exports to the declared names.
COLUMN_ALIASES = {"date": "stock_date"}


@dataclass(frozen=True)
class TableSchema:
    """The declared schema of a table. ``foreign_keys`` maps a column to the master table it references."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    foreign_keys: Mapping[str, TableSchema] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def found_in(self, source_columns: Iterable[str]) -> dict[str, str]:
        """Map each declared column present in the source to its source column name, in schema order."""
        name_map = {name.lower(): name for name in source_columns}
        name_map = {
            COLUMN_ALIASES[name]: name_map[name]
            for name in name_map.keys() & COLUMN_ALIASES
        } | name_map
        return {column: name_map[column] for column in self.types if column in name_map}


SUPPLIERS = TableSchema(
    "suppliers",
    {
        "supplier_id": "string",
        "supplier_name": "string",
        "country": "string",
        "region": "string",
        "supplier_category": "string",
    },
    key=("supplier_id",),
)
PARTS = TableSchema(
    "parts",
    {
        "part_id": "string",
        "part_name": "string",
        "part_type": "string",
        "category": "string",
        "unit_cost": "decimal(12,2)",
        "lead_time_days": "int",
        "safety_stock": "int",
        "supplier_id": "string",
    },
    key=("part_id",),
    foreign_keys={"supplier_id": SUPPLIERS},
)
BOM = TableSchema(
    "bom",
    {
        "parent_part_id": "string",
        "child_part_id": "string",
        "quantity_required": "decimal(12,3)",
    },
    key=("parent_part_id", "child_part_id"),
    foreign_keys={"parent_part_id": PARTS, "child_part_id": PARTS},
)
PURCHASE_ORDERS = TableSchema(
    "purchase_orders",
    {
        "po_id": "string",
        "supplier_id": "string",
        "part_id": "string",
        "order_date": "date",
        "promised_date": "date",
        "actual_delivery_date": "date",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
        "status": "string",
    },
    key=("po_id",),
    foreign_keys={"supplier_id": SUPPLIERS, "part_id": PARTS},
)
INVENTORY = TableSchema(
    "inventory",
    {
        "part_id": "string",
        "stock_date": "date",
        "opening_stock": "int",
        "received_quantity": "int",
        "consumed_quantity": "int",
        "closing_stock": "int",
    },
    key=("part_id", "stock_date"),
    foreign_keys={"part_id": PARTS},
)
SALES_ORDERS = TableSchema(
    "sales_orders",
    {
        "order_id": "string",
        "product_id": "string",
        "order_date": "date",
        "quantity": "int",
    },
    key=("order_id",),
    foreign_keys={"product_id": PARTS},
)

STOCK_MOVEMENTS = TableSchema(
    "stock_movements",
    {
        "movement_id": "bigint",
        "part_id": "string",
        "moved_at": "timestamp",
        "recorded_at": "timestamp",
        "movement_type": "string",
        "quantity": "int",
        "note": "string",
    },
    key=("movement_id",),
)
PO_CHANGES = TableSchema(
    "po_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp",
        "recorded_at": "timestamp",
        "is_deleted": "boolean",
        **PURCHASE_ORDERS.types,
    },
    key=("change_id",),
)
PO_EXPORT_LINES = TableSchema(
    "po_export_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    key=("line_id",),
)
PART_REMOVALS = TableSchema(
    "part_removals",
    {"part_id": "string", "requested_on": "date", "reason": "string"},
    key=("part_id",),
)

# In load order: each table comes after the tables it references.
MASTER_TABLES = (SUPPLIERS, PARTS)
DEPENDENT_TABLES = (BOM, PURCHASE_ORDERS, INVENTORY, SALES_ORDERS)
EXTRACTS = MASTER_TABLES + DEPENDENT_TABLES
FEEDS = (STOCK_MOVEMENTS, PO_CHANGES, PO_EXPORT_LINES, PART_REMOVALS)
TABLES = {table.name: table for table in EXTRACTS + FEEDS}
