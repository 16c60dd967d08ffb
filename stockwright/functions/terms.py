"""Definitions of business terms.

They are SQL fragments so that batch jobs, streaming jobs and published views share the same logic.
"""

# Purchase orders.
IS_OPEN = "(status = 'open')"
IS_DELIVERED = "(status = 'delivered')"
HAS_ARRIVED = f"({IS_DELIVERED} AND actual_delivery_date IS NOT NULL)"
IS_ON_TIME = "(actual_delivery_date <= promised_date)"
DELAY_DAYS = f"if({IS_ON_TIME}, 0, datediff(actual_delivery_date, promised_date))"
LEAD_DAYS = "datediff(actual_delivery_date, order_date)"

# Stock. A negative balance is a booking error, not a stockout.
IS_STOCKOUT = "(closing_stock = 0)"
IS_BREACH = "coalesce(closing_stock <= safety_stock, false)"

# Warehouse movements. Transfers and stock counts do not affect the balance.
IS_RECEIPT = "(movement_type = 'receipt')"
IS_ISSUE = "(movement_type = 'issue')"
IS_STOCK_MOVEMENT = f"(({IS_RECEIPT} OR {IS_ISSUE}) AND quantity IS NOT NULL)"

# Parts. A root is a starting point for a bill of materials (BOM) explosion.
IS_PRODUCT = "(part_type = 'finished_good')"
IS_ROOT = "(part_type IN ('finished_good', 'assembly', 'subassembly'))"
