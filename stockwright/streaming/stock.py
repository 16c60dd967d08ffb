"""Streaming jobs for daily inventory and the stock movement feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockwright.analytics.inventory import SUMMARY_MEASURES, get_latest_stock
from stockwright.analytics.ledger import counted_movements, daily_totals
from stockwright.functions.arithmetic import rounded_ratio
from stockwright.functions.dates import utc_date
from stockwright.functions.terms import IS_RECEIPT, IS_STOCK_MOVEMENT
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup, materialize_with_size, filter_by_keys
from stockwright.operators.running import with_floored_balance
from stockwright.session import run_in_parallel
from stockwright.sources.store import Store, Version
from stockwright.streaming.copies import deduplicate_across_batches
from stockwright.streaming.sink import commit_each_batch

INVENTORY_SUMMARY = "live_inventory_summary"
DAILY_MOVEMENTS = "daily_stock_movements"
ALERTS = "safety_stock_alerts"
WATCHED_PARTS = "watched_parts"
BALANCES = "movement_balances"
SEEN_DAYS = "seen_stock_days"
SEEN_MOVEMENTS = "seen_movements"

MOVEMENT_COLUMNS = ["movement_id", "part_id", "moved_at", "moved_micros", "change"]
# Use epoch microseconds: a timestamp bound would be converted through the local time zone before reaching a scan.
EVENT_TIME_ORDER = ["moved_micros", "movement_id"]
IS_ALERT = "(stock_before > safety_stock AND stock_after <= safety_stock)"


def inventory_summary_stream(
    store: Store, inventory: DataFrame, parts: DataFrame
) -> DataStreamWriter:
    """Incrementally update each known part's stock summary from daily inventory rows.

    The stored table also includes ``total_stock``, the sum used to recompute the rounded average.
    """
    safety_levels = lookup(parts.select("part_id", "safety_stock"))
    measures = [
        "count(*) AS days_tracked",
        *SUMMARY_MEASURES,
        "sum(closing_stock) AS total_stock",
    ]
    merge_exprs = {
        "latest_date": "max(latest_date)",
        "current_stock": "max_by(current_stock, latest_date)",
        "avg_stock": rounded_ratio("sum(total_stock)", "sum(days_tracked)"),
    }

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        daily_stock = deduplicate_across_batches(
            version, SEEN_DAYS, batch_df, ["stock_date", "part_id"]
        )
        summary = (
            daily_stock.join(safety_levels, "part_id")
            .groupBy("part_id")
            .agg(*map(F.expr, measures))
        )
        _merge_totals(version, INVENTORY_SUMMARY, summary, ["part_id"], merge_exprs)

    return commit_each_batch(inventory, store, INVENTORY_SUMMARY, process_batch)


def daily_movements_stream(
    store: Store, stock_movements: DataFrame
) -> DataStreamWriter:
    """Maintain daily receipts and consumption per part. Late movements update the totals for their event date."""

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        movements = deduplicate_across_batches(
            version, SEEN_MOVEMENTS, batch_df, ["stock_date", "movement_id"]
        )
        _merge_totals(
            version,
            DAILY_MOVEMENTS,
            daily_totals(movements),
            ["stock_date", "part_id"],
            merges={},
        )

    return commit_each_batch(
        counted_movements(stock_movements), store, DAILY_MOVEMENTS, process_batch
    )


def safety_stock_alert_stream(
    store: Store, stock_movements: DataFrame, inventory: DataFrame, parts: DataFrame
) -> DataStreamWriter:
    """Maintain alerts for movements that take a part's balance from above its safety stock to at or below it.

    A part's balance starts from its latest inventory row and is floored at zero. Late movements are applied
    in event-time order, which may raise or retract later alerts. Opening balances and safety stock levels are
    persisted with the first batch, so they are unaffected by a restart after the inventory has changed.
    """

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        if not version.has(WATCHED_PARTS):
            safety_levels = parts.filter("safety_stock IS NOT NULL").select(
                "part_id", "safety_stock"
            )
            stock = get_latest_stock(inventory).selectExpr(
                "part_id", "stock_date", "bigint(closing_stock) AS balance"
            )
            version.replace(
                WATCHED_PARTS, stock.join(safety_levels, "part_id"), ["part_id"]
            )
        _apply_movements(version, batch_df)

    return commit_each_batch(
        stock_movements.filter(IS_STOCK_MOVEMENT), store, ALERTS, process_batch
    )


def _merge_totals(
    version: Version,
    name: str,
    totals: DataFrame,
    key: list[str],
    merges: dict[str, str],
) -> None:
    """Merge a batch's aggregates into the stored table by key. Columns with no expression in ``merges`` are summed."""
    if version.has(name):
        totals = materialize(totals)
        aggs = [
            F.expr(merges.get(column, f"sum({column})")).alias(column)
            for column in totals.drop(*key).columns
        ]
        totals = (
            totals.unionByName(filter_by_keys(version.read(name), totals, key))
            .groupBy(key)
            .agg(*aggs)
        )
    version.upsert(name, totals, key)


def _apply_movements(version: Version, batch_df: DataFrame) -> None:
    incoming = materialize(
        batch_df.withColumn("change", F.expr(f"if({IS_RECEIPT}, 1L, -1L) * quantity"))
        .withColumn("moved_micros", F.unix_micros("moved_at"))
        .select(MOVEMENT_COLUMNS)
        .distinct()
        .join(version.read(WATCHED_PARTS), "part_id")
        .filter(utc_date("moved_at") > F.col("stock_date"))
        .selectExpr(
            *MOVEMENT_COLUMNS,
            "safety_stock",
            "balance AS opening",
            "false AS was_alert",
        )
    )
    pending = (
        materialize(_get_movements_to_replay(incoming, version.read(BALANCES)))
        if version.has(BALANCES)
        else incoming
    )
    balances = with_floored_balance(
        pending, ["part_id"], EVENT_TIME_ORDER, "opening", "change"
    )
    balances = materialize(
        balances.selectExpr(
            "*", "balance_before AS stock_before", "balance_after AS stock_after"
        )
    )
    columns = [*MOVEMENT_COLUMNS, "stock_before", "stock_after", "safety_stock"]
    alerts = (
        balances.filter(f"was_alert OR {IS_ALERT}")
        .select(columns)
        .drop("change", "moved_micros")
    )
    latest = balances.groupBy("part_id").agg(
        F.max_by("stock_after", F.struct(EVENT_TIME_ORDER)).alias("balance")
    )
    updated_parts = version.read(WATCHED_PARTS).drop("balance").join(latest, "part_id")
    run_in_parallel(
        version.spark,
        [
            partial(
                version.upsert, BALANCES, balances.select(columns), EVENT_TIME_ORDER
            ),
            partial(
                version.upsert,
                ALERTS,
                alerts,
                ["movement_id"],
                delete_where=~F.expr(IS_ALERT),
            ),
            partial(version.upsert, WATCHED_PARTS, updated_parts, ["part_id"]),
        ],
    )


def _get_movements_to_replay(incoming: DataFrame, balances: DataFrame) -> DataFrame:
    """Return new and stored movements from each part's earliest new event time on, with that point's opening balance.

    Stored movements older than the entire batch are not read. In-order movements need no replay of stored rows and
    use the part's current balance as their opening balance.
    """
    replay_starts = incoming.groupBy("part_id", "safety_stock", "opening").agg(
        F.min("moved_micros").alias("since")
    )
    cutoffs = materialize_with_size(replay_starts.select("since", "part_id"))
    recent = balances.filter(F.col("moved_micros") >= cutoffs.first_column_range[0])
    to_replay = recent.join(cutoffs.join_side, "part_id").filter(
        "moved_micros >= since"
    )
    baselines = to_replay.groupBy("part_id").agg(
        F.min_by("stock_before", F.struct(EVENT_TIME_ORDER)).alias("rewound")
    )
    opening_balances = replay_starts.join(baselines, "part_id", "left").selectExpr(
        "part_id", "safety_stock", "coalesce(rewound, opening) AS opening"
    )
    return (
        to_replay.selectExpr(*MOVEMENT_COLUMNS, f"{IS_ALERT} AS was_alert")
        .unionByName(incoming.select(*MOVEMENT_COLUMNS, "was_alert"))
        .groupBy(MOVEMENT_COLUMNS)
        .agg(F.bool_or("was_alert").alias("was_alert"))
        .join(lookup(opening_balances), "part_id")
    )
