"""Many-to-many joins that distribute hot keys across tasks.

Adaptive query execution splits skewed partitions by join input size. A key with 100,000 rows on each side is small
by that measure, yet one task has to produce its ten billion output rows. Here such a key's rows are split into blocks,
and each *tile* (a pair of one left and one right block) is joined independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.joins import materialize_with_size

BLOCK_ROWS_SETTING = "spark.stockwright.joinBlockRows"
DEFAULT_BLOCK_ROWS = 2_000
TILE_COLUMNS = ["_left_block", "_right_block"]


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames on ``key``. Both are read twice, so they should be plain scans or materialized.

    Blocks are assigned by hashing all columns, so they are stable across task retries and duplicate rows stay together.
    """
    conf = left.sparkSession.conf
    block_rows = int(conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.ceil(F.count("*") / block_rows).alias(f"_{side}_blocks")
        )

    counts_df = count_blocks(left, "left").join(count_blocks(right, "right"), key)
    hot_keys = materialize_with_size(
        counts_df.filter("_left_blocks > 1 OR _right_blocks > 1")
    )
    if not hot_keys.rows:
        return left.join(right, key)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.coalesce(f"_{name}_blocks", F.lit(1)) for name in (side, other_side)
        )
        block_id = F.pmod(F.xxhash64(*df.columns), num_blocks).alias(f"_{side}_block")
        other_block_id = F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
            f"_{other_side}_block"
        )
        tiled_df = df.join(hot_keys.join_side, key, "left").select(
            *df.columns, block_id, other_block_id
        )
        # An explicit partition count stops Spark from coalescing the partitions based on their small input size.
        return tiled_df.repartition(
            int(conf.get("spark.sql.shuffle.partitions")), key, *TILE_COLUMNS
        )

    return (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left"), [key, *TILE_COLUMNS])
        .drop(*TILE_COLUMNS)
    )
