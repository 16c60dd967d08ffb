"""Salted joins for tables with skewed join keys.

Spark's adaptive skew join depends on session settings, and is skipped when the next operator would reuse the join's
partitioning. Salting the hot keys works in any session and any plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.checkpoints import materialize_with_metrics
from stockwright.operators.joins import SizedFrame

KEY_HASH = "_key_hash"
SALTS = "_salts"
SALT = "_salt"


class SkewedFrame:
    """The large side of one or more joins on ``key``.

    Key counts are computed once, and only if the other side of a join is too large to broadcast. This reads ``rows``
    a second time, so it should be a plain scan, materialized, or cheap to derive from either.
    """

    def __init__(self, rows: DataFrame, *key: str) -> None:
        self.rows, self.key = rows, list(key)

    def join(self, right: SizedFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join with ``right``, which should have few rows per key.

        Each hot key is salted in proportion to its row count, and its rows in ``right`` are replicated for each salt.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join cannot be salted: it would repeat the side's unmatched rows."
            )
        if right.is_small:
            return self.rows.join(right.join_side, self.key, how)
        # Salt by partition id. Unlike a random number, it is stable across task retries. Unlike a row hash,
        # it also spreads out duplicate rows.
        salted_df = self._with_salts(self.rows).withColumn(
            SALT, F.spark_partition_id() % F.col(SALTS)
        )
        replicated_df = self._with_salts(right.join_side).withColumn(
            SALT, F.explode(F.sequence(F.lit(0), F.col(SALTS) - 1))
        )
        return (
            salted_df.drop(SALTS)
            .join(replicated_df.drop(SALTS), [*self.key, SALT], how)
            .drop(SALT)
        )

    @cached_property
    def hot_keys(self) -> DataFrame:
        """The hash and salt count of each key with more rows than the average shuffle partition.

        There are always fewer such keys than shuffle partitions.
        """
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counts_df = self.rows.groupBy(F.xxhash64(*self.key).alias(KEY_HASH)).count()
        counts_df, (total_rows,) = materialize_with_metrics(counts_df, F.sum("count"))
        num_salts = F.ceil(F.col("count") / (total_rows or 1) * num_partitions).cast(
            "int"
        )
        return counts_df.select(KEY_HASH, num_salts.alias(SALTS)).filter(
            F.col(SALTS) > 1
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        # Equal numbers of different types have different hashes.
        dtypes = dict(self.rows.dtypes)
        key_hash = F.xxhash64(
            *[F.col(name).try_cast(dtypes[name]) for name in self.key]
        )
        joined_df = df.join(
            F.broadcast(self.hot_keys), key_hash == F.col(KEY_HASH), "left"
        )
        return joined_df.withColumn(SALTS, F.coalesce(SALTS, F.lit(1))).drop(KEY_HASH)
