"""Helpers for Spark session setup, shared cluster storage and running independent jobs in parallel."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.app.name": "stockwright",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build the same small plans many times: cache their generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No session adds its own classes, and per-session class loaders cause remote lookups during code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``."""
    return SparkSession.builder.config(
        map={**SESSION_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor reaches and which outlives each of them.

    A local session without the setting gets a temporary folder. A cluster has to name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockwright-"))
        # Spark appends its own subfolder, so read the path back to match what later calls return.
        folder = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output folder."""
    return f"{get_shared_folder(spark)}/stockwright/{prefix}-{uuid.uuid4().hex}"


def iter_parallel_results(
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> Iterator[T]:
    """Run independent Spark jobs in parallel, yielding their results or raising their errors in submission order.

    After an error, the jobs that are still running are cancelled.
    """
    sc = spark.sparkContext
    tag = f"stockwright-{uuid.uuid4().hex}"

    def run_with_tag(job: Callable[[], T]) -> T:
        sc.addJobTag(tag)
        return job()

    jobs = list(jobs)
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), job)
            for job in jobs
        ]
        try:
            for future in futures:
                yield future.result()
        finally:
            # Cancel repeatedly: a single cancellation can miss an iterative job that is between Spark actions.
            while wait(futures, timeout=0.1).not_done:
                sc.cancelJobsWithTag(tag)


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs in parallel and wait for all their results."""
    return list(iter_parallel_results(spark, jobs))
