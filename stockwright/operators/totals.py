"""Sum large per-partition values without collecting each of them to the driver."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

from pyspark import RDD

T = TypeVar("T")

VALUES_PER_TASK = 24


def total_on_executors(values: RDD[T], add: Callable[[T, T], T]) -> T:
    """Reduce like ``treeReduce``, but run the final step on an executor too, so only the total is collected."""

    def reduce_partition(partition: Iterable[T]) -> Iterator[T]:
        iterator = iter(partition)
        for first in iterator:
            yield reduce(add, iterator, first)

    while (num_partitions := values.getNumPartitions()) > 1:
        values = values.repartition(
            math.ceil(num_partitions / VALUES_PER_TASK)
        ).mapPartitions(reduce_partition)
    return values.reduce(add)
