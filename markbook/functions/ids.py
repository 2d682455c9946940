"""Deterministic new ids without a single numbering task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.sources.store import stage


def max_id(df: DataFrame, column: str) -> int:
    """The largest value of an id column, 0 for an empty table (one scalar reaches the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def sequence_ids(df: DataFrame, order_by: Sequence[str], start: int, name: str) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    ``order_by`` must be a unique key, so the order is total. Rows are range
    partitioned on it (a hot value of a leading column is split across tasks)
    and sorted within partitions; each partition then counts its rows, and only
    that table of per-partition counts, whose size is bounded by the number of
    partitions, is combined and broadcast back. The partitioned rows are
    written to the shared folder first, so both uses see the same rows and
    a lost executor cannot renumber them. The ids do not depend on how the input
    was partitioned.
    """
    keys = [F.col(c) for c in order_by]
    tagged = stage(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "ids",
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    new_id = F.lit(start).cast("bigint") + F.col("_before") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(name, new_id.cast("bigint")).drop("_part", "_pos", "_first", "_before")
