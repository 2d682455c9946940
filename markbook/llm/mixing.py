"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.sources.store import stage

def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most_repeats: float = 2.0
) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``, in the same unit as the sizes.

    Sources in code point order, null last, weigh ``weights``, repeated as often as needed, and share ``total``
    times the sum of all sizes by weight. No source gets more than ``most_repeats`` times
    its own size; what it can't take is shared by the others by weight, until none is above.

    So a target is the smaller of ``most_repeats * source_size`` and ``level * weight``. Were the sources with the
    lowest ratios of limit to weight the full ones, the others would share what is left at a level that is
    highest for the right choice. There is one row for each source here, so one task can order them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.select(
        "source",
        F.col("source_size"),
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place + 1).alias("weight"),
        (F.lit(float(most_repeats)) * F.col("source_size")).alias("limit"),
    )
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onwards = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (total * F.sum("source_size").over(everything) - before) / onwards)
    level = F.max("level").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def plan_copies(
    docs: DataFrame,
    size: Column | None = None,
    targets: DataFrame | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 9,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    A source's rate is its target over its size. Each of its documents is taken ``floor(rate)`` times, and once more
    with a probability equal to the fraction, drawn from a hash of the seed, id and text: reruns agree, whatever the
    partitions. ``size`` defaults to the words of the text (null: 0); ``targets`` (``source``,
    ``source_size``, ``target``) to :func:`source_targets`. A null source is a source of its own. A source
    without words is taken no more than once. Columns of the new names are replaced; no other is changed.
    """
    counted = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.drop("source_size", "target", "copies").withColumn("size", counted if size is None else size)
    if targets is None:
        narrow = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
        targets = stage(source_targets(narrow), "targets")  # a table whose small size Spark knows
    wanted = targets.select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    joined = sized.join(wanted, F.col(source_col).eqNullSafe(F.col("_source")), "left").drop("_source")
    return joined.withColumn("copies", copies.cast("long"))


def mix(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", seed: int = 9) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as :func:`plan_copies` says, with its own columns only."""
    row = F.struct(*docs.columns).alias("_row")
    planned = plan_copies(docs.select(row, source_col, id_col, text_col), None, None, source_col, id_col, text_col, seed)
    repeated = planned.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return repeated.select("_row.*")
