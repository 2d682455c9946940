"""Writing tables and books to new folders, and reading them back.

A table is never written over a path that a plan may be reading (Spark would
delete the input before reading it), so every write goes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.session import new_folder
from markbook.sources.book import Book, read_book, table_path
from markbook.sources.paths import exists
from markbook.sources.schema import BOOK_TABLES, SCHEMAS


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as ``<folder>/<name>.parquet`` and return the path; an existing path is an error."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


def save_book(book: Book, folder: str) -> None:
    """Persist the six tables of a book under a new folder (an empty book is the reset)."""
    if exists(book.students.sparkSession, folder):
        raise FileExistsError(f"{folder} already exists; a book is saved to a new folder")
    for name in BOOK_TABLES:
        write_table(book.table(name).select(*SCHEMAS[name].names), folder, name)


def load_saved_book(spark: SparkSession, folder: str) -> Book:
    """Read a saved book back with the declared schemas."""
    return read_book(spark, folder)


def compare_multisets(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``left_rows``, ``right_rows`` and ``same`` (equal rows with equal multiplicities).

    Rows are counted per distinct value on each side (one aggregation each)
    and compared with a null-safe full outer join, so no side is collected.
    """
    cols = left.columns
    lc = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_r"))
    joined = lc.join(rc, [lc[c].eqNullSafe(rc[c]) for c in cols], "full")
    differing = F.count(F.when(~F.col("_l").eqNullSafe(F.col("_r")), 1))
    return joined.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows"),
        (differing == 0).alias("same"),
    )


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a table in a new folder under the shared folder and return it read back.

    This cuts the lineage like a reliable checkpoint, and a lost executor
    cannot change rows already written. Unlike a checkpoint, which computes the
    rows once for its count and again for its files, the rows are computed
    once, and later reads prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = table_path(new_folder(spark, label), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
