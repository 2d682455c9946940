"""Where jobs write their tables, and how a change is committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.operators.changes import Change
from markbook.session import new_folder
from markbook.sources.book import table_path
from markbook.sources.store import write_table


def output_folder(spark: SparkSession, out: str | None, label: str) -> str:
    """``out`` when given, else a new folder under the shared folder."""
    return out or new_folder(spark, label)


def persist(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table of ``folder`` and return it read back (lineage cut at the write)."""
    write_table(df, folder, name)
    return spark.read.schema(df.schema).parquet(table_path(folder, name))


def commit_change(
    spark: SparkSession, change: Change, out: str | None, label: str, table: str, quarantine: str | None = None
) -> DataFrame:
    """Write the changed table, the refusals and the report rows; return the report rows as written."""
    folder = output_folder(spark, out, label)
    write_table(change.table, folder, table)
    if change.refused is not None and quarantine:
        write_table(change.refused, folder, quarantine)
    return persist(spark, change.rows, folder, f"{label}_rows")
