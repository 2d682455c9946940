"""Tables that a stream keeps current, in buckets by the hash of one column.

A batch reads the buckets that hold the values it touches and writes those buckets anew; the others stay where they
are. A version is a small list of where each bucket's rows are, so reading the tables costs the same after any number of batches.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.sources.paths import child_names, read_text, write_text

#: Rows that a bucket holds on average, and the least number of buckets.
BUCKET_ROWS, LEAST_BUCKETS = 2_000_000, 16
#: The version of a stream without any batch so far.
START = -1


class BucketedState:
    """Versions of some tables under ``folder``, in buckets by ``column``.

    Each version is one file named after its batch, written last and in one step. A batch that was cut short has none,
    and what it wrote is never read.
    """

    def __init__(self, spark: SparkSession, folder: str, column: str):
        self.spark, self.folder, self.column = spark, folder, column
        self._versions = os.path.join(folder, "versions")

    def versions(self) -> list[int]:
        """The batches that are finished, in order."""
        return sorted(int(name) for name in child_names(self.spark, self._versions) if name.lstrip("-").isdigit())

    def version(self, batch_id: int) -> dict:
        return json.loads(read_text(self.spark, os.path.join(self._versions, str(batch_id))))

    def bucket(self, count: int) -> Column:
        """The bucket of a row: the task that ``repartition(count, column)`` deals it to, so that each task writes one bucket."""
        return F.pmod(F.hash(self.column), F.lit(count))

    def start(self, batch_id: int, rows: int) -> Draft:
        """The first version, with buckets for so many rows."""
        return Draft(self, batch_id, {"buckets": max(LEAST_BUCKETS, -(-rows // BUCKET_ROWS)), "tables": {}}, None)

    def next(self, batch_id: int, touched: DataFrame) -> Draft:
        """The version after a batch, in which the buckets of the values in ``touched`` are written anew."""
        before = self.version(max(version for version in self.versions() if version < batch_id))
        rows = touched.select(self.bucket(before["buckets"]).alias("bucket")).distinct().collect()  # no more than there are buckets
        return Draft(self, batch_id, before, {str(row.bucket) for row in rows})

    def read(self, name: str) -> DataFrame:
        """A whole table in its latest version."""
        return self._read(self.version(self.versions()[-1])["tables"][name], None)

    def _read(self, table: dict, buckets: Iterable[str] | None) -> DataFrame:
        paths = [path for bucket, path in table["buckets"].items() if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], table["schema"])
        return self.spark.read.schema(table["schema"]).parquet(*paths)


class Draft:
    """A version in the making. ``before`` reads the touched buckets as they were, :meth:`write` gives them their new rows."""

    def __init__(self, state: BucketedState, batch_id: int, base: dict, buckets: set[str] | None):
        self._state, self._batch_id, self._base, self._buckets = state, batch_id, base, buckets
        self._folder = os.path.join(state.folder, f"batch={batch_id}", uuid.uuid4().hex)
        self._tables: dict[str, dict] = {}

    def before(self, name: str) -> DataFrame:
        return self._state._read(self._base["tables"][name], self._buckets)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """The rows with each bucket in one task. What is grouped by the column after that is written without another shuffle."""
        return rows.repartition(self._base["buckets"], self._state.column)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table's rows in the touched buckets and return them as written."""
        path = os.path.join(self._folder, name)
        self.dealt(rows).withColumn("bucket", self._state.bucket(self._base["buckets"])).write.partitionBy("bucket").parquet(path)
        schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
        new = {child.split("=")[1]: os.path.join(path, child) for child in child_names(self._state.spark, path) if child.startswith("bucket=")}
        old = self._base["tables"].get(name, {"buckets": {}})["buckets"]
        left = {bucket: place for bucket, place in old.items() if bucket not in self._buckets} if self._buckets is not None else {}
        self._tables[name] = {"schema": schema, "buckets": left | new}
        return self._state._read({"schema": schema, "buckets": new}, None)

    def finish(self) -> None:
        version = {"buckets": self._base["buckets"], "tables": self._tables}
        write_text(self._state.spark, os.path.join(self._state._versions, str(self._batch_id)), json.dumps(version))
