"""Adding computed columns to whole tables, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from markbook.llm.words import slices


def add_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    fields: str,
    keep: list[str] | None = None,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """``df`` with the columns ``fields`` (a schema in SQL notation) that ``compute`` makes from the texts.

    The other columns stay as they are, or only those in ``keep``. A column that
    has the name of a new one, in any case of letters, is replaced by it.
    ``compute`` gets slices of ``slice_bytes`` of text, or one longer text.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    kept = [name for name in (df.columns if keep is None else keep) if name.lower() not in taken]
    read = df.select(*dict.fromkeys([*kept, text_col]))
    schema = StructType([*(df.schema[name] for name in kept), *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, slice_bytes):
            made = compute(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *made], names=schema.names)

    return read.mapInArrow(run, schema)
