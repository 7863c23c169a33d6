"""Running a function over whole texts in Arrow batches inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_TEXT = "__text_bytes"


def with_text_columns(
    df: DataFrame,
    text: str,
    fields: str,
    start: Callable[[], Callable[..., tuple]],
    beside: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL string) computed from each whole text.

    ``start()`` runs once per task and returns the function from a text's UTF-8
    bytes to a tuple of values; a null text counts as empty. A new column
    replaces one of the same name. The values of the columns ``beside`` follow
    the text as arguments, and these columns are dropped. All others pass
    unchanged.
    """
    added = T.StructType.fromDDL(fields)
    names = added.fieldNames()
    kept = [f for f in df.schema.fields if f.name not in names and f.name not in beside]
    schema = T.StructType(kept + added.fields)
    arrow_types = [field.type for field in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            given = [batch.column(name).to_pylist() for name in beside]
            texts = (value.as_py() or b"" for value in batch.column(_TEXT))
            rows = [compute(*values) for values in zip(texts, *given)]
            columns = list(zip(*rows)) if rows else [()] * len(arrow_types)
            passed = [batch.column(f.name) for f in kept]
            made = [pa.array(c, type=t) for c, t in zip(columns, arrow_types)]
            yield pa.RecordBatch.from_arrays(
                passed + made, names=[f.name for f in schema.fields]
            )

    source = F.coalesce(F.col(text), F.lit("")).cast("binary").alias(_TEXT)
    passed = [F.col(f"`{name}`") for name in [f.name for f in kept] + list(beside)]
    return df.select(*passed, source).mapInArrow(run, schema)
