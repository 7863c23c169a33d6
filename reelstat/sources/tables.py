"""Table sources, SQL views and small display helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``, optionally only some columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def from_rows(spark: SparkSession, rows: Iterable[tuple], columns: Sequence[str] | str) -> DataFrame:
    """A small table from local tuples; ``columns`` is a list of names or a DDL schema."""
    return spark.createDataFrame(list(rows), columns)


def register_views(**frames: DataFrame) -> None:
    """Expose frames to SQL under the given names (session-scoped temp views)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL over registered views; CTEs and subqueries are Spark SQL's own."""
    return spark.sql(text)


def preview(df: DataFrame, columns: Sequence[str] | None = None, n: int = 5,
            order_by: Sequence[str | Column] | str | None = None) -> DataFrame:
    """The first ``n`` rows (in ``order_by`` order when given), for display."""
    if order_by is not None:
        order = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
        df = df.orderBy(*order)
    out = df.limit(n)
    return out.select(*columns) if columns else out


_SCHEMA_REPORT = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("field", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("nullable", T.BooleanType(), False),
])


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``field``, SQL ``type`` name and ``nullable``.

    Built from the frame's schema (metadata only; no data is read).
    """
    rows = [(i, f.name, f.dataType.simpleString(), bool(f.nullable))
            for i, f in enumerate(df.schema.fields, 1)]
    return df.sparkSession.createDataFrame(rows, _SCHEMA_REPORT)


def literal_frame(spark: SparkSession, **values: object) -> DataFrame:
    """One row with the given literal values."""
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])
