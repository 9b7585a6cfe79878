"""Reading stored tables with declared schemas, binding columns by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from storelens import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires."""


def require_columns(df: DataFrame, required: Iterable[str], table: str = "input") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required column(s): {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, required: Iterable[str] | None = None,
            table: str = "input") -> DataFrame:
    """Select the declared columns by name and cast them to declared types.

    Columns named in ``required`` must exist; other declared columns that
    are absent are left out rather than invented.
    """
    require_columns(df, required if required is not None else schema.fieldNames(), table)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns]
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType,
                       required: Iterable[str] | None = None, table: str = "input") -> DataFrame:
    """Read a Parquet table, check its columns, and conform it to ``schema``.

    The footer schema is consulted only for the column check; rows are read
    with column pruning and filter pushdown as usual.
    """
    df = spark.read.parquet(path)
    return conform(df, schema, required, table)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the landed tables of a data folder, conformed to its schema."""
    return read_parquet_table(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name], table=name)
