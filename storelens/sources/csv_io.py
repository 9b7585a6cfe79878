"""Headed CSV files as the collection and cleaning stages exchange them.

Writing keeps every text byte: quotes are escaped by doubling, leading and
trailing spaces are kept, nulls are written as empty fields and empty
strings as "". Reading binds columns by header name, never by position,
and reads quoted line breaks (multi-line records). A multi-line CSV file
cannot be split, so parallelism comes from the number of part files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from storelens.sources.tables import MissingColumnsError

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# An unquoted empty field is read as null and a quoted "" as the empty
# string. That needs a null marker that never matches a real field, since
# the reader would otherwise turn "" into null as well.
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, skip_empty: bool = False) -> bool:
    """Overwrite ``path`` with a headed CSV folder; returns whether it wrote.

    With ``skip_empty`` an empty DataFrame leaves any previous output alone.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return True


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType,
                     required: list[str] | None = None) -> DataFrame:
    """Read a CSV folder that one :func:`write_csv` made, in a single scan.

    All its files have one header, which is taken from the first; a file with
    another fails the read instead of swapping columns. Columns are bound as
    in :func:`read_csv`.
    """
    text = spark.read.options(**READ_OPTIONS, enforceSchema="false").csv(path)
    return _declared(text, _present(text.columns, path, schema, required), schema)


def _present(header: list[str], path: str, schema: T.StructType, required: list[str] | None) -> list[str]:
    missing = [c for c in (required or []) if c not in header]
    if missing:
        raise MissingColumnsError(f"CSV at {path} lacks column(s): {', '.join(missing)}")
    return [c for c in schema.fieldNames() if c in header]


def _declared(text: DataFrame, names: list[str], schema: T.StructType) -> DataFrame:
    return text.select(*[F.col(f"`{c}`").cast(schema[c].dataType).alias(c) for c in names])


def _bound_by_own_header(names: list[str], declared: list[str], required: list[str]):
    """Rows of whole files, each file's first row its header, as the columns ``names``."""
    out = pa.schema([(name, pa.string()) for name in names])

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places, width = None, {}, 0
        for batch in batches:
            files = batch.column(0)
            start = 0
            while start < len(batch):
                same = pc.fill_null(pc.equal(files[start:], files[start]), False)
                length = pc.index(same, False).as_py()
                rows = batch.slice(start, length if length >= 0 else len(same))
                start += len(rows)
                if files[start - 1].as_py() != file:
                    file = files[start - 1].as_py()
                    header = [column[0].as_py() for column in rows.columns[1:]]
                    places = {name: i for i, name in enumerate(header, 1) if name is not None}
                    width = max(places.values(), default=0)
                    rows = rows.slice(1)
                    absent = [c for c in required if c not in places]
                    if absent:
                        raise MissingColumnsError(f"{file} lacks column(s): {', '.join(absent)}")
                    extra = [c for c in declared if c in places and c not in names]
                    if extra or header[-1] is not None:
                        raise ValueError(f"{file} has columns that another file lacks ({', '.join(extra)}); read it on "
                                         "its own")
                if any(column.null_count < len(rows) for column in rows.columns[width + 1:]):
                    raise ValueError(f"{file} has a record with more fields than its header")
                yield pa.RecordBatch.from_arrays(
                    [rows.column(places[c]) if c in places else pa.nulls(len(rows), pa.string()) for c in names],
                    schema=out)
    return bind


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             required: list[str] | None = None) -> DataFrame:
    """Read a headed CSV folder in one scan, binding declared columns by header name.

    Files may order their columns differently. Columns named in ``required``
    must be present in every file. Which others there are is taken from one
    file: a file that lacks some of them has nulls there, one with more of
    the declared columns fails the read instead of losing them. A record with fewer fields than its header ends in nulls, one
    with more fails the read. Values are cast from text to the declared types.
    """
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    names = _present(header, path, schema, required)
    width = max(len(header), len(schema)) + 1  # a last field that must stay empty
    # Spark binds a whole folder by the header of one file, so headers are read as records here. A
    # multi-line file is never split: its records reach one task in order.
    places = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    records = (spark.read.schema(places).options(**READ_OPTIONS | {"header": "false", "mode": "PERMISSIVE"}).csv(path)
               .select(F.col("_metadata.file_path").alias("file"), *places.fieldNames()))
    bind = _bound_by_own_header(names, schema.fieldNames(), required or [])
    text = records.mapInArrow(bind, T.StructType([T.StructField(c, T.StringType()) for c in names]))
    return _declared(text, names, schema)
