"""Reading source extracts.

Each extract is one Parquet file or folder named ``<table>.parquet`` under a source
directory, or a folder of header CSV files. Reads are lazy; Catalyst prunes columns and
pushes filters into the scan, so callers select only what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakegraph.model import INSURANCE, Model, TableSpec


# CSV that keeps every text as it is: a null is nothing between separators, an empty text is "", and
# line breaks may lie within quotes. Spark can't split such a file, so a folder should hold many.
# When reading, the null marker must differ from the empty text; no delivered text is this character.
EXACT_CSV_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
EXACT_CSV = {"multiLine": "true", "nullValue": "\u0001", "emptyValue": ""}


def source_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw extract as delivered (types as stored)."""
    return spark.read.parquet(source_path(source_dir, table))


def read_sources(
    spark: SparkSession, source_dir: str, names: list[str] | None = None, model: Model = INSURANCE
) -> dict[str, DataFrame]:
    """Lazy DataFrames for the model's tables (or the named subset)."""
    names = names if names is not None else model.table_names
    return {n: read_source(spark, source_dir, n) for n in names}


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec | None = None,
    multiline: bool = False,
    check_header: bool = True,
    options: dict[str, str] | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Scan a folder of header CSV files.

    With a spec, columns are read as declared (typed values that fail to parse become null,
    never an error) and every file's header is checked against the declared names, so files
    with reordered columns cannot silently misalign. Without a spec, types are inferred
    (an extra pass over the data). ``multiline`` allows quoted newlines but stops Spark
    from splitting a file, so it is off by default. ``as_text`` keeps every declared column
    as the text that was delivered. ``options`` passes source-specific
    settings such as ``nullValue`` or ``timestampNTZFormat``.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .options(**(options or {}))
    )
    if spec is None:
        return reader.option("inferSchema", True).csv(path)
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in spec.schema]) if as_text else spec.schema
    return reader.option("enforceSchema", not check_header).schema(schema).csv(path)
