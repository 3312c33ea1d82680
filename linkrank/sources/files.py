"""File access for dumps and edge tables.

Dumps are line-based N-Triples text, plain or compressed; Hadoop picks the codec
from the file extension (``.bz2`` splits, so a large dump is read in parallel).
Edge tables are Parquet with two string columns ``src`` and ``dst``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkrank.session import shared_dir

EDGE_SCHEMA = T.StructType(
    [T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())]
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``name`` of a tables folder. Every job starts here, so this also
    makes sure that the session has a folder for checkpoints."""
    shared_dir(spark)
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def write_lines(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Store a one-column text DataFrame as a dump, replacing earlier output."""
    writer = lines.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored edge table, checking that it has string columns src and dst."""
    df = spark.read.parquet(path)
    check_edge_schema(df)
    return df.select("src", "dst")


def check_edge_schema(df: DataFrame) -> None:
    """Fail early when an edge table lacks string columns ``src`` and ``dst``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in ("src", "dst"):
        if name not in fields:
            raise ValueError(f"edge table has no column {name!r}: {df.columns}")
        if not isinstance(fields[name], T.StringType):
            raise ValueError(f"edge column {name!r} is {fields[name].simpleString()}, not string")


def write_edges(edges: DataFrame, path: str) -> None:
    """Store edges as Parquet, replacing earlier output at ``path``.

    Spark's commit protocol publishes the files only when every task has
    finished, so a rerun after a failure leaves exactly one copy.
    """
    edges.write.mode("overwrite").parquet(path)
