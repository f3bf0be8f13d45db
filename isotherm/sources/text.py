"""Text and delimited-file readers and the table-shaping steps around them.

* ``read_lines``       - one row per line of text files
* ``read_delimited``   - Spark's CSV reader with header, separator, quote and schema
* ``table_from_names`` - positional columns renamed from a header
* ``table_from_schema``- a header turned into a nullable all-string schema and applied
* ``drop_header_rows`` - every row equal to the header removed, wherever it sits
* ``project_positions``- keep fields by position
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line, UTF-8 decoded."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   quote: str = '"', schema: StructType | str | None = None) -> DataFrame:
    """Delimited text through Spark's CSV reader. ``quote=""`` splits naively
    at every separator. Without a schema every column is a string (no
    inference pass). Note that the reader drops only the first header line
    of each file; use ``drop_header_rows`` for repeats inside a file."""
    reader = spark.read.option("header", header).option("sep", sep).option("quote", quote)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def header_schema(names: list[str]) -> StructType:
    """A nullable all-string schema named by a header."""
    return StructType([StructField(n, StringType(), True) for n in names])


def table_from_names(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename positional columns after a header."""
    return df.toDF(*names)


def table_from_schema(df: DataFrame, names: list[str]) -> DataFrame:
    """Apply a nullable all-string schema built from a header."""
    return df.toDF(*names).to(header_schema(names))


def drop_header_rows(df: DataFrame, header: list[str] | None = None) -> DataFrame:
    """Remove every row equal, column by column, to the header (the column
    names by default)."""
    header = header or df.columns
    is_header = reduce(lambda a, b: a & b,
                       [F.col(c).eqNullSafe(F.lit(h)) for c, h in zip(df.columns, header)])
    return df.where(~is_header)


def project_positions(df: DataFrame, positions: list[int]) -> DataFrame:
    """Keep the columns at the given zero-based positions."""
    return df.select(*[df.columns[i] for i in positions])
