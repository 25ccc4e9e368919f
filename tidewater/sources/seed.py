"""Seed files: header CSV with every value as text, and conforming text
extracts to a table's fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.specs import TableSpec

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
# RFC 4180 quoting: a quote inside a field is doubled.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def csv_sink(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a UTF-8 header CSV; times to the second, NULL as an empty field.

    A seed file is one file per table, which one task writes; set
    ``single_file=False`` to write part files in parallel instead.
    """
    out = df.select(
        *[
            F.date_format(F.col(f.name), SECOND_FORMAT).alias(f.name)
            if f.dataType.typeName() in ("timestamp_ntz", "timestamp")
            else F.col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )
    if single_file:
        out = out.coalesce(1)
    (
        out.write.options(**CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV with every column as text, bound by header name; empty is NULL.

    Nothing is inferred; spaces, case and Unicode form are kept.  A file in which no
    value spans lines is read in parts by several tasks, others by one task a file.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    value = F.col("value")
    odd_quotes = (F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))) % 2 == 1
    spans = bool(lines.where(odd_quotes | value.contains("\r") | (F.trim(value) == "")).take(1))
    reader = spark.read.option("multiLine", "true") if spans else spark.read.option("lineSep", "\n")
    return (
        reader.options(**CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _to_int(text: F.Column) -> F.Column:
    # '40.0' does not cast to INT directly under ANSI rules; go through decimal.
    blank = F.trim(text) == F.lit("")
    return F.when(text.isNull() | blank, F.lit(None).cast("int")).otherwise(text.cast("decimal(38,6)").cast("int"))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns in order: missing ones NULL, extras dropped,
    numeric text to nullable integers, empty text to NULL."""
    cols = []
    present = set(df.columns)
    for c, t in spec.columns:
        if c not in present:
            cols.append(F.lit(None).cast(t).alias(c))
        elif t == "int":
            cols.append(_to_int(F.col(c).cast("string")).alias(c))
        elif t == "string":
            cols.append(F.when(F.col(c) == F.lit(""), F.lit(None)).otherwise(F.col(c)).cast("string").alias(c))
        else:
            cols.append(F.nullif(F.col(c).cast("string"), F.lit("")).try_cast(t).alias(c))
    return df.select(*cols)
