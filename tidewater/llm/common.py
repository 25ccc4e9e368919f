"""Helpers that the text operators share: words, Arrow batches, shared tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.session import new_work_dir

#: Rows handed to a per-text function at a time, so that long texts are copied a few at a time.
SLICE_ROWS = 256


def words(text: bytes | None) -> list[bytes]:
    """Maximal runs of bytes other than space and U+0009 to U+000D, in order."""
    return text.split() if text else []


def sliced(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Small slices of the batches, each with its column of texts as UTF-8 bytes."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            column = part.column(part.schema.get_field_index(text))
            yield part, column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def per_text(df: DataFrame, text: str, keep: list[str], schema: str, make: Callable[[], Callable], also: str | None = None) -> DataFrame:
    """One row per row of df: the columns to keep, then what a function returns for the text.

    make() is called once per task and returns a function from a text (UTF-8
    bytes or None), and the value of the column `also` if one is named, to a
    tuple in the order of schema, a DDL string.
    """
    kept = df.select(*keep).schema
    added = StructType.fromDDL(schema)
    arrow = to_arrow_schema(added)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for part, texts in sliced(batches, "_text"):
            more = [part.column(len(keep) + 1).to_pylist()] if also else []
            columns = zip(*map(function, texts, *more), strict=True)
            new = [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(keep))), *new], names=[*keep, *arrow.names])

    given = [df[c].alias(c) for c in keep] + [df[text].alias("_text")] + ([df[also].alias("_also")] if also else [])
    return df.select(*given).mapInArrow(run, StructType([*kept.fields, *added.fields]))


def filtered(df: DataFrame, text: str, make: Callable[[], Callable], also: str | None = None) -> DataFrame:
    """The rows of df for whose text a function is true; make and also are those of per_text."""
    at = [df.columns.index(c) for c in (text, also) if c]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for part, texts in sliced(batches, text):
            yield part.filter(pa.array(map(function, texts, *(part.column(i).to_pylist() for i in at[1:])), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once as Parquet to the cluster's shared folder and read back.

    Later steps read the files instead of computing the rows again, so they see
    the same rows whatever executors are lost meanwhile.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def integer_vectors(df: DataFrame, vector: str, scale: int, keep: list[str], exact: int) -> tuple[DataFrame, int, int]:
    """(rows, width, largest): the kept columns and the vector with each component x as the integer floor(scale * x).

    Vectors that are null or empty, hold null or non-finite components or are not
    as long as most take no part.  The rows are stored; `largest` is the greatest
    absolute component.  Sums of `exact` products of two components for each place must
    fit in 64 bits, or this raises an OverflowError.
    """
    usable = F.expr(f"size(`{vector}`) > 0 and forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    scaled = F.transform(df[vector], lambda x: F.floor(x.cast("double") * scale))
    rows = saved(df.where(usable).select(*keep, scaled.alias("vector")), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.max(F.array_max("vector")).alias("high"), F.min(F.array_min("vector")).alias("low"))
    most = sizes.orderBy(F.desc("rows"), F.desc("n")).first()
    if most is None:
        return rows, 0, 0
    largest = max(most["high"], -most["low"])
    if most["n"] * exact * largest**2 >= 1 << 63:
        raise OverflowError(f"components of up to {largest} are too large for exact 64-bit sums")
    return rows.where(F.size("vector") == most["n"]), most["n"], largest


def integer_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of integer matrices as int64; doubles, which multiply faster, do it where they hold all sums exactly."""
    largest = [max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64)
