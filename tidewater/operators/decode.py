"""Routing and typed decoding of raw-log events.

The payload is parsed once per row into a VARIANT and each column is read
by its lower-case key.  Numbers are cast strictly, so junk or overflow fails
the query; times are read leniently and an unreadable time becomes NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import commit_time
from tidewater.specs import TableSpec

LINEAGE = ["src_file", "src_row", "loaded_at"]


def route_by_table(raw: DataFrame, table: str) -> DataFrame:
    """One table's events from the shared log (prunes the src_table partition)."""
    return raw.where(F.col("src_table") == F.lit(table))


def _field(v: Column, name: str, dtype: str, strict: bool) -> Column:
    path = F.lit(f"$.{name}")
    if dtype == "timestamp_ntz" or not strict:
        return F.try_variant_get(v, path, dtype)
    return F.variant_get(v, path, dtype)


def _strict_types(spec: TableSpec) -> list[tuple[str, str]]:
    return [(c, t) for c, t in spec.columns if t != "string" and t != "timestamp_ntz"]


def decode_payload(raw: DataFrame, spec: TableSpec, strict: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Typed table columns plus ``op``, ``commit_ts`` and lineage.

    A missing key or JSON null gives NULL and extra keys are ignored.  With
    ``strict=False`` numbers are read with ``try_variant_get`` and a
    ``decode_error`` flag marks rows whose number did not cast.
    """
    keep = keep if keep is not None else [c for c in LINEAGE if c in raw.columns]
    parsed = raw.withColumn("_v", F.parse_json("payload"))
    v = F.col("_v")
    cols = [_field(v, c, t, strict).alias(c) for c, t in spec.columns]
    extra = []
    if not strict:
        checks = [
            F.variant_get(v, F.lit(f"$.{c}"), "string").isNotNull() & F.try_variant_get(v, F.lit(f"$.{c}"), t).isNull()
            for c, t in _strict_types(spec)
        ]
        flag = reduce(lambda a, b: a | b, checks) if checks else F.lit(False)
        extra = [flag.alias("decode_error")]
    return parsed.select(
        *cols,
        F.col("op"),
        commit_time(F.variant_get(v, F.lit("$.dms_commit_ts"), "string")).alias("commit_ts"),
        *[F.col(c) for c in keep],
        *extra,
    )


def _misfit(v: Column, column: str, dtype: str) -> Column:
    """Whether a value is neither null nor a number that fits its column."""
    path = F.lit(f"$.{column}")
    return F.try_variant_get(v, path, dtype).isNull() & F.variant_get(v, path, "string").isNotNull()


def _by_table(specs: dict[str, TableSpec], make) -> Column:
    """One expression for all tables: that of the row's own table, else NULL."""
    expr = None
    for name, spec in specs.items():
        cond, value = F.col("src_table") == F.lit(name), make(spec)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _of_numbers(specs: dict[str, TableSpec], make: Callable[[TableSpec, Column], Column]) -> Column:
    """``make`` of the parsed payload, for rows of tables with number columns, else NULL.

    In a filter, each mention of ``parse_json`` would parse the payload again; as the
    element of an array it is parsed once.
    """
    typed = {name: spec for name, spec in specs.items() if _strict_types(spec)}
    if not typed:
        return F.lit(None)
    made = F.transform(F.array(F.parse_json("payload")), lambda v: _by_table(typed, lambda spec: make(spec, v)))
    return F.when(F.col("src_table").isin(list(typed)), F.element_at(made, 1))


def decode_errors(specs: dict[str, TableSpec], v: Column | None = None) -> Column:
    """True where a row's payload holds a number that does not cast to its column in the row's own table.

    v: the parsed payload, if the row has it already.
    """
    bad = lambda spec, v: reduce(lambda a, b: a | b, [_misfit(v, c, t) for c, t in _strict_types(spec)], F.lit(False))
    found = _of_numbers(specs, bad) if v is None else _by_table(specs, lambda spec: bad(spec, v))
    return F.coalesce(found, F.lit(False))


def bad_numbers(raw: DataFrame, specs: dict[str, TableSpec]) -> Column:
    """The (column, value) pairs of a row's payload that ``decode_errors`` finds, as an array."""
    pair = lambda v, c: F.struct(F.lit(c).alias("column"), F.variant_get(v, F.lit(f"$.{c}"), "string").alias("value"))
    return _of_numbers(specs, lambda spec, v: F.array_compact(F.array(*[F.when(_misfit(v, c, t), pair(v, c)) for c, t in _strict_types(spec)])))


def decode_keys(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Only the key columns, strictly typed, plus op, commit time and lineage."""
    parsed = raw.withColumn("_v", F.parse_json("payload"))
    v = F.col("_v")
    return parsed.select(
        F.col("src_table"),
        *[_field(v, c, spec.type_of(c), True).alias(c) for c in spec.key],
        F.col("op"),
        commit_time(F.variant_get(v, F.lit("$.dms_commit_ts"), "string")).alias("commit_ts"),
        *[F.col(c) for c in LINEAGE],
    )
