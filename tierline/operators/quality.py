"""Source quality checks, schema checks and reconciliation.

The checks return DataFrames instead of printing, so that a load can keep
them with the run or gate on them. They share passes over the data:

* ``quality_report`` groups the table once by all its columns. That one
  grouped result yields the row count, every column's null count, the number
  of distinct rows and of repeated rows; a second, much smaller grouping of it
  by the key yields the repeated keys. The source is scanned once.
* ``schema_profile`` and ``type_conformance`` are one aggregate pass each.

Whole rows compare all columns with nulls equal to nulls, as Spark's grouping
does.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.text import WHITESPACE
from tierline.sources.extract import quote

_N = "__rows"


def _col(name: str) -> Column:
    return F.col(quote(name))


def row_count(df: DataFrame) -> DataFrame:
    """One row with ``rows``: all rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row with, under each column's own name, the number of rows where it is null."""
    return df.agg(*[F.count_if(_col(c).isNull()).alias(c) for c in df.columns])


def _check_count_name(columns: Iterable[str], count_col: str) -> None:
    if count_col in set(columns):
        raise ValueError(f"count column name {count_col!r} clashes with an input column; pass another")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Keys on more than one row, with their row counts; null keys form one group."""
    _check_count_name(keys, count_col)
    return (df.groupBy(*[_col(k) for k in keys])
            .agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def duplicate_rows(df: DataFrame, count_col: str = "count") -> DataFrame:
    """Whole rows occurring more than once, with how often each occurs."""
    _check_count_name(df.columns, count_col)
    return (df.groupBy(*[_col(c) for c in df.columns])
            .agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def distinct_row_count(df: DataFrame) -> DataFrame:
    """One row with ``distinct_rows``, rows with nulls included."""
    return df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def _check_row(check: str, column: str | None, value: Column) -> Column:
    return F.struct(F.lit(check).alias("check"), F.lit(column).cast("string").alias("column"),
                    F.coalesce(value, F.lit(0)).cast("bigint").alias("value"))


def quality_report(df: DataFrame, keys: Sequence[str], with_key_count: bool = False) -> DataFrame:
    """Rows of (check, column, value): 'rows', 'nulls' per column, 'duplicate_keys',
    'duplicate_rows' and 'distinct_rows'.

    With ``with_key_count`` a 'distinct_keys' row (null keys counted once) is
    added from the same pass, so a load can reconcile its deduplicated layers
    without reading the source again. An empty table gives zeros. The report
    never stops a load by itself.
    """
    cols = df.columns
    grouped = df.groupBy(*[_col(c) for c in cols]).agg(F.count(F.lit(1)).alias(_N))
    totals = grouped.agg(
        F.sum(_N).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col(_N) > 1).alias("duplicate_rows"),
        *[F.sum(F.when(_col(c).isNull(), F.col(_N))).alias(f"__null{i}") for i, c in enumerate(cols)],
    )
    per_row_checks = totals.select(F.inline(F.array(
        _check_row("rows", None, F.col("rows")),
        *[_check_row("nulls", c, F.col(f"__null{i}")) for i, c in enumerate(cols)],
        _check_row("duplicate_rows", None, F.col("duplicate_rows")),
        _check_row("distinct_rows", None, F.col("distinct_rows")),
    )))
    key_label = ",".join(keys)
    key_rows = [_check_row("duplicate_keys", key_label, F.col("n"))]
    if with_key_count:
        key_rows.append(_check_row("distinct_keys", key_label, F.col("k")))
    key_check = (grouped.groupBy(*[_col(k) for k in keys]).agg(F.sum(_N).alias(_N))
                 .agg(F.count_if(F.col(_N) > 1).alias("n"), F.count(F.lit(1)).alias("k"))
                 .select(F.inline(F.array(*key_rows))))
    return per_row_checks.unionByName(key_check)


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), column, type, declared nullability, nulls."""
    counts = df.agg(*[F.count_if(_col(c).isNull()).alias(f"__null{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.lit(f.nullable).alias("nullable"),
                 F.col(f"__null{i}").cast("bigint").alias("nulls"))
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


_INTEGRAL = {"tinyint": (-2**7, 2**7 - 1), "smallint": (-2**15, 2**15 - 1),
             "int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}
_WS_CLASS = "[" + WHITESPACE.replace("\t", "\\t") + "]"


def _integer_text_ok(value: Column, type_name: str) -> Column:
    """Text is an optional sign and ASCII digits, with optional surrounding white space, in range."""
    lo, hi = _INTEGRAL[type_name]
    shaped = value.rlike(f"^{_WS_CLASS}*[+-]?[0-9]+{_WS_CLASS}*$")
    as_number = F.btrim(value, F.lit(WHITESPACE)).try_cast("decimal(38,0)")
    return shaped & as_number.isNotNull() & as_number.between(F.lit(lo), F.lit(hi))


def convertible(value: Column, actual: T.DataType, expected: str) -> Column:
    """A boolean expression: the non-null ``value`` converts to the ``expected`` SQL type."""
    expected = expected.lower()
    actual_name = actual.simpleString()
    if expected == "string":
        return F.lit(True)
    if expected == "date" and actual_name in ("timestamp", "timestamp_ntz", "date"):
        return F.lit(True)
    if expected in _INTEGRAL and isinstance(actual, T.StringType):
        return _integer_text_ok(value, expected)
    if isinstance(actual, T.StringType):
        value = F.btrim(value, F.lit(WHITESPACE))
    return value.try_cast(expected).isNotNull()


def convert(value: Column, actual: T.DataType, expected: str) -> Column:
    """Convert a value that passed ``convertible`` to the expected type."""
    if isinstance(actual, T.StringType) and expected.lower() != "string":
        value = F.btrim(value, F.lit(WHITESPACE))
    return value.cast(expected)


def _resolve(df: DataFrame, name: str) -> T.StructField | None:
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f
    return None


def type_conformance(df: DataFrame, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per expected column: (column, actual, expected, bad_values).

    ``actual`` is the type as read (null when the column is missing) and
    ``bad_values`` counts non-null values that do not convert (null when the
    column is missing). Names match ignoring case.
    """
    aggs = []
    rows = []
    for i, (name, typ) in enumerate(expected):
        field = _resolve(df, name)
        if field is None:
            rows.append(F.struct(F.lit(name).alias("column"), F.lit(None).cast("string").alias("actual"),
                                 F.lit(typ).alias("expected"), F.lit(None).cast("bigint").alias("bad_values")))
            continue
        c = _col(field.name)
        aggs.append(F.count_if(c.isNotNull() & ~convertible(c, field.dataType, typ)).alias(f"__bad{i}"))
        rows.append(F.struct(F.lit(name).alias("column"), F.lit(field.dataType.simpleString()).alias("actual"),
                             F.lit(typ).alias("expected"), F.col(f"__bad{i}").cast("bigint").alias("bad_values")))
    base = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*rows)))


class SchemaBreach(ValueError):
    """A table does not meet its declared contract."""

    def __init__(self, missing: Sequence[str], bad: dict[str, int]):
        self.missing = list(missing)
        self.bad = dict(bad)
        parts = []
        if self.missing:
            parts.append("missing columns: " + ", ".join(self.missing))
        if self.bad:
            parts.append("unconvertible values: " + ", ".join(f"{k} ({v})" for k, v in self.bad.items()))
        super().__init__("schema contract breached; " + "; ".join(parts))


def enforce_schema(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Validate ``df`` against ``contract`` [(name, type)] and return it converted and ordered.

    Raises ``SchemaBreach`` naming every missing column and every column with
    values that do not convert. Runs one aggregate pass over the data; columns
    outside the contract are dropped.
    """
    missing = [name for name, _ in contract if _resolve(df, name) is None]
    present = [(name, typ) for name, typ in contract if _resolve(df, name) is not None]
    report = type_conformance(df, present).where(F.col("bad_values") > 0).collect()
    bad = {r["column"]: int(r["bad_values"]) for r in report}
    if missing or bad:
        raise SchemaBreach(missing, bad)
    out = []
    for name, typ in contract:
        field = _resolve(df, name)
        out.append(convert(_col(field.name), field.dataType, typ).alias(name))
    return df.select(*out)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls in the named columns by their defaults; everything else unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = [c for c in defaults if c not in types]
    if unknown:
        raise ValueError(f"no such columns: {unknown}")
    filled = {c: F.coalesce(_col(c), F.lit(v).cast(types[c])) for c, v in defaults.items()}
    return df.withColumns(filled)


def count_rows_by(label_col: str, labelled: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Counts of several tables as rows (label, kind, n), one small aggregate each."""
    parts = [d.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias(label_col),
                                                        F.lit(kind).alias("kind"), "n")
             for label, kind, d in labelled]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts(counts: DataFrame, label_col: str = "layer") -> DataFrame:
    """From rows (label, kind in {'expected','actual'}, n): expected, actual, difference, ok."""
    out = counts.groupBy(label_col).agg(
        F.sum(F.when(F.col("kind") == "expected", F.col("n"))).cast("bigint").alias("expected"),
        F.sum(F.when(F.col("kind") == "actual", F.col("n"))).cast("bigint").alias("actual"),
    )
    return out.withColumns({
        "difference": F.col("actual") - F.col("expected"),
    }).withColumn("ok", F.col("difference") == 0)


def row_count_diff(source: DataFrame, target: DataFrame,
                   source_col: str = "source_count", target_col: str = "target_count") -> DataFrame:
    """Whole rows whose number of occurrences differs between two tables, with both counts.

    One shuffle: both sides are tagged, unioned and grouped by all columns.
    """
    cols = source.columns
    tagged = (source.select(*[_col(c) for c in cols], F.lit(1).alias("__s"), F.lit(0).alias("__t"))
              .unionByName(target.select(*[_col(c) for c in cols], F.lit(0).alias("__s"), F.lit(1).alias("__t"))))
    return (tagged.groupBy(*[_col(c) for c in cols])
            .agg(F.sum("__s").cast("bigint").alias(source_col), F.sum("__t").cast("bigint").alias(target_col))
            .where(F.col(source_col) != F.col(target_col)))


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Per column: exact distinct non-null values, nulls and the table's row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_distinct(_col(c)).alias(f"__d{i}"))
        aggs.append(F.count_if(_col(c).isNull()).alias(f"__n{i}"))
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"__d{i}").cast("bigint").alias("distinct_values"),
                     F.col(f"__n{i}").cast("bigint").alias("nulls"), F.col("__rows").cast("bigint").alias("rows"))
            for i, c in enumerate(df.columns)]
    return totals.select(F.inline(F.array(*rows)))
