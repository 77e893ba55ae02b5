"""Data-quality operators.  Each returns the offending rows (empty means pass)
or a listing; suites fuse many row rules into one aggregate per table.

Multi-column checks unpivot the checked columns into ``(column, value)`` pairs
inside one scan, so a table is read once however many columns are checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.expr import is_padded
from starloom.operators.joins import BROADCAST_ROWS
from starloom.session import checkpoint_dir


def _pairs(df: DataFrame, cols: Sequence[str], prefix: str = "", as_text: bool = True) -> DataFrame:
    """Unpivot ``cols`` into ``column_name``/``value`` rows within the scan."""
    items = [
        F.struct(
            F.lit(f"{prefix}{c}").alias("column_name"),
            (F.col(c).cast("string") if as_text else F.col(c)).alias("value"),
        )
        for c in cols
    ]
    return df.select(F.explode(F.array(*items)).alias("_p")).select("_p.column_name", "_p.value")


def check_primary_key(df: DataFrame, key: str, table: str | None = None) -> DataFrame:
    """Key values that repeat or are NULL, with their row counts (NULL is one group)."""
    grouped = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    bad = grouped.filter((F.col("row_count") > 1) | F.col("key_value").isNull())
    return bad.select(F.lit(table).alias("table_name"), "key_value", "row_count") if table else bad


def check_whitespace(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Distinct values with leading or trailing spaces per column, with row counts."""
    pairs = _pairs(df, cols, f"{table}.")
    return (
        pairs.filter(is_padded("value"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_domain(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Distinct values per column with their row counts (NULL is one value)."""
    return _pairs(df, cols, f"{table}.").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is negative or NULL."""
    return df.filter(F.col(col).isNull() | (F.col(col) < 0))


def check_date_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows where ``first`` is after any of ``later`` (NULL comparisons never qualify)."""
    cond = None
    for c in later:
        term = F.coalesce(F.col(first) > F.col(c), F.lit(False))
        cond = term if cond is None else cond | term
    return df.filter(cond)


def bad_int_date(c: Column, lo: int, hi: int) -> Column:
    """An integer date that is not positive, not eight digits, or outside ``[lo, hi]``;
    NULL is never flagged."""
    return c.isNotNull() & ((c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo))


def check_int_dates(df: DataFrame, cols: Sequence[str], lo: int, hi: int) -> DataFrame:
    """Distinct flagged raw integer dates per column (0 shown as NULL), with counts."""
    pairs = _pairs(df, cols, as_text=False)
    return (
        pairs.filter(bad_int_date(F.col("value"), lo, hi))
        .groupBy("column_name", F.nullif(F.col("value"), F.lit(0)).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def bad_measures(a: Column, q: Column, p: Column) -> Column:
    """Amount rule: all three present and positive, and amount = quantity * price."""
    return (
        a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
        | (a.cast("long") != q.cast("long") * p.cast("long"))
    )


def check_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples breaking the amount rule, sorted."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return (
        df.filter(bad_measures(a, q, p))
        .select(amount, qty, price)
        .distinct()
        .orderBy(a.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())
    )


def check_date_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi``."""
    c = F.col(col)
    return df.filter((c < F.lit(lo)) | (c > F.lit(hi))).select(col).distinct()


def check_unique(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Key values on more than one row, with their counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def check_missing(df: DataFrame, col: str, sentinels: Sequence[str] = ("n/a",)) -> DataFrame:
    """Rows whose value is NULL or one of the unknown markers."""
    c = F.col(col)
    return df.filter(c.isNull() | c.isin(*sentinels)) if sentinels else df.filter(c.isNull())


def source_conflicts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct pairs of one attribute as two source systems give it, with row counts."""
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias("rows"))


def missing_counts(df: DataFrame, cols: Sequence[str], table: str, sentinel: str = "n/a") -> DataFrame:
    """Per column: rows that are NULL or equal to ``sentinel``, and all rows (one scan)."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in cols:
        missing = F.col(c).isNull()
        if isinstance(df.schema[c].dataType, StringType):
            missing = missing | (F.col(c) == F.lit(sentinel))
        aggs.append(F.count_if(missing).alias(c))
    row = df.agg(*aggs)
    stacked = row.unpivot(["_total"], list(cols), "column_name", "missing_rows")
    return stacked.select(
        F.concat(F.lit(f"{table}."), F.col("column_name")).alias("column_name"),
        F.col("missing_rows").cast("long"),
        F.col("_total").cast("long").alias("total_rows"),
    )


def text_length(df: DataFrame, table: str, limit: int) -> DataFrame:
    """Per string column: values longer than ``limit`` characters and the longest length."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = []
    for c in cols:
        n = F.char_length(F.col(c))
        aggs += [F.count_if(n > limit).alias(f"v_{c}"), F.max(n).alias(f"m_{c}")]
    row = df.agg(*aggs)
    parts = [
        row.select(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"v_{c}").cast("long").alias("violations"),
            F.col(f"m_{c}").cast("int").alias("max_length"),
        )
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text(c: Column, dtype) -> Column:
    name = dtype.simpleString()
    if name.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if name == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Per column: type, 1-based position, NULL count, distinct non-NULL values,
    least and greatest value as text.  One aggregate per column, so each scan
    reads a single column and no row is multiplied for the distinct counts."""
    profiles = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        profiles.append(
            df.select(c).agg(F.count_if(c.isNull()).alias("n"), F.count_distinct(c).alias("d"), F.min(c).alias("lo"), F.max(c).alias("hi")).select(
                F.lit(table).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("n").cast("long").alias("null_count"),
                F.col("d").cast("long").alias("distinct_count"),
                _as_text(F.col("lo"), f.dataType).alias("min_value"),
                _as_text(F.col("hi"), f.dataType).alias("max_value"),
            )
        )
    return reduce(DataFrame.unionByName, profiles)


def count_rows_matching(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Fuse row rules into one aggregate: ``(check_name, violations)`` per rule."""
    row = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()])
    return row.unpivot([], list(rules), "check_name", "violations").select(
        "check_name", F.col("violations").cast("long")
    )


def repeated_rows(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Each distinct row that occurs more than once, with its number of ``copies``.

    Rows are first counted by a hash, which takes little memory; only those whose
    hash repeats are then compared in full.  Above ``most`` repeated
    hashes, all rows are compared at once.
    """
    checkpoint_dir(df.sparkSession)
    mark = F.xxhash64(*df.columns)
    repeated = df.groupBy(mark.alias("_mark")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_mark").checkpoint()
    rows = df.join(F.broadcast(repeated), mark == F.col("_mark"), "left_semi") if repeated.count() <= most else df
    return rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
