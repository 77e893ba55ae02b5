"""Projection and cleansing operators: DataFrame in, DataFrame out, no shuffle.

Each operator rewrites columns in place (same name, same position) so that a
chain of them stays one projection that Catalyst collapses into a single
whole-stage-codegen step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.expr import decode, parse_int_date, standardize, without_prefix


def _replace(df: DataFrame, new: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place, keeping the column order."""
    return df.select(*[(new[c].alias(c) if c in new else F.col(c)) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{old: new}`` in output order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (not tabs); NULL stays NULL."""
    return _replace(df, {c: F.trim(F.col(c)) for c in cols})


def map_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = "n/a") -> DataFrame:
    """Decode a closed code list compared after trimming and ignoring case."""
    return _replace(df, {col: decode(col, mapping, default)})


def standardize_values(
    df: DataFrame, col: str, aliases: Mapping[str, str], blank: str = "n/a"
) -> DataFrame:
    """Open mapping: listed aliases (case-insensitive) are replaced, blank or NULL
    becomes ``blank`` and anything else passes through trimmed, case kept."""
    return _replace(df, {col: standardize(col, aliases, blank)})


def split_key(df: DataFrame, col: str, prefix_name: str, prefix_len: int, rest_from: int,
              prefix_sep: tuple[str, str] | None = ("-", "_")) -> DataFrame:
    """Split a compound key: ``prefix_name`` gets the first ``prefix_len`` characters
    (with one separator swapped for another) and ``col`` keeps the text from
    character ``rest_from`` on.  The prefix column is placed before ``col``."""
    prefix = F.substring(F.col(col), 1, prefix_len)
    if prefix_sep:
        prefix = F.replace(prefix, F.lit(prefix_sep[0]), F.lit(prefix_sep[1]))
    rest = F.expr(f"substring(`{col}`, {rest_from})")
    out = []
    for c in df.columns:
        if c == col:
            out += [prefix.alias(prefix_name), rest.alias(col)]
        else:
            out.append(F.col(c))
    return df.select(*out)


def strip_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Drop one leading ``prefix`` when present in any letter case."""
    return _replace(df, {col: without_prefix(col, prefix)})


def remove_separator(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """Delete every occurrence of ``sep`` from a join key."""
    return _replace(df, {col: F.replace(F.col(col), F.lit(sep), F.lit(""))})


def fill_default(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a default value per column."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def parse_int_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``yyyyMMdd`` integers to dates; anything that is not a real day is NULL."""
    return _replace(df, {c: parse_int_date(c) for c in cols})


def null_future_dates(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """Dates after ``as_of`` become NULL; old dates stay."""
    c = F.col(col)
    return _replace(df, {col: F.when(c <= F.lit(as_of), c)})


def exact_measures(amount: str, qty: str, price: str) -> tuple[Column, Column]:
    """A line's repaired amount and unit price as 64-bit numbers, which hold every result of 32-bit inputs.

    amount becomes ``qty * |price|`` when it is NULL, not positive, or differs
    from that product (a comparison with NULL is not a difference); price
    becomes ``amount / qty`` truncated toward zero when it is NULL or not
    positive.  Both rules read the raw columns.
    """
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    product = q.cast("long") * F.abs(p.cast("long"))
    new_amount = F.when(a.isNull() | (a <= 0) | (a.cast("long") != product), product).otherwise(a)
    new_price = F.when(
        p.isNull() | (p <= 0),
        F.call_function("div", a.cast("long"), F.nullif(q.cast("long"), F.lit(0))),
    ).otherwise(p)
    return new_amount.cast("long"), new_price.cast("long")


def repair_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Replace amount and unit price by those of ``exact_measures``, in one projection.

    A repaired value beyond 32 bits becomes NULL.
    """
    new_amount, new_price = exact_measures(amount, qty, price)
    return _replace(df, {amount: new_amount.try_cast("int"), price: new_price.try_cast("int")})


def prefer_source(primary: str | Column, fallback: str | Column, unknown: str = "n/a") -> Column:
    """Primary value unless it is unknown or NULL, then the fallback, then ``unknown``."""
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(F.nullif(p, F.lit(unknown)), f, F.lit(unknown))


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions only."""
    return df.filter(F.col(end_col).isNull())


def preview_changes(df: DataFrame, col: str, rule: Callable[[Column], Column], name: str | None = None) -> DataFrame:
    """Distinct raw values beside the value a cleansing rule gives them, with counts.

    Counting happens on the raw values first (a partial aggregate before the
    shuffle), and the rule is applied to the distinct values only.
    """
    counted = df.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        F.lit(name or col).alias("column_name"),
        F.col("raw_value"),
        rule(F.col("raw_value")).alias("clean_value"),
        F.col("rows"),
    )
