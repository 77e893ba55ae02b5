"""Exploration: measures, magnitudes, ranges, distinct members and top-k."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.expr import year_gap


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (NULL is a value)."""
    return df.select(*cols).distinct()


def hierarchy(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Distinct level combinations, sorted level by level with NULL first."""
    return df.select(*levels).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in levels])


def magnitude(df: DataFrame, by: Sequence[str], measure: Column, name: str, largest_first: bool = True) -> DataFrame:
    """One aggregate per group, presented largest first (ties by group keys, NULL first)."""
    out = df.groupBy(*by).agg(measure.alias(name))
    if not largest_first:
        return out
    return out.orderBy(F.col(name).desc_nulls_last(), *[F.col(b).asc_nulls_first() for b in by])


def top_n(df: DataFrame, by: str, measure: Column, name: str, n: int = 5, bottom: bool = False) -> DataFrame:
    """The ``n`` groups with the largest (or smallest) aggregate.

    A NULL aggregate ranks last among the top and lowest among the bottom;
    ties go to the group key ascending, NULL first.  Spark plans this as a
    distributed top-k (``TakeOrderedAndProject``), not a global sort.
    """
    groups = df.groupBy(by).agg(measure.alias(name))
    order = F.col(name).asc_nulls_first() if bottom else F.col(name).desc_nulls_last()
    return groups.orderBy(order, F.col(by).asc_nulls_first()).limit(n)


def rank_top_n(df: DataFrame, by: str, measure: Column, name: str, rank_name: str, n: int = 5) -> DataFrame:
    """``top_n`` with a 1..n row number in that order (ties get different ranks)."""
    top = top_n(df, by, measure, name, n)
    w = Window.orderBy(F.col(name).desc_nulls_last(), F.col(by).asc_nulls_first())
    return top.withColumn(rank_name, F.row_number().over(w))


def date_range(df: DataFrame, col: str, first: str, last: str, years: str) -> DataFrame:
    """Earliest and latest date and the calendar years between them (NULLs ignored)."""
    agg = df.agg(F.min(col).alias(first), F.max(col).alias(last))
    return agg.withColumn(years, year_gap(first, last))


def age_extremes(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """Oldest and youngest date with ages in calendar years at ``as_of``."""
    agg = df.agg(F.min(col).alias("oldest"), F.max(col).alias("youngest"))
    return agg.select(
        F.col("oldest").alias("oldest_customer_birthdate"),
        year_gap("oldest", F.lit(as_of)).alias("oldest_customer_age"),
        F.col("youngest").alias("youngest_customer_birthdate"),
        year_gap("youngest", F.lit(as_of)).alias("youngest_customer_age"),
    )


def measures_to_rows(row: DataFrame, names: dict[str, str], name_col: str = "measure_name", value_col: str = "measure_value") -> DataFrame:
    """Turn a one-row aggregate into ``(name, value)`` rows; ``names`` maps column to label."""
    cols = [F.col(c).cast("long").alias(c) for c in names]
    stacked = row.select(*cols).unpivot([], list(names), name_col, value_col)
    label = None
    for c, text in names.items():
        cond = F.col(name_col) == F.lit(c)
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    return stacked.select(label.alias(name_col), F.col(value_col))
