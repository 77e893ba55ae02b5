"""Change over time: period aggregates, running totals, comparisons and shares.

Every window here runs over *aggregated* periods (or entity-periods), never
over raw lines, so an unpartitioned window sees at most one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.expr import int_div, percent_label, round_half_away_ratio


def period(date: Column | str, grain: str) -> list[tuple[str, Column]]:
    """Grouping columns of a calendar grain, as ``(name, expression)`` pairs."""
    d = F.col(date) if isinstance(date, str) else date
    if grain == "day":
        return [("order_date", d)]
    if grain == "year":
        return [("order_year", F.year(d))]
    if grain == "month_of_year":
        return [("order_month", F.month(d))]
    if grain == "year_month":
        return [("order_year", F.year(d)), ("order_month", F.month(d))]
    if grain == "month":
        return [("order_month", F.trunc(d, "month"))]
    if grain == "month_label":
        return [("order_date", F.date_format(d, "yyyy-MMM"))]
    if grain == "year_start":
        return [("order_date", F.trunc(d, "year"))]
    if grain == "month_start":
        return [("order_date", F.trunc(d, "month"))]
    raise ValueError(f"unknown grain {grain!r}")


def sales_measures(sales: str = "sales_amount", customer: str = "customer_key", quantity: str = "quantity") -> list[Column]:
    """Total sales, distinct customers and total units."""
    return [
        F.sum(F.col(sales).cast("long")).alias("total_sales"),
        F.count_distinct(F.col(customer)).cast("long").alias("total_customers"),
        F.sum(F.col(quantity).cast("long")).alias("total_quantity"),
    ]


def trend(df: DataFrame, date: str, grain: str, measures: Sequence[Column], by: Sequence[Column] = ()) -> DataFrame:
    """Aggregate rows with a known date by calendar grain (and optional extra keys).
    Periods without rows are absent."""
    keys = [e.alias(n) for n, e in period(date, grain)]
    return df.filter(F.col(date).isNotNull()).groupBy(*by, *keys).agg(*measures)


def new_entities(df: DataFrame, key: str, date: str, out_period: str, out_count: str) -> DataFrame:
    """Entities per creation year (first day of the year); a NULL date forms one group."""
    return df.groupBy(F.trunc(F.col(date), "year").alias(out_period)).agg(F.count(F.col(key)).alias(out_count))


def running_total(
    periods: DataFrame, order_col: str, measure: str, out: str, reset: Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Cumulative sum of ``measure`` in ``order_col`` order, restarting per ``by``
    keys and per ``reset`` value (e.g. the year of a month)."""
    parts = [F.col(b) for b in by] + ([reset] if reset is not None else [])
    w = Window.partitionBy(*parts).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.withColumn(out, F.sum(F.col(measure)).over(w))


def running_mean(periods: DataFrame, order_col: str, measure: str, out: str) -> DataFrame:
    """Unweighted cumulative mean of a per-period value, NULLs ignored, truncated toward zero."""
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.withColumn(out, int_div(F.sum(F.col(measure)).over(w), F.count(F.col(measure)).over(w)))


def compare_to_average(df: DataFrame, entity: str, measure: str) -> DataFrame:
    """Each entity-period against the entity's truncated mean over its periods."""
    w = Window.partitionBy(entity)
    avg = int_div(F.sum(F.col(measure)).over(w), F.count(F.col(measure)).over(w))
    out = df.withColumn("avg_sales", avg).withColumn("diff_avg", F.col(measure) - F.col("avg_sales"))
    change = (
        F.when(F.col("diff_avg") > 0, F.lit("Above Avg"))
        .when(F.col("diff_avg") < 0, F.lit("Below Avg"))
        .otherwise(F.lit("Avg"))
    )
    return out.withColumn("avg_change", change)


def period_over_period(df: DataFrame, entity: Sequence[str], order_col: str, measure: str, prefix: str) -> DataFrame:
    """Each entity-period against the entity's previous period *with rows*
    (empty periods are skipped); the first period compares to NULL."""
    w = Window.partitionBy(*entity).orderBy(order_col)
    prev, diff, change = f"{prefix}_sales", f"diff_{prefix}", f"{prefix}_change"
    out = df.withColumn(prev, F.lag(F.col(measure)).over(w)).withColumn(diff, F.col(measure) - F.col(prev))
    label = (
        F.when(F.col(diff) > 0, F.lit("Increase"))
        .when(F.col(diff) < 0, F.lit("Decrease"))
        .otherwise(F.lit("No Change"))
    )
    return out.withColumn(change, label)


def part_to_whole(groups: DataFrame, measure: str) -> DataFrame:
    """Each group's share of the overall total.

    The overall total is a scalar subquery over the (already aggregated)
    groups, evaluated once.  ``share`` is rounded to two decimals half away
    from zero in exact decimal arithmetic, and ``percentage_of_total`` prints
    it without trailing zeros.
    """
    overall = groups.select(F.sum(F.col(measure))).scalar()
    with_total = groups.withColumn("overall_sales", overall)
    hundredths = round_half_away_ratio(F.col(measure), F.col("overall_sales"), 4)
    return with_total.withColumn("_h", hundredths).select(
        *groups.columns,
        F.col("overall_sales"),
        (F.col("_h") / F.lit(100.0)).alias("share"),
        percent_label(F.col("_h")).alias("percentage_of_total"),
    )


def approx_distinct_by(df: DataFrame, keys: Sequence[Column], col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(F.col(col), rsd).cast("long").alias(out))


def approx_quantiles_by(
    df: DataFrame, keys: Sequence[Column], col: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Greenwald-Khanna quantile estimates per group: rank error at most 1/accuracy of n."""
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    agg = df.filter(F.col(col).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
    return agg.select(*[k for k in agg.columns if k != "_q"], *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
