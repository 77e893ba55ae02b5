"""Banding and segmentation: ``when`` chains where the first matching band wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band(
    value: Column | str, bands: Sequence[tuple[float, str, bool]], default: str, null_label: str | None = None
) -> Column:
    """Label by ascending upper bounds: ``(bound, label, inclusive)``.

    A value below the bound (or equal, when inclusive) takes the label; the
    first match wins, and anything else takes ``default``.  NULL takes
    ``null_label`` when given, else ``default`` as well.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = F.when(v.isNull(), F.lit(null_label)) if null_label is not None else None
    for bound, label, inclusive in bands:
        cond = v <= F.lit(bound) if inclusive else v < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def band_from_top(value: Column | str, bands: Sequence[tuple[float, str, bool]], default: str) -> Column:
    """Label by descending lower bounds: ``(bound, label, inclusive)``; NULL takes ``default``."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label, inclusive in bands:
        cond = v >= F.lit(bound) if inclusive else v > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def band_counts(df: DataFrame, label: Column, name: str, key: str | None, count_name: str) -> DataFrame:
    """Rows (or non-NULL ``key`` values) per band; bands without rows are absent."""
    counted = F.count(F.col(key)) if key else F.count(F.lit(1))
    return df.groupBy(label.alias(name)).agg(counted.alias(count_name))


def spending_segment(lifespan: Column, sales: Column, min_months: int, spend: int, inclusive: bool = False) -> Column:
    """VIP: long-standing and above ``spend``; Regular: long-standing and below it
    (or equal to it when ``inclusive``); everything else, NULLs included, New."""
    long_standing = lifespan >= F.lit(min_months)
    regular = sales <= F.lit(spend) if inclusive else sales < F.lit(spend)
    return (
        F.when(long_standing & (sales > F.lit(spend)), F.lit("VIP"))
        .when(long_standing & regular, F.lit("Regular"))
        .otherwise(F.lit("New"))
    )
