"""Scalar expressions with the warehouse's arithmetic and calendar semantics.

All helpers return ``Column`` objects built from ``pyspark.sql.functions`` so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Integer division truncating toward zero; NULL when the divisor is 0 or NULL."""
    n, d = _col(numerator), _col(denominator)
    return F.call_function("div", n.cast("long"), F.nullif(d.cast("long"), F.lit(0)))


def int_mean(c: ColumnOrName) -> Column:
    """Aggregate: sum of non-NULL values divided by their count, truncated toward zero."""
    c = _col(c)
    return int_div(F.sum(c.cast("long")), F.count(c))


def year_gap(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar-year boundaries crossed between two dates (the birthday is ignored)."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def month_gap(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month boundaries crossed between two dates: 31 Jan to 1 Feb is one month."""
    s, e = _col(start), _col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def concat_nullsafe(*parts: ColumnOrName) -> Column:
    """Concatenate text, treating NULL parts as empty strings."""
    return F.concat(*[F.coalesce(_col(p), F.lit("")) for p in parts])


def calendar_date(y: Column, m: Column, d: Column) -> Column:
    """The date ``y-m-d`` when it names a real calendar day (years 1-9999), else NULL.

    Built from integer arithmetic rather than text parsing, which keeps it in
    generated code and several times faster than a formatter.
    """
    month_ok = y.between(1, 9999) & m.between(1, 12)
    last = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, F.when(d.between(1, last), F.make_date(y, m, d)))


def parse_int_date(c: ColumnOrName) -> Column:
    """A ``yyyyMMdd`` integer to a date.

    Only values with exactly eight digits that name a real calendar day give a
    date; 0, NULL, negatives, other lengths and impossible days give NULL.
    The expression is kept short: Java doesn't compile a generated method of
    more than 8,000 bytes, and one method holds a line's dates, repairs and lookups.
    """
    c = _col(c)
    month_day = c % F.lit(10000)
    first = F.make_date(F.call_function("div", c, F.lit(10000)), F.call_function("div", month_day, F.lit(100)), F.lit(1))
    day = month_day % F.lit(100)
    real = day.between(1, F.dayofmonth(F.last_day(first)))
    return F.when(c.between(10000000, 99999999) & month_day.between(100, 1299), F.when(real, F.date_add(first, (day - 1).cast("int"))))


def parse_iso_date(c: ColumnOrName) -> Column:
    """ISO ``yyyy-MM-dd`` text (outer spaces ignored) to a date, else NULL."""
    t = F.trim(_col(c))
    y, m, d = (F.substring(t, start, n).cast("int") for start, n in ((1, 4), (6, 2), (9, 2)))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), calendar_date(y, m, d))


def decode(
    c: ColumnOrName, mapping: Mapping[str, str], default: str | None = "n/a"
) -> Column:
    """Closed code list: look up ``upper(trim(c))`` in ``mapping``.

    Anything not listed, NULL and empty text included, becomes ``default``.
    """
    key = F.upper(F.trim(_col(c)))
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def standardize(c: ColumnOrName, aliases: Mapping[str, str], blank: str = "n/a") -> Column:
    """Open value list: a listed alias (trimmed, any case) gives its standard value,
    blank or NULL gives ``blank``, anything else is returned trimmed as written."""
    t = F.trim(_col(c))
    key = F.upper(t)
    expr = F.when(t.isNull() | (t == ""), F.lit(blank))
    for alias, value in aliases.items():
        expr = expr.when(key == F.lit(alias.upper()), F.lit(value))
    return expr.otherwise(t)


def without_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Text without one leading ``prefix`` matched in any letter case."""
    c = _col(c)
    n = len(prefix)
    has = F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper())
    return F.when(has, F.substring(c, n + 1, 2147483647)).otherwise(c)


def is_padded(c: ColumnOrName) -> Column:
    """True when text has leading or trailing spaces; NULL for NULL text."""
    c = _col(c)
    return c != F.trim(c)


def round_half_away_ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int) -> Column:
    """``numerator / denominator`` rounded to ``scale`` decimals, half away from zero,
    returned as an exact integer count of ``10**-scale`` units.

    Uses 38-digit decimal integer arithmetic, so the rounding never suffers
    from binary floating point (1.005 stays 1.005).
    """
    dec = "decimal(38,0)"
    n = _col(numerator).cast(dec) * F.lit(10**scale).cast(dec)
    d = F.nullif(_col(denominator).cast(dec), F.lit(0).cast(dec))
    sign = F.signum(n) * F.signum(d)
    q = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    return (q * sign).cast("long")


def percent_label(hundredths: ColumnOrName) -> Column:
    """Render a share given in hundredths of a percent as ``'25%'``, ``'12.5%'``, ``'3.14%'``.

    Trailing zeros and a trailing decimal point are dropped.
    """
    h = _col(hundredths)
    a = F.abs(h)
    whole = F.call_function("div", a, F.lit(100)).cast("string")
    frac = F.pmod(a, F.lit(100))
    frac_txt = (
        F.when(frac == 0, F.lit(""))
        .when(F.pmod(frac, F.lit(10)) == 0, F.concat(F.lit("."), (frac / 10).cast("int").cast("string")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 2, "0")))
    )
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(h.isNotNull(), F.concat(sign, whole, frac_txt, F.lit("%")))
