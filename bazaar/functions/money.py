"""Money aggregates with the NULL and rounding rules the reports share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.cleaning import PERCENT, REVENUE


def line_value(quantity: str = "quantity", price: str = "unit_price_azn") -> Column:
    """quantity * price; NULL when the price is NULL."""
    return F.col(quantity) * F.col(price)


def revenue_sum(value: Column) -> Column:
    """Sum of non-NULL values as decimal(38,2); NULL when every value is NULL."""
    return F.sum(value).cast(REVENUE)


def rounded_money(value: Column) -> Column:
    """Round half away from zero to 2 places as decimal(38,2)."""
    return F.round(value, 2).cast(REVENUE)


def _ratio_non_negative(num: Column, den: Column, scale: int) -> Column:
    n = (num * F.lit(10 ** (scale + 2))).cast("decimal(38,0)")
    d = (den * F.lit(100)).cast("decimal(38,0)")  # money in whole hundredths
    twice = n * F.lit(2) + d
    quotient = (twice - F.pmod(twice, d * F.lit(2))) / (d * F.lit(2))
    return quotient / F.lit(10 ** scale)


def rounded_ratio(num: Column, den: Column, scale: int = 2, out: str = REVENUE) -> Column:
    """num / den rounded half away from zero to `scale` places, without an inexact
    intermediate (decimal division would round twice). NULL when den is 0 or NULL.

    num must carry at most `scale` decimals (money or counts)."""
    den = F.nullif(den, F.lit(0))
    return (
        F.when(num < 0, -_ratio_non_negative(-num, den, scale))
        .otherwise(_ratio_non_negative(num, den, scale))
        .cast(out)
    )


def percent(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded half away from zero to 2 places; NULL when whole is 0."""
    return rounded_ratio(part * F.lit(100), whole, 2, PERCENT)
