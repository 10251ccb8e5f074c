"""Business measures of the gold layer.

Money is computed in exact decimals with two places; reports cast to double
only at the end, so sums do not depend on row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._util import as_col

MONEY = "decimal(28,2)"

# Carriers counted as domestic, after trimming and upper-casing.
DOMESTIC_CARRIERS = ("ECOMEXPRESS", "DELHIVERY", "XPRESSBEES", "BLUEDART")

# A return is within policy up to this many days after the order.
RETURN_POLICY_DAYS = 15


# Precisions of two factors whose exact product fits the 38 digits of a decimal.
_SHARE_TYPES = (("decimal(22,2)", "decimal(12,4)"), ("decimal(27,2)", "decimal(7,4)"), ("decimal(16,2)", "decimal(18,4)"))


def gross_amount(quantity, unit_price) -> Column:
    """Quantity times unit price, exact to the cent.

    Amounts of 27 digits and more before the point are NULL, and don't fail the
    batch; ``too_large`` finds them.
    """
    price = as_col(unit_price).try_cast("decimal(27,2)")
    return (as_col(quantity).cast("decimal(10,0)") * price).try_cast(MONEY)


def discount_amount(gross, percent) -> Column:
    """``percent`` percent of gross, rounded half away from zero to 2 places.

    A large gross amount and a large percentage can't both have all their digits,
    so the product is taken with the first pair of types that holds them; it is
    exact before rounding.  NULL if there is none.
    """
    products = [
        as_col(gross).try_cast(g) * as_col(percent).try_cast(p) * F.lit(Decimal("0.01")) for g, p in _SHARE_TYPES
    ]
    return F.coalesce(*[F.round(product, 2).try_cast(MONEY) for product in products])


def too_large(amount, *parts) -> Column:
    """Whether an amount is missing although all its parts are there, as it has too many digits."""
    known = as_col(amount).isNull()
    for part in parts:
        known = known & as_col(part).isNotNull()
    return known


def net_amount(gross, discount, tax) -> Column:
    """Gross minus discount plus tax; NULL when any part is NULL."""
    return (as_col(gross) - as_col(discount) + as_col(tax)).try_cast(MONEY)


def coupon_flag(code) -> Column:
    """1 when a coupon code is present (a blank counts), else 0."""
    return as_col(code).isNotNull().cast("int")


def date_id(d) -> Column:
    """yyyyMMdd text key of a date; NULL stays NULL."""
    return F.date_format(as_col(d), "yyyyMMdd")


def return_days(return_ts, order_dt) -> Column:
    """Calendar days from the order date to the return date, time of day ignored."""
    return F.datediff(F.to_date(as_col(return_ts)), as_col(order_dt))


def return_policy_flags(days, limit: int = RETURN_POLICY_DAYS) -> tuple[Column, Column]:
    """(is_within_policy, is_late_return); both 0 when days is NULL."""
    d = as_col(days)
    within = F.when(d <= limit, 1).otherwise(0)
    late = F.when(d > limit, 1).otherwise(0)
    return within, late


def carrier_group(carrier, domestic=DOMESTIC_CARRIERS) -> Column:
    """'Domestic' for the listed carriers, else 'International' (NULL included)."""
    return F.when(as_col(carrier).isin(*domestic), "Domestic").otherwise("International")


def day_of_week(d) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(as_col(d)) + 1


def is_weekend(d) -> Column:
    """1 when the date is a Saturday or Sunday; 0 otherwise and for NULL."""
    return F.when(F.weekday(as_col(d)) >= 5, 1).otherwise(0)


def local_time(value) -> Column:
    """A wall-clock (time-zone-free) timestamp literal, independent of any zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
