"""Column-level business rules shared by batch and streaming jobs.

Every function takes and returns ``pyspark.sql.Column`` expressions built from
Spark's built-in functions, so they stay inside whole-stage code generation.
"""

from tidemark.functions.cleaning import (
    normalize_channel,
    normalize_coupon,
    normalize_label,
    parse_date,
    parse_decimal_text,
    parse_int_text,
    parse_percent,
    parse_price,
    parse_quantity,
    parse_refund,
    parse_timestamp,
    strip_ws,
)
from tidemark.functions.measures import (
    carrier_group,
    coupon_flag,
    date_id,
    day_of_week,
    discount_amount,
    gross_amount,
    is_weekend,
    local_time,
    net_amount,
    return_days,
    return_policy_flags,
)

__all__ = [
    "carrier_group",
    "coupon_flag",
    "date_id",
    "day_of_week",
    "discount_amount",
    "gross_amount",
    "is_weekend",
    "local_time",
    "net_amount",
    "normalize_channel",
    "normalize_coupon",
    "normalize_label",
    "parse_date",
    "parse_decimal_text",
    "parse_int_text",
    "parse_percent",
    "parse_price",
    "parse_quantity",
    "parse_refund",
    "parse_timestamp",
    "return_days",
    "return_policy_flags",
    "strip_ws",
]
