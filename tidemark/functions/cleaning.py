"""Parsing and normalisation of dirty landed text.

Rules never raise on bad input: anything that does not parse becomes NULL, so
one bad line cannot fail a micro-batch under ANSI mode.  Each parser first
checks the text against an exact pattern and only then casts, because Spark's
casts are more lenient than the rules (they accept '1e3', full-width digits or
'2024-1-5').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._util import as_col

# Number words the quantity rule understands, matched on lower-cased text.
QUANTITY_WORDS = {"two": 2}

# Channel spellings mapped before lower-casing (exact, case-sensitive match).
CHANNEL_MAP = {"web": "website", "app": "mobile"}

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def parse_int_text(c) -> Column:
    """An optionally signed integer within 32 bits, after trimming; else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_decimal_text(c, precision: int = 18, scale: int = 2) -> Column:
    """A plain decimal number (digits, one optional point, optional sign), else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_quantity(c, words: dict[str, int] | None = None) -> Column:
    """Item quantity: a known number word in any case, else a trimmed integer."""
    words = QUANTITY_WORDS if words is None else words
    c = as_col(c)
    out = parse_int_text(c)
    for word, n in words.items():
        out = F.when(F.lower(c) == word, F.lit(n)).otherwise(out)
    return out.cast("int")


def _digits_only(c) -> Column:
    d = F.regexp_replace(as_col(c), r"[^0-9]", "")
    return F.when(d != "", d.try_cast("double"))


def _keep_decimal(c) -> Column:
    d = F.regexp_replace(as_col(c), r"[^0-9.\-]", "")
    return F.when(d.rlike(DECIMAL_PATTERN), d.try_cast("decimal(38,10)").cast("double"))


def parse_price(c, mode: str = "digits") -> Column:
    """Unit price text to a number.

    ``digits`` keeps only the ASCII digits, so '$12.50' reads as 1250 and
    '-5' as 5.  ``decimal`` keeps digits, '.' and '-', so '$12.50' is 12.5.
    """
    if mode == "digits":
        return _digits_only(c)
    if mode == "decimal":
        return _keep_decimal(c)
    raise ValueError(f"unknown price mode {mode!r}")


def parse_percent(c, mode: str = "digits") -> Column:
    """Percentage text on a 0-100 scale, by the same modes as ``parse_price``."""
    return parse_price(c, mode)


def normalize_coupon(c) -> Column:
    """Coupon codes are lower-cased but not trimmed."""
    return F.lower(as_col(c))


def normalize_channel(c, mapping: dict[str, str] | None = None) -> Column:
    """Map exact channel spellings, then lower-case everything."""
    mapping = CHANNEL_MAP if mapping is None else mapping
    c = as_col(c)
    out = c
    for raw, clean in reversed(list(mapping.items())):
        out = F.when(c == raw, F.lit(clean)).otherwise(out)
    return F.lower(out)


def normalize_label(c) -> Column:
    """Trim spaces and upper-case a free-text label (return reason, carrier)."""
    return F.upper(F.trim(as_col(c)))


def parse_date(c) -> Column:
    """A real calendar date written yyyy-MM-dd (after trimming), else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def parse_timestamp(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss', the same with 'T', or a bare date (midnight), else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_refund(c) -> Column:
    """Refund text such as '1299.00', '₹1299' or '$12.50' as a decimal, else NULL."""
    t = F.regexp_replace(as_col(c), r"[,\s]", "")
    t = F.regexp_replace(t, r"^[$₹]", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(18,2)"))
