"""Lenient parsing of text columns: bad values become null, never errors.

Spark 4 runs in ANSI mode, where a plain ``cast`` of malformed text raises.
These helpers use ``try_cast`` so one stray ``?`` in a billion lines cannot
fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_TYPE = "decimal(18,3)"
PRICE_TYPE = "decimal(18,4)"
MONEY_TYPE = "decimal(37,7)"

# Invoice times are written yyyy-MM-dd HH:mm:ss with no zone.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col: Column | str, decimal_type: str) -> Column:
    """Decimal number written in the text, or null when it is not a number."""
    return _c(col).try_cast(decimal_type)


def parse_local_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp; anything else null.

    The strict pattern check rejects date-only or ISO ``T`` forms that a cast
    would accept; ``try_cast`` then rejects impossible dates (Feb 30).  The
    value never passes through the session time zone, so DST gaps cannot
    shift it.
    """
    text = _c(col)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_whole_number(col: Column | str) -> Column:
    """Whole number written with or without a ``.0`` ending, as bigint.

    ``'21934.0'`` gives 21934; a fractional value (``'20345.5'``) or text that
    is not a number gives null.
    """
    number = _c(col).try_cast("decimal(38,10)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))
