"""Text cleaning, strict parsing and row fingerprints.

Strict parsing is a shape check with a regular expression followed by ``try_cast``: the shape check
rejects what a cast would quietly accept (``1e3``, ``1,5``, a bare date, non-ASCII digits), and the
cast rejects values out of range or impossible calendar times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every raw field: space, tab, line feed, carriage return,
# form feed and vertical tab.
OUTER_WHITESPACE = " \t\n\r\f\u000b"

QUANTITY_SHAPE = r"^[+-]?[0-9]+$"
PRICE_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
CUSTOMER_SHAPE = r"^[0-9]+$"
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def clean_text(c: Column | str) -> Column:
    """Strip outer white space; a blank result becomes NULL. Case and inner spaces are kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.btrim(c, F.lit(OUTER_WHITESPACE)), F.lit(""))


def parse_quantity(c: Column) -> Column:
    """Optional sign and ASCII digits within 32 bits, else NULL."""
    return F.when(c.rlike(QUANTITY_SHAPE), c.try_cast("int"))


def parse_price(c: Column) -> Column:
    """Optional sign, digits, optional point and digits; rounded half up to decimal(18,4), else NULL."""
    return F.when(c.rlike(PRICE_SHAPE), c.try_cast("decimal(18,4)"))


def parse_customer(c: Column) -> Column:
    """ASCII digits within 64 bits, else NULL."""
    return F.when(c.rlike(CUSTOMER_SHAPE), c.try_cast("bigint"))


def parse_invoice_time(c: Column) -> Column:
    """Exactly yyyy-MM-dd HH:mm:ss naming a real local time, else NULL."""
    return F.when(c.rlike(TIME_SHAPE), c.try_cast("timestamp_ntz"))


def is_cancellation_invoice(invoice_no: Column) -> Column:
    """An invoice number starting with C or c is a cancellation; NULL is not."""
    return F.coalesce(F.upper(F.substring(invoice_no, 1, 1)) == F.lit("C"), F.lit(False))


def row_fingerprint(cols: list[str]) -> Column:
    """Lower-case hex SHA-256 of the fields encoded as a JSON array.

    JSON keeps field boundaries (strings are quoted and escaped) and writes NULL as a bare ``null``,
    so two rows share a fingerprint exactly when all their fields are equal, NULL equal to NULL.
    """
    return F.sha2(F.to_json(F.array(*[F.col(c) for c in cols])), 256)
