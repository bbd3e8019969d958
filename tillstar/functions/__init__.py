"""Column expressions shared by the operators. All are built-in Spark SQL functions, so they stay
inside whole-stage code generation."""

from tillstar.functions.money import (
    half_up,
    money_sum,
    percent,
    ratio_4,
    zero_if_null,
)
from tillstar.functions.text import (
    clean_text,
    is_cancellation_invoice,
    parse_customer,
    parse_invoice_time,
    parse_price,
    parse_quantity,
    row_fingerprint,
)
