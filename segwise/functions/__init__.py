"""Column expressions: cleaning, parsing, binning and text rendering.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from segwise.functions.cleaning import (
    clean_source_label,
    is_placeholder_name,
    normalize_email,
    normalize_phone,
    parse_amount,
    parse_order_time,
    order_key,
)
from segwise.functions.binning import bucketize

__all__ = [
    "bucketize",
    "clean_source_label",
    "is_placeholder_name",
    "normalize_email",
    "normalize_phone",
    "order_key",
    "parse_amount",
    "parse_order_time",
]
