"""Column expressions shared by all jobs; all are built-in Spark functions."""

from assay.functions.values import (
    DECIMAL_LITERAL,
    FRACTIONAL,
    INTEGRAL,
    STRICT_TIMESTAMP_FORMAT,
    decimal_or_null,
    num,
    strict_timestamp,
    value_class,
)
from assay.functions.columns import column, has_column, to_col

__all__ = [
    "DECIMAL_LITERAL", "FRACTIONAL", "INTEGRAL", "STRICT_TIMESTAMP_FORMAT", "decimal_or_null", "num",
    "strict_timestamp", "value_class", "column", "has_column", "to_col",
]
