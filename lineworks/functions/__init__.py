"""Column expressions built only from Spark's built-in functions."""
from lineworks.functions.records import (
    basket_products,
    basket_record,
    drop_trailing_empty_split,
    first_split,
    strict_date,
    strict_double,
    strict_int,
    strip_one_cr,
    year_after_marker,
)

__all__ = [
    "basket_products",
    "basket_record",
    "drop_trailing_empty_split",
    "first_split",
    "strict_date",
    "strict_double",
    "strict_int",
    "strip_one_cr",
    "year_after_marker",
]
