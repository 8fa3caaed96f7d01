"""Column helpers used across the loaders and reports."""

from ledgerline.functions.labels import (
    blank,
    contains_ci,
    display,
    equals_ci,
    fold,
    starts_with_ci,
    trimmed,
)
from ledgerline.functions.parsing import (
    clean_order_id,
    lenient_date,
    lenient_postal_code,
    normalize_header,
    pad_postal_code,
    strict_integer,
    strict_money,
)

__all__ = [
    "blank",
    "clean_order_id",
    "contains_ci",
    "display",
    "equals_ci",
    "fold",
    "lenient_date",
    "lenient_postal_code",
    "normalize_header",
    "pad_postal_code",
    "starts_with_ci",
    "strict_integer",
    "strict_money",
    "trimmed",
]
