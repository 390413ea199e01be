"""Column-level helpers: pure ``Column -> Column`` expressions that stay JVM-side."""

from churnforge.functions.dates import parse_compact_date, parse_iso_date
from churnforge.functions.rules import (
    capped_age,
    discount_flag,
    price_discount,
    repaired_list_price,
    tenure_days,
)

__all__ = [
    "parse_compact_date",
    "parse_iso_date",
    "capped_age",
    "discount_flag",
    "price_discount",
    "repaired_list_price",
    "tenure_days",
]
