"""Business rules on columns: prices, discounts, age and tenure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AGE_CAP = 75
CUTOFF_DATE = dt.date(2017, 2, 28)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_discount(list_price: Column | str = "plan_list_price", paid: Column | str = "actual_amount_paid") -> Column:
    """List price minus the amount paid; NULL when either is NULL."""
    return _c(list_price) - _c(paid)


def discount_flag(discount: Column | str = "price_discount") -> Column:
    """1 when the discount is positive, else 0 (a missing discount counts as none)."""
    return F.when(_c(discount) > 0, F.lit(1)).otherwise(F.lit(0))


def repaired_list_price(list_price: Column | str = "plan_list_price", paid: Column | str = "actual_amount_paid") -> Column:
    """Raise a list price that lies below the amount paid up to that amount; NULL stays NULL."""
    listed, paid_col = _c(list_price), _c(paid)
    return F.when(paid_col > listed, paid_col).otherwise(listed)


def capped_age(age: Column | str = "bd", cap: int = AGE_CAP) -> Column:
    """Absolute value capped at ``cap``; NULL stays NULL (``least`` would turn it into the cap)."""
    a = F.abs(_c(age))
    return F.when(a > cap, F.lit(cap)).otherwise(a)


def tenure_days(registered: Column | str = "registration_init_time", cutoff: dt.date = CUTOFF_DATE) -> Column:
    """Days from registration to the cutoff; negative when registration is later; NULL when unknown."""
    return F.datediff(F.lit(cutoff), _c(registered))
