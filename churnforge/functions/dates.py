"""Date parsing that never fails a job.

Exports carry dates as ``yyyyMMdd`` text. Anything that is not exactly eight
digits forming a real calendar date becomes NULL, so bad input shows up in the
profiles instead of aborting the run (Spark's ANSI mode would otherwise raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DATE_FORMAT = "yyyyMMdd"
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text (or an integer such as 20170228) to a date; NULL when invalid."""
    text = _as_column(c).cast("string")
    return F.when(text.rlike(COMPACT_DATE_PATTERN), F.try_to_date(text, COMPACT_DATE_FORMAT))


def is_bad_compact_date(c: Column | str) -> Column:
    """True for non-null text that does not parse as a ``yyyyMMdd`` date."""
    text = _as_column(c).cast("string")
    return text.isNotNull() & parse_compact_date(text).isNull()


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL when invalid."""
    text = _as_column(c).cast("string")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def compact_text(d) -> str:
    """A ``datetime.date`` as ``yyyyMMdd`` text, for range filters on raw text columns."""
    return d.strftime("%Y%m%d")
