"""Text labels: trimming, case-folded matching and filters that ignore case.

Staged labels arrive with stray outer spaces and mixed case (``Low``, `` low``, ``LOW``).
Members are matched on the folded form ``lower(trim(x))`` and shown in the trimmed
spelling that sorts first in binary order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Leading and trailing spaces removed; case and inner spaces kept; NULL stays NULL."""
    return F.trim(_col(c))


def fold(c: str | Column) -> Column:
    """The matching form of a label: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def display(c: str | Column) -> Column:
    """Aggregate: the trimmed spelling that sorts first in binary order."""
    return F.min(F.trim(_col(c)))


def contains_ci(c: str | Column, text: str) -> Column:
    """The label contains ``text``, ignoring case (a ``LIKE '%text%'`` filter)."""
    return F.contains(F.lower(_col(c)), F.lower(F.lit(text)))


def starts_with_ci(c: str | Column, text: str) -> Column:
    """The label starts with ``text``, ignoring case."""
    return F.startswith(F.lower(_col(c)), F.lower(F.lit(text)))


def equals_ci(c: str | Column, text: str) -> Column:
    """The whole trimmed label equals the trimmed ``text``, ignoring case."""
    return fold(c) == F.lower(F.trim(F.lit(text)))


def blank(c: str | Column) -> Column:
    """NULL, or only spaces: a key that cannot identify a member."""
    return _col(c).isNull() | (F.trim(_col(c)) == F.lit(""))
