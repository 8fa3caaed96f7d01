"""Parsing the text fields of later sales files.

Strict parsers fail the job on a bad value (ANSI casts); the lenient ones used for postal
codes and dates turn a bad value into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(text: Column, parsed: Column, what: str) -> Column:
    """``parsed``, or a job failure when ``text`` is present but did not parse. The
    check does not depend on the session's ANSI setting."""
    bad = text.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"not {what}: "), text))).otherwise(parsed)


def clean_order_id(c: str | Column) -> Column:
    """Order ids written as ``150,000,069`` or `` 0150000069 ``: commas removed, outer
    spaces trimmed, read as a base-10 integer. A value that is still not an integer
    fails the job."""
    text = F.trim(F.regexp_replace(_col(c), ",", ""))
    return _strict(text, text.try_cast("bigint"), "an integer").cast("bigint")


def strict_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """Trimmed text read as an integer; a bad value fails the job."""
    text = F.trim(_col(c))
    return _strict(text, text.try_cast(type_name), "an integer").cast(type_name)


def strict_money(c: str | Column) -> Column:
    """Decimal text rounded half away from zero to 2 places (``19.725`` gives 19.73).

    The text is read at full precision first, so three or four decimals round once.
    A value that is not a number fails the job.
    """
    text = F.trim(_col(c))
    exact = _strict(text, text.try_cast("decimal(38,10)"), "a number").cast("decimal(38,10)")
    return F.round(exact, 2).cast("decimal(10,2)")


def lenient_postal_code(c: str | Column) -> Column:
    """Postal code text read as a whole number: ``02102``, ``2102`` and ``2102.0`` give
    2102; ``n/a``, an empty field or a fraction gives NULL."""
    number = F.trim(_col(c)).try_cast("decimal(38,10)")
    whole = number == F.floor(number)
    return F.when(whole, number.try_cast("int"))


_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def lenient_date(c: str | Column) -> Column:
    """Text ``yyyy-mm-dd`` naming a real calendar day gives that date; anything else,
    such as ``2016-02-30``, gives NULL."""
    text = _col(c)
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def pad_postal_code(c: str | Column) -> Column:
    """An integer postal code as text left-padded with zeros to at least five
    characters; longer codes are kept whole (2102 gives ``02102``, 123456 stays)."""
    text = _col(c).cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(5)), F.lit("0"))


def normalize_header(name: str) -> str:
    """A display header as a loader column name: stripped, lower-cased, spaces and
    hyphens turned into ``_``, commas dropped."""
    out = name.strip().lower().replace(" ", "_").replace("-", "_").replace(",", "")
    return out
