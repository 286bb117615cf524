"""Column expressions shared by the table builds.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.contracts import MONEY

# A day written as four, two and two digits; anything else is not a day.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The batch date a drop name carries, such as orders_dirty_2024-03-01.csv.
BATCH_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
# Marker of the drops the source judged invalid.
DIRTY_MARKER = "_dirty_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """Parse text strictly as yyyy-MM-dd; anything else, such as 'Na',
    '2024-02-30' or '2024/01/05', gives NULL. A date column passes through."""
    c = _col(c)
    # The pattern admits exactly four, two and two digits; the cast then
    # rejects impossible days such as 2024-02-30.
    return F.when(c.rlike(DAY_PATTERN), c.try_cast("date"))


def is_bad_date(c: str | Column) -> Column:
    """True for non-NULL text that is not a valid yyyy-MM-dd day."""
    c = _col(c)
    return c.isNotNull() & strict_date(c).isNull()


def batch_date(source_file: str | Column = "source_file") -> Column:
    """The batch date of a drop: the yyyy-MM-dd inside its file name."""
    return strict_date(F.regexp_extract(_col(source_file), BATCH_DATE_PATTERN, 1))


def is_dirty_file(source_file: str | Column = "source_file") -> Column:
    return _col(source_file).contains(DIRTY_MARKER)


def money(c: str | Column) -> Column:
    """Exact two-decimal money; a value that does not fit gives NULL."""
    return _col(c).try_cast(MONEY)


def line_total(quantity: str | Column, unit_price: str | Column) -> Column:
    """quantity x unit price in exact decimal arithmetic, rounded half away
    from zero to two decimals."""
    product = _col(quantity).cast("decimal(10,0)") * _col(unit_price).cast(MONEY)
    return F.round(product, 2).try_cast(MONEY)


def derive_line_total(item_total: str | Column, quantity: str | Column, unit_price: str | Column) -> Column:
    """A supplied line total is kept unless it is NULL or 0; then the exact
    quantity x unit price is used. Negative totals pass through."""
    supplied = _col(item_total).try_cast(MONEY)
    return F.when(supplied.isNull() | (supplied == 0), line_total(quantity, unit_price)).otherwise(supplied)


def title_case(c: str | Column) -> Column:
    """Upper-case a letter at the start or after a space, lower-case the rest.
    Only spaces start a word, so o'NEIL gives O'neil and mARY-jane Mary-jane."""
    return F.initcap(_col(c))


def name_parts(name: str | Column) -> tuple[Column, Column, Column]:
    """Split a full name at every single space.

    Returns (first_name, last_name, full_name): the first piece, the remaining
    pieces rejoined with single spaces (NULL when there are none), both
    title-cased, and the recomposed full name. Nothing is trimmed, so 'ada '
    gives ('Ada', '', 'Ada') and ' ada' gives ('', 'Ada', ' Ada').
    """
    pieces = F.split(_col(name), " ", -1)
    first = title_case(F.element_at(pieces, 1))
    rest = F.when(F.size(pieces) > 1, F.array_join(F.slice(pieces, 2, F.size(pieces) - 1), " "))
    last = title_case(rest)
    full = F.when(last.isNull() | (F.trim(last) == ""), first).otherwise(F.concat(first, F.lit(" "), last))
    return first, last, full


def month_text(day: str | Column) -> Column:
    """The 'yyyy-MM' month of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def day_number(day: str | Column) -> Column:
    """A date as the number yyyyMMdd."""
    return F.date_format(_col(day), "yyyyMMdd").cast("bigint")


def weekday_name(day: str | Column) -> Column:
    """Full English weekday name, capitalised, such as Monday."""
    return F.date_format(_col(day), "EEEE")


def month_name(day: str | Column) -> Column:
    """Full English month name, capitalised, such as March."""
    return F.date_format(_col(day), "MMMM")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(_col(later), _col(earlier))
