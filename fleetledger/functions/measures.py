"""Parsing and checking of decimal-comma measures, and the check colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Quantities are doubles and summed as exact decimals, so that totals do not
# depend on how rows are partitioned.  What this type cannot hold exactly is
# summed as it is.
_EXACT, _EXACT_BELOW = DecimalType(38, 12), 1e15

_UNSIGNED_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
_UNSIGNED_DIGITS = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_as_point(text) -> Column:
    return F.replace(_col(text), F.lit(","), F.lit("."))


def parse_mpal(text) -> Column:
    """Quantity from decimal-comma text of any length; null unless an unsigned decimal."""
    t = comma_as_point(text)
    return F.when(t.rlike(_UNSIGNED_DECIMAL), t.try_cast("double"))


def total(quantity) -> Column:
    """Sum of a quantity; null where all are null."""
    q = _col(quantity)
    exact = F.when(q < _EXACT_BELOW, q.try_cast(_EXACT))
    is_exact = F.coalesce(exact.cast("double") == q, F.lit(False))
    few, rest = F.sum(F.when(is_exact, exact)).cast("double"), F.sum(F.when(~is_exact, q))
    return F.coalesce(few + rest, few, rest)


def parse_amount(text) -> Column:
    """Amount of money from digits with at most one decimal comma, else null."""
    return F.when(_col(text).rlike(r"\A[0-9]+(,[0-9]+)?\z"), comma_as_point(text).try_cast("double"))


def difference(a, b) -> Column:
    """``a - b`` of two quantities, exact where decimals can hold them."""
    exact = _col(a).try_cast(_EXACT) - _col(b).try_cast(_EXACT)
    return F.coalesce(exact.cast("double"), _col(a) - _col(b))


def paid_amount(line) -> Column:
    """Amount in PLN at the end of a total line, else null."""
    pieces = F.split(_col(line), " ", -1)
    return F.when(F.element_at(pieces, -1) == "PLN", parse_amount(F.try_element_at(pieces, F.lit(-2))))


def parse_stops(text) -> Column:
    """Stop count from text; null unless unsigned digits (so '4,0' fails)."""
    t = comma_as_point(text)
    return F.when(t.rlike(_UNSIGNED_DIGITS), t.try_cast("bigint"))


def reject_reason(mpal_text, stops_text) -> Column:
    """'mpal' when the quantity is bad, else 'stops' when the count is bad, else null."""
    return (
        F.when(parse_mpal(mpal_text).isNull(), F.lit("mpal"))
        .when(parse_stops(stops_text).isNull(), F.lit("stops"))
    )


def count_color(n) -> Column:
    """Check colour of a vehicle-day total count.

    0 is orange (no settlement), 1 red, 2 green (the expected pair), more
    than 2 blue; anything else white.
    """
    c = _col(n)
    return (
        F.when(c == 0, F.lit("orange"))
        .when(c == 1, F.lit("red"))
        .when(c == 2, F.lit("green"))
        .when(c > 2, F.lit("blue"))
        .otherwise(F.lit("white"))
    )


def as_double(c) -> Column:
    return _col(c).cast("double")
