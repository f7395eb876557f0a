"""Date texts of reports turned into calendar days.

Report dates are two-digit texts such as ``02-05-24`` (some reports write ISO
``2024-05-02``).  Years ``00``-``99`` mean 2000-2099.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_DIGIT = r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """Valid calendar day or null (strict parsing rejects 2024-02-30)."""
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def _parts(text: Column):
    return F.substr(text, F.lit(1), F.lit(2)), F.substr(text, F.lit(4), F.lit(2)), F.substr(text, F.lit(7), F.lit(2))


def month_first_day(text) -> Column:
    """``aa-bb-cc`` read as month-day-year (20cc-aa-bb), null when invalid."""
    t = _col(text)
    aa, bb, cc = _parts(t)
    return F.when(t.rlike(_TWO_DIGIT), _ymd(F.concat(F.lit("20"), cc), aa, bb))


def day_first_day(text) -> Column:
    """``dd-MM-yy`` read day first (20yy-MM-dd), null when invalid."""
    t = _col(text)
    aa, bb, cc = _parts(t)
    return F.when(t.rlike(_TWO_DIGIT), _ymd(F.concat(F.lit("20"), cc), bb, aa))


def year_first_day(text) -> Column:
    """``yy-MM-dd`` read year first (20yy-MM-dd), null when invalid."""
    t = _col(text)
    aa, bb, cc = _parts(t)
    return F.when(t.rlike(_TWO_DIGIT), _ymd(F.concat(F.lit("20"), aa), bb, cc))


# The orders that a date text can be written in.
DATE_ORDERS = {"dmy": day_first_day, "mdy": month_first_day, "ymd": year_first_day}


def ordered_day(text, order) -> Column:
    """The day of a text written in the order that ``order`` names."""
    return F.coalesce(*[F.when(_col(order) == name, read(text)) for name, read in DATE_ORDERS.items()])


def parse_report_date(text) -> Column:
    """Calendar day of a report date text, month first when ambiguous.

    ``aa-bb-cc``: month-day-year when valid, else day-month-year when valid,
    else, when ``aa`` exceeds 31, year-month-day.  ISO text parses directly.
    Anything else is null.
    """
    t = _col(text)
    aa, bb, cc = _parts(t)
    year_first = F.when(
        aa.cast("int") > 31, _ymd(F.concat(F.lit("20"), aa), bb, cc)
    )
    two_digit = F.coalesce(month_first_day(t), day_first_day(t), year_first)
    return F.when(t.rlike(_TWO_DIGIT), two_digit).when(
        t.rlike(_ISO), F.try_to_date(t, "yyyy-MM-dd")
    )


def report_month_start(report_id) -> Column:
    """First day of the month a report is named after (``YYYY_MM_...``)."""
    r = _col(report_id)
    return F.try_to_date(F.concat(F.substr(r, F.lit(1), F.lit(7)), F.lit("_01")), "yyyy_MM_dd")


def nearest_day(text, month_start) -> Column:
    """``dd-MM-yy`` or ``yy-MM-dd``, whichever valid reading is nearer to a day
    (day first when equally near); null when neither is valid."""
    t, near = _col(text), _col(month_start)
    aa, bb, cc = _parts(t)
    day_first = day_first_day(t)
    year_first = F.when(t.rlike(_TWO_DIGIT), _ymd(F.concat(F.lit("20"), aa), bb, cc))
    nearer = F.abs(F.datediff(year_first, near)) < F.abs(F.datediff(day_first, near))
    return F.when(near.isNotNull(), F.when(nearer, year_first).otherwise(F.coalesce(day_first, year_first)))
