"""Column expressions over report line text.

Every function maps Columns to a Column built from Spark's own functions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.layout import DEFAULT_LAYOUT, ReportLayout

# White space trimmed around whole-cell dates: every Unicode white space
# character (no-break space included) plus the four ASCII separators that
# Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_marker_line(line, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """True for non-null lines containing any marker word (case-sensitive)."""
    c = _col(line)
    hit = reduce(lambda a, b: a | b, [c.contains(w) for w in layout.marker_words])
    return c.isNotNull() & hit


def strip_vehicle_marker(line, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """Remove every vehicle prefix from lines that start with it; keep the rest."""
    c = _col(line)
    prefix = F.lit(layout.vehicle_prefix)
    return F.when(c.startswith(layout.vehicle_prefix), F.replace(c, prefix, F.lit(""))).otherwise(c)


def trimmed(text) -> Column:
    """Text without white space at both ends."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def vehicle_key(line, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """Vehicle named by a marker line, or null.

    A vehicle line gives its text without the prefix; under the default
    (non-strict) rule any other marker line names itself, untrimmed.  Text that
    then starts with the date or total marker is erased up to a line feed, so
    day and total lines name none.  An empty result is null.
    """
    c = _col(line)
    named = strip_vehicle_marker(c, layout)
    if layout.strict_markers:
        named = F.when(c.startswith(layout.vehicle_prefix), named)
    else:
        opens_other = named.startswith(layout.date_marker) | named.startswith(layout.total_marker)
        # A line feed within the text is rare; only there something remains.
        named = F.when(~opens_other, named).when(named.contains("\n"), F.substr(named, F.instr(named, "\n")))
    return F.nullif(named, F.lit(""))


def date_token(line, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """First date token found once every date marker is removed, or null."""
    c = _col(line)
    stripped = F.replace(c, F.lit(layout.date_marker), F.lit(""))
    return F.regexp_substr(stripped, F.lit(layout.date_pattern))


def date_cell_text(line, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """Whole text after removing every date marker, trimmed; '' becomes null."""
    c = _col(line)
    stripped = F.replace(c, F.lit(layout.date_marker), F.lit(""))
    return F.nullif(trimmed(stripped), F.lit(""))


def section_date(line, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """Date text of a line that opens a day (starts with the date marker)."""
    c = _col(line)
    value = date_token(c, layout) if layout.date_rule == "token" else date_cell_text(c, layout)
    return F.when(c.startswith(layout.date_marker), value)


def is_total_line(line, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    return _col(line).startswith(layout.total_marker)


def total_tokens(line, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """Tokens of a total line: split on single spaces, first piece dropped.

    Empty pieces are kept, so two spaces shift later tokens.  Null for lines
    that are not totals.
    """
    c = _col(line)
    pieces = F.split(c, " ", -1)
    return F.when(is_total_line(c, layout), F.slice(pieces, 2, F.size(pieces) - 1))


def token_count(line) -> Column:
    """Number of tokens after the first piece: the count of single spaces,
    taken without building the token array."""
    c = _col(line)
    return F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))


def token_key(line) -> Column:
    """Text after the first space.

    Two lines have element-wise equal token lists exactly when these texts are
    equal, so grouping on a string replaces grouping on an array.
    """
    c = _col(line)
    return F.substr(c, F.instr(c, " ") + 1)


def pick_token(tokens, position: int) -> Column:
    """1-based token, null when the list is shorter."""
    return F.get(_col(tokens), position - 1)


def shipment_candidate(line) -> Column:
    """Lines holding a run of 14 or more ASCII digits look like shipment rows."""
    return _col(line).rlike("[0-9]{14}")
