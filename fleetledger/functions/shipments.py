"""Shipment row grammar of report page text.

A shipment row reads: origin code and town, destination code and town, site,
15-digit shipment number, quantity, distance, optional zone and rate, gross
and converted weight around ``/``, one digit, then optional amount, cost code
and account.  The search is unanchored and takes the first leftmost match;
``\\w``, ``\\s`` and ``\\d`` are Unicode-aware, so no-break spaces separate
fields and Polish letters are word characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shipment row pattern; its 15 groups are the fields below, in order.
SHIPMENT_PATTERN = (
    r"(\d{2,5})\s+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)\s+(\d{2,5})\s+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)"
    r"\s+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś0-9&\.\- ]+)\s+(\d{15})\s+(\d+,\d+|\d+)\s+(\d+)\s+(\w+)?\s*(\d+)?"
    r"\s+([\d,]+)\s*/\s+([\d,]+)\s+\d\s+([\d,]+)?\s+(\d+)?\s+(\d+)?"
)

# What damaged rows still have: codes may keep their hyphen, the number may lack or
# have a digit too many, and the row may be cut off after the weights.
DAMAGED_PATTERN = (
    r"(\d\d-\d{3}|\d{2,5})\s+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)\s+(\d\d-\d{3}|\d{2,5})\s+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś\- ]+)"
    r"\s+([A-ZŻŹĆŁŚĄĘÓŃa-zżźćńółęąś0-9&\.\- ]+)\s+(\d{14,16})\s+(\d+,\d+|\d+)\s+(\d+)\s+(\w+)?\s*(\d+)?"
    r"\s+([\d,]+)\s*/\s+([\d,]+)(?:\s+\d(?:\s+([\d,]+)(?:\s+(\d+)(?:\s+(\d+))?)?)?)?(?!\S)"
)

# Field names of the 15 groups: origin code and town, destination code and
# town, site, shipment number, quantity, distance, zone, rate, gross weight,
# converted weight, amount, cost code, account.
SHIPMENT_FIELDS = (
    "start_kod",
    "start_miasto",
    "stop_kod",
    "stop_miasto",
    "miejsce",
    "nr",
    "mpal",
    "km",
    "stref",
    "staw",
    "waga_br",
    "waga_przel",
    "kwota",
    "kosztow",
    "konto",
)

_UNICODE = "(?U)"
# Joins the groups of one match; no group can contain it.
_SEP = "\u0001"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every shipment row holds a 15-digit shipment number; this cheap linear test
# runs first so the full pattern only sees lines that can match.
_NUMBER_RUN = r"(?U)\d{15}"
DAMAGED_RUN = r"(?U)\d{14}"


def may_hold_shipment(line, run: str = _NUMBER_RUN) -> Column:
    """Cheap necessary condition: the line holds a run of 15 digits."""
    return _col(line).rlike(run)


def has_shipment(line) -> Column:
    """True when the line contains a shipment row anywhere."""
    c = _col(line)
    return may_hold_shipment(c) & c.rlike(_UNICODE + SHIPMENT_PATTERN)


def damaged_text(line) -> Column:
    """``shipment_text`` of a damaged row."""
    return shipment_text(line, DAMAGED_PATTERN, DAMAGED_RUN)


def n_damages(start_kod, stop_kod, nr, konto) -> Column:
    """Codes with a hyphen, a number that isn't 15 digits long, a missing account."""
    damages = [_col(start_kod).contains("-"), _col(stop_kod).contains("-"), F.length(nr) != 15, _col(konto).isNull()]
    return sum((d.cast("bigint") for d in damages), F.lit(0).cast("bigint"))


def shipment_text(line, row_pattern: str = SHIPMENT_PATTERN, run: str = _NUMBER_RUN) -> Column:
    """The 15 group texts of the first match joined by a separator ('' for an
    unmatched group); the line itself when it holds no shipment row; null
    when it cannot hold one.

    The pattern runs once per line: the leftmost match is found by a lazy
    prefix and the rest of the line is absorbed, so every group is copied in
    a single replacement.  A match always drops the ``/`` between the
    weights, which no group can hold, so the result differs from the line
    exactly when the line holds a shipment row.
    """
    pattern = f"(?Us)^.*?{row_pattern}.*$"
    replacement = _SEP.join(f"${i}" for i in range(1, len(SHIPMENT_FIELDS) + 1))
    c = _col(line)
    return F.when(may_hold_shipment(c, run), F.regexp_replace(c, F.lit(pattern), F.lit(replacement)))


def matched_text(text, line) -> Column:
    """True when ``shipment_text`` found a shipment row in ``line``."""
    return _col(text).isNotNull() & (_col(text) != _col(line))


def shipment_fields(line) -> Column:
    """Array of the 15 group texts of the first match ('' for an unmatched group).

    Only meaningful for lines where ``has_shipment``.
    """
    return F.split(shipment_text(line), _SEP, -1)


def split_text(text) -> Column:
    """The joined group texts of ``shipment_text`` as an array."""
    return F.split(_col(text), _SEP, -1)


def field_columns(fields) -> list[Column]:
    """The 15 fields of a ``shipment_fields`` array as nullable text columns."""
    parts = _col(fields)
    return [F.nullif(parts[i], F.lit("")).alias(name) for i, name in enumerate(SHIPMENT_FIELDS)]
