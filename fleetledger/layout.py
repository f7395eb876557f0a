"""Report layout: marker texts, token positions and the opt-in rule variants."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ReportLayout:
    """How report text is read.

    The defaults reproduce the settlement report rules:

    * ``marker_words``: a line takes part in the section logic when it contains
      any of these texts anywhere (case-sensitive).
    * ``vehicle_prefix``: a line starting with it names a vehicle; every
      occurrence of the prefix is removed to get the registration text.
    * ``date_marker`` / ``total_marker``: lines starting with these open a day
      or carry totals.  Neither kind names a vehicle.
    * ``date_pattern``: the day token searched (unanchored) in a day line once
      every ``date_marker`` is removed.
    * ``date_rule``: ``"token"`` takes ``date_pattern``'s first match;
      ``"whole_cell"`` keeps the whole trimmed text after the marker, as
      spreadsheet-layout reports do.
    * ``mpal_token`` / ``stops_token``: 1-based positions of the quantity and
      the stop count among the space-separated tokens after the marker.
    * ``strict_markers``: only lines starting with ``vehicle_prefix`` name a
      vehicle (otherwise any other marker line, such as ``Suma Razem ...`` or
      an indented total, becomes the vehicle).
    * ``dedup_scope``: ``"report"`` drops a total whose tokens repeat an
      earlier total anywhere in the report; ``"vehicle_day"`` only within the
      same vehicle and date; ``"reprint"`` only where a page begins with the
      lines that the page before ended with.
    * ``page_pattern``: a line that begins a page.
    * ``chunk_width``: line-number span of one forward-fill chunk; it bounds
      the work of one task however large a single report is.
    """

    marker_words: tuple[str, ...] = ("Nr rej", "Data ", "Razem")
    vehicle_prefix: str = "Nr rej. "
    date_marker: str = "Data"
    total_marker: str = "Razem"
    date_pattern: str = r"\d{2}-\d{2}-\d{2}"
    date_rule: str = "token"
    page_pattern: str = r"\AStrona [0-9]"
    mpal_token: int = 1
    stops_token: int = 6
    strict_markers: bool = False
    dedup_scope: str = "report"
    chunk_width: int = 1 << 16

    def __post_init__(self) -> None:
        if self.date_rule not in ("token", "whole_cell"):
            raise ValueError(f"unknown date_rule {self.date_rule!r}")
        if self.dedup_scope not in ("report", "vehicle_day", "reprint"):
            raise ValueError(f"unknown dedup_scope {self.dedup_scope!r}")
        if self.mpal_token < 1 or self.stops_token < 1:
            raise ValueError("token positions are 1-based")
        if self.chunk_width < 1:
            raise ValueError("chunk_width must be positive")

    @property
    def min_tokens(self) -> int:
        """Tokens a total needs so that both measure tokens exist."""
        return max(self.mpal_token, self.stops_token)

    def with_options(self, **changes) -> "ReportLayout":
        return replace(self, **changes)


DEFAULT_LAYOUT = ReportLayout()
WIDE_LAYOUT = ReportLayout(date_rule="whole_cell")
