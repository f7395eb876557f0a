"""Reference SQL of the report jobs, for DuckDB over the same tables.

Each ``sql/<name>.sql`` states what one job returns.  Bodies that read the
shared steps of a ``*_base.sql`` file (the names its CTEs define) are
completed with that file.  The SQL is a test oracle: it runs whole reports in
one window and is not how the jobs run.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared step files and the CTE names each defines.
_BASES = {
    "report_records_base": (
        "lines", "markers", "filled", "placed", "kept", "checked", "withheld", "records", "daily", "dated", "parsed",
        "strict_records", "vd_records", "arrivals",
    ),
    "wide_records_base": ("wlines", "wmarkers", "wfilled", "wkept", "wrecords", "wparsed"),
    "deliveries_base": ("d_outcomes", "d_records", "d_in_force", "d_order", "d_misprints"),
    "shipments_base": ("page_lines", "page_shipments", "line_shipments"),
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8").strip()


def names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] not in _BASES)


def _uses(body: str, ctes: tuple[str, ...]) -> bool:
    return any(re.search(rf"\b{n}\b", body) for n in ctes)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    return completed(_read(name))


def completed(body: str) -> str:
    """A statement with the shared steps that it reads."""
    bases = [_read(b) for b, ctes in _BASES.items() if _uses(body, ctes)]
    if not bases:
        return body
    # Every base starts with WITH; later ones and a WITH body continue the list.
    text = bases[0]
    for more in bases[1:]:
        text = f"{text},\n{_strip_with(more)}"
    if body.upper().startswith("WITH "):
        return f"{text},\n{_strip_with(body)}"
    return f"{text}\n{body}"


def _strip_with(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines).lstrip()
    return text[5:] if text.upper().startswith("WITH ") else text
