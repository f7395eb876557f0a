"""Spark-native engine for transport settlement reports.

A settlement report is an ordered list of text lines.  Vehicle sections open
with ``Nr rej. <plate>``, day sections with ``Data <date>``, and ``Razem``
lines close a group with its totals.  The library recovers the vehicle and
day of every total from line order, drops totals reprinted after page breaks,
parses decimal-comma measures, withholds reports with unparseable totals and
builds the report tables (vehicle summary, daily grids, completeness check,
calendar-filled stops) for any number of reports in one Spark job.

Everything is expressed with DataFrame operations so that Catalyst plans it:
no Python UDF runs on the report path.
"""

from fleetledger.layout import ReportLayout

__all__ = ["ReportLayout"]
