"""Every job with reference SQL returns the same rows as DuckDB on it."""

from __future__ import annotations

import pytest

from fleetledger.plans import jobs, oracle, shipment_jobs, stream_jobs

from support import assert_same, sf_dir

# Jobs whose function name differs from the name of their reference SQL.
ALIASES = {"forward_fill": "forward_fill_markers", "process_reports": "report_records"}


def job_for(name: str):
    name = ALIASES.get(name, name)
    for module in (jobs, shipment_jobs, stream_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", oracle.names())
def test_matches_reference_sql(spark, name, sf):
    folder = sf_dir(sf)
    assert_same(job_for(name)(spark, folder), oracle.reference_sql(name), folder)
