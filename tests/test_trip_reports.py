"""Operational reports against their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tripcraft.plans import trip_reports as tr

CASES = [
    (tr.fhv_base_monthly_share, tr.FHV_BASE_MONTHLY_SHARE_SQL),
    (tr.zone_pair_daily_trips, tr.ZONE_PAIR_DAILY_TRIPS_SQL),
    (tr.trips_quality_profile, tr.TRIPS_QUALITY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)
