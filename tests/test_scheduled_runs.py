"""Monthly runs against reference SQL, and catching up after a late start."""

from __future__ import annotations

import datetime as dt

from tests.oracle import assert_same
from tripcraft.plans import scheduled_runs as sr
from tripcraft.session import read_table


def test_two_years_of_runs_match_reference_sql(spark, tiny):
    assert_same(sr.scheduled_monthly_runs(spark, tiny), tiny, sr.SCHEDULED_MONTHLY_RUNS_SQL)


def test_window_is_the_calendar_month_before():
    assert sr.previous_month(dt.date(2024, 1, 1)) == (dt.date(2023, 12, 1), dt.date(2024, 1, 1))
    assert sr.previous_month(dt.date(2024, 3, 31)) == (dt.date(2024, 2, 1), dt.date(2024, 3, 1))


def test_late_start_catches_up_and_missing_file_is_tried_again(spark, tiny, tmp_path):
    raw = {s: read_table(spark, tiny, f"{s}_trips") for s in sr.SERVICES}
    held_back = {**raw, "green": raw["green"].where("source_file != 'green_tripdata_2024-02.parquet'")}
    payments = read_table(spark, tiny, "payment_codes")
    run = lambda tables, first, today: {r.window_start: r for r in sr.catch_up(spark, tables, payments, str(tmp_path), first, today).collect()}
    first = dt.date(2024, 2, 1)
    before = run(held_back, first, dt.date(2024, 4, 10))
    assert set(before) == {dt.date(2024, 1, 1), dt.date(2024, 3, 1)}
    after = run(raw, first, dt.date(2024, 4, 10))
    assert set(after) == {dt.date(2024, m, 1) for m in (1, 2, 3)} and all(after[m] == before[m] for m in before)
    assert run(raw, first, dt.date(2024, 4, 10)) == after
