"""Column profiles on a few made-up rows."""

from __future__ import annotations

from tripcraft.operators.profile import profile_columns


def test_counts_per_group_and_column(spark):
    rows = [("a", 0.0, "x", -1), ("a", -0.0, "X", None), ("a", float("nan"), "-x", 2), ("a", None, "", 2), ("b", -2.5, None, None), (None, 1.0, "x", 0)]
    found = profile_columns(spark.createDataFrame(rows, "part string, amount double, name string, n int"), "part").collect()
    assert {(r.part, r.column_name): tuple(r)[2:] for r in found} == {
        ("a", "amount"): (4, 1, 2, 0), ("a", "name"): (4, 0, 4, None), ("a", "n"): (4, 1, 2, 1),
        ("b", "amount"): (1, 0, 1, 1), ("b", "name"): (1, 1, 0, None), ("b", "n"): (1, 1, 0, 0),
        (None, "amount"): (1, 0, 1, 0), (None, "name"): (1, 0, 1, None), (None, "n"): (1, 0, 1, 0),
    }


def test_no_rows_give_no_profile(spark):
    assert profile_columns(spark.createDataFrame([], "part string, n int"), "part").count() == 0
