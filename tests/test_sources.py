"""File readers on small files the tests write: inferred CSV, seeds, month ranges, views."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import types as T

from tripcraft.operators.materialize import materialize_view
from tripcraft.sources import files


def test_inferred_csv_and_text_csv(spark, tmp_path):
    # Made-up lookup rows for the test, including a quoted name with a comma.
    (tmp_path / "zones.csv").write_text('"LocationID","Borough","Zone"\n1,"EWR","Newark Airport"\n2,"Queens","Jamaica Bay, East"\n')
    inferred = files.read_csv_inferred(spark, str(tmp_path / "zones.csv"))
    assert dict(inferred.dtypes)["LocationID"] == "int"
    assert inferred.where("LocationID = 2").first().Zone == "Jamaica Bay, East"
    text = files.read_csv_text(spark, str(tmp_path / "zones.csv"))
    assert text.columns[:3] == ["_c0", "_c1", "_c2"] and text.count() == 3


def test_seed_with_declared_schema(spark, tmp_path):
    (tmp_path / "payments.csv").write_text("payment_type_id,payment_type_name\n0,flex_fare\n1,credit_card\n")
    seed = files.load_seed(spark, str(tmp_path / "payments.csv"), "payment_type_id int, payment_type_name string")
    assert [tuple(r) for r in seed.orderBy("payment_type_id").collect()] == [(0, "flex_fare"), (1, "credit_card")]


def test_month_range_reads_every_month_and_fails_on_a_gap(spark, tmp_path):
    for month in ["2022-01", "2022-02"]:
        spark.createDataFrame([(1, month)], "VendorID long, m string").write.parquet(
            str(tmp_path / f"yellow_tripdata_{month}.parquet"))
    got = files.scan_month_range(spark, str(tmp_path), ["yellow"], ["2022-01", "2022-02"])
    assert got["yellow"].count() == 2
    with pytest.raises(FileNotFoundError):
        files.scan_month_range(spark, str(tmp_path), ["yellow"], ["2022-01", "2022-03"])


def test_union_by_name_widens_and_fills(spark, tmp_path):
    a, b, c = (str(tmp_path / n) for n in ("a", "b", "c"))
    spark.createDataFrame([(1, 2)], "VendorID long, passenger_count long").write.parquet(a)
    spark.createDataFrame([(2.5, 3)], "passenger_count double, vendorid long").write.parquet(b)
    spark.createDataFrame([(4,)], "VendorID long").write.parquet(c)
    out = files.read_union_by_name(spark, [a, b, c], names=["VendorID", "passenger_count"])
    assert dict(out.dtypes)["passenger_count"] == "double"
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2.0), (3, 2.5), (4, None)]


def test_named_view(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert materialize_view(df, "tripcraft_view_test").count() == 1
    assert spark.sql("SELECT count(*) FROM tripcraft_view_test").first()[0] == 1


def test_csv_files_with_columns_in_another_order(spark, tmp_path):
    from pyspark.sql import types as T

    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n2,1\n")
    (tmp_path / "c.csv").write_text("B\n2\n")
    types = {"a": T.LongType(), "b": T.LongType()}
    typed = files.read_csv_typed(spark, f"{tmp_path}/*.csv", types)
    assert sorted((tuple(r) for r in typed.collect()), key=str) == [(1, 2), (1, 2), (None, 2)]
    scanned = files.scan_globs(spark, [f"{tmp_path}/*.csv"], csv_types=types, names=["a", "b"])
    assert sorted((tuple(r) for r in scanned.collect()), key=str) == [(1, 2), (1, 2), (None, 2)]


def test_glob_scan_keeps_columns_of_single_parquet_files(spark, tmp_path):
    spark.createDataFrame([(1,)], "a long").write.parquet(f"{tmp_path}/x.parquet")
    spark.createDataFrame([(2, "fee")], "a long, extra string").write.parquet(f"{tmp_path}/y.parquet")
    out = files.scan_globs(spark, [f"{tmp_path}/*.parquet"]).select("a", "extra")
    assert sorted(tuple(r) for r in out.collect()) == [(1, None), (2, "fee")]


def test_months_are_converted_side_by_side(spark, tmp_path, monkeypatch):
    """Each conversion waits until the other one has begun."""
    (tmp_path / "csv").mkdir()
    for month in ("01", "02"):
        (tmp_path / "csv" / f"2024-{month}.csv").write_text("a\n1\n")
    both, read = threading.Barrier(2, timeout=20), files.read_csv_typed

    def met(*args):
        both.wait()
        return read(*args)

    monkeypatch.setattr(files, "read_csv_typed", met)
    report = files.convert_monthly_csv(spark, str(tmp_path / "csv"), str(tmp_path / "out"), {"a": T.LongType()}, pattern="*.csv")
    assert [tuple(r) for r in report.collect()] == [("2024-01.csv.parquet", True), ("2024-02.csv.parquet", True)]
    assert spark.read.parquet(f"{tmp_path}/out/*.parquet").count() == 2


def test_stopped_conversions_are_taken_up_again(spark, tmp_path):
    for month in ("01", "02"):
        (tmp_path / "csv").mkdir(exist_ok=True)
        (tmp_path / "csv" / f"2024-{month}.csv").write_text("a\n1\n")
    # Made up for the test: what a job that died before publishing its rows leaves.
    (tmp_path / "out" / "2024-01.csv.parquet" / "_temporary").mkdir(parents=True)
    convert = lambda: files.convert_monthly_csv(spark, str(tmp_path / "csv"), str(tmp_path / "out"), {"a": T.LongType()}, pattern="*.csv")
    assert [r.written for r in convert().collect()] == [True, True]
    assert spark.read.parquet(str(tmp_path / "out" / "2024-01.csv.parquet")).count() == 1
    assert [r.written for r in convert().collect()] == [False, False]
    (tmp_path / "out" / "2024-02.csv.parquet" / "_temporary").mkdir()
    (tmp_path / "out" / "2024-02.csv.parquet" / "_SUCCESS").unlink()
    with pytest.raises(files.HalfWrittenMonth):
        convert()
