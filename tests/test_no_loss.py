"""Readers and ledgers keep every value, whatever the layout of their inputs.  All inputs are made up for the tests."""

from datetime import UTC, datetime

from pyspark.sql.types import DoubleType, StringType, StructType

from gridlens.operators import ledgers, reshape, revisions
from gridlens.sources import extracts, feeds, files


def test_package_files_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "a.csv").write_text("MapCode\tTotalLoadValue\nFR\t1.5\n")
    (tmp_path / "b.csv").write_text("TotalLoadValue\tExtra\tMapCode\n2.5\tx\tDE\n")
    names = [feeds.package_column(c) for c in ("MapCode", "TotalLoadValue")]
    schema = StructType().add(names[0], StringType()).add(names[1], DoubleType())
    assert sorted(tuple(r) for r in feeds.read_packages(spark, str(tmp_path), schema).collect()) == [("DE", 2.5), ("FR", 1.5)]


def test_xml_fields_of_later_records_stay(spark, tmp_path):
    (tmp_path / "Units_1.xml").write_text("<all><Unit><Id>1</Id></Unit><Unit><Id>2</Id><Power>7.5</Power></Unit></all>")
    assert sorted((r.Id, r.Power) for r in files.read_xml_records(spark, str(tmp_path), "Unit").collect()) == [(1, None), (2, 7.5)]


def test_json_rows_of_every_envelope_stay(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"data": [{"A": 1}]}')
    (tmp_path / "b.json").write_text('{"items": [{"A": 2, "B": "x"}]}')
    assert sorted((r.a, r.b) for r in files.read_json_records(spark, str(tmp_path)).collect()) == [(1, None), (2, "x")]


def test_profiles_follow_elapsed_time_over_the_clock_change(spark):
    lines = spark.createDataFrame([("s;" + ";".join(map(str, range(100))),)], "value string")
    out = sorted(r.ts for r in reshape.melt_profiles(lines, datetime(2025, 10, 26)).collect())
    assert len(set(out)) == 100 and (out[-1] - out[0]).total_seconds() == 99 * 900


def test_a_superseded_run_loses_only_the_areas_that_ran_again(spark):
    day = datetime(2025, 12, 1, tzinfo=UTC)
    runs = spark.createDataFrame([("old", "A", "completed", day), ("old", "B", "completed", day), ("new", "A", "completed", day.replace(day=2))], "run_id string, area string, status string, created_at timestamp")
    results = spark.createDataFrame([("old", "A", 1.0), ("old", "B", 2.0), ("new", "A", 3.0)], "run_id string, area string, value double")
    _, kept = revisions.current_runs(runs, results, ["area"], day.replace(day=3))
    metrics = spark.createDataFrame([], "area string, target_date date, created_at timestamp, mae double, rmse double, bias double")
    points = ledgers.latest_forecast(runs, results, results, metrics)[0]
    assert {(r.area, r.value) for r in kept.collect()} == {(r.area, r.value) for r in points.collect()} == {("A", 3.0), ("B", 2.0)}


def test_file_names_with_impossible_months_are_undated(spark):
    names = spark.createDataFrame([("A_2025_13.csv",), ("A_2020_01.csv",)], "source_file string")
    out = {r.source_file: r.keep for r in extracts.prune_files(names, datetime(2025, 12, 1, tzinfo=UTC), 2).collect()}
    assert out == {"A_2025_13.csv": True, "A_2020_01.csv": False}
