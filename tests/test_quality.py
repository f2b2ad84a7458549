"""Feed reports on small rows whose results are worked out by hand."""

from datetime import date, datetime

from pyspark.sql import functions as F

from gridlens.operators import quality

T = [datetime(2025, 11, 30, 22, 0), datetime(2025, 11, 30, 22, 30), datetime(2025, 12, 1, 0, 0)]


def test_energy_balance_leaves_the_unexplained_rest(spark):
    generation = spark.createDataFrame(
        [("A", T[0], "Gas", 60.0, None), ("A", T[0], "Pumped", 40.0, 10.0), ("A", T[1], "Gas", 80.0, None), ("A", T[2], "Gas", None, None)],
        "area_display_name string, ts timestamp, production_type string, generation_mw double, consumption_mw double",
    )
    load = spark.createDataFrame([("A", T[0], 100.0), ("A", T[2], 0.0), ("B", T[0], None)], "area_display_name string, ts timestamp, load_mw double")
    flows = spark.createDataFrame([("B", "A", T[0], 30.0), ("A", "B", T[0], 5.0)], "out_area_name string, in_area_name string, ts timestamp, flow_mw double")
    rows = {r.ts: tuple(r)[2:] for r in quality.energy_balance(generation, load, flows).collect()}
    # B has neither load nor generation, so only A's two hours are there: 90 + 30 - 10 - 5 - 100 = 5.
    assert rows == {T[0]: (90.0, 10.0, 30.0, 5.0, 100.0, 5.0, 5.0, 0), T[2]: (None, None, None, None, 0.0, None, None, 2)}


def test_unit_coverage_compares_only_shared_hours(spark):
    units = spark.createDataFrame(
        [("u1", "X", "Gas", T[0], 10.0), ("u1", "X", "Gas", T[1], 20.0), ("u2", "X", "Gas", T[0], 5.0), ("u3", "X", "Gas", T[2], 7.0), ("u3", "X", None, T[2], 7.0)],
        "unit_code string, map_code string, production_type string, ts timestamp, generation_mw double",
    )
    areas = spark.createDataFrame([("X", "Gas", T[0], 40.0), ("X", None, T[2], 0.0)], "map_code string, production_type string, ts timestamp, generation_mw double")
    rows = {(r.production_type, r.month): tuple(r)[3:] for r in quality.unit_coverage(units, areas).collect()}
    assert rows == {
        ("Gas", date(2025, 11, 1)): (1, 2, 20.0, 40.0, 50.0),
        ("Gas", date(2025, 12, 1)): (0, 0, None, None, None),
        (None, date(2025, 12, 1)): (1, 1, 7.0, 0.0, None),
    }


def test_revisions_compare_first_and_last_version(spark):
    rows = spark.createDataFrame(
        [("A", 1, 0, 5.0), ("A", 1, 0, 8.0), ("A", 1, 0, None), ("A", 1, 2, 9.0), ("A", 1, 4, 2.0), ("A", 2, 0, 1.0), ("A", 2, 6, None), ("A", 3, 0, 3.0), ("A", 3, 0, 3.0)],
        "area string, key int, hour int, value double",
    ).withColumn("update_time", F.timestamp_seconds(F.col("hour") * 3600))
    report = quality.revision_report(rows, ["area", "key"], "value", F.col("area")).collect()
    # Key 1 moves from 8 to 2 within 4 hours, key 2 is withdrawn after 6, key 3 is never revised.
    assert [tuple(r) for r in report] == [("A", 3, 2, 1, 6.0, 6.0, 5.0, 6.0)]
