"""Unit reports on a few readings made up for the tests, with results worked out by hand."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from gridlens.operators.units import outage_output, unit_operations


def at(month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, month, day, hour, minute, tzinfo=timezone.utc)


def test_monthly_figures_look_back_over_the_month(spark):
    readings = [
        ("U", "Z", at(10, 31, 22), 0.0, 100.0, "PT60M"), ("U", "Z", at(10, 31, 23), None, 100.0, "PT60M"),
        ("U", "Z", at(11, 1, 0), 50.0, 100.0, "PT60M"), ("U", "Z", at(11, 1, 1), 30.0, None, "PT60M"), ("U", "Z", at(11, 1, 2), -4.0, 100.0, "PT15M"), ("U", "Z", at(11, 1, 3), 8.0, 100.0, "PT30M"),
        ("V", "none", at(11, 1, 0), 5.0, None, "PT60M"),
    ]
    frame = spark.createDataFrame(readings, "unit_code string, area_display_name string, ts timestamp, generation_mw double, installed_mw double, resolution_code string")
    slots = [("Z", at(11, 1, 0), 10.0), ("Z", at(11, 1, 0, 45), 30.0), ("Z", at(11, 1, 2), -8.0), ("Z", at(11, 1, 2, 15), 999.0), ("Z", at(11, 1, 3, 15), 6.0), ("Z", at(11, 1, 3, 30), 999.0)]
    found = {(r.unit_code, r.month.month): r for r in unit_operations(frame, spark.createDataFrame(slots, "area_display_name string, ts timestamp, price double")).collect()}
    october, november, other = found["U", 10], found["U", 11], found["V", 11]
    assert (october.energy_mwh, october.running_hours, october.starts, october.revenue_eur) == (0.0, 0.0, 0, None)
    assert (november.energy_mwh, november.running_hours, november.starts) == (50 + 30 - 1 + 4, 2.5, 2)
    assert november.capacity_factor == (50 - 1 + 4) / (100 + 25 + 50)
    assert november.revenue_eur == 50 * 20 + -1 * -8 + 4 * 6  # the reading at 01:00 has no price
    assert (other.starts, other.capacity_factor, other.revenue_eur) == (0, None, None)


def test_outages_meet_the_output_of_their_time(spark):
    readings = [("U", at(10, 1 + d, h), float(d), "PT60M") for d in range(30) for h in (0, 12)] + [("U", at(10, 3, 6), None, "PT60M")]
    frame = spark.createDataFrame(readings, "unit_code string, ts timestamp, generation_mw double, resolution_code string")
    outages = [
        ("a", 1, "U", at(10, 2), at(10, 4), "Active", 1.5), ("b", 1, "U", at(10, 20), None, "Active", None), ("c", 1, "U", at(10, 2), at(10, 9), "Active", 0.0), ("c", 2, "U", at(10, 2), at(10, 9), "Cancelled", 0.0),
        ("d", 1, "W", at(1, 2), None, "Active", 5.0), ("e", 1, "U", at(2, 1), at(3, 1), "Active", 5.0), (None, 1, "U", at(9, 1), at(10, 1, 12), "Active", 0.0),
    ]
    rows = spark.createDataFrame(outages, "instance_code string, version int, asset_code string, start_series timestamp, end_series timestamp, status string, available_mw double")
    rows = rows.withColumn("type", F.lit("Forced")).withColumn("update_time", F.col("start_series"))
    found = {r.instance_code: tuple(r)[6:] for r in outage_output(rows.unionByName(rows), frame).collect()}
    assert found == {
        "a": (4.0, 1.5, 2.0, 2.0, 1.0), "b": (22.0, 24.0, 29.0, None, None), "d": (0.0, None, None, 0.0, 0.0), "e": (0.0, None, None, 0.0, 0.0), None: (1.0, 0.0, 0.0, 0.0, 0.0),
    }
