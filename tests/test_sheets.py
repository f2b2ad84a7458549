"""Operator-sheet reshapers on hand-made rows (all values are made up for the tests)."""

from datetime import datetime

import pytest

from gridlens.operators import gas, sheets
from gridlens.plans import networks


def test_grid_by_postcode_lowest_current_band(spark):
    rows = [("g1", 10115, "MS", datetime(2020, 1, 1), None), ("g1", 80331, "MS", datetime(2020, 1, 1), None),
            ("g1", 500, "NS", datetime(2020, 1, 1), datetime(2021, 1, 1)), ("g1", 99999, "NS", datetime(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "grid_id string, postcode int, voltage string, valid_from timestamp, valid_to timestamp")
    out = {(r.grid_id, r.voltage): r.postcode_band for r in sheets.grid_by_postcode(df, datetime(2026, 1, 1)).collect()}
    assert out == {("g1", "MS"): 10, ("g1", "NS"): 99}


def test_melt_grid_values(spark):
    df = spark.createDataFrame([("TSO", datetime(2026, 1, 1), datetime(2026, 1, 1, 0, 15), "1.234,5", "-", "2,5")],
                               "operator string, start timestamp, end timestamp, `Zone A [MW]` string, `Zone A positive [MW]` string, `Zone B negative [MW]` string")
    rows = {(r.area, r.direction): r.value for r in sheets.melt_grid_values(df, ["operator"]).collect()}
    assert rows == {("Zone A", None): 1234.5, ("Zone B", "negative"): 2.5}


def test_power_curves_interpolate_and_drop_dead_speeds(spark):
    rows = [("t1", float(v), p) for v, p in [(0, 0.0), (1, 0.0), (2, 10.0), (3, None), (4, 80.0), (5, 150.0), (6, -5.0)]]
    rows += [("t2", float(v), 0.0) for v in range(7)]
    df = spark.createDataFrame(rows, "turbine string, wind_speed double, power double")
    out = {(r.turbine, r.wind_speed): r.power for r in sheets.power_curves(df).collect()}
    assert (("t1", 0.0) in out) is False and (("t1", 6.0) in out) is False
    assert 10.0 < out[("t1", 3.0)] < 80.0
    assert out[("t2", 3.0)] == 0.0


def test_gas_flows_with_firm_capacity_and_temperature(spark):
    def hour(h, day=1):
        return datetime(2026, 1, day, h)

    rows = [("Physical Flow", hour(0), 10.0), ("Physical Flow", hour(1), None), ("Allocation", hour(1), 12.0), ("Firm Technical", hour(0), 40.0), ("Firm Technical", hour(5), 50.0), ("Physical Flow", hour(6), 20.0), ("Physical Flow", hour(7, 4), 20.0)]
    flows = spark.createDataFrame([(*r, "P", "entry", "op", "Operator", "DE") for r in rows], "indicator string, period_from timestamp, value_kwh_h double, point_label string, direction string, operator_key string, operator_label string, country_code string")
    weather = spark.createDataFrame([("DE", datetime(2025, 12, 31, 22, 30), 3.0), ("DE", hour(1), None), ("DE", hour(3), 1.0), ("DE", hour(3), 2.0)], "country_code string, ts timestamp, temperature_c double")
    found = {(r.hour.day, r.hour.hour): (r.flow_kwh_h, r.allocation_kwh_h, r.firm_kwh_h, r.use_pct, r.temperature_c) for r in gas.gas_flows(flows, weather).collect()}
    assert found == {(1, 0): (10.0, None, 40.0, 25.0, 3.0), (1, 1): (None, 12.0, 40.0, None, 3.0), (1, 6): (20.0, None, 50.0, 40.0, 1.5), (4, 7): (20.0, None, None, None, None)}


def test_sheets_of_two_layouts_share_one_plan(spark):
    schema = "sheet_id string, day_text string, from_text string, to_text string, zone string, category string, data_type string, unit string, status string, headers array<string>, cells array<string>"
    line = ("a", "30.06.2026", "23:45", "00:00", "CET", "Reserve", "x", "MW", None, ["Velka (MW, positiv)", "Velka (MW, negativ)", "Other"], ["1.234,5", "-", "7"])
    rows = [line, line, ("b", "", "00:00", "01:00", "UTC", "Price", "x", "EUR", None, ["Zone (EUR/MWh)"], ["-2,5"]), ("b", "01.01.2026", "00:00", "01:00", "UTC", "Price", "x", "EUR", None, ["Zone (EUR/MWh)", "Next"], [None, "1d"])]
    found = {(r.sheet_id, r.area, r.direction, r.start, r.end, r.value) for r in sheets.melt_sheet_cells(spark.createDataFrame(rows, schema)).collect()}
    span = (datetime(2026, 6, 30, 21, 45), datetime(2026, 6, 30, 22))
    assert found == {("a", "Velka", "positive", *span, 1234.5), ("a", "Other", None, *span, 7.0), ("b", "Zone", None, None, None, -2.5)}


def test_storage_inventory(spark):
    rows = [(None, "2026-01-02", "S1", "1.234,5", "2"), ("2026-01-03", None, " ", "3", "-"), (None, None, "S3", "1", "1")]
    df = spark.createDataFrame(rows, "gasDayStart string, gasDayStartedOn string, code string, gasInStorage string, injection string")
    out = sorted(sheets.storage_inventory(df, ["gasDayStart", "gasDayStartedOn"], ["code"], ["gasInStorage", "injection"]).collect(), key=lambda r: r.day)
    assert [(str(r.day), r.code, r.gasInStorage, r.injection) for r in out] == [("2026-01-02", "S1", 1234.5, 2.0), ("2026-01-03", None, 3.0, None)]


def test_power_features(spark):
    rows = [(1, "node", 50.0, 8.0, None, {"power": "substation", "name": "A"}),
            (2, "way", None, None, {"lat": 50.5, "lon": 8.5}, {"power": "plant", "voltage": "110000"}),
            (3, "node", 60.0, 8.0, None, {"power": "substation"}), (4, "node", 50.0, 8.0, None, {"power": "pole"})]
    df = spark.createDataFrame(rows, "id long, type string, lat double, lon double, center struct<lat:double,lon:double>, tags map<string,string>")
    out = {r.id: r for r in sheets.power_features(df, (7.0, 49.0, 9.0, 51.0), ["substation", "plant"]).collect()}
    assert set(out) == {1, 2} and out[2].lat == 50.5 and out[2].voltage == "110000"


def test_building_typology(spark):
    rows = [("a.xlsx", 1, "DE", "SFH", "1949-1957", "DE.N.SFH.03.Gen.001.001"), ("a.xlsx", 2, None, None, "...-1859", "DE.N.SFH.03.Gen.002.001"),
            ("a.xlsx", 3, None, "MFH", "2016-...", "DE.N.MFH.10.Gen.001.002"), ("b.xlsx", 4, None, None, "1960-1969", "AT.N.SFH.04.Gen.001.001")]
    df = spark.createDataFrame(rows, "sheet string, row int, country string, building_type string, construction_period string, variant_code string")
    out = {r.row: r for r in sheets.building_typology(df, "row", ["country", "building_type"], sheet_cols=["sheet"]).collect()}
    assert out[4].country is None
    assert out[2].country == "DE" and out[2].building_type == "SFH" and out[3].country == "DE"
    assert (out[1].renovation_code, out[1].heating_code, out[1].year_from, out[1].year_to) == ("001", "001", 1949, 1957)
    assert (out[2].year_from, out[2].year_to) == (None, 1859) and (out[3].year_from, out[3].year_to) == (2016, None)


def test_parking_sessions(spark):
    rows = [("s/Garage1_2026.csv", "short", datetime(2026, 1, 1, 8, 0), datetime(2026, 1, 1, 9, 30, 59)),
            ("s/Garage1_2026.csv", "odd", datetime(2026, 1, 1, 8, 0), datetime(2026, 1, 1, 8, 5)),
            ("s/Garage1_2026.csv", "short", datetime(2026, 1, 1, 8, 0), None)]
    df = spark.createDataFrame(rows, "source_file string, ticket_type string, entry_time timestamp, exit_time timestamp")
    tickets = spark.createDataFrame([("short", "short_term")], "ticket_type string, ticket_class string")
    out = sorted(sheets.parking_sessions(df, tickets).collect(), key=lambda r: r.duration_min)
    assert [(r["class"], r.duration_min, r.site) for r in out] == [("other", 5, "Garage1"), ("short_term", 90, "Garage1")]


def test_jobs_over_the_tables(spark, small_root, odd_root):
    """The jobs keep every measured hour, cell and day of the tables."""
    for root in (small_root, odd_root):
        gas_rows, days = networks.gas_flows(spark, root), networks.storage_inventory(spark, root)
        raw = spark.read.parquet(f"{root}/gas_rows.parquet").where("indicator <> 'Firm Technical'")
        assert gas_rows.count() == raw.select("point_label", "direction", "operator_key", "period_from").distinct().count()
        assert gas_rows.where("firm_kwh_h is not null and temperature_c is not null and flow_kwh_h is not null").count() > 0
        assert days.where("day is null").count() == 0 and days.count() == days.select("platform", "scope", "code", "name", "day").distinct().count() > 0
        ratios = networks.allocation_ratio(spark, root)
        assert ratios.where("latest").count() == ratios.select("out_area", "in_area", "contract").distinct().count() > 0
        assert networks.melt_grid_values(spark, root).where("start is not null and end > start").count() > 0
