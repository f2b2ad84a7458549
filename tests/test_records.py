"""Values of the border matrix, measures, archived records and flagged stretches."""

import hashlib
import json
import random
from datetime import date, datetime, timedelta

from gridlens.operators import borders, reshape
from gridlens.operators.artefacts import flag_artefacts
from gridlens.operators.gapfill import SeriesSpec
from gridlens.sources.extracts import archive_raw

START = datetime(2025, 11, 1)


def test_border_matrix_has_a_column_for_every_pair(spark):
    later = START + timedelta(hours=1)
    rows = [(START, "A", "B", 1.0), (START, "A", "B", 3.0), (START, "B", "A", None), (later, "B", "A", 5.0)]
    flows = spark.createDataFrame(rows, "ts timestamp, out_map_code string, in_map_code string, flow_mw double")
    matrix = borders.border_matrix(flows, flows)
    assert matrix.columns == ["ts", "A-B", "B-A"]
    assert sorted(tuple(r) for r in matrix.collect()) == [(START, 2.0, None), (later, None, 5.0)]


def test_numbers_become_measures_and_text_the_dimension(spark):
    rows = [("r1", "soon", "2025-11-01", "north", " ", 1.5, 2), ("r2", None, None, None, "x", None, 3)]
    records = spark.createDataFrame(rows, "id string, planned string, day string, region string, kind string, price double, count int")
    found = reshape.melt_measures(records, ["planned", "day"], reserved=["id"]).collect()
    assert sorted(tuple(r) for r in found if r.id == "r1") == [("r1", START, "region=north", "count", 2.0), ("r1", START, "region=north", "price", 1.5)]
    assert [tuple(r) for r in found if r.id == "r2"] == [("r2", None, "kind=x", "count", 3.0)]


def test_archived_records_parse_back_and_have_stable_keys(spark):
    rows = [("i1", 2.0, None, 'say "é"'), ("i1", 2.0, None, 'say "é"'), (None, None, "a|b", "")]
    records = spark.createDataFrame(rows, "name string, version double, asset string, note string")
    found = archive_raw(records, ["name", "version", "asset"], carry=["name"], key_casts={"version": "bigint"}).collect()
    assert sorted(r.record_key for r in found) == sorted(hashlib.sha256(k.encode()).hexdigest() for k in ("i1|2|", "i1|2|", "||a|b"))
    wanted = [json.dumps(dict(zip(("asset", "name", "note", "version"), (r[2], r[0], r[3], r[1]))), separators=(",", ":"), ensure_ascii=False) for r in rows]
    assert sorted(r.raw_json for r in found) == sorted(wanted)


def test_lines_and_frozen_levels_are_flagged_but_not_nights(spark):
    random.seed(4)
    values = [random.uniform(50, 100) for _ in range(120)]
    values[20:40] = [10.0 + 3 * n for n in range(20)]  # a straight line
    values[60:75] = [80.0] * 15  # a frozen level
    values[90:105] = [0.0] * 15  # a solar night
    rows = [("s", START + timedelta(hours=n), v) for n, v in enumerate(values)]
    series = spark.createDataFrame(rows, "name string, ts timestamp, mw double")
    found = flag_artefacts(series, SeriesSpec("ts", ("name",), ("mw",)), "mw").collect()
    # The score belongs to the middle of seven points, so three points at each end are open.
    hours = sorted(((r.start - START) // timedelta(hours=1), (r.end - START) // timedelta(hours=1), r.points) for r in found)
    assert hours == [(23, 36, 14), (63, 71, 9)]


def test_region_columns_become_rows_with_a_month_start(spark):
    rows = [("2025", "02", "1.5", None, "x"), ("2025", "13", "9", "9", "x"), ("2024", " 12", "-", "-3", "x")]
    sheet = spark.createDataFrame(rows, ["Jahr", "Monat", " Brandenburg/Berlin", "Saarland ", " "])
    found = sorted(tuple(r) for r in reshape.melt_regions(sheet, "Jahr", "Monat").collect())
    assert found == [(date(2024, 12, 1), "Saarland", -3.0), (date(2025, 2, 1), "Brandenburg/Berlin", 1.5)]
