"""Regions and gridded weather on hand-made polygons and cells (coordinates are made up for the tests)."""

from datetime import datetime, timedelta

import pytest

from gridlens.operators import geo

POLY_SCHEMA = "region_id string, part int, ring int, points array<struct<lon:double,lat:double>>"


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


@pytest.fixture
def polygons(spark):
    rows = [
        ("outer", 0, 0, square(0, 0, 10, 10)),
        ("outer", 0, 1, square(4, 4, 6, 6)),
        ("outer", 1, 0, square(20, 20, 21, 21)),
        ("inner", 0, 0, square(1, 1, 3, 3)),
    ]
    return spark.createDataFrame([(r, p, g, [{"lon": float(x), "lat": float(y)} for x, y in pts]) for r, p, g, pts in rows], POLY_SCHEMA)


def test_point_cases(spark, polygons):
    pts = spark.createDataFrame(
        [("inside", 8.0, 8.0), ("edge", 10.0, 5.0), ("hole", 5.0, 5.0), ("nested", 2.0, 2.0), ("second_part", 20.5, 20.5), ("nowhere", 50.0, 50.0)],
        "point_id string, lon double, lat double",
    )
    out = {}
    for r in geo.assign_regions(pts, polygons).collect():
        out.setdefault(r.point_id, set()).add(r.region_id)
    assert out["inside"] == {"outer"}
    assert out["edge"] == {None}
    assert out["hole"] == {None}
    assert out["nested"] == {"outer", "inner"}
    assert out["second_part"] == {"outer"}
    assert out["nowhere"] == {None}


def test_regional_means_drop_outside_cells(spark, polygons):
    t = datetime(2026, 1, 1)
    grid = spark.createDataFrame([(t, 8.0, 8.0, 2.0), (t, 9.0, 9.0, 4.0), (t, 50.0, 50.0, 100.0)], "time timestamp, lat double, lon double, t2m double")
    out = {r.region_id: r.t2m for r in geo.regional_means(grid, polygons, ["t2m"]).collect()}
    assert out == {"outer": 3.0}


def test_deaccumulate_per_cell(spark):
    t0 = datetime(2026, 1, 1, 0)
    rows = []
    for cell, base in ((1.001, 0.0), (2.0, 100.0)):
        for h, acc in enumerate([5.0, 10.0, 30.0, 25.0]):
            rows.append((t0 + timedelta(hours=h), cell, cell, base + acc, 3.0, 4.0))
    grid = spark.createDataFrame(rows, "time timestamp, lat double, lon double, ssrd double, u10 double, v10 double")
    out = {(r.lat, r.time.hour): r for r in geo.deaccumulate(grid).collect()}
    assert [out[(1.0, h)].ssrd_hourly for h in range(4)] == [0.0, 5.0, 20.0, 0.0]
    assert [out[(2.0, h)].ssrd_hourly for h in range(4)] == [0.0, 5.0, 20.0, 0.0]
    assert out[(1.0, 1)].wind_speed == 5.0
