"""Hand-sized cases for the operators, including awkward rows (NULLs, repeats, DST days, absent rows)."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridlens.functions import parse_number, wall_to_utc
from gridlens.operators import gapfill, market, reshape, revisions
from gridlens.operators.gapfill import FillOptions, SeriesSpec
from gridlens.sources.auction import auction_intervals
from gridlens.sources.extracts import prune_files

UTC = timezone.utc
SPEC = SeriesSpec("ts", ("area",), ("value",))
T0 = datetime(2026, 1, 1)


def series(spark, values, hours=None, extra=None):
    hours = hours if hours is not None else list(range(len(values)))
    rows = [("DE", T0 + timedelta(hours=h), None if v is None else float(v)) for h, v in zip(hours, values)]
    return spark.createDataFrame(rows, "area string, ts timestamp, value double")


def by_hour(df, col="value"):
    return {int((r.ts - T0).total_seconds() // 3600): r for r in df.collect()}


@pytest.mark.parametrize(
    "text, expected",
    [("1.234,5", 1234.5), ("1,5", 1.5), ("1.234", 1.234), (" 3,20 ", 3.2), ("-3,20", -3.2), ("-", None), ("1d", None),
     ("nan", None), ("NULL", None), ("", None), (None, None), ("1 234,5", 1234.5)],
)
def test_parse_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number(F.col("t")).alias("v")).first().v
    assert got == (pytest.approx(expected) if expected is not None else None)


def test_wall_times_on_both_clock_changes(spark):
    rows = [(datetime(2025, 10, 26, 2, 30),), (datetime(2025, 3, 30, 2, 30),), (datetime(2025, 6, 1, 12, 0),)]
    df = spark.createDataFrame(rows, "w timestamp")
    out = df.select(
        wall_to_utc(F.col("w")).alias("first"),
        wall_to_utc(F.col("w"), ambiguous="second").alias("second"),
        wall_to_utc(F.col("w"), ambiguous="null").alias("amb_null"),
    ).collect()
    assert out[0].first == datetime(2025, 10, 26, 0, 30) and out[0].second == datetime(2025, 10, 26, 1, 30)
    assert out[0].amb_null is None
    assert out[1].first == datetime(2025, 3, 30, 1, 0)
    assert out[2].first == datetime(2025, 6, 1, 10, 0)


def test_auction_labels_on_clock_change_days(spark):
    rows = [
        ("f1", "h", date(2025, 10, 26), "DE", "Prices", "Hour 3A Q1", "1,5"),
        ("f1", "h", date(2025, 10, 26), "DE", "Prices", "Hour 3B Q1", "2,5"),
        ("f1", "h", date(2025, 10, 26), "DE", "Prices", "Hour 3B Q1", "2,5"),
        ("f1", "h", date(2025, 3, 30), "DE", "Prices", "Hour 3 Q1", "9"),
        ("f1", "h", date(2025, 11, 3), "DE", "Prices", "Hour 3B Q1", "9"),
        ("f1", "h", date(2025, 11, 3), "DE", "Prices", "Hour 3B", "9"),
        ("f1", "h", date(2025, 11, 3), "DE", "Prices", "Hour 1 Q2", "1.234,5"),
    ]
    cells = spark.createDataFrame(rows, "source_file string, header_line string, delivery_date date, market_area string, metric string, label string, value_text string")
    out = {r.start: r.value for r in auction_intervals(cells).collect()}
    assert out == {datetime(2025, 10, 26, 0, 0): 1.5, datetime(2025, 10, 26, 1, 0): 2.5, datetime(2025, 11, 2, 23, 15): 1234.5}


def test_step_inference(spark):
    steps = gapfill.infer_steps(series(spark, [0, 1, 2, 5], hours=[0, 1, 2, 5]), SPEC).collect()
    assert steps[0].step_seconds == 3600


def test_linear_fill_short_gap(spark):
    out = by_hour(gapfill.fill_linear(series(spark, [0, 1, None, None, 4, 5, 6, 7]), SPEC, max_gap=4))
    assert out[2].value == pytest.approx(2.0) and out[3].value == pytest.approx(3.0)
    assert out[2].filled_columns == "value" and out[1].filled_columns == ""


def test_absent_rows_are_created_and_filled(spark):
    hours = [0, 1, 2, 5, 6, 7]
    out = gapfill.fill_linear(series(spark, hours, hours=hours), SPEC, max_gap=4)
    rows = by_hour(out)
    assert len(rows) == 8
    assert rows[3].created_row and rows[4].created_row
    assert rows[3].value == pytest.approx(3.0) and rows[4].value == pytest.approx(4.0)


def test_long_gap_stays(spark):
    values = [float(i) for i in range(10)]
    for i in range(2, 6):
        values[i] = None
    out = by_hour(gapfill.fill_linear(series(spark, values), SPEC, max_gap=3))
    assert all(out[i].value is None for i in range(2, 6))


def test_two_columns_are_filled_independently(spark):
    rows = []
    for i in range(8):
        g = None if i == 2 else float(i)
        c = None if i in (4, 5) else float(10 + i)
        rows.append(("DE", T0 + timedelta(hours=i), g, c))
    df = spark.createDataFrame(rows, "area string, ts timestamp, gen double, cons double")
    spec = SeriesSpec("ts", ("area",), ("gen", "cons"))
    out = by_hour(gapfill.fill_linear(df, spec, max_gap=4))
    assert out[2].gen == pytest.approx(2.0) and out[2].filled_columns == "gen"
    assert out[4].cons == pytest.approx(14.0) and out[5].filled_columns == "cons"


def test_previous_period_fill(spark):
    values = [float(i) for i in range(48)]
    values[30] = None
    out = by_hour(gapfill.fill_previous_period(series(spark, values), SPEC, "value", FillOptions(max_gap=2)))
    assert out[30].value == pytest.approx(6.0) and out[30].filled


def test_series_with_two_rows_passes_through(spark):
    out = gapfill.fill_linear(series(spark, [1, None], hours=[0, 5]), SPEC).collect()
    assert len(out) == 2 and not any(r.created_row for r in out)


def test_holdout_on_a_ramp_has_zero_error(spark):
    truth = series(spark, list(range(72)))
    filled = gapfill.holdout_fill(truth, SPEC, "value", T0 + timedelta(hours=24), 6)
    score = gapfill.score_holdout(filled, SPEC, 6).first()
    assert score.compared == 6 and score.passed
    assert score.mae == pytest.approx(0.0) and score.max_error == pytest.approx(0.0)


def test_holdout_longer_than_series_is_rejected(spark):
    truth = series(spark, list(range(72)))
    filled = gapfill.holdout_fill(truth, SPEC, "value", T0 + timedelta(hours=24), 200)
    assert filled.count() == 0


PRICE_SCHEMA = "ts timestamp, area string, seq string, price double, update_time timestamp"
KEYS = ["ts", "area", "seq"]


def prices(spark, rows):
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def test_upsert_is_idempotent_and_newest_null_wins(spark):
    t = datetime(2025, 11, 1)
    batch = prices(spark, [
        (t, "DE", None, 10.0, datetime(2025, 10, 31)),
        (t, "DE", None, None, datetime(2025, 11, 2)),
        (t, "DE", "1", 5.0, datetime(2025, 10, 31)),
        (t, "DE", "1", 5.0, datetime(2025, 10, 31)),
    ])
    empty = spark.createDataFrame([], PRICE_SCHEMA)
    once = revisions.load_batch(empty, batch, KEYS)
    twice = revisions.load_batch(once, batch, KEYS)
    rows = sorted(once.collect(), key=lambda r: (r.seq is None, r.seq))
    assert len(rows) == 2
    assert rows[1].seq is None and rows[1].price is None
    def key(r):
        return (r.seq or "", r.price is None, r.price or 0.0)

    assert sorted(twice.collect(), key=key) == sorted(once.collect(), key=key)


def test_split_increment_against_empty_and_filled_target(spark):
    batch = prices(spark, [(datetime(2025, 11, 2), "DE", "1", 1.0, datetime(2025, 11, 3)), (datetime(2025, 10, 2), "DE", "1", 2.0, datetime(2025, 11, 3))])
    empty = spark.createDataFrame([], PRICE_SCHEMA)
    assert {r.change for r in revisions.split_increment(batch, empty).collect()} == {"insert"}
    target = prices(spark, [(datetime(2025, 11, 1), "DE", "1", 0.0, datetime(2025, 11, 1))])
    out = {r.ts: r.change for r in revisions.split_increment(batch, target).collect()}
    assert out == {datetime(2025, 11, 2): "insert", datetime(2025, 10, 2): "update"}


def test_delivery_intervals_use_next_start_and_median_step(spark):
    rows = [(datetime(2025, 12, 31, 23, 0), "s", 12.5), (datetime(2025, 12, 31, 23, 15), "s", 13.75)]
    df = spark.createDataFrame(rows, "ts timestamp, series string, price double")
    out = sorted(reshape.delivery_intervals(df, ["series"]).collect(), key=lambda r: r.start)
    assert out[0].end == datetime(2025, 12, 31, 23, 15)
    assert out[1].end == datetime(2025, 12, 31, 23, 30)


def test_melt_series_drops_nulls(spark):
    df = spark.createDataFrame([(T0, 50000.0, 49900.0), (T0 + timedelta(hours=1), 51000.0, None)], "ts timestamp, fc double, act double")
    out = reshape.melt_series(df, ["ts"], {"fc": "forecast", "act": "actual"})
    assert out.count() == 3


@pytest.mark.parametrize("months, start", [(1, datetime(2026, 4, 30, 22, 0)), (3, datetime(2026, 2, 28, 23, 0))])
def test_package_window_starts_at_local_month_start(spark, months, start):
    now = datetime(2026, 5, 7, 10, 15, tzinfo=UTC)
    files = spark.createDataFrame(
        [(f"Prices_{start.year}_{start.month + 1:02d}.csv",), ("Prices_2026_01.csv",), ("Static.csv",)], "source_file string"
    )
    out = {r.source_file: r.keep for r in prune_files(files, now, months).collect()}
    assert out["Static.csv"] is True
    assert out[f"Prices_{start.year}_{start.month + 1:02d}.csv"] is True
    assert out["Prices_2026_01.csv"] is False


def test_negative_blocks_break_at_a_missing_slot(spark):
    base = datetime(2025, 11, 2, 10, 0)
    slots = [(0, -1.0), (1, -2.0), (3, -1.0), (4, -3.0), (5, -0.5), (6, 0.0), (7, -4.0)]
    rows = [("A", base + timedelta(minutes=15 * k), p) for k, p in slots]
    da = spark.createDataFrame(rows, "area_display_name string, ts timestamp, price double")
    r = market.negative_blocks(da).first()
    assert r.blocks == 3 and r.longest_block_hours == 0.75 and r.longest_block_start == base + timedelta(minutes=45)
