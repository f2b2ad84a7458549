"""Ledger, allocation, adequacy and profile operators on hand-made rows (values are made up for the tests)."""

from datetime import date, datetime, timedelta

from gridlens.operators import ledgers, reshape


def test_allocation_ratio_and_latest(spark):
    rows = [("DE", "FR", "daily", datetime(2026, 1, 1), 50.0, 100.0, 2.0), ("DE", "FR", "daily", datetime(2026, 1, 2), 10.0, 0.0, 4.0)]
    df = spark.createDataFrame(rows, "out_area string, in_area string, contract string, ts timestamp, allocated_mw double, requested_mw double, price double")
    series, latest = ledgers.allocation_ratio(df)
    ratios = {r.ts.day: r.ratio_pct for r in series.collect()}
    assert ratios == {1: 50.0, 2: None}
    assert latest.first().ts == datetime(2026, 1, 2)


def test_adequacy_latest_revision_wins(spark):
    rows = [(2026, "DE", "BZN", 100.0, datetime(2025, 1, 1)), (2026, "DE", "BZN", 80.0, datetime(2025, 6, 1)), (2026, "FR", "BZN", 90.0, datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "year int, area string, area_type string, margin_mw double, update_time timestamp")
    ranking, trend = ledgers.adequacy_margins(df)
    assert {r.area: (r.margin_mw, r.rank) for r in ranking.collect()} == {"FR": (90.0, 1), "DE": (80.0, 2)}
    assert trend.count() == 2


def test_project_pipeline(spark):
    rows = [("P1", "DE", "FR", 500.0, "planned", datetime(2025, 1, 1)), ("P1", "DE", "FR", 700.0, "planned", datetime(2025, 2, 1)),
            ("P2", "DE", "FR", 300.0, "cancelled", datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "project string, out_area string, in_area string, new_ntc_mw double, status string, update_time timestamp")
    current, top, by_status = ledgers.project_pipeline(df)
    assert current.count() == 2
    assert [(r.project, r.new_ntc_mw) for r in top.collect()] == [("P1", 700.0)]
    assert {r.status: r.projects for r in by_status.collect()} == {"planned": 1, "cancelled": 1}


def test_run_statistics_last_runs_only(spark):
    t = datetime(2026, 1, 1)
    rows = [(f"r{i}", "load", t + timedelta(hours=i), t + timedelta(hours=i, seconds=10 + i), "success" if i % 2 else "failed") for i in range(5)]
    rows.append(("r9", "load", t, None, "running"))
    df = spark.createDataFrame(rows, "run_id string, action string, started_at timestamp, finished_at timestamp, status string")
    r = ledgers.run_statistics(df, last=3).first()
    assert (r.samples, r.successes, r.failures, r.latest_duration_s) == (3, 1, 2, 14)


def test_latest_forecast_picks_newest_completed_run(spark):
    runs = spark.createDataFrame([("a", "DE", "completed", datetime(2026, 1, 1)), ("b", "DE", "completed", datetime(2026, 1, 2)), ("c", "DE", "writing", datetime(2026, 1, 3))],
                                 "run_id string, area string, status string, created_at timestamp")
    points = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "run_id string, point double")
    metrics = spark.createDataFrame([("DE", None, datetime(2026, 1, 2), 4.0, 5.0, 0.1), ("DE", date(2026, 1, 1), datetime(2026, 1, 2), 9.0, 9.0, 0.0)],
                                    "area string, target_date date, created_at timestamp, mae double, rmse double, bias double")
    pts, qs, mae, history = ledgers.latest_forecast(runs, points, points, metrics)
    assert [r.point for r in pts.collect()] == [2.0]
    assert mae.first().mae == 4.0 and history.count() == 1


def test_melt_profiles_from_local_midnight(spark):
    lines = spark.createDataFrame([("site1;1,0;2.5;x",)], "value string")
    out = sorted(reshape.melt_profiles(lines, datetime(2026, 1, 1)).collect(), key=lambda r: r.ts)
    assert [r.ts for r in out] == [datetime(2025, 12, 31, 23, 0), datetime(2025, 12, 31, 23, 15), datetime(2025, 12, 31, 23, 30)]
    assert [r.value for r in out] == [None, 2.5, None]


def test_split_capacity_factors(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 1), 0.3, 0.5, 0.1)], "time timestamp, DE_ON double, DE_OFF double, FR double")
    out = {(r.country, r.technology): r.value for r in reshape.split_capacity_factors(df, solar=True).collect()}
    assert out == {("DE", "wind_onshore"): 0.3, ("DE", "wind_offshore"): 0.5, ("FR", "solar"): 0.1}
