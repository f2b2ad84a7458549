"""The scheduled fill resumes from its ledger, and all fill methods are compared on the same held-out values.  Series are made up for the tests."""

import math
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gridlens.operators import gapfill
from gridlens.operators.fill_jobs import FillTable, fills_of, read_metrics, read_runs, run_fill_job
from gridlens.operators.gapfill import SeriesSpec
from gridlens.plans import feeds, jobs
from gridlens.plans import gapfill as plans
from gridlens.sources.stored import StoredTable

START, SPEC = datetime(2025, 3, 1), SeriesSpec("ts", ("unit",), ("mw",))
SCHEMA = "ts timestamp, unit string, mw double, update_time timestamp"


def hourly(first: int, last: int, update: int, without=()):
    """Daily waves of two units, hour by hour."""
    return [(START + timedelta(hours=h), unit, 100 + 10 * math.sin(h / 24 * 2 * math.pi), START + timedelta(hours=update)) for unit in "UV" for h in range(first, last) if h not in without]


def test_the_second_run_starts_at_the_first_ones_watermark(spark, tmp_path):
    folder = str(tmp_path / "store")
    table = StoredTable(spark, f"{folder}/output", spark.createDataFrame([], SCHEMA).schema, ["ts", "unit"])
    task = FillTable("output", table, SPEC, "mw", lambda rows: rows)
    broken = FillTable("broken", table, SPEC, "mw", lambda rows: rows.select("no such column"))
    day = timedelta(days=1)

    table.merge(spark.createDataFrame(hourly(0, 24 * 75, 2000, without=range(200, 204)), SCHEMA))
    first = {r.table_name: r for r in run_fill_job(spark, [broken, task], folder, "r1", lookback=7 * day).collect()}
    assert (first["output"].status, first["output"].filled_values, first["broken"].status) == ("ok", 8, "failed") and "no such column" in first["broken"].detail
    assert first["output"].watermark == START + timedelta(hours=2000) and first["output"].rows_written == 2 * 24 * 75

    def files():
        return {r.file_name for r in fills_of(spark, folder, task)._stored().where("_month = 202503").select("_metadata.file_name").distinct().collect()}

    march = files()
    table.merge(spark.createDataFrame(hourly(24 * 75, 24 * 80, 3000, without=[1850, 1851]), SCHEMA))
    second = run_fill_job(spark, [task], folder, "r2", lookback=7 * day).first()
    assert second.status == "ok" and second.changed_rows == 2 * (120 - 2) and second.filled_values == 4 and files() == march
    assert second.window_start == START + 68 * day and second.watermark == START + timedelta(hours=3000)
    assert run_fill_job(spark, [task], folder, "r3").first().status == "unchanged"

    filled = fills_of(spark, folder, task).read()
    assert filled.count() == 2 * 24 * 80 and filled.where("mw is null").count() == 0 and filled.where("filled").count() == 12
    metrics = {(r.run_id, r.group_key): (r.missing_before, r.missing_after, r.filled_values) for r in read_metrics(spark, folder).collect()}
    assert metrics == {("r1", "unit=U"): (4, 0, 4), ("r1", "unit=V"): (4, 0, 4), ("r2", "unit=U"): (2, 0, 2), ("r2", "unit=V"): (2, 0, 2)}
    assert read_runs(spark, folder).count() == 4


def test_the_report_tells_of_stored_runs(spark, tmp_path):
    root, store = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "store")
    run = {r.table_name: r for r in jobs.gapfill_job(spark, root, store).collect()}
    assert {r.status for r in run.values()} == {"ok"} and len(run) == 3
    assert {r.status for r in jobs.gapfill_job(spark, root, store).collect()} == {"unchanged"}
    report = {r.table_name: r for r in jobs.fill_quality_report(spark, root, store).collect()}
    assert {name: (r.latest_status, r.run_id, r.filled_values) for name, r in report.items()} == {name: ("unchanged", r.run_id, r.filled_values) for name, r in run.items()}
    assert report["generation"].holdout_points > 0 and report["load"].holdout_points is None


def test_methods_are_compared_on_the_same_values(spark):
    rows = [(START + timedelta(hours=h), unit, float(h) if unit == "line" else float(h % 24)) for unit in ("line", "wave") for h in range(24 * 40)] + [(START, "short", 1.0)]
    truth = spark.createDataFrame(rows, "ts timestamp, unit string, mw double")
    held = gapfill.inject_holdout(truth, SPEC, "mw", START + timedelta(days=20, hours=20), 6)
    grids, faulted = gapfill.fault_grids(held, SPEC, "mw"), SeriesSpec("ts", ("unit", "fault"), ("mw",))
    filled = {"linear": gapfill.linear_fill_column(grids, faulted, "mw", 24), "previous_period": gapfill.fill_previous_period(grids, faulted, "mw"), "none": grids}
    found = {(r.unit, r.fault, r.method): tuple(r)[3:] for r in gapfill.compare_fills(held, filled, SPEC, "mw", 6, ["unit"]).collect()}
    # The wave falls from 23 to 0 among the six values from 20:00 on, between 19 before and 2 after them.
    errors = [abs(19 - 17 * (i + 1) / 7 - (20 + i) % 24) for i in range(6)]
    for fault in ("value_gap", "timestamp_gap"):
        assert found["line", fault, "linear"][:3] == (1, 6, 0) and found["line", fault, "linear"][5] < 1e-9
        assert found["line", fault, "previous_period"] == (1, 6, 0, 24.0, 24.0, 24.0) and found["wave", fault, "previous_period"][3:] == (0.0, 0.0, 0.0)
        assert abs(found["wave", fault, "linear"][3] - sum(errors) / 6) < 1e-9 and abs(found["wave", fault, "linear"][5] - max(errors)) < 1e-9
        assert found["wave", fault, "none"] == (1, 0, 6, None, None, None)
    assert len(found) == 12


def test_the_benchmark_agrees_with_the_scored_holdout(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = {(r.production_type, r.fault, r.method): tuple(r)[3:] for r in plans.fill_method_benchmark(spark, root).collect()}
    scored = plans.holdout_score(spark, root).groupBy("production_type").agg(F.count("*").alias("series"), F.avg("mae").alias("mae"), F.max("max_error").alias("most")).collect()
    assert len(found) == 12 * len(scored) > 0
    for row in scored:
        series, compared, unfilled, mae, _, most = found[row.production_type, "value_gap", "linear"]
        assert (series, compared, unfilled) == (row.series, 6 * row.series, 0) and math.isclose(mae, row.mae, abs_tol=1e-9) and math.isclose(most, row.most, abs_tol=1e-9)
    for (production, fault, method), figures in found.items():
        assert figures[:3] == found[production, "value_gap", method][:3] and all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(figures[3:], found[production, "value_gap", method][3:]))


def test_the_fill_deals_a_large_table_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "TASK_ROWS", 2)
    rows = spark.createDataFrame([(START, f"U{i}", 1.0) for i in range(60)], "ts timestamp, unit_code string, generation_mw double")
    units = jobs._fill_tables(feeds.Feeds(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")), str(tmp_path))[2]
    assert units.prepare(rows).rdd.getNumPartitions() == 30 and units.prepare(rows).count() == 60


def test_anchors_skip_nulls_and_end_at_the_longest_gap(spark):
    grid = spark.range(40).selectExpr("timestamp_seconds(id * 3600) ts", "'U' unit", "id _pos", "true _regular", "if(id in (0, 5, 30, 39), double(id), null) mw")
    rows = gapfill.linear_fill_column(grid, SPEC, "mw", 8)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert [r._pos for r in rows.where("_filled_mw and abs(mw - _pos) < 1e-9").orderBy("_pos").collect()] == [1, 2, 3, 4, *range(31, 39)]
    assert "RowFrame, -8" not in plan and "RowFrame, currentrow$(), 8" not in plan
