"""The hourly refresh: what it reports of each feed, and that a second run finds nothing new."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from gridlens.operators.revisions import dedupe
from gridlens.plans import jobs
from gridlens.plans.feeds import Feeds
from gridlens.sources.feeds import FEEDS


def test_the_hourly_refresh_loads_new_rows_once(spark, tmp_path):
    root, store, since = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "store"), datetime(2025, 12, 1, tzinfo=timezone.utc)
    found = {r.table_name: r for r in jobs.hourly_refresh(spark, root, since, store).collect()}
    assert found.keys() == set(jobs.HOURLY)
    feeds = Feeds(spark, root)
    for name in ("load_rows", "outage_rows"):
        feed, rows, row = FEEDS[name], feeds.raw(name), found[name]
        keys = [F.coalesce(F.col(k).cast("string"), F.lit("~")).alias(k) for k in feed.keys]
        batch, old = rows.where(F.col("update_time") > F.lit(since)), rows.where(F.col("update_time") <= F.lit(since))
        new = batch.select(*keys).distinct().exceptAll(old.select(*keys).distinct().intersect(batch.select(*keys).distinct()))
        span = batch.agg(F.min(feed.time), F.max(feed.time)).first()
        assert (row.batch_rows, row.inserted, row.inserted + row.updated) == (batch.count(), new.count(), batch.select(*keys).distinct().count())
        assert (row.stored_rows, row.changed_from, row.changed_to) == (dedupe(rows, feed.keys).count(), *span) and row.watermark == rows.agg(F.max("update_time")).first()[0]
    assert {(r.action, r.status) for r in jobs.read_steps(spark, store).collect()} == {*((f"load {name}", "success") for name in jobs.HOURLY), ("fill gaps", "success"), ("availability map", "success")}
    again = jobs.hourly_refresh(spark, root, since, store).collect()
    assert all((r.batch_rows, r.inserted, r.updated, r.changed_from) == (0, 0, 0, None) and (r.stored_rows, r.watermark) == (found[r.table_name].stored_rows, found[r.table_name].watermark) for r in again)
