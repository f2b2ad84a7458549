"""The streaming loader must end with the same table as a batch load, and refilled series with the same grid as a batch fill."""

import os
import random
from datetime import datetime, timedelta

import pytest

from gridlens.operators.gapfill import SeriesSpec, fill_linear
from gridlens.sources.stored import StoredTable
from gridlens.streaming.refresh import FillRefresh

START, SPEC = datetime(2026, 1, 1), SeriesSpec("ts", ("area",), ("value",))
SCHEMA = "ts timestamp, area string, value double, update_time timestamp"


def refresher(spark, folder) -> FillRefresh:
    table = StoredTable(spark, f"{folder}/table", spark.createDataFrame([], SCHEMA).schema, ["ts", "area"])
    return FillRefresh(table, str(folder), SPEC, lambda rows: rows.select("ts", "area", "value"), max_gap=6, reach=timedelta(hours=12))


def values(frame) -> dict:
    return {(r.area, int((r.ts - START).total_seconds() // 3600)): (r.value, r.created_row, r.filled_columns) for r in frame.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_refilling_equals_a_batch_fill_in_any_order(spark, tmp_path, seed):
    """Made-up hourly values with holes, over more than a month; late revisions withdraw some of them, also in the middle of gaps."""
    random.seed(seed)
    hours = [h for h in range(900) if random.random() > 0.3 and not 300 < h < 420]
    rows = [(START + timedelta(hours=h), area, random.choice([None, float(h % 24), float(h)]), START) for area in ("A", None) for h in hours]
    rows += [(t, area, random.choice([None, -1.0]), START + timedelta(days=1)) for t, area, _, _ in random.sample(rows, 60)]
    parts = [[r for r in rows if (r[0] - START).days // 13 == part] for part in (2, 0, 1)]
    late = parts[0][::7]
    parts = [[r for r in parts[0] if r not in late], *parts[1:], late]
    refresh = refresher(spark, tmp_path)
    for number, part in enumerate(parts):
        batch = spark.createDataFrame(part, SCHEMA)
        refresh.table.merge(batch)
        refresh.refresh(batch, number)
    refresh.refresh(batch, number)  # a replayed batch changes nothing
    assert values(refresh.read()) == values(fill_linear(refresh.table.read(), SPEC, 6))
