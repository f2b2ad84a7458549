"""Stored tables: merges by month, replays, and windows replaced in place.  All rows are made up for the tests."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridlens.sources.stored import StoredTable
from tests.test_plans import physical_plan

SCHEMA = "ts timestamp, area string, value double, update_time timestamp"


def at(month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(2025, month, day, hour, tzinfo=timezone.utc)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), spark.createDataFrame([], SCHEMA).schema, ["ts", "area"])


def rows_of(frame):
    return sorted(((r.ts.month, r.ts.day, r.area, r.value) for r in frame.collect()), key=str)


def files_of(table):
    """Data files by month."""
    found = table._stored().select("_month", "_metadata.file_name").distinct().collect()
    return {month: sorted(r.file_name for r in found if r._month == month) for month in {r._month for r in found}}


def test_merging_rewrites_only_months_that_change(spark, table):
    old, new = at(12, 1), at(12, 9)
    first = [(at(10), "A", 1.0, old), (at(11), "A", 2.0, old), (at(11), None, 3.0, new), (at(11), "A", 2.0, old), (None, "A", 9.0, old)]
    assert table.read().count() == 0 and table.watermark() is None
    assert sorted(table.merge(spark.createDataFrame(first, SCHEMA)), key=str) == [202510, 202511, None]
    before = files_of(table)
    late = [(at(11), "A", None, new), (at(10), "A", 7.0, at(9)), (at(12), "A", 4.0, old)]
    assert sorted(table.merge(spark.createDataFrame(late, SCHEMA))) == [202511, 202512]
    after = files_of(table)
    assert after[202510] == before[202510] and after[None] == before[None] and after[202511] != before[202511]
    assert [(r.area, r.value) for r in table.read(at(10), at(12)).orderBy("ts", "area").collect()] == [("A", 1.0), (None, 3.0), ("A", None), ("A", 4.0)]
    assert table.watermark().replace(tzinfo=timezone.utc) == new and table.read().count() == 5
    assert table.merge(spark.createDataFrame(first + late, SCHEMA)) == [] and files_of(table) == after and table.loads().count() == 2
    assert table.merge(spark.createDataFrame([], SCHEMA)) == []


def test_batches_in_any_order_give_the_same_table(spark, tmp_path):
    rows = [(at(10 + i % 3, 1 + i % 5), "AB"[i % 2], float(i), at(9, 1 + i % 7)) for i in range(60)]
    batches = [spark.createDataFrame(rows[i::3], SCHEMA) for i in range(3)]
    results = []
    for name, order in (("a", (0, 1, 2)), ("b", (2, 0, 1)), ("c", (1, 1, 2, 0, 2))):
        table = StoredTable(spark, str(tmp_path / name), batches[0].schema, ["ts", "area"])
        for number in order:
            table.merge(batches[number])
        results.append(rows_of(table.read()))
    assert results[0] == results[1] == results[2] and len(results[0]) == len({r[:3] for r in results[0]})


def test_a_replaced_window_may_end_up_empty(spark, table):
    table.merge(spark.createDataFrame([(at(month, day), area, 1.0, at(9)) for month in (10, 11, 12) for day in (1, 20) for area in "AB"], SCHEMA))
    before = files_of(table)
    doubled = spark.createDataFrame([(at(11), "A", 2.0, at(9))], SCHEMA)
    for _ in range(2):  # a second run changes nothing
        table.replace_window(doubled, F.col("area") == "A", at(11), at(11, 30))
        assert rows_of(table.read(at(11), at(11, 30))) == [(11, 1, "A", 2.0), (11, 1, "B", 1.0), (11, 20, "B", 1.0)]
    table.replace_window(doubled.limit(0), F.lit(True), at(11), at(11, 30))
    assert table.read(at(11), at(11, 30)).count() == 0 and table.read().count() == 8
    assert {m: f for m, f in files_of(table).items() if m != 202511} == {m: f for m, f in before.items() if m != 202511}
    table.merge(spark.createDataFrame([(at(11), "A", 5.0, at(9))], SCHEMA))
    assert rows_of(table.read(at(11), at(11, 30))) == [(11, 1, "A", 5.0)]


def test_a_merge_deals_its_rows_once(spark, table, monkeypatch):
    """The newest rows are written as they were dealt, without a second shuffle."""
    plans, save = [], StoredTable._save
    monkeypatch.setattr(StoredTable, "_save", lambda self, rows: (plans.append(physical_plan(rows)), save(self, rows)))
    table.merge(spark.createDataFrame([(at(3), "A", 1.0, at(4)), (at(3), "A", 2.0, at(5)), (at(4), "B", 3.0, at(5))], SCHEMA))
    assert [plan.count("Exchange") for plan in plans] == [1] and "InMemoryTableScan" not in plans[0]
    assert rows_of(table.read()) == [(3, 1, "A", 2.0), (4, 1, "B", 3.0)]


def test_a_merge_sorts_by_a_number_first(spark, table, monkeypatch):
    """Comparing months and text for every pair of rows would take most of the time."""
    plans, save = [], StoredTable._save
    monkeypatch.setattr(StoredTable, "_save", lambda self, rows: (plans.append(physical_plan(rows)), save(self, rows)))
    rows = [(at(3, day), area, float(day), at(4, day)) for day in (1, 2) for area in ("A", "B", None)] + [(None, "A", 9.0, at(4)), (at(3), "A", 5.0, at(5))]
    table.merge(spark.createDataFrame(rows, SCHEMA))
    assert "Sort [_place" in plans[0] and table.read().count() == 7
    assert table.read(at(3), at(3)).where("area = 'A'").first().value == 5.0
