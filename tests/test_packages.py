"""Typed reads of tab-separated package files written from the stored tables."""

import os

from pyspark.sql import functions as F

from gridlens.sources.feeds import package_column, read_packages, read_table
from tests.frames import assert_same_rows

SOURCE_HEADERS = {
    "instance_code": "InstanceCode", "ts": "DateTime(UTC)", "resolution_code": "ResolutionCode", "area_code": "AreaCode",
    "area_display_name": "AreaDisplayName", "area_type_code": "AreaTypeCode", "map_code": "MapCode", "contract_type": "ContractType",
    "sequence": "Sequence", "price": "Price[Currency/MWh]", "currency": "Currency", "update_time": "UpdateTime(UTC)", "source_file": "SourceFile",
}


def test_header_names():
    assert package_column("AreaDisplayName") == "area_display_name"
    assert package_column("Price[Currency/MWh]") == "price"
    assert package_column("DateTime(UTC)") == "ts"


def test_price_package_round_trip(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = read_table(spark, root, "price_rows")
    out = str(tmp_path / "packages")
    renamed = table.select(*[F.col(c).alias(SOURCE_HEADERS[c]) for c in table.columns])
    renamed = renamed.withColumn("DateTime(UTC)", F.date_format("DateTime(UTC)", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    renamed = renamed.withColumn("UpdateTime(UTC)", F.date_format("UpdateTime(UTC)", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    renamed.write.option("sep", "\t").option("header", True).csv(out)
    back = read_packages(spark, out, table.schema)
    assert_same_rows(back.toPandas(), table.toPandas())


def test_rows_name_their_file_and_load_time(spark, tmp_path):
    (tmp_path / "2025_10.csv").write_text("AreaCode\tFlow[MW]\nA\t1.5\n")
    (tmp_path / "2025_11.csv").write_text("Flow[MW]\tAreaCode\nn/a\tB\n2\tC\n")
    schema = spark.createDataFrame([], "area_code string, source_file string, flow_mw double").schema
    rows = read_packages(spark, str(tmp_path), schema, provenance=True).collect()
    assert sorted((r.area_code, r.flow_mw, r.source_file) for r in rows) == [("A", 1.5, "2025_10.csv"), ("B", None, "2025_11.csv"), ("C", 2.0, "2025_11.csv")]
    assert len({r.loaded_at for r in rows}) == 1 and rows[0].loaded_at is not None
