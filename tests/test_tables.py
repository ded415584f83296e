"""Changing tables file by file, and reading deliveries whose columns changed."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.sources import conform, filesets


def test_only_files_with_deleted_rows_are_rewritten(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.range(100).withColumn("flag", F.when(F.col("id") % 3 > 0, F.when(F.col("id") % 3 == 1, "W").otherwise("x")))
    filesets.create_table(rows.repartitionByRange(5, "id"), table)
    before = filesets.current_files(spark, table)
    gone = (F.col("flag") == "W") & (F.col("id") < 20)
    assert filesets.delete_where(spark, table, gone) == 1
    after = filesets.current_files(spark, table)
    assert len(set(before) & set(after)) == len(before) - 1
    left = {r.id for r in filesets.read_files(spark, table).collect()}
    assert left == {i for i in range(100) if i % 3 != 1 or i >= 20}
    assert filesets.delete_where(spark, table, gone) == 0 and filesets.current_files(spark, table) == after
    assert filesets.read_files(spark, table, 0).count() == 100
    filesets.delete_where(spark, table, F.lit(True))
    assert filesets.read_files(spark, table).count() == 0 and filesets.delete_where(spark, table, F.lit(True)) == 0


def test_deliveries_become_one_table(spark):
    schema = StructType.fromDDL("code string, n int, x double")
    deliveries = {
        "same": spark.createDataFrame([("01", 1, 0.5), (None, None, None)], schema),
        "text": spark.createDataFrame([("0.25", "7", ""), ("x", "7.5", "02")], "x string, n string, code string"),
        "wide": spark.createDataFrame([(2**40, "03", True), (5, None, None)], "n long, code string, extra boolean"),
        "parts": spark.createDataFrame([(801.5, "04"), (802.0, "05")], "n double, code string"),
    }
    merged = conform.merge_deliveries(deliveries, schema)
    assert merged.columns == ["code", "n", "x", "lost"]
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([
        ("01", 1, 0.5, None), (None, None, None, None), ("", 7, 0.25, None), ("02", None, None, "n,x"),
        ("03", None, None, "n"), (None, 5, None, None), ("04", None, None, "n"), ("05", 802, None, None)], key=str)
    report = {r.delivery: r for r in conform.delivery_changes(deliveries, schema).collect()}
    assert tuple(report["same"])[1:] == ([], [], [], [], 0)
    assert tuple(report["text"])[1:] == ([], [], ["code", "x"], ["n", "x"], 2)
    assert (report["wide"].added, report["wide"].missing, report["wide"].lost_values) == (["extra"], ["x"], 1)
