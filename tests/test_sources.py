"""Readers on small files written here, with awkward rows on purpose."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from almanac.sources import jdbc, text, views


def _write(lines, name="data.txt"):
    d = tempfile.mkdtemp(prefix="src-test-")
    path = os.path.join(d, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return d, path


def test_delimited_by_position_and_inferred(spark):
    _, path = _write(["series_id\tyear\tvalue", "A\t2016\t4.5", "B\t2017\tx", " C \t2018\t "])
    typed = text.read_delimited(spark, path, "series_id string, year int, value double", sep="\t", header=True)
    assert [tuple(r) for r in typed.collect()] == [("A", 2016, 4.5), ("B", 2017, None), ("C", 2018, None)]
    inferred = text.read_delimited(spark, path, None, sep="\t", header=True)
    assert inferred.columns == ["series_id", "year", "value"]
    assert dict(inferred.dtypes)["year"] == "int"


def test_dictionary_schema(spark):
    d = spark.createDataFrame([("area_fips", "Text"), ("wages", "Numeric"), ("odd", "Money")],
                              "field_name string, data_type string")
    schema = text.dictionary_schema(d)
    assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == [
        ("area_fips", "string"), ("wages", "double"), ("odd", "string")]
    assert [f.name for f in text.positional_schema(3, [1]).fields] == ["_c0", "_c1", "_c2"]


def test_fixed_width(spark):
    # a full line, a half-blank field, a blank field and a short line
    _, path = _write(["0123456", "01 3456", "01  456", "012"])
    layout = [("a", 1, 2), ("b", 3, 2), ("c", 5, 3)]
    got = [tuple(r) for r in text.read_fixed_width(spark, path, layout).collect()]
    assert got == [(1.0, 23.0, 456.0), (1.0, None, 456.0), (1.0, None, 456.0), (1.0, None, None)]


def test_positional_and_tokenized(spark):
    _, path = _write(["ST1,20170719,TMAX,250,,Q", "ST2,2017,TMIN", "ST3,bad,PRCP,12"])
    fields = {"id": (0, "string"), "date": (1, "int"), "element": (2, "string"), "value": (3, "int")}
    got = [tuple(r) for r in text.read_positional(spark, path, fields).collect()]
    assert got == [("ST1", 20170719, "TMAX", 250), ("ST2", 2017, "TMIN", None), ("ST3", None, "PRCP", 12)]
    _, path = _write(["US1  35.0 -100.5 12.0 FORT  A  B AIRPORT  ", "US2 42 -90 1 X", ""])
    lead = [("id", "string"), ("lat", "double"), ("lon", "double"), ("elev", "double")]
    rows = [tuple(r) for r in text.read_tokenized(spark, path, lead, "name").collect()]
    assert rows == [("US1", 35.0, -100.5, 12.0, "FORT  A  B AIRPORT"), ("US2", 42.0, -90.0, 1.0, "X")]


def test_report_with_preamble(spark):
    _, path = _write(['"Data Source","X",', "", '"name","code","v"', '"Lorem, Republic of","LOR","1.5"',
                      '"Ipsum","IPS",""'])
    got = [tuple(r) for r in text.read_report(spark, path, "name string, code string, v double", 3).collect()]
    assert got == [("Lorem, Republic of", "LOR", 1.5), ("Ipsum", "IPS", None)]


def test_report_keeps_lines_that_look_like_its_preamble(spark):
    # Two made-up reports in one folder; a line of the preamble comes again as data.
    folder = tempfile.mkdtemp(prefix="reports-test-")
    for name in ("a", "b"):
        with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
            fh.write(f'"x","1"\n"title",\n"{name}","2"\n"x","1"\n')
    got = sorted(tuple(r) for r in text.read_report(spark, folder, "k string, v int", 2).collect())
    assert got == [("a", 2), ("b", 2), ("x", 1), ("x", 1)]


def test_yearly_files_and_consolidation(spark):
    base = tempfile.mkdtemp(prefix="yearly-test-")
    for y, rows in [(2016, ["a,1"]), (2017, ["b,2", "c,3"])]:
        with open(os.path.join(base, f"{y}.csv"), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    got = sorted(tuple(r) for r in text.read_yearly(spark, base, "k string, v int").collect())
    assert got == [("a", 1, 2016), ("b", 2, 2017), ("c", 3, 2017)]
    shards = tempfile.mkdtemp(prefix="shards-test-")
    with open(os.path.join(shards, "one.csv"), "w") as fh:
        fh.write("k,v\na,1\nk,v\nb,2\n")
    with open(os.path.join(shards, "two.txt"), "w") as fh:
        fh.write("k,v\nz,9\n")
    out = os.path.join(tempfile.mkdtemp(prefix="out-test-"), "all")
    text.consolidate(spark, shards, out, pattern="*.csv", schema="k string, v int")
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [("a", 1), ("b", 2)]


def test_applicant_rows_and_delete(spark):
    rows = jdbc.generated_applicants(spark, 50, start_id=10, seed=3)
    again = jdbc.generated_applicants(spark, 50, start_id=10, seed=3).repartition(4)
    assert sorted(rows.collect()) == sorted(again.collect())
    assert rows.where(F.col("accepted").isin("Y", "N")).count() == 50
    # made-up applicants: one real name, one test name and one unknown name
    people = spark.createDataFrame([("Ada", "Y"), ("Person-3", "N"), (None, "Y")], "full_name string, accepted string")
    kept = jdbc.delete_where(people, jdbc.test_rows())
    assert sorted(r.full_name or "" for r in kept.collect()) == ["", "Ada"]


def test_views(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    first = views.sql(spark, "SELECT k FROM a WHERE v = 'y'", a=a)
    second = views.sql(spark, "SELECT k * 10 AS k FROM first", first=first)
    assert [r.k for r in second.collect()] == [20]
