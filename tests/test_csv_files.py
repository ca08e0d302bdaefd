"""CSV files: values that come back as they were, and the readers of delivered files. All values
are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from airmesh.catalog import JOBS
from airmesh.sources import csv, tables

AWKWARD = [None, "", " ", " lead", "trail ", "a,b", 'q"uo"te', '"', '""', "back\\slash", "end\\", '\\"', "\n", "a\r\nb", "\r", "é漢", "#c", "\t", '",\n"']


def test_exported_values_come_back(spark, tmp_path):
    rows = [(i, text, float("nan") if i == 3 else i / 7, text) for i, text in enumerate(AWKWARD)]
    table = spark.createDataFrame(rows, "id bigint, a string, d double, b string")
    csv.export_table(table, str(tmp_path / "t.csv"))
    back = csv.read_exported(spark, str(tmp_path / "t.csv"), table.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))
    with pytest.raises(Exception, match="header|CSV"):
        csv.read_exported(spark, str(tmp_path / "t.csv"), T.StructType(table.schema.fields[::-1])).collect()


def test_delivered_files_become_tables(spark, tmp_path):
    (tmp_path / "airports.csv").write_text('id,name,city,country,extra\n1,"Bay, North",X,Italy,e\n2, "Hill ""B""" ,\\N,Canada,e\n3,C,Y,Italy,e\nx,D,Z,Italy,e\n')
    (tmp_path / "airlines.csv").write_text("name,airline_id\nAirways International,7\n")
    (tmp_path / "routes.csv").write_text("dst_airport_id,src_airport_id,stops,airline\n2,1,0,AA\n1,2,0,AA\n3,2,none,AA\n")
    folder = str(tmp_path / "tables")
    csv.import_tables(spark, str(tmp_path), folder)
    airports = tables.airports(spark, folder)
    assert airports.schema == tables.AIRPORT_SCHEMA
    assert {(r.id, r.name, r.city) for r in airports.collect()} == {(1, "Bay, North", "X"), (2, 'Hill "B"', None), (3, "C", "Y"), (None, "D", "Z")}
    assert {tuple(r) for r in JOBS["valid_route_edges"](spark, folder).collect()} == {(1, 2, 0), (2, 1, 0)}


def test_other_dialects(spark, tmp_path):
    path = os.path.join(tmp_path, "raw.csv")
    (tmp_path / "raw.csv").write_text('id,name,country\n1,"Bay, North",Italy\n')
    assert [tuple(r) for r in csv.read_raw_csv(spark, path).collect()] == [(1, '"Bay', ' North"')]
    named = csv.read_headerless(spark, path, ["id", "name", "country", "later"], {"id": T.LongType()})
    assert {tuple(r) for r in named.collect()} == {(None, "name", "country", None), (1, "Bay, North", "Italy", None)}
