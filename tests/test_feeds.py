"""Feed-line jobs against a plain Python parser written independently, character by character,
on the stored lines and on hand-made edge cases."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import types as T

from airmesh.catalog import JOBS
from airmesh.compare import as_multiset, diff, normalise
from airmesh.operators import feeds
from airmesh.plans import feeds as feed_jobs
from airmesh.sources.tables import FEED_LINE_SCHEMA
from conftest import data_folder

WIDTH = {"airports": 14, "airlines": 8, "routes": 9}
HEADER = {"airports": "id", "airlines": "airline_id", "routes": "airline"}
INTS = {"airports": {0: "bigint", 8: "int"}, "airlines": {0: "bigint"},
        "routes": {1: "bigint", 3: "bigint", 5: "bigint", 7: "int"}}
DECS = {"airports": {6, 7, 9}, "airlines": set(), "routes": set()}
LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}


def tokenize(s):
    """Fields as (quoted, text) pairs, or None when a quote never closes or text follows it."""
    out, i, n = [], 0, len(s)
    while True:
        while i < n and s[i] == " ":
            i += 1
        if i < n and s[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if s[i] == '"':
                    if i + 1 < n and s[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(s[i])
                i += 1
            while i < n and s[i] == " ":
                i += 1
            out.append((True, "".join(buf)))
            if i >= n:
                return out
            if s[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and s[j] not in ',"':
                j += 1
            if j < n and s[j] == '"':
                return None
            out.append((False, s[i:j].rstrip(" ")))
            if j >= n:
                return out
            i = j + 1


def value(field):
    quoted, text = field
    if quoted:
        return text
    return None if text in ("", "\\N") else text


def number(text, kind):
    if text is None:
        return None
    if kind == "double":
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
            return None
        return float(text)
    if not re.fullmatch(r"[+-]?\d+", text):
        return None
    v = int(text)
    return v if -LIMITS[kind] <= v < LIMITS[kind] else None


def classify(file_name, line):
    layout = file_name.split("-")[0]
    s = line[1:] if line.startswith("﻿") else line
    s = s[:-1] if s.endswith("\r") else s
    first = s.split(",")[0].strip("".join(chr(c) for c in range(33)))
    if len(first) >= 2 and first[0] == '"' and first[-1] == '"':
        first = first[1:-1]
    if s.strip("".join(chr(c) for c in range(33))) == "" or s.startswith("#") or first == HEADER[layout]:
        return layout, "skipped", None, None
    fields = tokenize(s)
    if fields is None:
        return layout, "rejected", "unbalanced_quote", None
    vals = [value(f) for f in fields]
    if len(vals) != WIDTH[layout]:
        return layout, "rejected", "field_count", vals
    for i, kind in INTS[layout].items():
        if vals[i] is not None and number(vals[i], kind) is None:
            return layout, "rejected", "bad_number", vals
    for i in DECS[layout]:
        if vals[i] is not None and number(vals[i], "double") is None:
            return layout, "rejected", "bad_number", vals
    return layout, "accepted", None, vals


def expected_typed(rows, layout):
    out = []
    for file_name, line_no, line in rows:
        lay, status, _, vals = classify(file_name, line)
        if lay != layout or status != "accepted":
            continue
        typed = []
        for i, v in enumerate(vals):
            kind = INTS[layout].get(i) or ("double" if i in DECS[layout] else None)
            typed.append(number(v, kind) if kind else v)
        out.append((file_name, line_no, *typed))
    return out


# Hand-made lines exercising each rule; the names and codes are invented for the test.
EDGE_LINES = [
    ("airports-0000009.dat", 1, "﻿id,name,city,country,iata,icao,latitude,longitude,altitude,timezone,dst,tz,ztype,source"),
    ("airports-0000009.dat", 2, '7,"Alpha, North","A","Aland","AAA","AAAA",1.5,2.5,10,1,"E","Reg/A","airport","user"\r'),
    ("airports-0000009.dat", 3, '  8 , "Beta ""B""" , "", "Aland",\\N,,1e1,-2.,\\N,-0.5,"E","Reg/B","airport","user"'),
    ("airports-0000009.dat", 4, '9,"Gamma","C","Aland","CCC","CCCC",1.5.1,2,3,1,"E","Reg/C","airport","user"'),
    ("airports-0000009.dat", 5, '1.5,"Delta","D","Aland","DDD","DDDD",1,2,3,1,"E","Reg/D","airport","user"'),
    ("airports-0000009.dat", 6, '10,"Eps'),
    ("airports-0000009.dat", 7, "   "),
    ("airports-0000009.dat", 8, "#10,commented"),
    ("airports-0000009.dat", 9, '11,"Zeta","Z","Aland","ZZZ","ZZZZ",1,2,99999999999,1,"E","Reg/Z","airport","user",extra'),
    ("airports-0000009.dat", 10, '12,"Eta","E","Aland","EEE","EEEE",1,2,99999999999,1,"E","Reg/E","airport","user"'),
    ("routes-0000010.dat", 1, 'AA,5,AAA,7,BBB,8,,0,A1 B2'),
    ("routes-0000010.dat", 2, 'AA,\\N,AAA,7,BBB,\\N,Y,1,'),
    ("airlines-0000011.dat", 1, '3,"Air ""Q""",\\N,"Q1","QQQ","QUE","Aland","Y"'),
    ("airlines-0000011.dat", 2, ''),
]


@pytest.fixture(scope="module")
def edge_lines(spark):
    return spark.createDataFrame(EDGE_LINES, FEED_LINE_SCHEMA)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("layout", ["airports", "airlines", "routes"])
def test_typed_rows_match_python_parser(spark, folder, layout):
    job = {"airports": feed_jobs.parse_airport_lines, "airlines": feed_jobs.parse_airline_lines,
           "routes": feed_jobs.parse_route_lines}[layout]
    got = job(spark, data_folder(folder)).collect()
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_folder(folder), "feed_lines.parquet")).collect()]
    assert not diff(got, expected_typed(rows, layout))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rejections_and_summary_match_python_parser(spark, folder):
    path = data_folder(folder)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(path, "feed_lines.parquet")).collect()]
    want = []
    for file_name, line_no, line in rows:
        layout, status, reason, _ = classify(file_name, line)
        if status == "rejected":
            want.append((file_name, line_no, layout, line, reason))
    assert not diff(feed_jobs.rejected_feed_lines(spark, path).collect(), want)


def test_edge_lines(spark, edge_lines):
    classified = feeds.classify(edge_lines)
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in classified.collect()}
    for file_name, line_no, line in EDGE_LINES:
        _, status, reason, _ = classify(file_name, line)
        assert got[(file_name, line_no)] == (status, reason), (line_no, line)
    for layout in WIDTH:
        assert not diff(feeds.typed_rows(classified, layout).collect(), expected_typed(EDGE_LINES, layout))
    beta = feeds.typed_rows(classified, "airports").filter("line_no = 3").first()
    assert beta.name == 'Beta "B"' and beta.city == "" and beta.iata is None and beta.latitude == 10.0


def test_load_writes_tables_once(spark, edge_lines, scratch_dir, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    edge_lines.write.parquet(str(folder / "feed_lines.parquet"))
    out = os.path.join(scratch_dir, "network-load")
    first = feed_jobs.load_route_network(spark, str(folder), out_dir=out).collect()
    counts = {t: spark.read.parquet(os.path.join(out, t)).count() for t in ("airports", "routes", "airlines", "quarantine")}
    again = feed_jobs.load_route_network(spark, str(folder), out_dir=out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    for t, n in counts.items():
        assert spark.read.parquet(os.path.join(out, t)).count() == n
    for r in first:
        assert r.n_skipped + r.n_accepted + r.n_rejected == r.n_lines


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_split_trim_and_raw_dialect(spark, folder):
    path = data_folder(folder)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(path, "feed_lines.parquet")).collect()]
    ctl = "".join(chr(c) for c in range(33))
    want = [(f, n, [p.strip(ctl) for p in line.split(",")]) for f, n, line in rows]
    assert not diff(feed_jobs.split_trim_lines(spark, path).collect(), want)
    raw = []
    for f, n, line in rows:
        if not f.startswith("airports-"):
            continue
        body = line[:-1] if line.endswith("\r") else line
        pieces = body.split(",")
        if body == "" or (n == 1 and pieces[0].lstrip("﻿") == "id"):
            continue
        raw.append((f, n, len(pieces), pieces[1] if len(pieces) > 1 else None, pieces[3] if len(pieces) > 3 else None))
    assert not diff(feed_jobs.raw_dialect_airport_lines(spark, path).collect(), raw)


def test_lenient_numbers(spark, edge_lines):
    got = {r.line_no: r for r in feeds.lenient_numbers(feeds.classify(edge_lines)).collect()}
    assert got[5].id is None and got[4].latitude is None and got[9].altitude is None
    assert got[3].id == 8 and got[3].longitude == -2.0
    assert 6 not in got and 7 not in got and 1 not in got


def test_headerless_files(spark, tmp_path):
    # Invented file contents for the test.
    lines = [("airports-0000020.dat", 1, '5,"Kappa","K","Aland","KKK","KKKK",1,2,3,1,"E","Reg/K","airport","user"'),
             ("airports-0000020.dat", 2, '6,"Lambda","L","Aland","LLL","LLLL",1,2,3,1,"E","Reg/L","airport","user"'),
             ("airports-0000021.dat", 1, "id,name,city,country,iata,icao,latitude,longitude,altitude,timezone,dst,tz,ztype,source"),
             ("airports-0000021.dat", 2, '7,"Mu","M","Aland","MMM","MMMM",1,2,3,1,"E","Reg/M","airport","user"')]
    folder = tmp_path / "t"
    folder.mkdir()
    spark.createDataFrame(lines, FEED_LINE_SCHEMA).write.parquet(str(folder / "feed_lines.parquet"))
    got = feed_jobs.headerless_airport_lines(spark, str(folder)).collect()
    assert sorted((r.file_name, r.line_no, r.id, r.name) for r in got) == [
        ("airports-0000020.dat", 1, 5, "Kappa"), ("airports-0000020.dat", 2, 6, "Lambda")]


def test_only_lines_of_headerless_files_are_split(spark, tmp_path, monkeypatch):
    # Invented file contents for the test.
    rest = ',"Nu","N","Aland","NNN","NNNN",1,2,3,1,"E","Reg/N","airport","user"'
    lines = [("airports-1.dat", 1, "id,name"), ("airports-1.dat", 2, f"1{rest}"), ("airports-2.dat", 1, None), ("airports-2.dat", 2, f"2{rest}"),
             ("airports-3.dat", 1, f"3{rest}"), ("airports-3.dat", 1, f"3{rest}"), ("airports-3.dat", 2, "x,y"), ("routes-4.dat", 1, f"4{rest}"), (None, 1, f"5{rest}")]
    spark.createDataFrame(lines, FEED_LINE_SCHEMA).write.parquet(str(tmp_path / "feed_lines.parquet"))
    split, classify = [], feeds.classify
    monkeypatch.setattr(feeds, "classify", lambda df: split.append(df) or classify(df))
    got = feed_jobs.headerless_airport_lines(spark, str(tmp_path)).collect()
    place = ("Nu", "N", "Aland")
    assert not diff(got, [("airports-2.dat", 1, None, None, None, None), ("airports-2.dat", 2, 2, *place), *[("airports-3.dat", 1, 3, *place)] * 2])
    assert {r.file_name for r in split[0].collect()} == {"airports-2.dat", "airports-3.dat"}


def test_schema_types(spark):
    df = feed_jobs.parse_route_lines(spark, data_folder("sf0.001"))
    types = {f.name: f.dataType for f in df.schema.fields}
    assert isinstance(types["stops"], T.IntegerType) and isinstance(types["airline_id"], T.LongType)


def test_a_line_is_not_split_for_each_number_in_it(spark, edge_lines):
    for layout in feeds.LAYOUTS:
        rows = feeds.typed_rows(feeds.classify(edge_lines), layout)
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") <= 5


def test_lines_without_text_have_no_values(spark):
    lines = spark.createDataFrame([("airports-1.dat", 1, None), ("airports-1.dat", 2, ""), (None, 3, "5,x")], FEED_LINE_SCHEMA)
    rows = feeds.typed_rows(feeds.classify(lines), "airports").collect()
    assert [tuple(r) for r in rows] == [("airports-1.dat", 1, *[None] * 14)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_airports_replace_current_rows(spark, folder):
    path = data_folder(folder)
    delivered = {}
    for r in sorted(JOBS["parse_airport_lines"](spark, path).collect(), key=lambda r: (r.file_name, r.line_no)):
        if r.id is not None:
            delivered[r.id] = normalise(tuple(r)[2:])
    current = {r.id: normalise(tuple(r)) for r in JOBS["canonical_airports"](spark, path).collect()}
    want = {}
    for key in delivered.keys() | current.keys():
        if key not in delivered:
            change = "kept"
        elif key not in current:
            change = "new"
        else:
            change = "same" if delivered[key] == current[key] else "changed"
        want[key] = (*delivered.get(key, current.get(key)), change)
    rows = JOBS["merge_delivered_airports"](spark, path).collect()
    assert len(rows) == len(want) and {r.id: normalise(tuple(r)) for r in rows} == want
    assert {"new", "kept"} <= {r.change for r in rows}


def test_merged_airports_stay_in_one_table(spark, tmp_path):
    folder, out = data_folder("odd"), str(tmp_path)
    first = as_multiset(feed_jobs.merge_delivered_airports(spark, folder, out_dir=out).collect())
    again = as_multiset(feed_jobs.merge_delivered_airports(spark, folder, out_dir=out).collect())
    assert first and first == again
