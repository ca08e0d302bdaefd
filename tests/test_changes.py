"""Change-feed jobs against plain Python over the same rows, and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airmesh.compare import diff
from airmesh.plans import changes as change_jobs
from airmesh.streaming import changes as streams
from conftest import data_folder

UTC = dt.timezone.utc


def feed_rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(os.path.join(folder, "route_changes.parquet")).collect()]


def expected_decisions(rows, as_of=None):
    seen = {}
    for r in rows:
        seen[r["change_id"]] = r
    best = {}
    for r in seen.values():
        key = (r["airline_id"], r["src_airport_id"], r["dst_airport_id"])
        if None in key:
            continue
        if as_of is not None and r["changed_at"] > as_of:
            continue
        rank = (r["changed_at"], r["change_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    out = []
    for key, (_, r) in best.items():
        present = r["op"] != "drop"
        out.append((*key, present, r["change_id"], r["changed_at"],
                    r["codeshare"] if present else None, r["stops"] if present else None,
                    r["equipment"] if present else None))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_apply_route_changes(spark, folder, scratch_dir):
    path = data_folder(folder)
    out = os.path.join(scratch_dir, f"apply-{folder}")
    got = change_jobs.apply_route_changes(spark, path, out_dir=out).collect()
    rows = feed_rows(spark, path)
    assert not diff(got, expected_decisions(rows))
    again = change_jobs.apply_route_changes(spark, path, out_dir=out).collect()
    assert not diff(got, again)
    current = spark.read.parquet(os.path.join(out, "current_routes"))
    assert not current.filter("airline is null or src_airport is null or dst_airport is null").count()
    decided = {(r[0], r[1], r[2]): r[3] for r in expected_decisions(rows)}
    routes = spark.read.parquet(os.path.join(path, "routes.parquet")).collect()
    untouched = sum(1 for r in routes if (r.airline_id, r.src_airport_id, r.dst_airport_id) not in decided)
    assert current.count() == untouched + sum(1 for p in decided.values() if p)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert quarantine == len({r["change_id"] for r in rows
                              if None in (r["airline_id"], r["src_airport_id"], r["dst_airport_id"])})


def test_route_state_as_of(spark):
    path = data_folder("odd")
    moment = dt.datetime(2026, 7, 1, tzinfo=UTC).astimezone().replace(tzinfo=None)
    rows = feed_rows(spark, path)
    want = [r[:6] for r in expected_decisions(rows, as_of=moment)]
    assert not diff(change_jobs.route_state_as_of(spark, path).collect(), want)


FEED_ARROW = pa.schema([
    ("change_id", pa.int64()), ("changed_at", pa.timestamp("us", tz="UTC")),
    ("received_at", pa.timestamp("us", tz="UTC")), ("op", pa.string()), ("airline_id", pa.int64()),
    ("src_airport_id", pa.int64()), ("dst_airport_id", pa.int64()), ("codeshare", pa.string()),
    ("stops", pa.int32()), ("equipment", pa.string())])


def _deliver(rows, landing, name):
    local = [{**r, "changed_at": r["changed_at"].astimezone(UTC), "received_at": r["received_at"].astimezone(UTC)}
             for r in rows]
    table = pa.Table.from_pylist(local, schema=FEED_ARROW)
    pq.write_table(table, os.path.join(landing, name))


def expected_daily(rows):
    seen = {r["change_id"]: r for r in rows}
    counts = {}
    for r in seen.values():
        key = (r["changed_at"].astimezone(UTC).date(), r["op"])
        late = (r["received_at"] - r["changed_at"]) > dt.timedelta(hours=24)
        n, k = counts.get(key, (0, 0))
        counts[key] = (n + 1, k + int(late))
    return [(d, op, n, k) for (d, op), (n, k) in counts.items()]


def expected_totals(rows):
    seen = {r["change_id"]: r for r in rows}
    out = {}
    for r in seen.values():
        if r["airline_id"] is None:
            continue
        a, u, d, last = out.get(r["airline_id"], (0, 0, 0, None))
        a += r["op"] == "add"
        u += r["op"] == "update"
        d += r["op"] == "drop"
        last = r["changed_at"] if last is None or r["changed_at"] > last else last
        out[r["airline_id"]] = (a, u, d, last)
    return [(k, *v) for k, v in out.items()]


def test_streams_survive_restart(spark, tmp_path):
    rows = sorted(feed_rows(spark, data_folder("odd")), key=lambda r: r["change_id"])
    half = len(rows) // 2
    landing = tmp_path / "landing"
    landing.mkdir()
    work = tmp_path / "work"
    _deliver(rows[:half], str(landing), "part-0001.parquet")
    jobs = {
        "dedup": (streams.dedup_changes, None),
        "daily": (streams.daily_counts, expected_daily),
        "totals": (streams.airline_totals, expected_totals),
    }
    for name, (job, _) in jobs.items():
        job(spark, str(landing), str(work / name / "out"), str(work / name / "ckpt"))
    _deliver(rows[half:], str(landing), "part-0002.parquet")
    for name, (job, expect) in jobs.items():
        got = job(spark, str(landing), str(work / name / "out"), str(work / name / "ckpt"))
        rerun = job(spark, str(landing), str(work / name / "out"), str(work / name / "ckpt"))
        assert not diff(got.collect(), rerun.collect())
        if expect is not None:
            assert not diff(got.collect(), expect(rows)), name
            newest = max((spark.read.parquet(str(v)) for v in (work / name / "out").iterdir() if v.name.startswith("version-")),
                         key=lambda t: t.first().batch_id)
            assert newest.count() == len(expect(rows))
        else:
            ids = [r.change_id for r in got.collect()]
            assert len(ids) == len(set(ids)) == len({r["change_id"] for r in rows})


def test_hourly_counts_close_hours(spark, tmp_path):
    rows = sorted(feed_rows(spark, data_folder("odd")), key=lambda r: r["change_id"])
    landing = tmp_path / "landing"
    landing.mkdir()
    third = len(rows) // 3
    for i, part in enumerate([rows[:third], rows[third:2 * third], rows[2 * third:]]):
        _deliver(part, str(landing), f"part-{i:04d}.parquet")
    got = streams.hourly_counts(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                max_files_per_trigger=1).collect()
    seen = {r["change_id"]: r for r in rows}
    hourly = {}
    for r in seen.values():
        start = r["changed_at"].replace(minute=0, second=0, microsecond=0)
        hourly[start] = hourly.get(start, 0) + 1
    assert got, "closed hours are emitted"
    for r in got:
        assert 0 < r.n_changes <= hourly[r.window_start]
        assert r.window_end - r.window_start == dt.timedelta(hours=1)
