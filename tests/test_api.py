"""API page operators against a plain-Python reading of the same pages."""

from __future__ import annotations

import json

import pytest

from precinct import jobs
from tests.oracle import duck_rows


def _pages(data_dir):
    cols, rows = duck_rows(data_dir, "SELECT * FROM api_pages")
    seen, pages = set(), []
    for r in rows:
        p = dict(zip(cols, r))
        if p["fetch_id"] in seen:
            continue
        seen.add(p["fetch_id"])
        pages.append(p)
    return pages


def _parse(p):
    """The list of records of an accepted page, or None when the page is rejected."""
    if p["http_status"] != 200 or p["body"] is None:
        return None
    try:
        value = json.loads(p["body"])
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def _expected_records(pages):
    out = {}
    for p in pages:
        recs = _parse(p)
        if recs is None:
            continue
        for i, rec in enumerate(recs):
            out[(p["fetch_id"], i)] = {k: _text(v) for k, v in rec.items()}
    return out


def _runs(pages):
    runs = {}
    for p in pages:
        runs.setdefault(p["run_id"], []).append(p)
    summary = {}
    for run_id, ps in runs.items():
        ps.sort(key=lambda p: p["page_offset"])
        limit = ps[0]["page_limit"]
        parsed = [_parse(p) for p in ps]
        offsets_ok = [p["page_offset"] for p in ps] == [i * limit for i in range(len(ps))]
        counts_ok = all(r is not None for r in parsed) and all(
            len(r) == limit for r in parsed[:-1]) and len(parsed[-1]) < limit
        complete = offsets_ok and counts_ok and all(p["page_limit"] == limit for p in ps)
        failure = "none"
        if not complete:
            failure = "incomplete"
            for p, r in zip(ps, parsed):
                if r is None:
                    failure = ("no_response" if p["http_status"] is None else
                               "http_error" if p["http_status"] != 200 else "bad_body")
                    break
        summary[run_id] = dict(
            window_start=ps[0]["window_start"], pages=len(ps),
            records=sum(len(r) for r in parsed if r is not None),
            started_at=min(p["fetched_at"] for p in ps), ended_at=max(p["fetched_at"] for p in ps),
            complete=complete, failure=failure, parsed=list(zip(ps, parsed)))
    return summary


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_page_scan_and_flatten(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = _expected_records(_pages(data_dir))
    got = {(r.fetch_id, r.record_index): r.record
           for r in jobs.json_page_scan(spark, data_dir).collect()}
    assert got == expected
    flat = jobs.union_key_flatten(spark, data_dir)
    keys = sorted({k for rec in expected.values() for k in rec})
    assert flat.columns == ["fetch_id", "record_index", *keys]
    for r in flat.collect():
        rec = expected[(r.fetch_id, r.record_index)]
        assert all(r[k] == rec.get(k) for k in keys)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_run_health_and_latest_complete(spark, request, which):
    data_dir = request.getfixturevalue(which)
    runs = _runs(_pages(data_dir))
    got = {r.run_id: r for r in jobs.extract_run_health(spark, data_dir).collect()}
    assert set(got) == set(runs)
    for run_id, want in runs.items():
        r = got[run_id]
        assert (r.pages, r.records, r.complete, r.failure, r.started_at, r.ended_at) == (
            want["pages"], want["records"], want["complete"], want["failure"],
            want["started_at"], want["ended_at"])
    latest = {r.window_start: r for r in jobs.latest_complete_extract(spark, data_dir).collect()}
    windows = {}
    for run_id, s in runs.items():
        windows.setdefault(s["window_start"], []).append((run_id, s))
    for w, rs in windows.items():
        complete = [(s["ended_at"], run_id) for run_id, s in rs if s["complete"]]
        if not complete:
            assert w not in latest
            continue
        _, best = max(complete)
        assert latest[w].run_id == best
        assert latest[w].failed_runs == sum(not s["complete"] for _, s in rs)
        assert latest[w].records == runs[best]["records"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_late_records(spark, request, which):
    data_dir = request.getfixturevalue(which)
    runs = _runs(_pages(data_dir))
    expected = {}
    for w in {s["window_start"] for s in runs.values()}:
        rs = [(rid, s) for rid, s in runs.items() if s["window_start"] == w]
        complete = [(s["ended_at"], rid) for rid, s in rs if s["complete"]]
        if not complete:
            continue
        at, best = max(complete)
        earlier = [s for rid, s in rs if s["ended_at"] < at]
        if not earlier:
            continue
        old = {rec.get("id") for s in earlier for _, recs in s["parsed"] if recs for rec in recs}
        for p, recs in runs[best]["parsed"]:
            for rec in recs:
                i = rec.get("id")
                if i is not None and i not in old and (w, i) not in expected:
                    expected[(w, i)] = (rec.get("date"), rec.get("updated_on"))
    got = {(r.window_start, r.id): (r.date, r.updated_on)
           for r in jobs.extract_late_records(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_run_health_and_latest_match_sql(spark, request, which):
    from precinct.sources import api
    from tests.oracle import assert_same_rows
    data_dir = request.getfixturevalue(which)
    assert_same_rows(jobs.extract_run_health(spark, data_dir), data_dir, api.RUN_HEALTH_SQL)
    assert_same_rows(jobs.latest_complete_extract(spark, data_dir), data_dir,
                     api.LATEST_COMPLETE_SQL)
