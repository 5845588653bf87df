"""Boundary cases of the retention rules, with rows built here."""

from __future__ import annotations

import pytest

from cohortis.operators.events import attribution_rows
from cohortis.operators.retention import event_retention, install_retention, retention_flags
from cohortis.schema import EVENT_SCHEMA

BASE = 1400544000


def record(app="app", ios=None, android=None, udid=None, net=None, site=None, name="open", kind="engagement",
           ann=None, ts=None, d="2014-05-20"):
    return (app, ios, android, udid, net, site, name, kind, ann, ts, None, "c1", d)


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


R1_CASES = [
    ([0], 0),
    ([0, 86400], 0),
    ([0, 86401], 4),
    ([0, 172800], 4),
    ([0, 172801], 2),
    ([0, 259200], 2),
    ([0, 259201], 1),
    ([0, 2592000], 1),
    ([0, 0, 100000, 100001], 4),
    ([0, 200000, 300000], 3),
    ([0, 100000, 300000], 5),
    ([0, 100000, 200000], 6),
    ([300000, 0, 200000, 100000], 7),
]


def test_event_retention_masks(spark):
    rows = []
    for i, (offsets, _) in enumerate(R1_CASES):
        rows += [record(ios=f"dev{i}", ts=str(BASE + o)) for o in offsets]
    got = {r["device_id"]: r["retention_mask"] for r in event_retention(frame(spark, rows)).collect()}
    assert got == {f"dev{i}": mask for i, (_, mask) in enumerate(R1_CASES)}


def test_event_retention_keeps_groups_without_valid_time(spark):
    rows = [record(ios="a", ts=None), record(ios="a", ts="abc"), record(ios="b", ts=" 12 "), record(ios="b", ts=str(BASE))]
    got = {r["device_id"]: r["retention_mask"] for r in event_retention(frame(spark, rows)).collect()}
    assert got == {"a": 0, "b": 1}


I, A = "install", None
R2_CASES = {
    "matched": ([(I, 0, "n1", "s1"), (A, 100000, "n1", "s1"), (A, 200000, "n1", "s1"), (A, 300000, "n1", "s1")], ("n1", "s1", 1, 1, 1)),
    "organic": ([(I, 0, None, None), (A, 100000, None, None)], ("NULL", "NULL", 1, 0, 0)),
    "no_site": ([(I, 0, "n1", None), (A, 200000, "n1", None)], ("n1", "NULL", 0, 1, 0)),
    "edges": ([(I, 0, "n1", "s1"), (A, 172800, "n1", "s1"), (A, 259201, "n1", "s1")], ("n1", "s1", 1, 0, 1)),
    "other_site": ([(I, 0, "n1", "s1"), (A, 100000, "n1", "s2")], None),
    "untagged": ([(I, 0, "n1", "s1"), (A, 100000, None, None)], None),
    "no_install": ([(A, 0, "n1", "s1"), (A, 100000, "n1", "s1")], None),
    "install_only": ([(I, 0, "n1", "s1")], None),
    "early": ([(A, -100000, "n1", "s1"), (I, 0, "n1", "s1"), (A, 86400, "n1", "s1")], None),
    "two_installs": ([(I, 0, "n1", "s1"), (I, 100000, "n1", "s1")], None),
    "reinstall": ([(I, 0, "n1", "s1"), (I, 100000, "n2", "s2"), (A, 200000, "n1", "s1"), (A, 200000, "n2", "s2")], ("n2", "s2", 1, 0, 0)),
    "label_variant": ([(I, 0, "n1", "s1"), ("Install", 100000, "n1", "s1")], ("n1", "s1", 1, 0, 0)),
    "zero_time_install": ([("install", -BASE, "n1", "s1"), (A, 100000 - BASE, "n1", "s1")], None),
}


def r2_rows():
    rows = []
    for case, (events, _) in R2_CASES.items():
        for ann, off, net, site in events:
            rows.append(record(ios=case, net=net, site=site, ann=ann, ts=str(BASE + off)))
    return rows


def test_install_retention_cases(spark):
    got = {
        r["device_id"]: (r["network_id"], r["site_id"], r["day1"], r["day2"], r["day3_plus"])
        for r in install_retention(attribution_rows(frame(spark, r2_rows()))).collect()
    }
    want = {case: out for case, (_, out) in R2_CASES.items() if out is not None}
    assert got == want


def test_retention_flags_keep_unretained_installs(spark):
    flags = retention_flags(attribution_rows(frame(spark, r2_rows()))).collect()
    devices = {r["device_id"] for r in flags}
    assert devices == {c for c, (ev, _) in R2_CASES.items() if any(a == "install" and c != "zero_time_install" for a, *_ in ev)}


@pytest.mark.parametrize(
    "ios,android,udid,expected",
    [("", "a", None, ""), (None, "a", "u", "a"), (None, None, "u", "u"), (None, None, None, "NULL")],
)
def test_device_precedence(spark, ios, android, udid, expected):
    rows = attribution_rows(frame(spark, [record(ios=ios, android=android, udid=udid, ts="1")])).collect()
    assert rows[0]["device_id"] == expected


def test_strict_time_parsing_raises(spark):
    for bad in ("abc", None):
        with pytest.raises(Exception, match="unparsable event time"):
            attribution_rows(frame(spark, [record(ts=bad)]), strict=True).collect()


def test_time_parsing(spark):
    values = ["1400544000", " 1400544000 ", "+5", "-1", "0", "1.4e9", "NaN", "", None, "9223372036854775808", "１７", "123\n", "123\r", "123\u2028"]
    rows = attribution_rows(frame(spark, [record(ts=v) for v in values])).collect()
    assert [r["t"] for r in rows] == [1400544000, 1400544000, 5, -1, 0, *[None] * 9]


def test_first_seen_offset_and_ordered_limit(spark):
    from cohortis.operators.probes import limit_rows
    from cohortis.operators.retention import first_seen_offset

    df = spark.createDataFrame([("a", 5), ("a", 9), ("b", 3), ("b", None)], "k string, t long")
    got = sorted((r["k"], r["t"], r["offset"]) for r in first_seen_offset(df, ["k"]).collect() if r["t"] is not None)
    assert got == [("a", 5, 0), ("a", 9, 4), ("b", 3, 0)]
    assert [r["t"] for r in limit_rows(df.where("t is not null"), 2, ["t"]).collect()] == [3, 5]
