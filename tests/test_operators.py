"""Table operators against brute-force Python versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random

from shelfwise.operators.dedupe import keep_latest
from shelfwise.operators.quality import non_negative, not_before, quarantine, required
from shelfwise.operators.temporal import point_in_time_join
from shelfwise.operators.versioning import repair_versions


def _ts(day: int, sec: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, seconds=sec)


def test_keep_latest_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = rng.choice(["a", "b", "c", "d", None])
        updated = rng.choice([None, _ts(rng.randint(0, 5))])
        rows.append((key, updated, rng.randint(0, 3)))
    # a hot key holding a third of the rows, with exact duplicates
    rows += [("hot", _ts(1), 1)] * 150 + [("hot", _ts(2), 0), ("hot", _ts(2), 0)]
    df = spark.createDataFrame(rows, "k string, record_updated_at timestamp, v int")
    got = [tuple(r) for r in keep_latest(df, ["k"]).collect()]

    def order(r):
        # newest first with NULL last, then the value ascending
        return (r[1] is None, -(r[1].timestamp() if r[1] else 0), r[2])

    expected = []
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        expected.append(min(group, key=order))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_point_in_time_join_matches_brute_force(spark):
    dim_rows = [
        ("p1", _ts(0), _ts(10), 1),
        ("p1", _ts(10), None, 2),
        ("p2", _ts(0), _ts(5), 3),
        ("p2", _ts(3), _ts(8), 4),  # overlaps the version before it
        ("p3", _ts(5), _ts(6), 5),
    ]
    fact_rows = [
        (1, "p1", _ts(0)),
        (2, "p1", _ts(9, 86399)),
        (3, "p1", _ts(10)),
        (4, "p2", _ts(4)),
        (5, "p2", _ts(9)),
        (6, "p3", _ts(1)),
        (7, None, _ts(1)),
        (8, "p1", None),
        (9, "zz", _ts(1)),
    ]
    dim = spark.createDataFrame(dim_rows, "sku string, effective_from timestamp, effective_to timestamp, product_sk int")
    fact = spark.createDataFrame(fact_rows, "id int, sku string, at timestamp")
    got = [(r.id, r.product_sk) for r in point_in_time_join(fact, dim, "sku", "at").collect()]
    expected = []
    for fid, sku, at in fact_rows:
        hits = [
            sk
            for k, start, end, sk in dim_rows
            if sku is not None and at is not None and k == sku and start <= at and (end is None or at < end)
        ]
        expected += [(fid, sk) for sk in hits] or [(fid, None)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_quarantine_keeps_every_row_and_names_first_failure(spark):
    df = spark.createDataFrame(
        [(1, 5, _ts(1), _ts(2)), (2, -1, _ts(1), _ts(2)), (3, -1, _ts(3), _ts(2)), (None, 0, _ts(1), None)],
        "id int, qty int, placed timestamp, shipped timestamp",
    )
    rules = [required("id", "MISSING_ID"), non_negative("qty", "NEGATIVE_QTY"), not_before("shipped", "placed", "SHIP_BEFORE_ORDER")]
    out = {r.id: (r.is_valid_record, r.exception_reason) for r in quarantine(df, rules).collect()}
    assert out == {
        1: (True, None),
        2: (False, "NEGATIVE_QTY"),
        3: (False, "NEGATIVE_QTY"),
        None: (False, "MISSING_ID"),
    }


def test_repair_versions_closes_overlaps(spark):
    rows = [
        ("s1", _ts(0), _ts(10), True, _ts(0)),
        ("s1", _ts(5), None, True, _ts(1)),
        ("s1", _ts(5), None, False, _ts(0)),  # older copy of the same version
        ("s2", None, None, True, _ts(0)),
        ("s3", _ts(4), _ts(2), True, _ts(0)),
    ]
    df = spark.createDataFrame(
        rows, "k string, effective_from timestamp, effective_to timestamp, is_current boolean, record_updated_at timestamp"
    )
    out = {
        (r.k, r.effective_from): (r.effective_to, r.is_current, r.scd_status)
        for r in repair_versions(df, ["k"]).collect()
    }
    assert out == {
        ("s1", _ts(0)): (_ts(5) - dt.timedelta(seconds=1), False, "OVERLAP"),
        ("s1", _ts(5)): (None, True, "OK"),
        ("s2", None): (None, True, "MISSING_START_DATE"),
        ("s3", _ts(4)): (_ts(2), True, "END_BEFORE_START"),
    }


def test_keep_latest_sorts_by_a_number_first(spark):
    df = spark.createDataFrame([("order-1", _ts(1)), ("order-2", _ts(1))], "k string, record_updated_at timestamp")
    plan = keep_latest(df, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(k" in plan
