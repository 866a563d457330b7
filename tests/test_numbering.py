"""Ranks of keys that hold most rows."""

from __future__ import annotations

import datetime as dt
import random

from tallyspark.operators.numbering import newest_first_ranks


def dense_ranks(rows, order):
    values = sorted({order(r) for r in rows}, reverse=True)
    return {v: i + 1 for i, v in enumerate(values)}


def test_ranks_of_a_hot_null_key(spark):
    rng = random.Random(3)
    moment = dt.datetime(2020, 1, 1)
    rows = [(None if rng.random() < .9 else rng.choice("ab"), rng.choice("xy"), None if rng.random() < .1 else
             moment + dt.timedelta(days=rng.randint(0, 20), hours=rng.randint(0, 3)), rng.random() < .3, i) for i in range(1500)]
    table = spark.createDataFrame(rows, "client string, family string, time timestamp_ntz, special boolean, id int")
    ranked = newest_first_ranks(table, ["client", "family"], "time", {"newest": None, "special_first": "special"})
    groups = {}
    for row in rows:
        groups.setdefault(row[:2], []).append(row)
    want = {}
    for group in groups.values():
        date = lambda r: (r[2] is not None, r[2] or moment)
        plain, special = dense_ranks(group, date), dense_ranks(group, lambda r: (r[3], *date(r)))
        want |= {r[4]: (plain[date(r)], special[(r[3], *date(r))]) for r in group}
    assert {r.id: (r.newest, r.special_first) for r in ranked.collect()} == want
    # Windows see distinct times only, never the rows themselves.
    for below in ranked._jdf.queryExecution().optimizedPlan().toString().split("Window [")[1:]:
        assert "Aggregate [" in below.split("LogicalRDD")[0]
