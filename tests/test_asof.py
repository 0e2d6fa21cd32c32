"""The as-of join against a plain search. All rows are made up for the tests."""

import datetime as dt
import random

from forkline.operators.asof import asof_join


def test_asof_join_finds_the_last_value_before(spark):
    pick = random.Random(3)
    at = lambda: dt.datetime(2022, 1, 1) + dt.timedelta(hours=pick.randrange(24 * 12))
    left = [(i, pick.choice([1, 1, 1, 2, 3, None]), pick.choice([at(), at(), None])) for i in range(400)]
    right = [(i, pick.choice([1, 1, 2, 4, None]), at(), pick.choice(["a", "b", None])) for i in range(150)]
    l = spark.createDataFrame(left, "n int, k int, t timestamp_ntz")
    r = spark.createDataFrame(right, "id int, k int, t timestamp_ntz, v string")
    want = []
    for n, k, t in left:
        before = [(rt, i, v) for i, rk, rt, v in right if k is not None and rk == k and t is not None and rt <= t]
        want.append((n, k, t, max(before, key=lambda b: b[:2])[2] if before else None))
    assert sorted(map(tuple, asof_join(l, r, "k", "t", ["v"], "id").collect())) == want
    assert asof_join(l, r.limit(0), "k", "t", ["v"], "id").where("v is null").count() == 400
    assert asof_join(l.limit(0), r, "k", "t", ["v"], "id").count() == 0
