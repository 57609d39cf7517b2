"""Reply threads against a plain union of sets."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from oracle import assert_same

from sheaf.operators.threads import connected, reply_threads

FEED = "status_id bigint, in_reply_to_status_id bigint, user struct<id: bigint>, created_at timestamp"


def roots(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("seed", range(3))
def test_components_equal_a_plain_union(spark, seed):
    rng = random.Random(seed)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    links = chain + [(rng.randrange(80), rng.randrange(80)) for _ in range(45)]
    rng.shuffle(links)
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {x: r for x, r in roots(links).items() if x != r}


def test_absent_posts_loops_and_redeliveries(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 8)]
    rows = [
        (20, 5, (1,), day[0]), (21, 5, (2,), day[1]),  # two replies to a post that the feed lacks
        (30, 31, (1,), day[2]), (31, 30, None, day[3]),  # a loop
        (40, None, (3,), day[4]), (40, None, (3,), day[4]), (41, 41, (3,), day[5]),
    ]
    got = sorted((r.thread_id, r.n_posts, r.n_users) for r in reply_threads(spark.createDataFrame(rows, FEED)).collect())
    assert got == [(20, 2, 2), (30, 2, 1), (40, 1, 1), (41, 1, 1)]
    assert reply_threads(spark.createDataFrame([], FEED)).count() == 0
