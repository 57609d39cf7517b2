"""Post analytics: invented edge cases and SQL cross-checks on the post tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from oracle import assert_same

from sheaf.operators import posts as O
from sheaf.plans import posts as P


def _posts(spark, rows):
    """Posts made up for the tests from (body, actor, generator) triples."""
    t = dt.datetime(2025, 1, 1)
    full = [
        (f"p{i}", t, "post", body, actor, gen)
        for i, (body, actor, gen) in enumerate(rows)
    ]
    return spark.createDataFrame(full, O.POSTS_SCHEMA)


def test_grouping_edge_cases(spark):
    en_ru = ("a1", "Ann", ["en", "ru"], 5)
    ru_en = ("a2", "Ann", ["ru", "en"], 5)
    rows = (
        [("x", en_ru, ("App", "l"))] * 3
        + [(None, ru_en, ("App ", "l"))] * 2
        + [("", None, None)] * 2
        + [("y", ("a3", None, [], 1), ("Zed", "l"))]
    )
    posts = _posts(spark, rows)
    langs = [(r.rank, r.languages, r.n) for r in O.top_languages(posts).collect()]
    assert sorted(langs) == [(1, ["en", "ru"], 3), (2, None, 2), (3, ["ru", "en"], 2), (4, [], 1)]
    devs = sorted((r.rank, r.device, r.n) for r in O.top_devices(posts).collect())
    assert devs == [(1, "App", 3), (2, None, 2), (3, "App ", 2), (4, "Zed", 1)]
    names = {r.author_name: r.n_bodies for r in O.posts_per_display_name(posts).collect()}
    assert names == {"Ann": 3, None: 3}
    assert O.active_authors(posts, more_than=2).collect()[0].asDict() == {"author_id": "a1", "n": 3}


def test_active_authors_threshold_is_strict(spark):
    rows = [("b", ("ten", "T", ["en"], 1), None)] * 10 + [("b", ("eleven", "E", ["en"], 1), None)] * 11
    got = {r.author_id: r.n for r in O.active_authors(_posts(spark, rows)).collect()}
    assert got == {"eleven": 11}


def test_top_k_tie_at_the_cut(spark):
    rows = [("b", None, (f"d{i:02d}", "l")) for i in range(12)]
    got = [r.device for r in O.top_devices(_posts(spark, rows)).orderBy("rank").collect()]
    assert got == [f"d{i:02d}" for i in range(10)]


def test_report_sections(spark):
    rows = [("b", (f"a{i % 3}", "N", ["en"], 1), ("App", "l")) for i in range(40)]
    rep = O.activity_report(_posts(spark, rows)).collect()
    by_section = {}
    for r in rep:
        by_section.setdefault(r.section, []).append((r.rank, r.key, r.n))
    assert by_section["languages"] == [(1, "en", 40)]
    assert by_section["devices"] == [(1, "App", 40)]
    assert sorted(by_section["authors"]) == [(1, "a0", 14), (2, "a1", 13), (3, "a2", 13)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_post_queries_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    t = ["posts"]
    assert_same(P.post_bodies(spark, root), root, O.POST_BODIES_SQL, t)
    assert_same(P.posts_by_author(spark, root), root, O.POSTS_BY_AUTHOR_SQL, t)
    assert_same(P.top_post_languages(spark, root), root, O.TOP_POST_LANGUAGES_SQL, t)
    assert_same(P.top_post_devices(spark, root), root, O.TOP_POST_DEVICES_SQL, t)
    assert_same(P.active_authors(spark, root), root, O.ACTIVE_AUTHORS_SQL, t)
    assert_same(P.posts_per_display_name(spark, root), root, O.POSTS_PER_DISPLAY_NAME_SQL, t)
    assert_same(P.post_activity_report(spark, root), root, O.POST_ACTIVITY_REPORT_SQL, t)


def test_sql_form_matches_dataframe_form(spark, small):
    posts = spark.read.parquet(os.path.join(small, "posts.parquet"))
    a = O.posts_per_display_name(posts)
    b = O.posts_per_display_name_sql(posts, "posts_view_for_test")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_earliest_latest_posts_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    assert_same(P.earliest_latest_posts(spark, root), root, O.EARLIEST_LATEST_POSTS_SQL, ["posts"])


def test_earliest_latest_of_few_posts(spark):
    posts = _posts(spark, [("x", None, None), (None, None, None)])
    got = sorted((r.section, r["rank"], r.id) for r in O.earliest_latest(posts.union(posts), 5).collect())
    assert got == [("earliest", 1, "p0"), ("earliest", 2, "p1"), ("latest", 1, "p0"), ("latest", 2, "p1")]
