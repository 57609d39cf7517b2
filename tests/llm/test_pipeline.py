"""The stages of the corpus pipeline on planted cases, repeated rows, null texts and empty tables."""

from __future__ import annotations

import random

import corpus_pipeline
from sheaf.llm.texts import stored


def _prose(seed: int, n: int) -> str:
    """Random words made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_repeated_rows_keep_their_text_once(spark):
    texts = {1: _prose(1, 60), 2: _prose(2, 60), 3: _prose(3, 60), 4: "short"}
    rows = [(i, texts[i], len(texts[i])) for i in (1, 1, 2, 3, 3, 3, 4)] + [(0, texts[1], len(texts[1]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.count() == len(rows), "cut texts are joined one to one"
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages):
        docs = stored(stage(spark, docs, ""), "stage")
    assert sorted(docs.collect()) == [(i, t, len(t)) for i, t in texts.items()]


def test_packed_sequences_hold_a_repeated_row_once(spark, tmp_path):
    text = _prose(5, 60)
    spark.createDataFrame([(7, text, len(text))] * 2, "doc_id bigint, text string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, 0)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(r.doc_id, r.start) for r in packed] == [(7, 0)] and packed[0].length > 60


def test_a_text_stays_although_its_id_also_stands_for_a_copy(spark):
    rows = [(1, "only here", 9), (1, "twice", 5), (2, "twice", 5)]
    kept = corpus_pipeline.drop_exact_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint"), "")
    assert sorted(kept.collect()) == [(1, "only here", 9), (2, "twice", 5)]


def test_every_stage_acts_on_what_is_planted(spark, tmp_path):
    # Insults and prose made up for this test.
    rng = random.Random(3)
    passage, near = _prose(900, 50), _prose(901, 80)
    texts = {i: _prose(i, 40) for i in range(200)}
    toxic = {i: f"{_prose(i, 30)} {rng.choice(['zorkwit', 'quumface'])}s {_prose(i + 1000, 9)}" for i in range(200, 260)}
    texts |= toxic | {300: texts[5], 301: near, 302: near + " end", 303: f"{_prose(303, 30)} {passage}", 304: f"{passage} {_prose(304, 30)}", 305: None, 306: ""}
    schema = "doc_id bigint, text string, n_chars bigint"
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts.items()], schema)
    spark.createDataFrame([(i, int(i in toxic)) for i in range(260)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert not kept[0].keys() & toxic.keys() and len(kept[0]) > 195
    assert 5 not in kept[1] and 300 in kept[1] and len({305, 306} & kept[1].keys()) == 1
    assert len({301, 302} & kept[2].keys()) == 1 and len(kept[2]) == len(kept[1]) - 1
    assert passage not in kept[3][303] + kept[3][304] and len(kept[3][303].split()) == 30
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept[3].keys()


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([], "doc_id bigint, text string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.count() == 0
