"""The text operators on small rows, against brute force, the tokenizer libraries and planted cases."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from sheaf.llm import (
    exact_dedup,
    minhash_dedup,
    packing,
    page_text,
    piece_codec,
    suffix_dedup,
    token_counts,
    toxicity,
    window_dedup,
    winnowing,
)
from sheaf.llm.components import components
from sheaf.llm.queries import vocabulary
from sheaf.llm.suffix_array import suffix_array

SCHEMA = "doc_id bigint, text string, digest string, mark int, score double"


def _prose(seed: int, n: int) -> str:
    """Random words made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def _texts() -> dict[int, str | None]:
    """Odd rows: null, empty, blank, repeated, long, overlapping and non-Latin texts."""
    base = _prose(1, 120)
    words = base.split()
    return {
        1: base,
        2: base.upper(),
        3: None,
        4: "",
        5: " \n\t ",
        6: "one",
        7: base + " and a new end",
        8: " ".join([*words[:60], "changed", *words[61:]]),
        9: _prose(2, 50) + "\n" + " ".join(words[20:80]) + "  " + _prose(3, 50),
        10: "ab " * 90,
        11: "héllo wörld <|endoftext|> 你好  你好 🙂\x1c it's x_1 ",
        12: _prose(4, 9000),
        13: "a" * 5000,
    }


@pytest.fixture(scope="module")
def docs(spark):
    """The odd rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 0.5) for i, t in _texts().items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_token_counts_equal_the_library(docs, empty):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = _rows(token_counts.count_tokens(docs, path, frequent=8))
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(library.encode(t or "").ids) for i, t in _texts().items()}
    assert got[11].n_bytes == len(_texts()[11].encode())
    assert token_counts.count_tokens(empty, path).count() == 0


def test_pieces_equal_the_library_and_decode(docs, empty):
    path = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = _rows(piece_codec.encode_pieces(docs, path))
    for i, text in _texts().items():
        ids = library.encode(text or "")
        assert got[i].ids == ids and got[i].decoded == library.decode(ids)
    assert piece_codec.encode_pieces(empty, path).count() == 0


def test_exact_groups_and_digest_collisions(docs, empty):
    for digest in (exact_dedup.sha256, lambda text: F.substring(exact_dedup.sha256(F.lit("same")), 1, 4)):
        got = _rows(exact_dedup.deduplicate(docs, digest))
        assert len(got) == 13
        assert (got[1].keep_id, got[1].group_size, got[1].kept, got[2].kept) == (2, 2, False, True)
        assert (got[3].keep_id, got[4].kept, got[5].group_size) == (4, True, 1)
    assert exact_dedup.deduplicate(empty).count() == 0


def test_fingerprints_equal_plain_winnowing(spark, docs, monkeypatch):
    """The same runs are chosen however long the stretches are in which a text is worked on."""
    for stretch in (1 << 16, 13):
        monkeypatch.setattr(winnowing, "_STRETCH", stretch)
        got = _rows(winnowing.fingerprint(docs, "text", "fp").select("doc_id", "fp", "fp_at"))
        assert got[3].fp == got[4].fp == got[5].fp == [] and len(got[6].fp) == 1
        for i, text in _texts().items():
            plain = re.sub(r"[ \t\n\x0b\f\r]", "", text or "")
            if len(plain) < 8:
                continue
            hashes = [xxh64_intdigest(plain[k : k + 5].encode(), 42) >> 30 & (1 << 31) - 1 for k in range(len(plain) - 4)]
            chosen = {min((hashes[k], -k) for k in range(w, w + 4)) for w in range(len(hashes) - 3)}
            assert list(zip(got[i].fp_at, got[i].fp, strict=True)) == sorted((-k, h) for h, k in chosen), i
    same = spark.sql("SELECT array(1L) AS a, array(1L, 2L) AS b, array_remove(array(1L), 1L) AS c")
    assert same.select(winnowing.likeness(F.col("a"), F.col("b")), winnowing.likeness(F.col("c"), F.col("c"))).first()[:] == (0.5, 1.0)


def test_edited_texts_get_the_fingerprint_of_the_whole(spark):
    """Edits of odd texts, cut at many places, have the fingerprint that hashing them anew gives."""
    parts = ["", None, "a", "a b c", "abcdefgh", "aaaaaaaaaaaaaaaaaa", "see you  at\nnoon", "🙂🙃" * 6, " \n\t ", _prose(3, 9), "ababababababab", _prose(4, 60)]
    rng = random.Random(5)
    rows = []
    for stretch in range(150):
        for place in range(3):
            text = rng.choice(parts)
            rows.append((stretch, place, text, rng.randint(0, len(text or "")), rng.randint(0, 30)))
    texts = spark.createDataFrame(rows, "stretch int, place int, text string, n_kept int, n_taken int")
    got = winnowing.compare_edits(texts)
    anew = winnowing.fingerprint(winnowing.fingerprint(got, "edited", "whole"), "text", "own").collect()
    following = {(s, p - 1): t or "" for s, p, t, _, _ in rows}
    assert len(anew) == 300
    for r in anew:
        after = following[r.stretch, r.place]
        assert r.edited == r.text[: r.n_kept] + after[: r.n_taken]
        assert r.edited_print == r.whole and r.text_print == r.own, r
        both, either = set(r.own) & set(r.whole), set(r.own) | set(r.whole)
        assert r.near_edited == (len(both) / len(either) if either else 1)
        assert r.near_next == 1 or r.text != after


def test_short_texts_share_fingerprints_with_their_edited_copies(spark):
    pairs = [
        ("a short note on tea", "a short note by Ann"),
        ("see you  at\nnoon", "see you at six"),
        ("你好世界你好朋友们 早", "你好世界你好朋友们 晚"),
        ("🙂🙃" * 5, "🙂🙃" * 4),
    ]
    frame = spark.createDataFrame(pairs, "text string, edited string")
    both = winnowing.fingerprint(winnowing.fingerprint(frame, "text", "a"), "edited", "b")
    for r in both.collect():
        assert set(r.a) & set(r.b), r.text


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {}
    for i, text in _texts().items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = _rows(minhash_dedup.near_duplicates(docs))
    assert {i: r.component_id for i, r in got.items()} == least
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert minhash_dedup.near_duplicates(empty).count() == 0


def test_large_groups_are_compared_in_blocks():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 60, 300)
    sets = [np.unique(np.concatenate([base[: 300 - k], rng.integers(0, 1 << 60, k)])) for k in (0, 10, 20, 200)]
    a, b = minhash_dedup.linked(np.array([9, 3, 5, 1]), sets, 75)
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == [(5, 3), (9, 3)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_repeated_windows_equal_brute_force(docs, empty):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in _texts().items()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = _rows(window_dedup.remove_repeated_windows(docs, 35))
    for i, w in words.items():
        gone = [any(seen[tuple(w[k : k + 35])] > 1 for k in range(max(0, j - 34), min(j, len(w) - 35) + 1)) for j in range(len(w))]
        assert got[i].kept == " ".join(a for a, g in zip(w, gone, strict=True) if not g), i
        assert (got[i].n_removed, sum(r.length for r in got[i].removed)) == (sum(gone), sum(gone))
    assert window_dedup.remove_repeated_windows(empty).count() == 0


def test_suffix_array_and_later_copies_equal_brute_force(docs, empty):
    rng = random.Random(3)
    for _ in range(500):
        text = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    _check_later_copies(docs, _texts())
    assert suffix_dedup.remove_later_copies(empty).count() == 0


def test_later_copies_of_a_passage_with_many_contexts(spark, monkeypatch):
    """Groups above the batch size are split, here nearly all of them."""
    passage, rule = _prose(50, 30), "-" * 230
    texts = {i: f"{_prose(100 + i, i % 25)} {passage} {_prose(200 + i % 7, 20)} {rule[: 90 + 9 * i]}" for i in range(40)}
    monkeypatch.setattr(suffix_dedup, "BATCH_BYTES", 400)
    _check_later_copies(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), texts)


def _check_later_copies(docs, texts):
    got, seen = _rows(suffix_dedup.remove_later_copies(docs, 100)), set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\x01" * 100
            seen.add(data[k : k + 100])
        assert bytes(got[i].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g), i


def test_packing_fills_sequences_under_every_limit(docs, empty):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    limits = packing.Limits(tokens=256, documents=3, attention=256 * 256)
    rows = packing.pack(packing.token_pieces(docs, path, 2, 256), limits).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        texts[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in _texts().items():
        assert sum((ids for _, ids in sorted(texts[i].items())), []) == [*library.encode(text or "").ids, 2]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256 and len(parts) <= 3
    assert packing.pack(packing.token_pieces(empty, path, 2, 256), limits).count() == 0


def test_best_fit_counts_places_for_every_item():
    rng = random.Random(1)
    counts = {n: rng.randint(1, 50) for n in range(1, 1025, 7)}
    places = packing.best_fit(counts, packing.Limits(1024, 1024, 1024**2))
    assert {n: sum(last - first + 1 for m, first, last, *_ in places if m == n) for n in counts} == counts
    used = 1 + max(s + (last - first) // each for _, first, last, each, s, _ in places)
    room: list[int] = []
    for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        at = min((i for i, left in enumerate(room) if left >= n), key=room.__getitem__, default=None)
        if at is None:
            room.append(1024 - n)
        else:
            room[at] -= n
    assert used <= len(room), "as tight as placing the items one by one"


def test_page_differencing_and_markup(spark):
    # Pages made up for this test.
    pages = [
        (1, "http://a/x/1", "<nav>menu</nav><div>Top line</div><p>One &amp; only<script>'</p>'</script><div>End line"),
        (2, "http://a/x/2", "<div>Top line</div><p>Two<b>fold</b><br>more<div>End line</div>"),
        (3, "http://b/", "<p>Alone</p><div class='comments'>said <div>x</div></div>"),
        (4, None, None),
        (None, "http://c", "<header>h</header><article><h1>T</h1> a\n b<aside>s</aside></article>rest"),
    ]
    got = _rows(page_text.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")), "page_id")
    assert {i: r.text for i, r in got.items()} == {1: "One & only", 2: "Twofold more", 3: "Alone", 4: "", None: "T a b"}
    assert page_text.shared_lines(list("abcde"), list("xacbe")) in ({0, 1, 4}, {0, 2, 4})


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<article><h2 id="search-results">Found</h2><section id="related-work">Work</section></article>', "Found Work"),
        ('<p class="notice">Note<p>Text</p><div>More</div>', "Text More"),
        ('<ul><li class="ad">Buy<ul><li>now</ul><li>Text</ul>More', "Text More"),
        ('<div><p class="notice">Note</div>Text', "Text"),
        ('<div><nav>Menu<div>Item</div></nav>Text</div>', "Text"),
        ('<table><tr><td class="ad">Buy<td>Text<tr><td>More</table>', "Text More"),
        ("<html><head><title>T</title><body>Text", "Text"),
        ('<p title="class=ad">Text <span class="big AD">Buy</span>more', "Text more"),
        ("<form id=page><nav>Menu</nav><article>Text<form>Reply</form></article></form>", "Text"),
        ("<form id=page><nav>Menu</nav><p>Text</form>", "Text"),
        ("<form>Find</form><p>Text", "Text"),
        ("<p title=Bob's>One text</p><p>it's Two</p>", "One text it's Two"),
        ('<p class="a>One</p><p>Two</p>', "One Two"),
    ],
)
def test_markup_leaves_out_only_what_it_names(html, text):
    main, other = page_text.page_lines(html)
    assert " ".join(main + other) == text


def test_broken_and_repetitive_pages_take_seconds():
    start = time.monotonic()
    for piece in ("<a href=x ", "<div>", "<p><b>", "<!x ", "<script ", "</i>"):
        page_text.page_lines("Text" + piece * (1_000_000 // len(piece)))
    same = ["x"] * 20_000
    assert len(page_text.shared_lines(["a", *same, "b"], ["c", *same, "d", "x", "e"])) == 20_000
    assert time.monotonic() - start < 60


def test_shared_lines_are_as_many_as_can_be():
    rng = random.Random(8)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = sorted(page_text.shared_lines(a, b))
        left = iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in left for i in found)


def test_long_words_that_differ_are_told_apart(spark):
    """Two words of 1,024 letters whose polynomial hashes are equal for every base."""
    word = "ab"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"w{i}" for i in range(34))
    rows = [(1, f"{word} {rest}"), (2, word.translate(str.maketrans("ab", "ba")) + f" {rest}")]
    cut = window_dedup.remove_repeated_windows(spark.createDataFrame(rows, "doc_id bigint, text string"), 35)
    assert [r.n_removed for r in cut.collect()] == [0, 0]


def test_packing_of_endless_spaces_and_clashing_columns(spark):
    path = vocabulary("byte_bpe_50k.json")
    texts = {1: " " * 2_000_000, 2: "a" + "\n" * 1_000_000 + "b", 3: "word " * 3000}
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    pieces = packing.token_pieces(frame, path, 2, 64).withColumns({"first": F.lit(1), "last": F.lit(2), "offset": F.lit("x"), "per_sequence": F.lit(3)})
    packed = packing.pack(pieces, packing.Limits(64, 64, 4096)).toPandas()
    library = Tokenizer.from_file(path)
    sizes = {i: len(library.encode(t, add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    assert packed.groupby("doc_id")["length"].sum().to_dict() == sizes
    used = packed.groupby("sequence_id")["length"].sum()
    assert used.max() <= 64 and len(used) <= sum(size // 64 for size in sizes.values()) + 3
    assert not packed.duplicated(["sequence_id", "offset"]).any() and set(packed["first"]) == {1}


def test_equal_pages_keep_their_text(spark):
    # Pages made up for this test.
    page, other = "<div>Top</div><p>One text</p><div>End</div>", "<div>Top</div><p>Another</p><div>End</div>"
    urls = ["http://a/x", "http://a/x", "http://a/x?from=feed", "http://a/y", "http://b/", "http://b/"]
    pages = [(i, url, other if i == 4 else page) for i, url in enumerate(urls, 1)]
    got = _rows(page_text.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")), "page_id")
    assert [got[i].text for i in range(1, 7)] == ["One text"] * 3 + ["Another"] + ["Top One text End"] * 2


def test_toxicity_holds_on_unseen_forms(spark):
    # Insults and clean prose made up for this test.
    rng = random.Random(5)
    rows = []
    for i in range(240):
        words = _prose(100 + i, 30).split()
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["zorkwit", "quumface"]) + rng.choice(["", "s", "ed", "ing", "ly"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    machine = toxicity.train(table.drop("toxic"), table.select("doc_id", "toxic"))
    odd = [(1, "you zork-wit!", "x"), (2, "such quuumfaceness", "x"), (3, _prose(999, 40), "x"), (4, None, "x"), (5, "", "x")]
    frame = spark.createDataFrame(odd, "doc_id bigint, text string, score string")
    got = {i: r.score for i, r in _rows(toxicity.score(frame, machine)).items()}
    assert min(got[1], got[2]) >= 0.3 > max(got[3], got[4], got[5])
    assert sorted(r.doc_id for r in toxicity.below(frame, machine, 0.3).collect()) == [3, 4, 5]
    assert toxicity.train(table.drop("toxic"), table.select("doc_id", F.lit(0).alias("toxic"))) is None


def test_operators_on_the_given_tables(spark):
    from sheaf.llm import queries

    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    n = spark.read.parquet(f"{root}/documents.parquet").count()
    for query in (queries.document_token_counts, queries.exact_duplicates, queries.toxicity_scores, queries.later_copies_removed):
        assert query(spark, root).count() == n
