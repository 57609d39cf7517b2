"""The operators applied to whole tables: functions of (spark, tables_folder).

Vocabulary files are read from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm import (
    exact_dedup,
    minhash_dedup,
    packing,
    page_text,
    phrases,
    piece_codec,
    sanitising,
    suffix_dedup,
    token_counts,
    toxicity,
    whitening,
    window_dedup,
)
from sheaf.llm.texts import load_documents
from sheaf.session import load_table

SEQUENCE_TOKENS = 1024
SEQUENCE_LIMITS = packing.Limits(SEQUENCE_TOKENS, SEQUENCE_TOKENS, SEQUENCE_TOKENS**2)
END_ID = 2
TOXIC = 0.3


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds a 2,048-token context."""
    counted = token_counts.count_tokens(load_documents(spark, root), vocabulary("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the equal document that stays, and the SHA-256 of its normalised text."""
    found = exact_dedup.deduplicate(load_documents(spark, root))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    coded = piece_codec.encode_pieces(load_documents(spark, root), vocabulary("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in training sequences of 1,024 tokens."""
    pieces = packing.token_pieces(load_documents(spark, root), vocabulary("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LIMITS)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document after removal of the 35-word windows that occur more than once."""
    cut = window_dedup.remove_repeated_windows(load_documents(spark, root), 35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near-duplicates: five-word shingles, 75% shared."""
    return minhash_dedup.near_duplicates(load_documents(spark, root), 5, 75)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a quarter of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = load_documents(spark, root)
    machine = toxicity.train(docs, load_table(spark, root, "labels").where(~held_out))
    scored = toxicity.score(docs, machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = page_text.extract_text(load_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def later_copies_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document after removal of the 100-byte strings that also begin earlier in the corpus."""
    cut = suffix_dedup.remove_later_copies(load_documents(spark, root), 100)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight strongest components of every embedding, whitened, with how well that worked.

    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors = load_table(spark, root, "embeddings")
    fitted = whitening.fit(vectors, 8)
    if fitted is None:
        return spark.createDataFrame([], whitening.WHITENED.replace("decimal(38,0)", "bigint") + ", identity_error double")
    white = whitening.whiten(vectors, fitted).withColumn("deviation", F.col("deviation").try_cast("bigint"))
    return white.withColumn("identity_error", F.lit(whitening.identity_error(vectors, fitted)))


def best_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.collocations(load_table(spark, root, "documents"), 2000)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document, counted by kind, and all spans that sanitising replaces."""
    found = sanitising.find_personal_data(load_table(spark, root, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(sanitising.PATTERNS)]
    base = F.filter("spans", lambda s: s["reveals"].isNull())
    return found.select("doc_id", *counts, F.sha2(sanitising.described(base), 256).alias("base_sha256"), sanitising.described(F.col("spans")).alias("spans"))
