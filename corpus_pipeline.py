"""A corpus pipeline from raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables)`` and works on all that the one before it
kept; ``tables`` is the folder with the labels.  ``run`` writes each result as Parquet
and reads it back, so a lost executor costs at most one stage.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm import exact_dedup, minhash_dedup, packing, toxicity, window_dedup
from sheaf.llm.queries import END_ID, SEQUENCE_LIMITS, SEQUENCE_TOKENS, TOXIC, vocabulary
from sheaf.llm.texts import cleared, stored
from sheaf.session import load_table, scratch_path


def _without_dropped(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """``docs`` without the ids of which ``decided`` keeps no row; rows without an id stay."""
    dropped = decided.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where(~F.col("kept"))
    return docs.join(stored(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that a model, trained on the labelled ones, takes for toxic."""
    return toxicity.below(docs, toxicity.train(docs, load_table(spark, tables, "labels")), TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with equal texts, and one row of it if its row is repeated."""
    decided = stored(exact_dedup.deduplicate(docs).select("doc_id", "kept", "digest"), "decided")
    ids = decided.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.bool_or("kept").alias("kept"))
    ids = stored(ids.where("n > 1 or not kept"), "dropped-or-repeated")
    left = docs.join(ids, "doc_id", "left_anti").select(docs.columns)
    repeated = ids.where("n > 1 and kept").select("doc_id")
    if repeated.isEmpty():
        return left
    # One id may stand for several texts, so its rows are told apart by digest.
    text = exact_dedup.ascii_lower(F.coalesce("text", F.lit("")))
    rows = docs.join(repeated, "doc_id", "left_semi").withColumn("__digest", exact_dedup.sha256(text))
    kept = decided.where("kept").select("doc_id", F.col("digest").alias("__digest")).distinct()
    one = rows.join(kept, ["doc_id", "__digest"], "left_semi").groupBy("doc_id", "__digest").agg(F.max(F.struct(*docs.columns)).alias("__row"))
    return left.unionByName(one.select("__row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without_dropped(docs, minhash_dedup.near_duplicates(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; other documents stay as they are."""
    cut = window_dedup.remove_repeated_windows(docs).where("n_removed > 0").select("doc_id", F.col("kept").alias("__kept"))
    text = F.coalesce("__kept", "text")
    # Rows that repeat an id hold equal texts, so one cut text serves them all.
    changed = docs.join(stored(cut, "cut").dropDuplicates(["doc_id"]), "doc_id", "left")
    n_chars = F.when(F.col("__kept").isNull(), F.col("n_chars")).otherwise(F.char_length("__kept")).cast(docs.schema["n_chars"].dataType)
    return changed.withColumns({"text": text, "n_chars": n_chars}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and place every piece in a training sequence."""
    pieces = packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_LIMITS)


STAGES = [
    ("reject toxic", reject_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("cut repeated passages", cut_repeated_passages),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over ``<tables>/documents.parquet`` and return the packed sequences.

    Tables that a stage wrote on the way are deleted once its own result is written.
    """
    docs = load_table(spark, tables, "documents")
    for name, stage in STAGES:
        with cleared(spark) as clear:
            result = stage(spark, docs, tables)
            path = scratch_path(spark, name.replace(" ", "-"))
            result.write.parquet(path)
            clear()
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
