"""Exact deduplication with a durable keyed state, in DataFrame operations only.

A structured stream folds every document into one state row per text digest:
how often the text came, the identifier that stays, and the file that holds its
content.  The state lives on disk (RocksDB, checkpointed to shared storage) and
never expires, so later batches are compared with everything seen before.  Equal
digests are hits, and the full bytes of hits are compared before they count.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.texts import id_and_text, settings
from sheaf.session import scratch_path

MANIFEST = "digest binary, doc_id bigint, locator string"
# Each store is closed when its task ends: an open one holds several MB of disk and memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_PREFIX_BITS = 20


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    other = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(other)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def fold_into_state(spark: SparkSession, manifest: str, state: str) -> DataFrame:
    """Fold the new files of the ``manifest`` folder into ``state`` and return the whole state.

    The result has a row per digest: ``digest, keep_id, locator, group_size``.
    The stream's checkpoint records which files it has read, so a run after a
    failure, or after more files arrived, continues where the last one ended.
    """
    keep = F.max(F.struct("doc_id", "locator")).alias("keep")
    stream = spark.readStream.schema(MANIFEST).parquet(manifest)
    with settings(spark, _STATE_SETTINGS):
        folded = stream.groupBy("digest").agg(keep, F.count(F.lit(1)).alias("n"))
        sink = folded.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
        sink.trigger(availableNow=True).start().awaitTermination()
        rows = spark.read.format("statestore").load(state)
    kept, n = rows.schema["value"].dataType.names
    return rows.select(
        "key.digest",
        F.col("value")[kept]["doc_id"].alias("keep_id"),
        F.col("value")[kept]["locator"].alias("locator"),
        F.col("value")[n].alias("group_size"),
    )


def _collisions(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests that different texts share, found by comparing the full bytes of all hits.

    Texts that occur once are left out before the shuffle by the first bits of
    their digest; at most 2^20 such prefixes exist, which bounds the broadcast.
    Copies are compared inside each task first, so a hot text sends one row a task.
    """
    prefix = F.conv(F.substring(F.hex("digest"), 1, _PREFIX_BITS // 4), 16, 10).cast("int").alias("prefix")
    hits = groups.where("group_size > 1").select(prefix).distinct()
    compared = (
        texts.withColumn("prefix", prefix)
        .join(F.broadcast(hits), "prefix", "left_semi")
        .groupBy("digest")
        .agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    )
    return compared.where("least <> greatest").select("digest")


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal up to the case of A-Z.

    Returns ``doc_id, keep_id, group_size, kept, digest`` for every row; of equal
    texts the largest ``doc_id`` stays.  A null text counts as empty.  A null id
    is smaller than any other, so such a row stays only in a group without ids.
    Repeated rows of one id all count in ``group_size`` and share one decision.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs).select("doc_id", ascii_lower(F.col("text")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    manifest = scratch_path(spark, "dedup-manifest")
    rows = texts.select("digest", "doc_id", F.input_file_name().alias("locator"))
    rows.write.parquet(manifest)
    state = fold_into_state(spark, manifest, scratch_path(spark, "dedup-state"))
    groups = state.select("digest", "keep_id", "group_size")
    members = spark.read.schema(MANIFEST).parquet(manifest).select("doc_id", "digest")
    collisions = _collisions(texts, groups)
    found = members.join(groups, "digest")
    if not collisions.isEmpty():
        shared = texts.join(collisions, "digest", "left_semi")
        by_text = shared.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        apart = shared.join(by_text, ["digest", "text"]).drop("text")
        found = found.join(collisions, "digest", "left_anti").unionByName(apart)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")
