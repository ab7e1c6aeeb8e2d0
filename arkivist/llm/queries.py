"""One function of ``(spark, root)`` per operator: it runs over the whole table under ``root``.

``root`` holds the tables as ``<name>.parquet``. Each function reads its table, calls the operator with
the parameters for production use, and derives the columns of its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arkivist.llm import (embeddings, lm, mixing, packing, pii, ranking, secrets, simhash, substrings, tokens, topk,
                          toxicity)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id's decimal text modulo a divisor: a fixed split into learning and held-out rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    mixed = mixing.repetitions(_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", F.col("_mix_size").alias("size"), F.col("_mix_source_size").alias("source_size"),
        F.col("_mix_target").alias("target"), (F.col("_mix_size") * F.col("_mix_copies")).alias("taken"),
        F.col("_mix_copies").alias("copies"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    counted = tokens.count_tokens(_table(spark, root, "documents"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > tokens.MAX_TOKENS).alias("over_limit"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its ids."""
    packed = packing.pack(_table(spark, root, "documents"))
    return packed.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def learning_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels a toxicity model may learn from: those of three quarters of all ids."""
    return _table(spark, root, "labels").where(_remainder("doc_id", 4) != 2)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document; a quarter of all ids is held out from learning."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit(docs, learning_labels(spark, root))
    return toxicity.score(docs, model).select(
        F.col("id").alias("doc_id"), (_remainder("id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = secrets.scan_secrets(_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(F.col("id").alias("doc_id"), *[_count(base, kind) for kind in secrets.KINDS[:3]],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def personal_data_scan(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = _table(spark, root, "documents")
    found = pii.scan_personal_data(docs, pii.fit(docs))
    base = F.filter("spans", lambda s: ~s["added"])
    return found.select(F.col("id").alias("doc_id"), *[_count(base, kind) for kind in pii.KINDS],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a model learned from six sevenths of all documents."""
    docs = _table(spark, root, "documents")
    scored = lm.score(docs, docs.where(_remainder("doc_id", 7) != 2))
    return scored.select(F.col("id").alias("doc_id"), (_remainder("id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The five best other vectors for every vector whose id is divisible by 50."""
    found = topk.top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and group of each vector; the group's smallest id is the one to keep."""
    found = embeddings.near_duplicates(_table(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = ranking.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, those removed as repeated passages, and a digest of the text that stays."""
    found = substrings.drop_repeats(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
