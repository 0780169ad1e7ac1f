"""Queries that apply each operator to a full table, with the signature ``(spark, data_dir)``.

Text and file outputs are returned as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    sha2,
    size,
)

from heliovine.llm import simhash, spot_signatures
from heliovine.llm.class_lm import fit_language_model
from heliovine.llm.embedding_dedup import find_near_duplicate_vectors
from heliovine.llm.mixing import count_words, mix_sources
from heliovine.llm.quality import fit_classifier, score_quality
from heliovine.llm.rows import to_utf8_bytes
from heliovine.llm.sharding import assign_shards, assign_slots
from heliovine.llm.suffix_dedup import find_duplicate_spans, remove_spans
from heliovine.llm.tables import load_codec, read_corpus_table
from heliovine.llm.warc import read_archives, write_archives
from heliovine.sources.scratch import new_scratch_path, store

N_SHARDS = 16
N_FOLDS = 7
HELD_OUT_FOLD = 2


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata."""
    archive_dir = (new_scratch_path(spark) / "archives").path
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast("long"),
        "problem",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts.

    A document's size includes one separator byte. ``law`` names the sharding guarantee. Balanced
    sharding does not guarantee a document's placement when a shard is added (``grown_shard``).
    """
    text_bytes = to_utf8_bytes("text")
    document_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        sha2(text_bytes, 256).alias("digest"),
    )
    sharded_df = assign_shards(
        store(document_stats), N_SHARDS, col("size"), col("digest")
    )
    return assign_slots(sharded_df.drop("digest"), ["doc_id", "text_crc32"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its group, and its keep flag."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return find_near_duplicate_vectors(vectors).drop("embedding")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its near-duplicate group (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and the remaining bytes' digest."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_duplicate_spans(documents).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)").alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2(remove_spans("text", "spans", whole_characters=False), 256).alias(
            "kept_sha256"
        ),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and return digests of the token ids and the decoded text."""
    codec = load_codec()
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and toxicity, using its source as host and language as path."""
    documents = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_classifier(documents, read_corpus_table(spark, data_dir, "labels"))
    scored_df = score_quality(documents, classifier, col("source"), col("lang"))
    return scored_df.select(
        "doc_id",
        "keep",
        "quality",
        "text_quality",
        "host_prior",
        "path_prior",
        "toxicity",
    )


def spot_signature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on 80% spot signature overlap."""
    return spot_signatures.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a class-based language model trained on six of seven folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = fit_language_model(documents.filter(~_is_held_out())).score(documents)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), *scores.columns[1:]
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a training order with flattened source weights, one row per document and epoch."""
    token_counts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", count_words("text").cast("long").alias("n_tokens")
    )
    return mix_sources(
        store(token_counts), col("source"), col("doc_id"), col("n_tokens")
    ).rows


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)
