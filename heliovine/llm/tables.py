"""Load and fingerprint the corpus tables and the tokenizer."""

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from heliovine.llm.batches import configure_arrow_batch_size
from heliovine.llm.bpe import BytePairCodec
from heliovine.sources.folders import Location

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table in full.

    Every built-in job starts here, so this also configures the session for small Arrow batches.
    """
    configure_arrow_batch_size(spark)
    return spark.read.parquet(_table_location(spark, data_dir, name).path)


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a digest that changes whenever any of the table's files change."""
    return _table_location(spark, data_dir, name).stamp()


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the byte-level tokenizer from a local directory, defaulting to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_file(_tokenizer_file(tokenizer_dir))


def tokenizer_fingerprint(tokenizer_dir: str | None = None) -> str:
    """Return the SHA-256 digest of the file that :func:`load_codec` reads."""
    return hashlib.sha256(_tokenizer_file(tokenizer_dir).read_bytes()).hexdigest()


def _table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}.parquet"


def _tokenizer_file(tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
