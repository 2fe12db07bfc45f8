"""Corpus table schemas and loading, and tokenizer path resolution."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def document_key(*content_cols: str) -> Column:
    """Build a composite key of ``doc_id`` and a hash of ``content_cols``, usable even when ids are null or duplicated."""
    return struct("doc_id", xxhash64(*content_cols).alias("content"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
