"""Corpus pipeline from raw documents to packed training sequences: language ID, quality filter, near-dedup, packing.

Each stage reads the previous stage's output. All but the last return the ``documents`` columns unchanged and drop
any others. Every stage returns an empty table for empty input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import language, near_duplicates, quality
from meterlake.llm.queries import build_packing_plan
from meterlake.llm.tables import DOCUMENT_COLUMNS, load
from meterlake.workspace import resolve_output_dir


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the languages learned from the ``lang`` column.

    Rows are not dropped for a null ``lang`` or ``source``, and duplicate rows get the same result.
    """
    documents = docs.select(*DOCUMENT_COLUMNS)
    return language.drop_unidentified(documents, language.fit_text_model(documents))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts. Only the text is checked."""
    return quality.drop_low_quality_documents(docs.select(*DOCUMENT_COLUMNS))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the row with the smallest id.

    Null ids sort last. Texts without words are never treated as duplicates.
    """
    return near_duplicates.drop_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences. A null or empty text contributes only the end-of-document token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet to ``out_dir/<stage>``."""
    output_dir = resolve_output_dir(spark, out_dir)
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
