"""Corpus processing jobs. Each applies one operator to full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, struct

from meterlake.llm import (
    bpe,
    chat,
    language,
    near_duplicates,
    packing,
    quality,
    token_counts,
    url_filter,
    web,
)
from meterlake.llm.fingerprints import with_fingerprints
from meterlake.llm.merges import MergeRules
from meterlake.llm.shingles import SimilarityConfig
from meterlake.llm.tables import load, resolve_tokenizer_path
from meterlake.llm.toxicity import score_toxicity
from meterlake.llm.toxicity_training import fit_toxicity_model
from meterlake.llm.url_filter import UrlRule
from meterlake.workspace import resolve_output_dir

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document, using a text model trained on ``documents.lang``.

    Each row has either a ``page_id`` or a ``doc_id``. Documents have no markup, and their source is used as the host.
    """
    documents = load(spark, data_dir, "documents")
    pages = load(spark, data_dir, "pages").select(
        "page_id",
        web.extract_visible_text("html").alias("text"),
        web.extract_host("url").alias("host"),
        web.extract_declared_language("html").alias("declared"),
    )
    texts_df = documents.select(
        "doc_id", "text", col("source").alias("host")
    ).unionByName(pages, True)
    model = language.fit_text_model(documents)
    key = struct("doc_id", "page_id")
    languages_df = language.identify_languages(
        texts_df, model, key, host="host", declared="declared"
    )
    return languages_df.select(
        "key.*", "language", "confidence", "text_language", "kept"
    )


def document_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write document quality metrics to ``quality_ledger`` under ``out_dir``, and apply the current policy to them."""
    path = f"{resolve_output_dir(spark, out_dir)}/quality_ledger"
    evaluated_df = quality.apply_policy(
        quality.write_quality_metrics(load(spark, data_dir, "documents"), path)
    )
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def quality_ablations(
    spark: SparkSession, out_dir: str, version: int = quality.CURRENT_POLICY.version
) -> DataFrame:
    """Count what a policy would keep without each rule, using the metrics written by ``document_quality``."""
    return quality.compute_rule_ablations(
        spark.read.parquet(f"{out_dir}/quality_ledger"), quality.POLICIES[version]
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowed fingerprints and their positions, for locating shared passages."""
    return with_fingerprints(load(spark, data_dir, "documents")).select(
        "doc_id", "fingerprints"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under a public SentencePiece vocabulary."""
    model = token_counts.UnigramModel.read(
        resolve_tokenizer_path(PIECES_FILE, tokenizer_dir)
    )
    counts_df = token_counts.count_tokens(load(spark, data_dir, "documents"), model)
    return counts_df.select("doc_id", "n_pretokens", "n_tokens")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a neural network trained without the labels of the 25% ``held_out`` split."""
    documents = load(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scored_df = score_toxicity(
        documents,
        fit_toxicity_model(
            documents, load(spark, data_dir, "labels").filter(~is_held_out)
        ),
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "n_windows",
        "worst_start",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, or a tree model weakly supervised by them and by abuse terms."""
    urls_df = load(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(
        url_filter.generate_weak_labels(urls_df, URL_RULES)
    )
    return url_filter.filter_urls(urls_df, model, URL_RULES).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose three-word shingle sets have a Jaccard similarity of at least 85%."""
    return near_duplicates.find_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(words=3, percent=85)
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per assistant turn in each conversation, with the target span to train on."""
    return chat.expand_conversations(load(spark, data_dir, "conversations"))


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack their token ids into sequences of at most 1,024 tokens."""
    return packing.assemble_sequences(
        packing.pack_pieces(
            _tokenize_into_pieces(load(spark, data_dir, "documents"), tokenizer_dir)
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 1,024-token sequences, with a checksum of its token ids."""
    return build_packing_plan(load(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for any DataFrame of documents."""
    return packing.pack_pieces(
        _tokenize_into_pieces(documents, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 digests of its ids and decoded text."""
    documents = load(spark, data_dir, "documents")
    merge_rules = MergeRules.read(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    return bpe.encode(
        documents, bpe.compile_encoder(documents, merge_rules), and_decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _tokenize_into_pieces(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    texts_df = documents.select("doc_id", "text")
    encoder = bpe.compile_encoder(
        texts_df, MergeRules.read(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    )
    return packing.split_into_pieces(texts_df, encoder, END_OF_DOCUMENT_ID)
