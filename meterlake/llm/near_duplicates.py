"""Near-duplicate detection using a chosen-path similarity join, with matches verified on the full shingle sets.

1. Scan the texts to compute digests and signatures. Identical sets are deduplicated, so exact copies add no more work.
2. Build chosen-path trees over the signatures to generate candidate groups.
3. Scan again to fetch the candidates' texts and verify the matches.
4. Take the connected components of the verified matches as the duplicate groups.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from meterlake.llm.batches import temp_column_name, sanitize_text, with_computed_columns
from meterlake.llm.chosen_paths import ForestConfig, find_candidate_groups
from meterlake.llm.confirmation import (
    BLOCK_WEIGHT,
    TEXT_WEIGHT,
    group_by_pivot,
    verify_candidates,
)
from meterlake.llm.linking import find_components
from meterlake.llm.shingles import SimilarityConfig, sketch
from meterlake.llm.tables import document_key
from meterlake.operators.lookups import lookup
from meterlake.workspace import materialize


def find_duplicate_groups(
    documents_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its group), and ``kept``.

    Exactly one row per group is kept, the one with the smallest ID, even if rows or IDs are duplicated. Null IDs sort
    last. A text without words forms its own group. Columns other than the ID and text are ignored.
    """
    return _with_representatives(documents_df, similarity, forest, block_weight).select(
        "key.doc_id",
        "n_shingles",
        col("keeper.key.doc_id").alias("component_id"),
        (col("number") == col("keeper.number")).alias("kept"),
    )


def drop_duplicates(
    documents_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Filter to the rows that ``find_duplicate_groups`` keeps. Columns are unchanged."""
    key_col = temp_column_name()
    duplicates_df = materialize(
        _with_representatives(documents_df, similarity, forest, BLOCK_WEIGHT)
        .filter("number != keeper.number")
        .select(
            col("key").alias(key_col),
            (col("key") == col("keeper.key")).alias("repeats_keeper"),
        )
        .distinct()
    )
    keyed_df = documents_df.withColumn(key_col, document_key("text"))
    deduplicated_df = lookup(
        keyed_df, duplicates_df.select(key_col), [key_col], "left_anti"
    )
    repeated_keys_df = duplicates_df.filter("repeats_keeper").select(key_col)
    if not repeated_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            lookup(keyed_df, repeated_keys_df, [key_col], "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated_df.drop(key_col)


def _with_representatives(
    documents_df: DataFrame,
    similarity: SimilarityConfig,
    forest: ForestConfig,
    block_weight: int,
) -> DataFrame:
    """Return each row's ``key``, unique ``number``, ``n_shingles``, and ``keeper`` (its representative's key and number)."""
    keyed_df = documents_df.select(
        document_key("text").alias("key"), sanitize_text("text").alias("text")
    )
    sketches_df = materialize(
        with_computed_columns(
            keyed_df.withColumn(
                "weight", octet_length("text").cast("bigint") + TEXT_WEIGHT
            ),
            col("text"),
            partial(sketch, width=similarity.words),
            "n_shingles bigint, digest binary, signature binary",
        )
        .drop("text")
        .withColumn("number", monotonically_increasing_id())
    )
    sort_key = struct(col("key.doc_id").isNull().alias("is_nameless"), "key", "number")
    first_row = F.min(
        struct(sort_key.alias("first"), "weight", "n_shingles", "signature")
    )
    sets_df = materialize(
        sketches_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(count("*").alias("n_rows"), first_row.alias("row"))
        .select("digest", "n_rows", "row.*", "row.first.number")
    )
    groups_df = materialize(
        find_candidate_groups(sets_df, similarity.percent / 100, forest)
    )
    candidates_df = materialize(
        group_by_pivot(groups_df, sets_df.select("number", "weight"), block_weight)
    )
    candidate_keys_df = sets_df.join(candidates_df, "number", "left_semi").select(
        "first.key", "number", "n_shingles"
    )
    texts_df = materialize(
        lookup(keyed_df, candidate_keys_df, ["key"])
        .drop("key")
        .dropDuplicates(["number"])
    )
    components_df = find_components(
        verify_candidates(candidates_df, texts_df, similarity, block_weight)
    )

    duplicate_sets_df = materialize(
        sets_df.join(components_df, "number", "left")
        .filter("n_rows > 1 OR component IS NOT NULL")
        .select("digest", "first", coalesce("component", "number").alias("component"))
    )
    representatives_df = duplicate_sets_df.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    digest_lookup_df = lookup(
        duplicate_sets_df, representatives_df, ["component"]
    ).select("digest", "keeper")
    return lookup(
        sketches_df.drop("signature"), digest_lookup_df, ["digest"], "left"
    ).select(
        "key", "number", "n_shingles", coalesce("keeper", sort_key).alias("keeper")
    )
