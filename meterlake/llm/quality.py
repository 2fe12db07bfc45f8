"""Rule-based quality filtering, backed by a table of per-document metrics and failure bitmasks.

Texts are scanned once. Each rule sets one bit of ``failures``, so a policy reduces to a pair of bitmasks. Changing the
policy or running a rule ablation only requires the stored metrics table.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from meterlake.llm import ragged
from meterlake.llm.batches import Columns, sanitize_text, with_computed_columns
from meterlake.llm.words import GOLDEN, Words, mix_hash, split_lines, split_words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_digits",
    "n_letter_words",
    "n_capital_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"

# Failure condition for each rule. A rule's position is its bit index in stored tables, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_capital_words > 40 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "many_digits": "100 * n_digits > 20 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a text that fails any ``fatal`` rule or more than ``tolerance`` of the ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 1

    def keeps(self, failures: Column) -> Column:
        n_minor_failures = bit_count(failures.bitwiseAND(rule_bitmask(self.minor)))
        return (failures.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            n_minor_failures <= self.tolerance
        )


POLICIES = {
    1: QualityPolicy(1, fatal=("too_short", "repeated_phrases")),
    2: QualityPolicy(
        2,
        fatal=(
            "too_short",
            "repeated_phrases",
            "many_symbols",
            "few_letter_words",
            "shouting",
        ),
        minor=(
            "repeated_lines",
            "odd_word_length",
            "many_digits",
            "bullet_list",
            "trailing_off",
        ),
    ),
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[2]


def with_quality_metrics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``METRIC_COLUMNS`` and the ``failures`` bitmask for each text, without a shuffle.

    Words are delimited by ASCII whitespace, and lines without words are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line; ``n_repeat_words`` counts words in a trigram that occurs more than once in the text. A
    null or empty text gets 0 for every metric and fails ``too_short``. Rows are evaluated independently, so duplicate
    rows are preserved.
    """
    metrics_df = with_computed_columns(
        df,
        sanitize_text(text_col),
        _compute_metrics,
        ", ".join(f"{name} bigint" for name in METRIC_COLUMNS),
    )
    failure_bits = [
        shiftleft(expr(condition).cast("bigint"), bit)
        for bit, condition in enumerate(RULES.values())
    ]
    return metrics_df.withColumn("failures", sum(failure_bits))


def write_quality_metrics(documents: DataFrame, path: str) -> DataFrame:
    """Write ``doc_id``, the metrics and ``failures`` to a new Parquet directory, and return the written table."""
    metrics_df = with_quality_metrics(documents).select(
        "doc_id", *METRIC_COLUMNS, "failures"
    )
    metrics_df.write.parquet(path)
    return documents.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy_version`` applied, and the names of all ``failed_rules``."""
    failed_rules = array_compact(
        array(*[when(_fails_rule(rule), rule) for rule in RULES])
    )
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(col("failures")),
            "policy_version": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and the extra documents and words the policy keeps without it."""
    bitmask_counts_df = metrics_df.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failures = col("failures")

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    def ablate_rule(rule: str) -> Column:
        is_regained = ~policy.keeps(failures) & policy.keeps(
            failures.bitwiseAND(~rule_bitmask([rule]))
        )
        return struct(
            lit(rule).alias("rule"),
            sum_if("documents", _fails_rule(rule)).alias("n_failed"),
            sum_if("documents", is_regained).alias("n_regained"),
            sum_if("words", is_regained).alias("words_regained"),
        )

    return bitmask_counts_df.agg(
        array(*map(ablate_rule, RULES)).alias("effects")
    ).select(inline("effects"))


def drop_low_quality_documents(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    metrics_df = with_quality_metrics(
        documents.select(struct("*").alias("document"), "text")
    )
    return metrics_df.filter(policy.keeps(col("failures"))).select("document.*")


def _fails_rule(rule: str) -> Column:
    return col("failures").bitwiseAND(rule_bitmask([rule])) != 0


def _compute_metrics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    lines = split_lines(texts)
    data, offsets = ragged.from_strings(words.distinct)
    word_lengths = pc.utf8_length(words.distinct).to_numpy().astype(np.int64)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(ragged.reduce(np.isin(data, list(SYMBOLS)), offsets)),
        "n_dup_lines": _count_duplicate_lines(lines),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_digits": words.total(ragged.reduce(np.isin(data, list(DIGITS)), offsets)),
        "n_letter_words": words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        "n_capital_words": words.total(
            np.asarray(pc.utf8_is_upper(words.distinct)) & (word_lengths > 1)
        ),
        "n_lines": np.diff(lines.offsets),
        "n_bullet_lines": lines.total(
            pc.match_substring_regex(lines.distinct, r"^\s*[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": lines.total(
            pc.match_substring_regex(lines.distinct, r"(\.\.\.|…)\s*$")
        ),
    }


def _count_duplicate_lines(lines: Words) -> np.ndarray:
    _, first_occurrences = np.unique(
        ragged.parent_indices(lines.offsets) * len(lines.distinct) + lines.index,
        return_index=True,
    )
    is_duplicate = np.ones(len(lines.index), bool)
    is_duplicate[first_occurrences] = False
    return ragged.reduce(is_duplicate, lines.offsets)


def _count_repeated_ngram_words(words: Words, width: int = 3) -> np.ndarray:
    text_idx = ragged.parent_indices(words.offsets)
    starts = np.flatnonzero(text_idx[: 1 - width] == text_idx[width - 1 :])
    starts = starts[
        _find_duplicate_candidates(
            [text_idx[starts], *[words.index[starts + shift] for shift in range(width)]]
        )
    ]
    # Dictionary-encode after each word to keep the ids small, so distinct n-grams cannot collide through overflow.
    ngram_ids = text_idx[starts]
    for shift in range(width):
        extended_ids = ngram_ids * len(words.distinct) + words.index[starts + shift]
        ngram_ids = (
            pa.array(extended_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(words.index), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(width)] = True
    return ragged.reduce(in_repeated_ngram, words.offsets)


def _find_duplicate_candidates(columns: list[np.ndarray]) -> np.ndarray:
    """Return a mask of rows that share a hash with another row. One cheap sort lets most rows skip exact comparison."""
    row_hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        row_hashes = row_hashes * GOLDEN + column.view(np.uint64)
    sorted_keys = np.sort(
        mix_hash(row_hashes) << 32 | np.arange(len(row_hashes), dtype=np.uint64)
    )
    collision_idx = np.flatnonzero(sorted_keys[1:] >> 32 == sorted_keys[:-1] >> 32)
    is_candidate = np.zeros(len(row_hashes), bool)
    is_candidate[
        sorted_keys[np.concatenate([collision_idx, collision_idx + 1])] & 0xFFFFFFFF
    ] = True
    return is_candidate
