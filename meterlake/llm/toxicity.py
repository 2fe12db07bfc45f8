"""Toxicity scoring with a bidirectional GRU applied to overlapping windows of each text.

Each word is represented by a word embedding, the mean embedding of its character 4-grams, and two log-odds features
that measure how much more often the word and its most predictive stem occur in toxic training texts than in clean ones.
These features let the model learn from a few dozen examples, and stems generalize them to unseen inflected forms.
A text's logit is the mean of its top-k window logits, so a toxic passage is detected regardless of text length, while
a single isolated word does not dominate the score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.llm import attention_gru, ragged
from meterlake.llm.attention_gru import Weights
from meterlake.llm.batches import Columns, sanitize_text, with_computed_columns
from meterlake.llm.words import (
    Words,
    hash_byte_ngrams,
    hashes,
    split_normalized_words,
    hash_prefixes,
)

WINDOW_SIZE = 64
WINDOW_STRIDE = 48
TOP_K_WINDOWS = 3
# Sized so that the hidden states of a batch fit in the CPU cache.
WINDOWS_PER_BATCH = 512

NGRAM_BYTES = 4
NGRAM_HASH_BITS = 16
DEFAULT_THRESHOLD = 0.3


@dataclass(frozen=True)
class Lexicon:
    """Sorted word or stem hashes. ``evidence`` holds their log-odds features from row 1; row 0 is out-of-vocabulary."""

    hashes: np.ndarray
    evidence: np.ndarray

    def rows_of(self, query_hashes: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self.hashes, query_hashes, "right")
        return np.where(
            np.append(np.uint64(0), self.hashes)[rows] == query_hashes, rows, 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. The rows of ``word_embeddings`` are aligned with ``known_words``."""

    known_words: Lexicon
    known_stems: Lexicon
    word_embeddings: np.ndarray
    gram_embeddings: np.ndarray
    weights: Weights

    def embedded(
        self, word_rows: np.ndarray, ngrams: np.ndarray, ngram_offsets: np.ndarray
    ) -> np.ndarray:
        """Concatenate each word's embedding with the mean embedding of its character n-grams."""
        ngram_counts = np.diff(ngram_offsets).astype(np.float32)
        char_embeddings = (
            ragged.reduce(self.gram_embeddings.take(ngrams, axis=0), ngram_offsets)
            / ngram_counts[:, None]
        )
        return np.column_stack(
            [self.word_embeddings.take(word_rows, axis=0), char_embeddings]
        )

    def inputs(self, words: pa.Array) -> np.ndarray:
        """Build the input features of each word: its embeddings, its log-odds and the maximum log-odds of its stems."""
        word_rows = self.known_words.rows_of(hashes(words))
        stem_hashes, offsets = hash_prefixes(words)
        stem_evidence = self.known_stems.evidence.take(
            self.known_stems.rows_of(stem_hashes)
        )
        embeddings = self.embedded(
            word_rows, *hash_byte_ngrams(words, NGRAM_BYTES, NGRAM_HASH_BITS)
        )
        return np.column_stack(
            [
                embeddings,
                self.known_words.evidence[word_rows],
                np.maximum.reduceat(stem_evidence, offsets[:-1]),
            ]
        )

    def __call__(self, texts: pa.Array) -> Columns:
        words = split_normalized_words(texts)
        windows, offsets = build_windows(words)
        logits = attention_gru.predict(
            self.weights, self.inputs(words.distinct), windows, WINDOWS_PER_BATCH
        )
        top_windows, top_offsets = select_top_windows(logits, offsets)
        n_top = np.diff(top_offsets)
        scores = attention_gru.sigmoid(
            ragged.reduce(logits[top_windows], top_offsets) / np.maximum(n_top, 1)
        )
        worst_start = (
            np.append(top_windows, 0)[top_offsets[:-1]] - offsets[:-1]
        ) * WINDOW_STRIDE
        return {
            "score": np.where(n_top > 0, scores, 0.0),
            "n_windows": np.diff(offsets),
            "worst_start": pa.array(worst_start, mask=n_top == 0),
        }


def score_toxicity(
    df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted``, ``n_windows`` and ``worst_start``, the word offset of the top window.

    Scores depend only on the text and require no shuffle. A null text, or one without letters, has no windows and
    scores 0. Ties between windows resolve to the earliest. Duplicate rows are preserved.
    """
    scored_df = with_computed_columns(
        df,
        sanitize_text(text_col),
        model,
        "score double, n_windows bigint, worst_start bigint",
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def build_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows covering every word, one per column and padded with -1, and the per-text offsets."""
    lengths = np.diff(words.offsets)
    window_indices, offsets = ragged.expand_spans(
        np.zeros_like(lengths),
        np.maximum(1 - (WINDOW_SIZE - lengths) // WINDOW_STRIDE, lengths > 0),
    )
    texts = ragged.parent_indices(offsets)
    positions = (
        words.offsets[texts]
        + window_indices * WINDOW_STRIDE
        + np.arange(WINDOW_SIZE)[:, None]
    )
    return (
        np.where(
            positions < words.offsets[texts + 1],
            words.index.take(positions, mode="clip"),
            -1,
        ),
        offsets,
    )


def select_top_windows(
    logits: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each text's top-k windows, by descending logit, and the per-text offsets."""
    positions, top_offsets = ragged.expand_spans(
        offsets[:-1], np.minimum(np.diff(offsets), TOP_K_WINDOWS)
    )
    return np.lexsort([-logits, ragged.parent_indices(offsets)])[positions], top_offsets
