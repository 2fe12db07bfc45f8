"""Train the toxicity network in NumPy on a bounded sample of labelled, untruncated texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, octet_length, xxhash64

from meterlake.llm import attention_gru, ragged
from meterlake.llm.batches import sanitize_text
from meterlake.llm.toxicity import (
    NGRAM_HASH_BITS,
    NGRAM_BYTES,
    WINDOWS_PER_BATCH,
    Lexicon,
    ToxicityModel,
    build_windows,
    select_top_windows,
)
from meterlake.llm.words import (
    Words,
    hash_byte_ngrams,
    hashes,
    split_normalized_words,
    hash_prefixes,
)
from meterlake.workspace import cached

# Pseudo-count that smooths the log-odds of a word or stem towards the overall class distribution.
PRIOR_COUNT = 4.0
# Standard deviations subtracted from each toxic count, since some of the thousands of stems look toxic by chance.
UNCERTAINTY_PENALTY = 1.5
# Minimum document frequency for a word to get its own embedding.
MIN_OCCURRENCES = 2
# Embeddings can overfit a small sample. Dropping this fraction per step makes the network use the log-odds features too.
EMBEDDING_DROPOUT = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``texts_per_label`` and ``bytes_per_label`` cap the sample size for each label."""

    texts_per_label: int = 1500
    bytes_per_label: int = 4 * 2**20
    n_units: int = 8
    n_embedding: int = 4
    stages: int = 3
    steps_per_stage: int = 60
    texts_per_step: int = 32
    rate: float = 0.03
    embedding_rate: float = 0.05
    seed: int = 0


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on documents whose ``labels.toxic`` is 0 or 1, sampled deterministically by a hash of ``doc_id``.

    Other labels, null ids and ids without a matching document are ignored. Conflicting labels resolve to toxic. If
    either class has no text containing a word, the model predicts the smoothed toxic rate for every text.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic") == 1).alias("toxic"))
    )
    doc_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample_order = (xxhash64("doc_id", lit(config.seed)), "doc_id")
    with cached(doc_labels):
        n_toxic, n_clean = doc_labels.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        class_dfs = doc_labels.filter("toxic"), doc_labels.filter("NOT toxic")
        toxic_df, clean_df = (
            df.orderBy(*sample_order).limit(config.texts_per_label) for df in class_dfs
        )
        cumulative_bytes = F.sum(octet_length("text")).over(
            Window.partitionBy("toxic").orderBy(*sample_order)
        )
        sample = (
            documents.select("doc_id", "text")
            .join(broadcast(toxic_df.union(clean_df)), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max(sanitize_text("text")).alias("text"))
            .filter(octet_length("text") <= config.bytes_per_label)
            .withColumn("bytes_so_far", cumulative_bytes)
            .filter(col("bytes_so_far") <= config.bytes_per_label)
            .toArrow()
            .sort_by("doc_id")
        )
    odds = (n_toxic + 0.1) / (n_clean + 1)
    return train(
        sample["text"].combine_chunks(), np.asarray(sample["toxic"], bool), odds, config
    )


def train(
    texts: pa.Array,
    is_toxic: np.ndarray,
    odds: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit the network to labelled texts, given the prior ``odds`` that a text in the corpus is toxic.

    Labels apply to texts rather than windows, so each stage scores all windows and then trains on each text's top-k.
    Mini-batches are class-balanced, and the prior log-odds are added to the output bias after training.
    """
    rng = np.random.default_rng(config.seed)
    sample = _TrainingSample(texts, is_toxic, config, rng)
    model = sample.model
    has_words = np.diff(sample.window_offsets) > 0
    class_indices = [
        np.flatnonzero(has_words & (is_toxic == label)) for label in (False, True)
    ]
    if all(map(len, class_indices)):
        optimizer = attention_gru.Adam()
        for stage in range(config.stages):
            top_windows = select_top_windows(
                sample.window_scores(by_network=stage > 0), sample.window_offsets
            )
            for _ in range(config.steps_per_stage):
                batch_indices = np.concatenate(
                    [
                        rng.choice(indices, config.texts_per_step // 2)
                        for indices in class_indices
                    ]
                )
                gradients = sample.learn(
                    is_toxic[batch_indices],
                    *ragged.take(*top_windows, batch_indices),
                    config.embedding_rate
                )
                optimizer.step(
                    model.weights, gradients, config.rate * (1 - stage / config.stages)
                )
    else:
        model.weights["heads"][:] = 0
    model.weights["offset"] += np.log(odds)
    return model


class _TrainingSample:
    """Windowed training texts and a newly initialized model that holds their log-odds features.

    Windows index into distinct (text, word) pairs. Each pair has leave-one-out features, computed from all other texts,
    to prevent target leakage: otherwise the network would rely on counts that unseen texts cannot reproduce.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_toxic: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ):
        self.random = rng
        words = split_normalized_words(texts)
        n_words = len(words.distinct)
        pair_keys, pair_indices = np.unique(
            ragged.parent_indices(words.offsets) * n_words + words.index,
            return_inverse=True,
        )
        self.word_of_use = pair_keys % max(n_words, 1)
        self.windows, self.window_offsets = build_windows(
            Words(pa.array(pair_keys), pair_indices, words.offsets)
        )
        words_per_text = np.split(
            self.word_of_use,
            np.searchsorted(pair_keys, np.arange(1, len(texts)) * n_words),
        )
        examples = list(zip(is_toxic.astype(int), words_per_text))

        word_hashes = hashes(words.distinct)
        known_words, word_evidence = _count_evidence(
            examples, word_hashes, np.arange(n_words + 1)
        )
        known_stems, stem_evidence = _count_evidence(
            examples, *hash_prefixes(words.distinct), only_telling=True
        )
        self.evidence = np.column_stack([word_evidence, stem_evidence])
        self.rows = known_words.rows_of(word_hashes)
        self.grams = hash_byte_ngrams(words.distinct, NGRAM_BYTES, NGRAM_HASH_BITS)
        self.model = ToxicityModel(
            known_words,
            known_stems,
            word_embeddings=np.zeros(
                (len(known_words.evidence), config.n_embedding), np.float32
            ),
            gram_embeddings=np.zeros(
                (2**NGRAM_HASH_BITS, config.n_embedding), np.float32
            ),
            weights=attention_gru.init_weights(
                2 * config.n_embedding + 2, config.n_units, rng
            ),
        )

    def window_scores(self, by_network: bool) -> np.ndarray:
        """Score each window with the network or, while it is still untrained, by the maximum stem log-odds."""
        scores = []
        for chunk in ragged.chunk_by_size(
            np.ones(self.windows.shape[1], int), 8 * WINDOWS_PER_BATCH
        ):
            _, inputs, windows = self._batch(chunk)
            if by_network:
                scores.append(
                    attention_gru.predict(
                        self.model.weights, inputs, windows, WINDOWS_PER_BATCH
                    )
                )
            else:
                scores.append(np.append(inputs[:, -1], 0)[windows].max(axis=0))
        return np.concatenate(scores)

    def learn(
        self,
        is_toxic: np.ndarray,
        window_indices: np.ndarray,
        offsets: np.ndarray,
        learning_rate: float,
    ) -> attention_gru.Weights:
        """Update the embeddings with one SGD step on the batch's log loss and return the network weight gradients."""
        word_ids, inputs, windows = self._batch(window_indices)
        is_dropped = self.random.random(len(word_ids)) < EMBEDDING_DROPOUT
        inputs[is_dropped, :-2] = 0
        logits, tape = attention_gru.forward(self.model.weights, inputs, windows)
        n_windows = np.diff(offsets)
        errors = (
            attention_gru.sigmoid(ragged.reduce(logits, offsets) / n_windows) - is_toxic
        )
        d_logits = np.repeat(errors / n_windows / len(is_toxic), n_windows).astype(
            np.float32
        )
        gradients, d_inputs = attention_gru.backward(
            self.model.weights, inputs, windows, tape, d_logits
        )
        d_inputs[is_dropped] = 0
        d_words, d_chars = np.split(d_inputs[:, :-2], 2, axis=1)
        ngrams, ngram_offsets = ragged.take(*self.grams, word_ids)
        ngram_counts = np.diff(ngram_offsets)
        d_ngrams = np.repeat(
            d_chars / ngram_counts[:, None].astype(np.float32), ngram_counts, axis=0
        )
        np.subtract.at(
            self.model.word_embeddings, self.rows[word_ids], learning_rate * d_words
        )
        np.subtract.at(self.model.gram_embeddings, ngrams, learning_rate * d_ngrams)
        return gradients

    def _batch(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word ids and input features for the selected windows' pairs, and the windows reindexed into them."""
        windows = self.windows[:, window_indices].copy()
        is_word = windows >= 0
        pair_indices, windows[is_word] = np.unique(
            windows[is_word], return_inverse=True
        )
        word_ids = self.word_of_use[pair_indices]
        embeddings = self.model.embedded(
            self.rows[word_ids], *ragged.take(*self.grams, word_ids)
        )
        return (
            word_ids,
            np.column_stack([embeddings, self.evidence[pair_indices]]),
            windows,
        )


def _count_evidence(
    examples: list[tuple[int, np.ndarray]],
    term_hashes: np.ndarray,
    offsets: np.ndarray,
    only_telling: bool = False,
) -> tuple[Lexicon, np.ndarray]:
    """Build a lexicon of terms (words or stems) and compute the log-odds feature of each (text, word) pair.

    ``examples`` holds each text's label and distinct word ids, and ``offsets`` groups ``term_hashes`` by word. A pair
    gets the maximum log-odds among its word's terms, with its own text left out of the counts.
    """
    distinct_hashes, term_ids = np.unique(term_hashes, return_inverse=True)
    counts = np.zeros((2, len(distinct_hashes)), np.float32)
    for label, word_ids in examples:
        np.add.at(
            counts[label], ragged.take(term_ids, offsets, word_ids)[0], np.float32(1)
        )
    toxic_rate = (counts[1].sum() + 1) / (counts.sum() + 2)

    pair_evidence = [np.zeros(0, np.float32)]
    for label, word_ids in examples:
        terms, term_offsets = ragged.take(term_ids, offsets, word_ids)
        distinct_terms, inverse, text_counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        leave_one_out_counts = counts[:, distinct_terms]
        leave_one_out_counts[label] -= text_counts
        pair_evidence.append(
            np.maximum.reduceat(
                _log_odds_evidence(leave_one_out_counts, toxic_rate)[inverse],
                term_offsets[:-1],
            )
        )

    evidence = _log_odds_evidence(counts, toxic_rate)
    in_lexicon = evidence > 0 if only_telling else counts.sum(axis=0) >= MIN_OCCURRENCES
    return Lexicon(
        distinct_hashes[in_lexicon], np.append(np.float32(0), evidence[in_lexicon])
    ), np.concatenate(pair_evidence)


def _log_odds_evidence(counts: np.ndarray, toxic_rate: float) -> np.ndarray:
    """Compute each term's smoothed log-odds ratio from its clean and toxic counts, floored at 0."""
    clean_counts, toxic_counts = counts
    toxic_lower_bound = np.maximum(
        toxic_counts - UNCERTAINTY_PENALTY * np.sqrt(toxic_counts), 0
    )
    ratio = (toxic_lower_bound / toxic_rate + PRIOR_COUNT) / (
        clean_counts / (1 - toxic_rate) + PRIOR_COUNT
    )
    return np.log(np.maximum(ratio, 1)).astype(np.float32)
