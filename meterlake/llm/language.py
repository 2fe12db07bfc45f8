"""Language identification by Bayesian fusion of the text, the declared language, the domain suffix and the host.

    posterior = host prior x text likelihood x likelihood of the declared language x likelihood of the suffix

The text likelihood dominates for long texts; the other signals resolve short and mixed-language ones. A host's prior is
the language distribution of its other texts, smoothed hierarchically towards the rest of its domain, the rest of its
suffix, and the whole corpus. Every level is a grouped sum with partial aggregation, so large hosts do not cause skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    transform,
    try_element_at,
    when,
    zip_with,
)

from meterlake.llm import ragged
from meterlake.llm.batches import (
    Batches,
    Columns,
    map_batches,
    iter_chunk_slices,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from meterlake.llm.expressions import as_column, let
from meterlake.llm.tables import document_key
from meterlake.llm.web import extract_domain, extract_suffix
from meterlake.llm.words import hash_byte_ngrams, split_normalized_words
from meterlake.operators.lookups import lookup
from meterlake.workspace import materialize

UNDETERMINED = "und"

NGRAM_BYTES = 3
NGRAM_HASH_BITS = 16
# Caps the size of the model shipped to every task at 64 MB.
MAX_LANGUAGES = 256

# Country-code TLDs that have one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class FusionConfig:
    """Signal weights and filtering criteria for language identification.

    ``smoothing`` is the pseudo-count, in texts, given to the parent level of a prior. ``suffix_odds`` is the likelihood
    ratio of a country suffix for its own language versus any other. If ``accepted`` is None, all languages are accepted.
    """

    smoothing: float = 10.0
    suffix_odds: float = 10.0
    min_confidence: float = 0.5
    accepted: tuple[str, ...] | None = None


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed letter trigrams, stored as log-ratios against a uniform unknown-language baseline."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def classes(self) -> list[str]:
        return [*self.languages, UNDETERMINED]

    def __call__(self, texts: pa.Array) -> Columns:
        words = split_normalized_words(texts)
        ngrams, offsets = hash_byte_ngrams(words.distinct, NGRAM_BYTES, NGRAM_HASH_BITS)
        scores = np.zeros((len(texts), len(self.classes)))
        for lang_idx, ratios in enumerate(self.log_ratios):
            # Each letter appears in several overlapping n-grams, so scale down to count its evidence only once.
            scores[:, lang_idx] = (
                words.total(ragged.reduce(ratios.take(ngrams).astype(float), offsets))
                / NGRAM_BYTES
            )
        likelihoods = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * scores.shape[1], scores.ravel()
        )
        return {
            "has_letters": np.diff(words.offsets) > 0,
            "log_likelihoods": likelihoods,
        }


def fit_text_model(
    labelled_df: DataFrame, text: str = "text", label: str = "lang"
) -> TextModel:
    """Fit a model on the trigram counts of labelled texts. Rows with a null, empty or ``und`` label are ignored."""
    training_df = labelled_df.select(
        sanitize_text(text).alias("text"), col(label).cast("string").alias("label")
    )
    training_df = training_df.filter(~col("label").isin("", UNDETERMINED))
    languages = sorted(
        row.label
        for row in training_df.select("label")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label} holds more than {MAX_LANGUAGES} languages")
    lang_idx = array_position(lit(languages).cast("array<string>"), col("label")) - 1
    sparse_counts = (
        map_batches(
            training_df.select("text", lang_idx.alias("place")),
            _count_ngrams,
            "cell bigint, n double",
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**NGRAM_HASH_BITS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    # Witten-Bell smoothing: the probability mass of unseen trigrams is estimated from the number of distinct ones seen.
    unseen_weight = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    ratios = (counts * 2**NGRAM_HASH_BITS + unseen_weight) / (
        counts.sum(axis=1, keepdims=True) + unseen_weight
    )
    return TextModel(tuple(languages), np.log(ratios).astype(np.float32))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    key: Column | str,
    text: Column | str = "text",
    host: Column | str | None = None,
    declared: Column | str | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's ``key``, ``language``, ``confidence``, text-only prediction ``text_language``, and ``kept``.

    Texts that have no letters or match none of the model's languages are labelled ``und`` and not kept. A model with no
    languages keeps every text that has letters. Rows without a host share one prior. Null or unknown declared languages
    are ignored; the reliability of the rest is estimated from their agreement with the text predictions.
    Ties are broken alphabetically. Duplicate rows are each counted and each get a result.
    """
    classes = lit(model.classes)
    features_df = df.select(
        as_column(key).alias("key"),
        sanitize_text(text).alias("text"),
        coalesce(as_column(host), lit("")).alias("host"),
        coalesce(as_column(declared), lit("")).alias("declared"),
    )
    scored_df = with_computed_columns(
        features_df,
        col("text"),
        model,
        "has_letters boolean, log_likelihoods array<double>",
    )
    vote = _scale_array(
        _softmax(col("log_likelihoods")), col("has_letters").cast("double")
    )
    scored_df = materialize(scored_df.drop("text").withColumn("vote", vote))

    is_declared = col("has_letters") & col("declared").isin(*model.languages)
    agreement = when(
        is_declared,
        get("vote", (array_position(classes, col("declared")) - 1).cast("int")),
    )
    corpus_votes, total_agreement, n_declared = scored_df.agg(
        _sum_votes("vote", model),
        coalesce(F.sum(agreement), lit(0.0)),
        count(agreement),
    ).first()
    agreement_rate = (total_agreement + 1) / (n_declared + 2)
    declared_odds = max(
        1.0, agreement_rate / (1 - agreement_rate) * len(model.languages)
    )

    suffix_entries = [
        lit(item)
        for lang, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes
        for item in (suffix, lang)
    ]
    suffix_language = try_element_at(
        create_map(*suffix_entries), extract_suffix("host")
    )

    def log_posterior(lang: Column, lang_idx: Column) -> Column:
        leave_one_out_votes = greatest(
            col("host_votes")[lang_idx] - col("vote")[lang_idx], lit(0.0)
        )
        return (
            log(leave_one_out_votes + fusion.smoothing * col("domain_prior")[lang_idx])
            + col("log_likelihoods")[lang_idx]
            + log(
                when(is_declared & (col("declared") == lang), declared_odds).otherwise(
                    1.0
                )
            )
            + log(when(suffix_language == lang, fusion.suffix_odds).otherwise(1.0))
        )

    def predict_language(scores_col: str) -> Column:
        top_language = element_at(
            classes, array_position(scores_col, array_max(scores_col)).cast("int")
        )
        return when(col("has_letters"), top_language).otherwise(UNDETERMINED)

    accepted_languages = model.languages if fusion.accepted is None else fusion.accepted
    confidence = when(col("has_letters"), array_max("posterior")).otherwise(0.0)
    is_accepted = predict_language("posterior").isin(*accepted_languages) & (
        confidence >= fusion.min_confidence
    )
    return (
        lookup(
            scored_df,
            _host_priors(scored_df, corpus_votes, model, fusion.smoothing),
            ["host"],
        )
        .withColumn("posterior", _softmax(transform(classes, log_posterior)))
        .select(
            "key",
            predict_language("posterior").alias("language"),
            confidence.alias("confidence"),
            predict_language("log_likelihoods").alias("text_language"),
            (is_accepted if model.languages else col("has_letters")).alias("kept"),
        )
    )


def drop_unidentified(
    documents_df: DataFrame, model: TextModel, fusion: FusionConfig = FusionConfig()
) -> DataFrame:
    """Filter to the rows that ``identify_languages`` keeps, using ``source`` as the host. Columns are unchanged."""
    key = document_key("text", "source")
    key_col = temp_column_name()
    predictions_df = identify_languages(
        documents_df, model, key, host="source", fusion=fusion
    )
    rejected_df = (
        predictions_df.filter(~col("kept")).select(col("key").alias(key_col)).distinct()
    )
    return lookup(
        documents_df.withColumn(key_col, key), rejected_df, [key_col], "left_anti"
    ).drop(key_col)


def _host_priors(
    scored_df: DataFrame, corpus_votes: list[float], model: TextModel, smoothing: float
) -> DataFrame:
    """Return each host's ``host_votes`` and a ``domain_prior`` estimated from other hosts in its domain and suffix."""
    hosts_df = materialize(
        scored_df.groupBy("host").agg(_sum_votes("vote", model).alias("host_votes"))
    )
    hosts_df = hosts_df.withColumns(
        {"domain": extract_domain("host"), "suffix": extract_suffix("host")}
    )
    level_votes_df = hosts_df
    for level in ("domain", "suffix"):
        level_votes_df = lookup(
            level_votes_df,
            hosts_df.groupBy(level).agg(
                _sum_votes("host_votes", model).alias(f"{level}_votes")
            ),
            [level],
        )

    def refine_prior(prior: Column, level: str, child_level: str) -> Column:
        sibling_votes = zip_with(
            f"{level}_votes",
            f"{child_level}_votes",
            lambda a, b: greatest(a - b, lit(0.0)),
        )
        return _normalize_weights(
            zip_with(sibling_votes, prior, lambda votes, prob: votes + smoothing * prob)
        )

    corpus_prior = _normalize_weights(lit([votes + 1.0 for votes in corpus_votes]))
    domain_prior = refine_prior(
        refine_prior(corpus_prior, "suffix", "domain"), "domain", "host"
    )
    return level_votes_df.select(
        "host", "host_votes", domain_prior.alias("domain_prior")
    )


def _count_ngrams(batches: Batches) -> Batches:
    """Yield a partition's non-zero trigram counts, keyed by flat index into the language-by-trigram matrix."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            lang_indices = batch["place"][chunk].to_numpy()
            for lang_idx in np.unique(lang_indices):
                words = split_normalized_words(
                    batch["text"][chunk].filter(lang_indices == lang_idx)
                )
                ngrams, offsets = hash_byte_ngrams(
                    words.distinct, NGRAM_BYTES, NGRAM_HASH_BITS
                )
                weights = np.repeat(np.bincount(words.index), np.diff(offsets))
                counts[lang_idx] = counts.get(lang_idx, 0.0) + np.bincount(
                    ngrams, weights, 2**NGRAM_HASH_BITS
                )
    for lang_idx, lang_counts in counts.items():
        seen_ngrams = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "cell": (lang_idx << NGRAM_HASH_BITS) + seen_ngrams,
                "n": lang_counts[seen_ngrams],
            }
        )


def _sum_votes(votes_col: str, model: TextModel) -> Column:
    return array(
        *[
            coalesce(F.sum(col(votes_col)[i]), lit(0.0))
            for i in range(len(model.classes))
        ]
    )


def _scale_array(values: Column, factor: Column) -> Column:
    return let(factor, lambda scale: transform(values, lambda value: value * scale))


def _normalize_weights(weights: Column) -> Column:
    return let(
        weights,
        lambda values: _scale_array(
            values, 1 / aggregate(values, lit(0.0), lambda acc, x: acc + x)
        ),
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda logit: exp(logit - max_logit)),
        )

    return _normalize_weights(let(logits, shifted_exp))
