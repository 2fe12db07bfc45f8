"""Classify URLs with explicit rules, falling back to gradient-boosted trees on lexical features.

Feature extraction, training and scoring are all DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from meterlake.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from meterlake.llm.expressions import let
from meterlake.llm.web import extract_host, extract_path, extract_suffix
from meterlake.operators.lookups import lookup
from meterlake.workspace import materialize

FEATURES = (
    "url_length",
    "host_length",
    "host_depth",
    "host_hyphens",
    "path_depth",
    "digit_ratio",
    "entropy",
    "n_parameters",
    "suffix_block_rate",
    "suffix_share",
)

# Pseudo-count that smooths each suffix's block rate towards the global rate.
SUFFIX_PRIOR = 20.0

# Keywords found in gambling, adult, drug and advertising hostnames.
ABUSE_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, per-suffix training statistics, and the default block rate for unseen suffixes."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def generate_weak_labels(
    urls: DataFrame, rules: Sequence[UrlRule], terms: Sequence[str] = ABUSE_TERMS
) -> DataFrame:
    """Return ``url, blocked`` for unlabelled URLs, flagging those blocked by a rule or with a term in the hostname."""
    host = extract_host("url")
    is_abusive = arrays_overlap(
        split(host, "[^a-z]+"), lit(list(terms)).cast("array<string>")
    )
    is_blocked_by_rule = _longest_matching_rule(host, extract_path("url"), rules)[
        "verdict"
    ].eqNullSafe("block")
    return urls.select("url", (is_abusive | is_blocked_by_rule).alias("blocked"))


def fit_url_model(
    labelled_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train on ``url, blocked`` rows. Rows with a null in either column are dropped; duplicates each count."""
    valid_df = labelled_df.select("url", "blocked").dropna()
    training_df = materialize(
        _with_lexical_features(valid_df).drop("url", "host", "path")
    )
    n_blocked, n_examples = training_df.agg(
        count_if("blocked"), greatest(count("*"), lit(1))
    ).first()
    block_rate = n_blocked / n_examples
    suffix_stats = materialize(
        training_df.groupBy("suffix").agg(
            (
                (count_if("blocked") + SUFFIX_PRIOR * block_rate)
                / (count("*") + SUFFIX_PRIOR)
            ).alias(FEATURES[-2]),
            (count("*") / n_examples).alias(FEATURES[-1]),
        )
    )
    trees = fit_trees(
        lookup(training_df, suffix_stats, ["suffix"]), FEATURES, "blocked", config
    )
    return UrlModel(trees, suffix_stats, block_rate)


def filter_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (or null), ``verdict`` and the model's ``block_score``.

    The longest matching rule takes precedence; ties go to the longer host, then to the blocking rule. If no rule
    matches, a score above ``threshold`` blocks, so a model trained on no examples allows the URL. A null ``url``, or one
    without ``://``, gets an empty host and path and is scored as usual. Duplicate rows are preserved.
    """
    packed_df = df.drop("host", "path", "rule", "verdict", "block_score").select(
        struct("*").alias("row"), "url"
    )
    features_df = lookup(
        _with_lexical_features(packed_df), model.suffixes, ["suffix"], "left"
    )
    scored_df = features_df.fillna(
        {"suffix_block_rate": model.block_rate, "suffix_share": 0.0}
    ).withColumns(
        {
            "rule": _longest_matching_rule(col("host"), col("path"), rules),
            "block_score": model.trees.probability(),
        }
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    verdict = coalesce("rule.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "row.*", "host", "path", col("rule.name").alias("rule"), verdict, "block_score"
    )


def entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, or 0 if empty. Characters are counted by run length after sorting."""

    def entropy_from_sorted(chars: Column) -> Column:
        run_ends = transform(
            chars, lambda char, i: when(~char.eqNullSafe(get(chars, i + 1)), i + 1)
        )
        return let(
            array_compact(run_ends), lambda ends: entropy_from_runs(ends, size(chars))
        )

    def entropy_from_runs(ends: Column, length: Column) -> Column:
        probabilities = transform(
            ends, lambda end, i: (end - coalesce(get(ends, i - 1), lit(0))) / length
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(sort_array(split(text, "")), entropy_from_sorted)


def _with_lexical_features(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return df.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).withColumns(
        {
            "suffix": extract_suffix("host"),
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "host_depth": regexp_count("host", lit("[^.]+")),
            "host_hyphens": regexp_count("host", lit("-")),
            "path_depth": regexp_count("path", lit("[^/]+")),
            "digit_ratio": regexp_count(url, lit("[0-9]"))
            / greatest(F.length(url), lit(1)),
            "entropy": entropy(url),
            "n_parameters": regexp_count(query, lit("[^&]+")),
        }
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-precedence matching rule, or null if none matches."""

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
