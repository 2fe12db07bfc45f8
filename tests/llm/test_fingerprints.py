"""Tests for winnowing fingerprints, using the sequential algorithm as the reference."""

import re

import pytest
import xxhash
from pyspark.sql.functions import col

from meterlake.llm.fingerprints import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    WinnowingConfig,
    digest,
    likeness,
    match_fingerprints,
    with_fingerprints,
)
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    get_executed_plan,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> (64 - bits)) % 2**64


def compute_reference_fingerprints(
    text: str | None, winnowing: WinnowingConfig
) -> list[dict]:
    """Compute a rolling hash over the tokens and select the rightmost minimum in each window."""
    k, window_size = winnowing.k, winnowing.window
    tokens = re.findall(winnowing.token, (text or "").lower(), re.ASCII)
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    rolling_hash, hashes = 0, []
    for i, token_hash in enumerate(
        token_hashes and token_hashes + [0] * (k - len(token_hashes))
    ):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token_hash
            ^ (rotate_left(token_hashes[i - k], k) if i >= k else 0)
        )
        if i >= k - 1:
            hashes.append((rolling_hash + 2**63) % 2**64 - 2**63)
    windows = [
        range(len(hashes))[start : start + window_size]
        for start in range(max(len(hashes) - window_size + 1, 1))
    ]
    selected_positions = {
        min(window, key=lambda i: (hashes[i], -i)) for window in windows if window
    }
    return [{"hash": hashes[i], "position": i} for i in sorted(selected_positions)]


def fingerprint_pairs(spark, pairs: list[tuple]):
    df = make_df(
        spark,
        "doc_id bigint, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    return with_fingerprints(with_fingerprints(df, "a", "a"), "b", "b")


@pytest.mark.parametrize(
    "winnowing",
    [
        WinnowingConfig(),
        WinnowingConfig(1, 1, WORD_PATTERN),
        WinnowingConfig(7, 5, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_match_sequential_reference(spark, winnowing):
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 20,
        "a b " * 20,
        *[generate_text(3, n_words) for n_words in range(1, 15)],
    ]
    df = with_fingerprints(
        with_conflicting_columns(make_texts_df(spark, texts), "fingerprints", "hash"),
        winnowing=winnowing,
    )
    assert collect_ordered(df, "fingerprints") == [
        compute_reference_fingerprints(text, winnowing) for text in texts
    ]


def test_shared_passage_at_guarantee_threshold_is_always_located(spark):
    passages = [generate_text(1000 + n, WinnowingConfig().guarantee) for n in range(60)]
    pairs = [
        (
            f"{generate_text(n, n)} {passage} end",
            f"{generate_text(500 + n, 7)} {passage.upper()}",
        )
        for n, passage in enumerate(passages)
    ]
    matches_per_pair = collect_ordered(
        fingerprint_pairs(spark, pairs).withColumn(
            "found", match_fingerprints(col("a"), col("b"))
        ),
        "found",
    )
    assert [
        {match["position"] - match["other_position"] for match in matches}
        for matches in matches_per_pair
    ] == [{n - 7} for n in range(60)]


def test_matches_report_first_occurrence_even_in_long_and_repetitive_texts(spark):
    long_text = generate_text(9, 150_000)
    pairs = [
        (long_text, f"{generate_text(1, 33)} {long_text} {long_text}"),
        (None, long_text),
        (long_text, None),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    pairs += [
        (generate_text(4, 90), generate_text(4, n_words)) for n_words in range(1, 90)
    ]
    matches_df = fingerprint_pairs(spark, pairs).withColumn(
        "found", match_fingerprints(col("a"), col("b"))
    )
    for a, b, matches in collect_ordered(matches_df, "a", "b", "found"):
        first_positions = {fp["hash"]: fp["position"] for fp in reversed(b)}
        assert matches == [
            fp | {"other_position": first_positions[fp["hash"]]}
            for fp in a
            if fp["hash"] in first_positions
        ]


def test_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(seed, 2000) for seed in range(3))
    pairs = [
        (first, first),
        (None, ""),
        (first, second),
        (first, None),
        (f"{first} {second}", f"{first} {third}"),
    ]
    a, b = col("a"), col("b")
    similarity_df = fingerprint_pairs(spark, pairs).withColumns(
        {"likeness": likeness(a, b), "same": digest(a) == digest(b)}
    )
    assert collect_ordered(similarity_df, "likeness") == [
        1,
        1,
        0,
        0,
        pytest.approx(1 / 3, abs=0.03),
    ]
    assert collect_ordered(similarity_df, "same") == [True, True, False, False, False]


def test_plan_has_no_python_udf_or_shuffle(spark):
    assert with_fingerprints(make_texts_df(spark, [])).isEmpty()
    plan = get_executed_plan(
        with_fingerprints(spark.range(9).select(col("id").cast("string").alias("text")))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("arguments", [(0, 4), (64, 4), (5, 0)])
def test_rejects_invalid_parameters(arguments):
    with pytest.raises(ValueError):
        WinnowingConfig(*arguments)
