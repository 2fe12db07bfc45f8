"""Tests for token counting, using the tokenizers library's unigram model as the reference."""

import random
import tracemalloc

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col, when
from tokenizers.models import Unigram

from meterlake.llm.queries import PIECES_FILE, document_token_counts
from meterlake.llm.tables import resolve_tokenizer_path
from meterlake.llm.token_counts import (
    ScoredTrie,
    UnigramModel,
    count_tokens,
    aggregate_token_counts,
)
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    get_executed_plan,
    run_corpus_sql,
    make_texts_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.read(resolve_tokenizer_path(PIECES_FILE))


@pytest.fixture(scope="module")
def count_by_library(model):
    """Return a reference token counter that segments the whole text in one lattice, without pre-tokenization."""
    min_score = min(model.scores.values())
    reserved_tokens = [
        ("<unk>", min_score),
        *[(f"<0x{byte:02X}>", min_score) for byte in range(256)],
    ]
    unigram = Unigram(
        [*reserved_tokens, *model.scores.items()], unk_id=0, byte_fallback=True
    )
    return lambda text: (
        len(unigram.tokenize(" " + text.replace("▁", " "))) if text else 0
    )


def test_token_counts_match_tokenizers_and_approximate_sentencepiece(
    spark, sample_dir, count_by_library
):
    texts = run_corpus_sql(sample_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    counts = collect_ordered(document_token_counts(spark, sample_dir), "n_tokens")
    assert counts == list(map(count_by_library, texts))
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECES_FILE)
    ).encode(texts)
    assert sum(counts) == pytest.approx(sum(map(len, sentencepiece_ids)), rel=0.05)


@pytest.mark.parametrize("depth", [1, 1000])
def test_edge_case_counts_are_independent_of_trie_depth(
    spark, settings, model, count_by_library, depth
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    df = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_TEXTS).coalesce(1), "n_tokens"
    )
    counts_df = count_tokens(df, model, shared_depth=depth)
    assert collect_ordered(counts_df, "n_tokens") == list(
        map(count_by_library, EDGE_CASE_TEXTS)
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_shared_prefix_is_scored_once():
    model = UnigramModel({"a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -0.5})
    trie = ScoredTrie(model, pa.array(["abc", "ab", "abé", "abc"]))
    assert trie.terminal_counts.tolist() == [2, 1, 3, 2]
    assert trie.n_nodes == 5


@pytest.mark.parametrize("depth", [0, 3, 100])
def test_ties_and_unknown_characters_match_reference_viterbi(depth):
    rng = random.Random(depth)
    scores = {
        "".join(rng.choices("abé", k=rng.randint(2, 4))): -float(rng.randint(2, 4))
        for _ in range(30)
    }
    scores |= {"a": -1.0, "b": -1.0}

    def compute_reference_count(word: str) -> int:
        best = [(0.0, 0)]
        for end, char in enumerate(word, 1):
            candidates = [
                (s + scores[word[start:end]], n + 1)
                for start, (s, n) in enumerate(best)
                if word[start:end] in scores
            ]
            if char not in scores:
                candidates.append(
                    (
                        best[-1][0] + min(scores.values()) - 10,
                        best[-1][1] + len(char.encode()),
                    )
                )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        return best[-1][1]

    words = [
        "".join(rng.choices("aaabbbééx漢\U0001f600", k=rng.randint(0, 30)))
        for _ in range(500)
    ]
    for batch in (words, words[:50]):
        trie = ScoredTrie(UnigramModel(scores), pa.array(batch), depth)
        assert trie.terminal_counts.tolist() == list(
            map(compute_reference_count, batch)
        )


def test_peak_memory_is_bounded_for_long_text_without_spaces():
    model = UnigramModel({"a": -1.0, "b": -1.0, "ab": -1.0})
    text = "ab" * 50_000
    tracemalloc.start()
    counts = ScoredTrie(model, pa.array([text])).terminal_counts
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts.tolist() == [50_000] and peak < 20 * len(text)


def test_aggregates_token_counts_per_group(spark):
    model = UnigramModel({" a": -1.0, "a": -1.0, " ": -1.0})
    counts_df = count_tokens(make_texts_df(spark, ["a aa", "aaa", None]), model)
    grouped_df = counts_df.withColumn("group", when(col("doc_id") < 2, "x"))
    assert rows_of(aggregate_token_counts(grouped_df, "group")) == [
        (None, 1, 0, None),
        ("x", 2, 6, 2.0),
    ]
    assert count_tokens(make_texts_df(spark, []), model).isEmpty()


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError):
        UnigramModel({"of the": -1.0})
