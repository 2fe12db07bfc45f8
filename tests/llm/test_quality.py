"""Tests for document quality metrics and filtering. All texts, including the low-quality ones, are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from meterlake.llm import quality
from meterlake.llm.quality import (
    POLICIES,
    compute_rule_ablations,
    apply_policy,
    drop_low_quality_documents,
    write_quality_metrics,
    with_quality_metrics,
)
from meterlake.llm.queries import document_quality
from tests.compare import assert_tables_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    get_executed_plan,
    generate_text,
    run_corpus_sql,
    run_reference_sql,
    make_texts_df,
    with_conflicting_columns,
)

TEXTS_BY_FAILED_RULES = {
    (): generate_text(0),
    ("too_short",): generate_text(0, 49),
    ("repeated_phrases",): " ".join(generate_text(0, 60).split() * 2),
    ("many_symbols",): generate_text(0).replace(" ", "$ "),
    ("many_symbols", "few_letter_words"): generate_text(0).replace(" ", " | "),
    ("shouting",): generate_text(0).upper(),
    ("trailing_off",): generate_text(0).replace("\n", "...\n"),
    ("bullet_list", "trailing_off"): "- " + generate_text(0).replace("\n", "…\n- "),
}


def by_hand(text: str) -> tuple[int, int, int]:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return len(words), len(lines) - len(set(lines)), len(repeated_positions)


@examples(deadline=None)
@given(st.lists(st.text("ab  \n\r\u00a0", max_size=40), min_size=1, max_size=6))
def test_repetition_metrics_are_computed_per_text(texts):
    metrics = quality._compute_metrics(pa.array(["skipped", *texts])[1:])
    assert list(
        zip(*map(metrics.get, ("n_words", "n_dup_lines", "n_repeat_words")))
    ) == list(map(by_hand, texts))


def test_document_quality_matches_reference_sql(spark, sample_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *TEXTS_BY_FAILED_RULES.values()]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    for data_dir in (sample_dir, str(tmp_path)):
        assert_tables_equal(
            document_quality(spark, data_dir),
            run_reference_sql(data_dir, "document_quality"),
        )


def test_policy_matches_labels_for_documents_meeting_min_length(spark, fleet_dir):
    results = (
        document_quality(spark, fleet_dir)
        .toPandas()
        .merge(run_corpus_sql(fleet_dir, "FROM labels").to_pandas())
    )
    long_docs = results[results.n_words >= 50]
    assert (long_docs.kept == (long_docs.quality == 1)).mean() > 0.99


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    metrics_df = write_quality_metrics(
        make_texts_df(spark, list(TEXTS_BY_FAILED_RULES.values())),
        str(tmp_path / "ledger"),
    )
    assert collect_ordered(apply_policy(metrics_df), "failed_rules") == list(
        map(list, TEXTS_BY_FAILED_RULES)
    )
    assert collect_ordered(apply_policy(metrics_df, POLICIES[1]), "kept") == [
        True,
        False,
        False,
        True,
        True,
        True,
        True,
        True,
    ]
    assert collect_ordered(apply_policy(metrics_df, POLICIES[2]), "kept") == [
        True,
        False,
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    ablations = {
        rule: stats for rule, *stats in rows_of(compute_rule_ablations(metrics_df))
    }
    assert ablations["too_short"] == [1, 1, 49]
    assert ablations["many_symbols"] == [2, 1, 120]
    assert ablations["few_letter_words"] == [1, 0, 0]
    assert ablations["trailing_off"] == [2, 1, 130]


def test_filter_preserves_duplicate_rows_and_conflicting_columns_without_shuffle(spark):
    df = with_conflicting_columns(
        make_texts_df(spark, [generate_text(0), None]),
        "failures",
        "N_WORDS",
        "document",
    )
    filtered_df = drop_low_quality_documents(df.union(df))
    assert rows_of(filtered_df) == [(0, generate_text(0), *["extra"] * 4)] * 2
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert collect_ordered(with_quality_metrics(df), "n_words", "failures") == [
        (120, 0),
        (0, 1),
    ]


def test_empty_input_produces_empty_metrics(spark, tmp_path):
    metrics_df = write_quality_metrics(
        make_texts_df(spark, []), str(tmp_path / "ledger")
    )
    assert metrics_df.isEmpty()
    assert rows_of(compute_rule_ablations(metrics_df)) == [
        (rule, 0, 0, 0) for rule in sorted(quality.RULES)
    ]
