"""Tests for the toxicity classifier. All texts are synthetic, with nonsense words as placeholders for insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import attention_gru
from meterlake.llm.queries import document_toxicity
from meterlake.llm.toxicity import (
    WINDOW_STRIDE,
    WINDOW_SIZE,
    ToxicityModel,
    score_toxicity,
    build_windows,
)
from meterlake.llm.toxicity_training import TrainingConfig, fit_toxicity_model, train
from meterlake.llm.words import split_words, hash_prefixes
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_ordered,
    get_executed_plan,
    generate_text,
    run_corpus_sql,
    make_texts_df,
    with_conflicting_columns,
)

INSULTS = ["zork", "gribble", "flumph", "snarf"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int, insults: list[str] = INSULTS) -> str:
    words = generate_text(seed).split()
    rng = random.Random(seed)
    for idx in rng.sample(range(len(words)), 6):
        words[idx] = rng.choice(insults)
    return " ".join(words)


TEXTS = [generate_toxic_text(n) if n % 4 == 0 else generate_text(n) for n in range(200)]
LABEL_ROWS = [(n, int(n % 4 == 0)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    documents_df = with_conflicting_columns(
        make_texts_df(spark, [*TEXTS, None, ""]), "toxic", "bytes_so_far"
    )
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (200, 1),
        (201, 0),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents_df.union(documents_df),
        with_conflicting_columns(
            make_df(spark, LABEL_SCHEMA, LABEL_ROWS + edge_case_labels), "text"
        ),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = attention_gru.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3))
    d_logits = rng.normal(size=3)
    windows = np.array([[0, 4, 2], [1, 4, -1], [3, -1, -1], [0, -1, -1]])
    tape = attention_gru.forward(weights, inputs, windows)[1]
    gradients, d_inputs = attention_gru.backward(
        weights, inputs, windows, tape, d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *[(weights[name], gradients[name]) for name in weights],
    ]:
        for idx in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[idx] += step
                losses.append(
                    attention_gru.forward(weights, inputs, windows)[0] @ d_logits
                )
            assert gradient[idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_padding_does_not_change_logits():
    rng = np.random.default_rng(0)
    weights = attention_gru.init_weights(3, 4, rng)
    inputs = rng.normal(size=(3, 3)).astype(np.float32)
    unpadded, padded = (
        attention_gru.predict(weights, inputs, np.c_[indices], 1)
        for indices in ([2, 0], [2, 0, -1, -1])
    )
    assert unpadded == pytest.approx(padded)


@pytest.mark.parametrize(
    "n_words", [0, 1, WINDOW_SIZE, WINDOW_SIZE + 1, WINDOW_SIZE + WINDOW_STRIDE, 1000]
)
def test_windows_overlap_and_cover_every_word(n_words):
    windows, offsets = build_windows(
        split_words(pa.array([" ".join(map(str, range(n_words))), "next"]))
    )
    doc_windows = [set(window) - {-1} for window in windows.T[: offsets[1]].tolist()]
    assert set().union(*doc_windows) == set(range(n_words))
    assert all(
        len(a & b) == WINDOW_SIZE - WINDOW_STRIDE and b - a
        for a, b in zip(doc_windows, doc_windows[1:])
    )


def test_classifies_held_out_documents(spark, fleet_dir):
    scored = document_toxicity(spark, fleet_dir).toPandas()
    held_out = scored[scored.held_out].merge(
        run_corpus_sql(fleet_dir, "FROM labels").to_pandas()
    )
    toxic, clean = (held_out[held_out.toxic == label] for label in (1, 0))
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() > 0.98
    assert toxic.predicted.mean() > 0.85 and clean.predicted.mean() < 0.03
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )


def test_prefix_hashes_are_equal_iff_prefixes_are_equal():
    words = ["ab", "abc", "ba", "a", "aa", "äb", "cab", "abcd"]
    hashes, offsets = hash_prefixes(pa.array(words), shortest=2)
    prefixes = "ab ab abc ba a aa ä äb ca cab ab abc abcd".split()
    assert np.diff(offsets).tolist() == [1, 2, 1, 1, 1, 2, 2, 3]
    assert len(set(hashes)) == len(set(prefixes)) == len(set(zip(hashes, prefixes)))


def test_generalizes_to_unseen_word_forms_from_few_examples():
    # The stem consists of common syllables, so no short character n-gram can identify it.
    forms = [
        f"heatones{first}{second}"
        for first in SYLLABLES["en"]
        for second in SYLLABLES["en"]
    ]
    texts = [
        *TEXTS,
        *[generate_toxic_text(seed, forms[:72]) for seed in range(200, 205)],
    ]
    model = train(
        pa.array(texts),
        np.array([toxic for _, toxic in LABEL_ROWS] + [1] * 5, bool),
        odds=0.25,
    )
    assert (
        model(
            pa.array(
                [generate_toxic_text(seed, forms[72:]) for seed in range(300, 320)]
            )
        )["score"]
        >= 0.3
    ).all()
    assert (
        model(pa.array([generate_text(seed) for seed in range(300, 320)]))["score"]
        < 0.3
    ).all()


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    texts = [
        f"{generate_text(300, 30_000)} {generate_toxic_text(301)}",
        generate_text(300, 30_000),
        generate_toxic_text(302).upper().replace(" ", ","),
    ]
    results = collect_ordered(
        score_toxicity(make_texts_df(spark, texts), model), "predicted", "worst_start"
    )
    assert [predicted for predicted, _ in results] == [1, 0, 1]
    assert results[0][1] > 30_000 - WINDOW_SIZE


def test_scores_edge_case_texts_without_shuffle(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(
            make_texts_df(spark, EDGE_CASE_TEXTS), "score", "predicted"
        ),
        model,
    )
    rows = collect_ordered(scored_df, "score", "predicted", "worst_start")
    assert rows[:3] == [(0.0, 0, None)] * 3
    assert all(0 < score < 0.3 for score, *_ in rows[3:])
    assert rows[-1] == pytest.approx(rows[-2])
    assert "Exchange" not in get_executed_plan(scored_df)
    assert collect_ordered(
        score_toxicity(make_texts_df(spark, [None]), model), "score"
    ) == [0.0]


@pytest.mark.parametrize(
    ("marks", "training", "score"),
    [
        ([], TrainingConfig(), 1 / 11),
        ([(1, 0)], TrainingConfig(), 1 / 21),
        (LABEL_ROWS, TrainingConfig(bytes_per_label=9), 0.249),
    ],
)
def test_score_is_constant_without_examples_of_both_classes(
    spark, marks, training, score
):
    model = fit_toxicity_model(
        make_texts_df(spark, TEXTS), make_df(spark, LABEL_SCHEMA, marks), training
    )
    assert model(pa.array(TEXTS[:2]))["score"] == pytest.approx([score] * 2, abs=0.001)
    assert score_toxicity(make_texts_df(spark, []), model).isEmpty()
