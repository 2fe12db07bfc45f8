"""Tests for language identification. All texts and hosts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, regexp_replace, trim

from meterlake.llm import language, web
from meterlake.llm.language import (
    FusionConfig,
    TextModel,
    drop_unidentified,
    fit_text_model,
    identify_languages,
)
from meterlake.llm.queries import corpus_languages
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)

EVIDENCE_SCHEMA = "id bigint, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    """Fit a model in which every language contains the word "no", so that word alone is uninformative."""
    rows = [
        (generate_text(seed, 200, lang) + " no" * 20, lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return fit_text_model(
        make_df(
            spark,
            "text string, lang string",
            [*rows, (None, "en"), ("x", None), ("x", "")],
        )
    )


def collect_identified_languages(
    spark, model: TextModel, rows: list[tuple], **options
) -> list:
    df = with_conflicting_columns(
        make_df(spark, EVIDENCE_SCHEMA, [(n, *row) for n, row in enumerate(rows)]),
        "key",
        "vote",
        "kept",
    )
    return sorted(
        identify_languages(
            df, model, "id", host="host", declared="declared", **options
        ).collect()
    )


def test_identifies_unseen_pages_from_text_alone(spark, sample_dir):
    predictions = corpus_languages(spark, sample_dir).toPandas()
    labels = run_corpus_sql(
        sample_dir,
        "SELECT page_id, regexp_extract(html, 'lang=.(..)', 1) AS lang FROM pages",
    ).to_pandas()
    pages = predictions.merge(labels)
    assert (
        len(pages) == len(labels) and (pages.text_language == pages.lang).mean() > 0.95
    )
    documents = predictions.merge(
        run_corpus_sql(sample_dir, "SELECT doc_id, lang FROM documents").to_pandas()
    )
    assert len(documents) + len(pages) == len(predictions)
    assert (documents.language == documents.lang).mean() > 0.98 and documents.kept.all()


def test_metadata_disambiguates_short_texts_but_does_not_override_long_texts(
    spark, model
):
    cases = [
        (("no", "a.club.example", None), "fr"),
        (("no", "new.club.example", None), "fr"),
        (("no", "shop.de", None), "de"),
        (("no", None, "de"), "de"),
        (("no", None, "xx"), "en"),
        ((generate_text(50, 200, "de"), "a.club.example", "fr"), "de"),
    ]
    background_rows = [
        (generate_text(n, 50, "fr"), "a.club.example", "fr") for n in range(40)
    ]
    background_rows += [
        (generate_text(n, 50, "en"), f"site{n}.example", "en") for n in range(120)
    ]
    background_rows += [
        (generate_text(n, 50, "de"), f"site{n}.test", "de") for n in range(40)
    ]
    predictions = collect_identified_languages(
        spark, model, [row for row, _ in cases] + background_rows
    )
    assert [row.language for row in predictions[: len(cases)]] == [
        expected for _, expected in cases
    ]
    assert len({row.text_language for row in predictions[:5]}) == 1


def test_posterior_matches_manual_calculation(spark, model):
    hosts = ["a.x.test"] * 3 + ["b.x.test"] * 2 + ["y.test"] * 4 + ["z.example"] * 5
    texts = [
        "no",
        *[
            generate_text(n, 3, sorted(SYLLABLES)[n * n % 3])
            for n in range(1, len(hosts))
        ],
    ]
    likelihoods = np.exp(model(pa.array(texts))["log_likelihoods"].to_pylist())
    text_probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    prior = (text_probs.sum(axis=0) + 1) / (len(text_probs) + len(model.classes))
    for group_probs in (text_probs[5:9], text_probs[3:5], text_probs[1:3]):
        prior = (group_probs.sum(axis=0) + 2 * prior) / (len(group_probs) + 2)
    posterior = prior * text_probs[0] / (prior * text_probs[0]).sum()
    prediction = collect_identified_languages(
        spark,
        model,
        [(*row, None) for row in zip(texts, hosts)],
        fusion=FusionConfig(smoothing=2),
    )[0]
    assert (prediction.language, prediction.confidence) == (
        model.classes[posterior.argmax()],
        pytest.approx(posterior.max()),
    )


def test_drops_unidentifiable_rows_and_unaccepted_languages(spark, model):
    valid_rows = [
        (None, generate_text(1), None, None),
        (1, generate_text(2, 30_000), "en", "s"),
        *[(2, generate_text(3, 80, "fr"), "en", "")] * 2,
    ]
    invalid_rows = [
        (None, None, None, None),
        (2, "", "en", "s"),
        (3, "12 - 34", "en", "s"),
        (4, generate_text(4, 80, "de"), "de", "s"),
    ]
    documents_df = make_documents_df(
        spark, [*valid_rows, *invalid_rows, (5, "совсем другой язык " * 9, "en", "s")]
    )
    filtered_df = drop_unidentified(
        with_conflicting_columns(documents_df, "key", "host"),
        model,
        FusionConfig(accepted=("en", "fr")),
    )
    assert filtered_df.columns == [*documents_df.columns, "key", "host", "odd.name"]
    assert rows_of(filtered_df.select(documents_df.columns[:4])) == valid_rows


def test_model_without_labels_keeps_texts_containing_letters(spark):
    documents_df = make_documents_df(
        spark, [(1, "words", None, None), (2, "...", None, None)]
    )
    model = fit_text_model(documents_df)
    assert rows_of(
        identify_languages(documents_df, model, "doc_id").select("language", "kept")
    ) == [
        ("und", False),
        ("und", True),
    ]


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_text_model(
            spark.range(language.MAX_LANGUAGES + 1).withColumn("text", lit("a")),
            label="id",
        )


def test_extracts_declared_language_and_visible_text_from_html(spark):
    pages = [
        """<HTML class=a xml:lang='DE-at'><script>s="</p>"</script><nav>menu</nav><!-- x -->Wort&nbsp;<b>zwei</b>""",
        '<html><p lang="fr">mot<style>never closed',
    ]
    df = make_df(spark, "html string", [(page,) for page in [*pages, None]])
    extracted_df = df.select(
        web.extract_declared_language("html"),
        trim(regexp_replace(web.extract_visible_text("html"), " +", " ")),
    )
    assert rows_of(extracted_df) == [(None, None), (None, "mot"), ("de", "Wort zwei")]
