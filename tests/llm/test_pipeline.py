"""Tests for the corpus pipeline, from documents to packed sequences. All texts are synthetic."""

import pyarrow.parquet as pq

import corpus_pipeline
from meterlake.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from tests.builders import make_arrow_table
from tests.compare import rows_of
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

ROWS = [
    (None, generate_text(0), None, None),
    (1, generate_text(1, 3000), "en", "a"),
    *[(2, generate_text(2, 120, "de"), "de", "a")] * 2,
    (3, generate_text(1, 3000) + " and a little more", "en", "b"),
    (4, generate_text(4, 20), "en", "a"),
    (5, generate_text(5).upper(), "en", "a"),
    (6, None, "en", "a"),
    (7, "", None, "a"),
    (8, "это совсем другой язык " * 30, None, "a"),
]


def test_each_stage_drops_expected_rows_and_remainder_is_packed(
    spark, tmp_path, ids_of
):
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], [(*row, None) for row in ROWS]),
        tmp_path / "documents.parquet",
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [[row[:4] for row in rows_of(df)] for df in stage_dfs] == [
        ROWS[:7],
        ROWS[:5],
        ROWS[:3],
    ]
    assert rows_of(packed_df.groupBy("doc_id").sum("length")) == [
        (n, len(ids_of(text)) + 1) for n, text, *_ in ROWS[:3]
    ]


def test_every_stage_handles_edge_case_rows_and_extra_columns(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, ROWS),
        "key",
        "kept",
        "failures",
        "number",
        "length",
        "offset",
    )
    *filtered_dfs, packed_df = [
        stage(spark, documents_df, "unused") for _, stage in corpus_pipeline.STAGES
    ]
    assert [(tuple(df.columns), df.count()) for df in filtered_dfs] == [
        (DOCUMENT_COLUMNS, n) for n in (7, 5, 8)
    ]
    assert packed_df.filter("piece = 0").count() == len(ROWS)


def test_empty_table_produces_empty_result(spark, tmp_path):
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], []), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
