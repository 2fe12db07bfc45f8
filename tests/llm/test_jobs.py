"""Tests for running the corpus jobs from the CLI and on empty tables."""

import pyarrow.parquet as pq
import pytest

from meterlake import cli
from meterlake.llm import queries
from meterlake.llm.quality import RULES
from meterlake.llm.tables import SCHEMAS
from tests.builders import make_arrow_table

TABLE_JOBS = sorted(set(cli.jobs(queries)) - {"quality_ablations"})


def test_ablations_use_ledger_from_previous_run(
    spark, monkeypatch, sample_dir, tmp_path
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["document_quality", "--data-dir", sample_dir, "--out-dir", str(tmp_path)],
        [queries],
    )
    cli.main(
        [
            "quality_ablations",
            "--out-dir",
            str(tmp_path),
            "--version=1",
            "--save",
            f"{tmp_path}/out",
        ],
        [queries],
    )
    ablations_df = spark.read.parquet(f"{tmp_path}/out")
    assert ablations_df.count() == len(RULES)
    assert {row.rule for row in ablations_df.filter("n_regained > 0").collect()} == {
        "too_short",
        "repeated_phrases",
    }


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_empty_tables_produce_empty_result(spark, tmp_path, name):
    for table, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{table}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).isEmpty()
