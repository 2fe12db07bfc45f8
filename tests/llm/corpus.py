"""Synthetic texts and helpers for the corpus tests, including edge cases that every operator must handle."""

import random
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterlake.llm.tables import SCHEMAS
from tests.builders import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "de": "sch ung keit lich ach ber ver zu pf tz ü ä".split(),
    "fr": "eau eux oi ou que ment elle ier é è ai vi".split(),
}


def generate_text(seed: int, n_words: int = 120, language: str = "en") -> str:
    """Generate text from random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  words ",
    "a\u00a0b\u2003c \x1c \x85 d\x00e",
    "Émile ÉMILE émile \U0001f600\U0001f600 漢字かな İß",
    "line\r\nline\r\n\n \n \nline\nline",
    "it's they'RE 'll  'd '' 1234 12.5% <|endoftext|> <|endoftext|><|endoftext| ▁x",
    "x" * 30_000,
    generate_text(1, 30_000),
    generate_text(2),
    generate_text(2),
]


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of texts, using each list index as the ``doc_id``."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a ``documents`` DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    return make_df(
        spark,
        SCHEMAS["documents"],
        [(*row, len(row[1]) if row[1] else None) for row in rows],
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, ordered by ``doc_id``."""
    table = (
        df.select(col("doc_id").alias("place"), *columns)
        .toArrow()
        .sort_by("place")
        .drop("place")
    )
    values = [column.to_pylist() for column in table.columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def run_reference_sql(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB."""
    return run_corpus_sql(
        data_dir,
        (files("meterlake.llm") / "sql" / f"{job_name}.sql").read_text(
            encoding="utf-8"
        ),
    )


def run_corpus_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
