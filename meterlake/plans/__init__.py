"""Runnable jobs. Each takes a SparkSession and its input and output directories, and returns a DataFrame.

Jobs that can be expressed in SQL have a reference query in ``sql/<job>.sql``, which the tests compare them against.
"""

from importlib.resources import files


def get_reference_sql(job_name: str) -> str:
    """Return the DuckDB query that defines a job's expected result, over views named after the input tables."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
