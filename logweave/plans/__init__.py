"""End-to-end jobs over topic tables.

Each public function ``name(spark, root)`` reads the topic tables stored under
folder ``root`` and returns the job's result as a DataFrame. Jobs that write
topics take their parameters (patterns, topics, windows, output folder) through
a ``run_*`` entry point; ``name(spark, root)`` runs it with its standard
parameters into a fresh folder under the checkpoint root and reads the result
back.
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of the reference SQL ``name.sql`` kept beside the jobs (DuckDB dialect)."""
    return (_HERE / f"{name}.sql").read_text()
