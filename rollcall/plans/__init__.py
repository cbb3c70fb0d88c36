"""Entry points for running each job and report on a directory of exported tables: `plan(spark, folder) -> DataFrame`.

A plan never modifies the export. Jobs that write use new stores in the cluster's shared directory, and the plan returns
the resulting contents of those stores, so a plan also serves as a dry run of a load, repair or erasure on real data.
"""

from pathlib import Path

_SQL = Path(__file__).parent / "sql"


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs (persons, accepted requests, accounts) to a DuckDB query."""
    return f"{(_SQL / 'shared_terms.sql').read_text()}\nSELECT * FROM (\n{query}\n)"


def expected_sql(plan_name: str) -> str:
    """Return DuckDB SQL that computes a plan's result independently of Spark, from views named after the exported tables."""
    return with_shared_ctes((_SQL / f"{plan_name}.sql").read_text())


def has_expected_sql(plan_name: str) -> bool:
    """Check whether a plan has a reference query. SQL cannot reproduce estimates, models or generated ids."""
    return (_SQL / f"{plan_name}.sql").exists()
