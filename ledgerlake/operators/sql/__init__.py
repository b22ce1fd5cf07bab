"""Expected-result SQL for the reports, written for DuckDB over the raw sheet tables.

Each ``<name>.sql`` file states in plain SQL what one report returns.  The
staging models are shared as common table expressions, so a file reads the
staged tables and the sales mart by name.  The test suite runs these
statements in DuckDB and compares them with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Reports keep their SQL here; the load and publish jobs keep theirs beside
# their code in ``ledgerlake/plans/sql``.
_FOLDERS = (_HERE, _HERE.parent.parent / "plans" / "sql")


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in folder.glob("*.sql") if not p.stem.startswith("_")}


def available() -> list[str]:
    """Names of the reports and jobs that have expected-result SQL."""
    return sorted(_files())


def with_staging(body: str) -> str:
    """Wrap a statement that reads the staged tables and the sales mart by name."""
    staging = (_HERE / "_staging.sql").read_text()
    return f"WITH {staging}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n) AS report"


def report_sql(name: str) -> str:
    """A complete DuckDB statement for report ``name`` over the raw sheet tables."""
    return with_staging(_files()[name].read_text())
