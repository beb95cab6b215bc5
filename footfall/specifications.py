"""Reference SQL implementations of the jobs.

The ``<job>.sql`` file next to a job's code defines its expected output under default settings. It is written in DuckDB
SQL for clarity rather than scale, and the tests compare the job's output against it. The queries reference the input
tables by name, along with the shared definitions in ``plans/common_terms.sql``.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_COMMON_TERMS_PATH = _PACKAGE / "plans" / "common_terms.sql"


def with_common_terms(query: str) -> str:
    """Prepend the shared SQL definitions so that the query depends only on the input tables."""
    return f"{_COMMON_TERMS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_specifications() -> dict[str, str]:
    """Return the self-contained reference query for each job that has one, keyed by job name."""
    paths = sorted([*_PACKAGE.glob("plans/*/*.sql"), *_PACKAGE.glob("streaming/*.sql")])
    return {
        path.stem: with_common_terms(path.read_text(encoding="utf-8")) for path in paths
    }
