"""Reference SQL definitions of the jobs, in DuckDB's dialect, over views named after the input tables.

Each ``<package>/sql/<job>.sql`` is a brute-force implementation that the tests compare with the job's output. In these
files ``@name`` or ``@name(relation, ...)`` expands to the shared subquery ``operators/sql/<name>.sql``, with
``$1`` and ``$2`` replaced by the given relations.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_SUBQUERY_REF_PATTERN = re.compile(r"@(\w+)(?:\(([\w, ]+)\))?")


def has_definition(job: Callable) -> bool:
    """Return whether the job has a reference SQL file."""
    return _get_sql_file(job).is_file()


def load_definition(job: Callable) -> str:
    """Load the job's reference SQL as one self-contained statement."""
    return expand_subqueries(_get_sql_file(job).read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Recursively inline references to shared subqueries."""

    def render_subquery(match: re.Match) -> str:
        text = (files("skyarc.operators") / "sql" / f"{match[1]}.sql").read_text(
            encoding="utf-8"
        )
        for position, relation in enumerate((match[2] or "").split(","), start=1):
            text = text.replace(f"${position}", relation.strip())
        return f"(\n{expand_subqueries(text)})"

    return _SUBQUERY_REF_PATTERN.sub(render_subquery, sql)


def _get_sql_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
