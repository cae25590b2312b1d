"""Load the reference SQL for a job's result, written in the DuckDB dialect.

`<job>.sql` is stored next to the job's code. It is written for clarity rather than scale, and serves as a readable
specification and an independent check. Within it, `@name` or `@name(argument)` expands to another job's SQL
or to the shared snippet `_name.sql`, with the argument substituted for `$1`.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_SNIPPET_REFERENCE_PATTERN = re.compile(r"@(\w+)(?:\(([^()]*)\))?")


def get_job_sql(job: Callable) -> str | None:
    """Return a job's SQL over views named after its source tables, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_snippets(path.read_text(encoding="utf-8")) if path.exists() else None


def _expand_snippets(sql: str) -> str:
    return _SNIPPET_REFERENCE_PATTERN.sub(
        lambda match: _expand_snippets(
            _load_snippets()[match[1]].replace("$1", match[2] or "")
        ),
        sql,
    ).strip()


@cache
def _load_snippets() -> dict[str, str]:
    return {
        path.stem.lstrip("_"): path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
