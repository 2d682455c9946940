"""Jobs: each reads a folder of input tables and returns one result DataFrame.

Every job has the signature ``job(spark, folder, **options)``. The ``.sql`` files in
``plans/sql`` state what several jobs return as DuckDB SQL over the same tables;
the test suite compares the jobs against them.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating the result of job ``name``; ``{other}`` in a file stands for the statement of another job."""
    text = resources.files("markbook.plans").joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w*)\}", lambda found: f"({reference_sql(found[1])})", text)


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files("markbook.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
