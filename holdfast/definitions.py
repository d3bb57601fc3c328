"""Reference SQL definitions of the reports and jobs, in DuckDB's dialect.

The `sql/` directories next to the code define each result as a simple query that is not optimised for scale.
Tests validate the Spark code against these queries. `$name` expands to the query in `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def definition(name: str) -> str:
    """Return the fully expanded reference query for `name`. It reads from views named after the input tables."""
    return re.sub(
        r"\$([a-z][a-z0-9_]*)",
        lambda match: f"(\n{definition(match[1])})",
        _SQL_FILES[name].read_text(),
    )


def has_sql_definition(name: str) -> bool:
    """Return whether `name` has a reference query. Fitted models, random samples and estimates cannot have one."""
    return name in _SQL_FILES
