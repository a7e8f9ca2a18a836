"""Reference DuckDB SQL implementations of the jobs, written against the input tables.

Each job's query is in ``sql/<job>.sql`` next to its module. It specifies the exact result and lets
the Spark code be validated against another engine. In these files, a ``{name}`` placeholder expands
to the query in ``name.sql`` as a subquery. Queries used only as subqueries are in ``sql/parts``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the named SQL query and recursively expand its subquery placeholders."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
