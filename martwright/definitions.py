"""Reference SQL definitions of the queries, in DuckDB's dialect.

A ``.sql`` file next to each query's code defines its result as simply as possible, without
optimizing for scale. It serves as documentation and as the reference implementation in tests.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def expand(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in the SQL with the named definition."""
    return _INCLUDE_PATTERN.sub(lambda match: load_sql_definition(match.group(1)), sql)


def load_sql_definition(name: str) -> str:
    """Load the statement from the package's ``<name>.sql`` file and expand its placeholders."""
    path = next(_PACKAGE_DIR.glob(f"*/{name}.sql"), None)
    if path is None:
        raise KeyError(f"No SQL definition is named {name!r}")
    return expand(path.read_text(encoding="utf-8"))
