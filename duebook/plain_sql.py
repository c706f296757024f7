"""Reference SQL statements that define the expected result of each query.

Each ``<name>.sql`` file sits next to its query's code and is written as simply as DuckDB's dialect
allows, without optimizing for scale. The tests validate the Spark jobs against these statements.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists. Estimates and models have no reference SQL."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its includes."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
