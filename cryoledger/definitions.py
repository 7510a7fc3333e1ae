"""Reference SQL definitions of job results.

Each definition specifies a job's expected output as plain, unoptimized DuckDB SQL over the source
tables, and is stored next to the job's code as ``<job>.sql``. ``{{name}}`` inlines another
definition, and ``{{name column}}`` inlines an expression with ``$text`` replaced by that column.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?: ([\w.]+))?\}\}")


def has_sql_definition(name: str) -> bool:
    return name in _FILES


def sql_definition(name: str) -> str:
    """Return a self-contained SQL statement with all placeholders expanded recursively."""

    def expand(placeholder: re.Match) -> str:
        dependency, column = placeholder.groups(default="")
        return f"({sql_definition(dependency).replace('$text', column)}\n)"

    return _PLACEHOLDER.sub(expand, _FILES[name].read_text(encoding="utf-8").strip())
