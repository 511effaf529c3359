"""Reference DuckDB SQL that independently computes each query's result from the same tables.

Each ``<query>.sql`` is stored next to the query's code. It can reference the derived tables in
``inputs/`` by file name, and use ``readable_time(column)`` to parse a string as a UTC timestamp.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INPUTS_DIR = _SQL_DIR / "inputs"

_READABLE_TIME_PATTERN = re.compile(r"readable_time\((\w+)\)")
_READABLE_TIME_SQL = r"""[
  make_timestamp(epoch_us(try_cast(
    part.clock || substr('yyyy-01-01 00:00:00', length(part.clock) + 1)
      || coalesce(nullif(part.zone, ''), '+00:00') AS TIMESTAMPTZ)))
  FOR part IN [regexp_extract($text,
    '^ *(\d{4}(?:-\d\d(?:-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)?)?)'
      || '(?: UTC|Z|([+-]\d\d:\d\d))? *$', ['clock', 'zone'])]
][1]"""


def load_sql_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query, keyed by query name."""
    paths = (
        path for path in sorted(_SQL_DIR.glob("*/*.sql")) if path.parent != _INPUTS_DIR
    )
    return {path.stem: prepend_input_ctes(_read_sql(path)) for path in paths}


def prepend_input_ctes(statement: str) -> str:
    """Prepend a CTE for each derived table the statement depends on, directly or transitively."""
    input_sql = {
        path.stem: _read_sql(path) for path in sorted(_INPUTS_DIR.glob("*.sql"))
    }

    def resolve_dependencies(sql: str) -> list[str]:
        names = [name for name in input_sql if re.search(rf"\b{name}\b", sql)]
        return [
            dep
            for name in names
            for dep in (*resolve_dependencies(input_sql[name]), name)
        ]

    ctes = [
        f"{name} AS (\n{input_sql[name]})"
        for name in dict.fromkeys(resolve_dependencies(statement))
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"


def _read_sql(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return _READABLE_TIME_PATTERN.sub(
        lambda match: _READABLE_TIME_SQL.replace("$text", match[1]), sql
    )
