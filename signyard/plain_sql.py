"""Reference implementations of the jobs in single-node DuckDB SQL.

The queries live in a ``sql`` directory next to each job and read the input tables by name. They
are not designed to scale, which keeps them easy to audit; the tests validate the Spark jobs against
them. A file can declare dependencies on other files with a ``-- uses: a, b`` line.
"""

import re
from functools import cache
from pathlib import Path

# Shared SQL fragments: Unicode whitespace as a regex class, and as a character list for trim().
_SPACE_CHAR_CLASS = r"\t-\r\x{85}\p{Z}"
_WHITESPACE_SQL = (
    "array_to_string(list_transform(range(9, 14) || [32, 133, 160, 5760] || range(8192, 8203) "
    "|| [8232, 8233, 8239, 8287, 12288], lambda c: chr(c::INT)), '')"
)
_NUMBER_PATTERN = rf"'^[{_SPACE_CHAR_CLASS}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[{_SPACE_CHAR_CLASS}]*$'"
_MACROS = {
    "@SPACE": _SPACE_CHAR_CLASS,
    "@BLANKS": _WHITESPACE_SQL,
    "@NUMBER": _NUMBER_PATTERN,
}
_USES_PATTERN = re.compile("^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all reference queries."""
    return list(_files())


def build_query(name: str) -> str:
    """Build the named query as self-contained SQL, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    sql = "WITH " + ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    for placeholder, value in _MACROS.items():
        sql = sql.replace(placeholder, value)
    return f"{sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    body = _files()[name].read_text(encoding="utf-8")
    for dependencies in _USES_PATTERN.findall(body):
        for dependency in dependencies.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, body)
