"""Reference SQL definitions of job outputs.

Most jobs have a ``.sql`` file with the same name next to their code. It defines the expected result for
the default period in DuckDB SQL and is not tuned for performance. Finance staff can read it, and the tests
validate the Spark code against it. A ``-- uses:`` directive lists the definitions it depends on. A
``-- swaps: old = new`` directive replaces ``old`` with ``new`` in all of those dependencies to define a job variant.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SWAPS_DIRECTIVE_RE = re.compile(r"^-- swaps: (\w+) = (\w+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(sql: str, swaps: dict[str, str]) -> dict[str, str]:
    """Return the transitive dependencies of ``sql`` in topological order, with ``swaps`` applied."""
    dependencies = {}
    for name in [
        entry.strip()
        for line in _USES_DIRECTIVE_RE.findall(sql)
        for entry in line.split(",")
    ]:
        rewritten_sql = re.sub(
            r"\w+", lambda match: swaps.get(match[0], match[0]), _load_sql_files()[name]
        )
        dependencies |= {
            **_resolve_dependencies(rewritten_sql, swaps),
            name: rewritten_sql,
        }
    return dependencies


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the source tables, with dependencies inlined as CTEs."""
    swaps = dict(_SWAPS_DIRECTIVE_RE.findall(_load_sql_files()[name]))
    # A definition that overrides a source table must read the original tables, so resolve it without swaps.
    override_directives = "".join(
        f"-- uses: {new}\n" for old, new in swaps.items() if not has_definition(old)
    )
    cte_sql = _resolve_dependencies(override_directives, {}) | _resolve_dependencies(
        _load_sql_files()[name], swaps
    )
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in cte_sql.items())
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )
