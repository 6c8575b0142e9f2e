"""Load the DuckDB reference SQL used to verify query results independently.

Each query's SQL is stored next to it as `<query name>.sql`. A `-- uses: a, b` directive declares
dependencies on other files, in `shared` or next to any query, which are included as CTEs. A shared
file that reads from `$input` is declared as `a(b)`, and its CTE is named `a_of_b`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?:\((\w+)\))?")


def get_sql_for_query(query: Callable) -> str | None:
    """Return the query's SQL with its dependencies, or None if it has no SQL equivalent."""
    name = query.__name__
    if not Path(inspect.getfile(query)).with_name(f"{name}.sql").exists():
        return None
    return get_sql_by_name(name)


def get_sql_by_name(name: str, source: str = "") -> str:
    """Build the statement for `<name>.sql`, substituting `source` for `$input`."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, source, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {list(ctes)[-1]}"


def _collect_ctes(name: str, source: str, ctes: dict[str, str]) -> None:
    (path,) = _PLANS_DIR.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8").replace("$input", source)
    for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency, dependency_source in _DEPENDENCY_PATTERN.findall(directive):
            _collect_ctes(dependency, dependency_source, ctes)
    ctes.setdefault(f"{name}_of_{source}" if source else name, sql)
