"""Reference DuckDB queries that specify each job's output under the default rules.

Each ``.sql`` file sits next to the code it specifies and is written for clarity, not speed. It may
reference the input tables and any other spec by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def has_spec(name: str) -> bool:
    """Return whether the job or step ``name`` has a SQL spec."""
    return name in _load_statements()


def build_spec_query(name: str) -> str:
    """Build a self-contained query for ``name`` over views named after the input tables."""
    statements = _load_statements()
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        deps[current] = sorted(
            set(_TABLE_REFERENCE_PATTERN.findall(statements[current])) & set(statements)
        )
        pending += [dep for dep in deps[current] if dep not in deps]
    cte_names = TopologicalSorter(deps).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
