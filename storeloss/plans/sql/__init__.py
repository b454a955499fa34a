"""DuckDB SQL reference implementations of the jobs that have an exact result.

``NAME.sql`` implements job NAME with its default settings and is not optimized for scale. The tests
compare the two results. A file may reference the input tables and other SQL files by name.
Placeholders such as ``${value_rate}`` are replaced with the column names the library declares.
"""

import re
from graphlib import TopologicalSorter
from importlib import resources
from string import Template

from storeloss.columns import UNIT_LOSS, UNIT_RATE, VALUE_LOSS, VALUE_RATE
from storeloss.sources.tables import SCHEMAS

_TEMPLATE_PARAMS = {
    "unit_loss": UNIT_LOSS,
    "value_loss": VALUE_LOSS,
    "unit_rate": UNIT_RATE,
    "value_rate": VALUE_RATE,
    "raw_measures": "|".join(
        name for name, dtype in SCHEMAS["visit_items"].items() if dtype == "double"
    ),
}


def load_definitions() -> dict[str, str]:
    """Return the rendered SQL of every file, keyed by file name without the extension."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): Template(
            file.read_text("utf-8")
        ).safe_substitute(_TEMPLATE_PARAMS)
        for file in files
    }


def build_query(name: str) -> str:
    """Build a query for ``name`` over the input tables, with its dependencies inlined as CTEs."""
    definitions = load_definitions()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            definitions.keys() & set(re.findall(r"\w+", definitions[current]))
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = (
        f"{cte} AS (\n{definitions[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
