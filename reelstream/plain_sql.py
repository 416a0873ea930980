"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark results.

The statements are in the ``sql`` folder next to each query's code. They are deliberately naive
(range joins, whole-series windows), so that they share no optimizations with the Spark plans.
``{{name}}`` expands to another statement as a subquery, and ``{{name every 10000}}`` also
overrides its step interval, in milliseconds.
"""

import re
from importlib import resources

_SQL_FOLDERS = ("plans/catalogue/sql", "plans/monitoring/sql", "streaming/sql")
_STEP_MS = "15000"


def load_statements() -> dict[str, str]:
    """Return all rendered SQL statements by name, ready to run on views of the input tables."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in _SQL_FOLDERS
        for file in resources.files(__package__).joinpath(folder).iterdir()
    }

    def render(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)(?: every (\d+))?\}\}", render_subquery, templates[name]
        )

    def render_subquery(match: re.Match) -> str:
        return f"({render(match[1]).replace(_STEP_MS, match[2] or _STEP_MS)})"

    return {name: render(name) for name in templates}
