"""Reference DuckDB SQL implementations of the queries, used by tests to validate the Spark jobs.

Each definition is a file in the `sql` directory next to its query's code. Within a file, `{name}`
inlines another definition, and `{name: argument}` also substitutes the argument for its `$value`.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{([a-z_]+)(?:: ([^{}]+))?\}")


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_texts())


def sql(name: str, value: str | None = None) -> str:
    """Render a definition as a single SQL statement over views named after the tables."""
    template = _texts()[name].replace("$value", f"({value})")
    return _INCLUDE.sub(lambda match: f"({sql(*match.groups())})", template)


@cache
def _texts() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
