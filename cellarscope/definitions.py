"""Reference DuckDB SQL that defines the expected output of each job.

The ``.sql`` files live next to the jobs. They favor clarity over performance, using correlated
subqueries and unsliced windows, and the tests validate the Spark jobs against them. A file can
include another as a subquery with a ``{{name}}`` placeholder.
"""

import re
from datetime import datetime
from pathlib import Path

from cellarscope.functions.clock import epoch_micros
from cellarscope.settings import DEFAULT_AS_OF


def sql_definitions(as_of: datetime = DEFAULT_AS_OF) -> dict[str, str]:
    """Return each query by name, as a single statement over views named after the input tables."""
    files = Path(__file__).parent.rglob("*.sql")
    templates = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def expand_placeholder(match: re.Match) -> str:
        if match[1] == "as_of":
            return f"make_timestamptz({epoch_micros(as_of)})"
        return f"(\n{render(templates[match[1]])})"

    def render(template: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", expand_placeholder, template)

    return {name: render(template) for name, template in sorted(templates.items())}
