"""Independent DuckDB SQL reference implementations of the jobs, over views named after the input tables.

The queries favour clarity and correctness over speed, and the tests compare job output against them. Stored values are
checked with isnan, because DuckDB infers from Parquet statistics that a column never equals NaN.
"""

import re
from importlib.resources import files


def load_query(name: str) -> str:
    """Load ``<name>.sql``, replacing each ``{{other}}`` placeholder with ``other.sql`` as a subquery."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_query(match[1])})", template
    )
