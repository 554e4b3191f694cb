"""Helpers that render identifiers, literals and expressions as Spark SQL strings."""

import math
from collections.abc import Iterable
from numbers import Integral

# The dollar sign is escaped because Spark would substitute ${...} even inside a string literal.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Render a SQL literal. Integers become bigints and floats become full-precision doubles."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_STRING_ESCAPES) + "'"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return f"({value}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_sql(expressions: Iterable[str]) -> str:
    """Build an array with one element per expression."""
    return f"array({', '.join(expressions)})"


def vector_sql(columns: Iterable[str]) -> str:
    """Combine the given numeric columns into one ``array<double>``."""
    return f"CAST({array_sql(map(quoted, columns))} AS ARRAY<DOUBLE>)"


def struct_sql(**fields: str) -> str:
    """Build a struct with one named field per expression."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def inline_structs_sql(structs: Iterable[str]) -> str:
    """Build a generator expression that yields one row per struct."""
    return f"inline({array_sql(structs)})"


def literal_at_sql(values: Iterable[str | float], index_expr: str) -> str:
    """Look up a literal in ``values`` by zero-based index."""
    return f"{array_sql(map(literal, values))}[{index_expr}]"


def let_sql(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
