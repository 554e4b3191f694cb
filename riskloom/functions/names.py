"""Naming helpers for generated columns and registered models."""

import re
from collections.abc import Iterable

from riskloom.functions.sql_text import literal

_UNSAFE_CHAR_PATTERN = r"[^\p{L}\p{N}_]"


def safe_name(name: str) -> str:
    """Sanitize a name by replacing each non-alphanumeric character with an underscore."""
    return re.sub(r"\W", "_", name)


def safe_name_sql(name_expr: str) -> str:
    """Return the SQL equivalent of :func:`safe_name`, for names stored as column values."""
    return f"regexp_replace({name_expr}, {literal(_UNSAFE_CHAR_PATTERN)}, '_')"


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append ``_2``, ``_3``, ... to names that collide case-insensitively with an earlier or ``taken`` name."""
    seen = {_fold_case(name) for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while _fold_case(candidate) in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(_fold_case(candidate))
        unique_names.append(candidate)
    return unique_names


def model_key(parent_run_name: str, model_name: str) -> str:
    """Return SQL for the key used to rank and register a model, such as ``baseline_random_forest``."""
    return f"concat({parent_run_name}, '_', replace(lower({model_name}), ' ', '_'))"


def _fold_case(name: str) -> str:
    return name.upper().casefold()
