"""Deterministic random numbers hashed from a row's key, stable across repartitioning and task retries."""

from riskloom.functions.sql_text import literal


def random_int64(key: str, seed: int, salt: str) -> str:
    """Return a uniform 64-bit integer. Distinct bigint keys never collide, and each salt is an independent stream."""
    return f"xxhash64({literal(salt)}, {literal(seed)}, {key})"


def random_int_below(upper_bound: int, key: str, seed: int, salt: str) -> str:
    """Return a uniform integer from 0 to ``upper_bound - 1``."""
    return f"pmod({random_int64(key, seed, salt)}, {literal(upper_bound)})"


def random_uniform(key: str, seed: int, salt: str) -> str:
    """Return a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({random_int64(key, seed, salt)}, 11) / {literal(2.0**53)})"
