"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted
from riskloom.operators.reshaping import aggregate
from riskloom.workspace import checkpoint_df

# At this row count, a table with a key and one or two value columns takes a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Any key outside the _MAX_SALTED_KEYS most frequent holds less than 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 1_024
_MAX_SALTS = 2_048
_ROWS_PER_SALT = 1_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    The null-safe condition also forces a separate shuffle on each side, which adaptive query execution (AQE) needs to
    split a hot key across tasks: it skips skew handling if one side comes directly from an aggregation on the join key.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, so neither side is collected to the driver.

    Spark estimates a Parquet table's size from its files, but repetitive data can be hundreds of times larger in memory.
    """
    return df.hint("merge")


def join_large_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`join_lookup` with :func:`disable_broadcast` applied to the lookup table."""
    return join_lookup(df, disable_broadcast(lookup_df), keys, how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a materialised, narrow table and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return F.broadcast(df) if df.count() <= max_rows else disable_broadcast(df)


def join_salted_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join heavily duplicated rows to a lookup table with one row per key, salting the hot keys.

    Duplicate rows compress so well that AQE, which measures shuffle bytes, does not detect the skew. The most frequent
    keys are therefore counted and broadcast, and their rows are salted by input partition to keep them distributed.
    """
    salt_counts_df = aggregate(
        df, [key], f"int(least(count(*) DIV {_ROWS_PER_SALT}, {_MAX_SALTS})) AS _salts"
    )
    hot_keys_df = F.broadcast(
        salt_counts_df.filter("_salts > 1")
        .orderBy(F.desc("_salts"), key)
        .limit(_MAX_SALTED_KEYS)
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            side_df.join(hot_keys_df, key, "left")
            .selectExpr("*", f"{salt_expr} AS _salt")
            .drop("_salts")
        )

    salted_df = add_salt(df, "pmod(spark_partition_id(), coalesce(_salts, 1))")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    # Deduplicating tells Catalyst the join keys are unique, so it can eliminate the join when no lookup column is used.
    return salted_df.join(
        replicated_lookup_df.dropDuplicates([key, "_salt"]), [key, "_salt"], "left"
    ).drop("_salt")


def join_pruned_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Run :func:`join_lookup` for a very large table that references few keys of a narrow lookup table.

    The lookup is first pruned to the referenced keys. If the result is small, it is broadcast and ``df`` is never
    shuffled; otherwise a shuffle join is used, with hot keys split across tasks.
    """
    pruned_lookup_df = checkpoint_df(
        join_lookup(lookup_df, df.select(*keys).distinct(), keys, "left_semi")
    )
    return join_lookup(
        df, broadcast_if_small(pruned_lookup_df, max_broadcast_rows), keys
    )


def prefilter_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Keep all rows whose key is in ``keys_df``, plus a few false positives, to reduce work ahead of a join on that key.

    The keys are hashed into a broadcast bitmap (a single-hash Bloom filter) of at most ``num_words`` 64-bit words.
    More keys only raise the false positive rate, so the query plan is the same at any scale.
    """
    hash_expr = f"xxhash64(CAST({key} AS {df.schema[key].dataType.simpleString()}))"
    word_index = f"pmod(shiftright({hash_expr}, 6), {num_words})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    bitmap_df = aggregate(
        keys_df.selectExpr(f"{word_index} AS _word", f"{bit_mask} AS _bit"),
        ["_word"],
        "bit_or(_bit) AS _bits",
    )
    return df.join(
        F.broadcast(bitmap_df),
        F.expr(f"{word_index} = _word AND {bit_mask} & _bits != 0"),
        "left_semi",
    )
