"""Exact deduplication using a three-stage salted aggregation, so no single task receives every copy of a text.

1. Each task partially aggregates the duplicates in its own partition.
2. Partial groups are merged by digest and salt. Each salt covers a fixed number of input partitions, which bounds
   the group size regardless of how many duplicates the corpus contains.
3. The top-ranked rows, one per salt, are compared, and the result is joined back to the members of each salt.

The content is part of the grouping key at every stage. The digest only speeds up comparisons, so hash collisions
cannot affect the result.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import filter_kept_documents, text_hash, text_or_empty
from riskloom.operators.reshaping import aggregate

ASCII_WHITESPACE = " \t\n\v\f\r"


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text)


def sha256(content: Column) -> Column:
    """Return the lowercase hexadecimal SHA-256 digest of the UTF-8 bytes."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    digest: Callable[[Column], Column] = sha256,
    partitions_per_salt: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash`` for each document.

    Texts are duplicates if they are identical after normalisation, so null, empty and blank texts form one group.
    Each group keeps the row with the most code points in its original text, breaking ties by smallest id, nulls last.
    Exactly one row per group is kept, even if that row occurs more than once.
    """
    text = text_or_empty()
    sort_key = F.struct(
        (-F.length(text)).alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        text_hash(F.col("text")).alias("text_hash"),
    )
    normalised = documents.select(
        sort_key.alias("claim"), normalise(text).alias("content")
    ).withColumns(
        {
            "digest": digest(F.col("content")),
            "salt": F.floor(F.spark_partition_id() / partitions_per_salt),
        }
    )
    salted = aggregate(
        normalised,
        ["digest", "salt", "content"],
        "sort_array(collect_list(claim)) AS members",
    )
    # The join key is non-nullable, so no filter is pushed down into just one branch and both reuse the same shuffle.
    salted = salted.selectExpr(
        "*", "struct(digest, members[0] AS claim, salt) AS entrant"
    )
    merged_groups = aggregate(
        salted,
        ["digest", "content"],
        "sum(size(members)) AS group_size",
        "collect_list(entrant) AS entrants",
    )
    cross_salt_results = merged_groups.filter("size(entrants) > 1").selectExpr(
        "group_size", "array_min(entrants) AS winner", "explode(entrants) AS entrant"
    )
    return (
        salted.join(cross_salt_results, "entrant", "left")
        .selectExpr(
            "digest",
            "entrant",
            "coalesce(winner, entrant) AS winner",
            "coalesce(group_size, size(members)) AS group_size",
            "posexplode_outer(members) AS (place, member)",
        )
        .selectExpr(
            "member.doc_id",
            "winner.claim.doc_id AS keep_id",
            "group_size",
            "place = 0 AND entrant = winner AS kept",
            "digest",
            "member.text_hash",
        )
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` keeps, with all their columns."""
    return filter_kept_documents(documents, find_exact_duplicates(documents))
