"""Shared helpers for document operators: text access, row identity and filtering of rejected documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.reshaping import aggregate
from riskloom.workspace import materialize_parquet


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def text_hash(text: Column) -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(text, text.isNull())


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, with all their columns, deduplicated by id and text.

    ``decisions`` has ``doc_id``, ``text_hash`` and ``kept`` for each document. Only rejected or duplicated keys are
    joined to the documents, so the text is not shuffled as long as those keys are small enough to broadcast.
    """
    key_stats = aggregate(
        decisions, ["doc_id", "text_hash"], "any(kept) AS kept", "count(*) AS repeats"
    )
    flagged_keys = materialize_parquet(key_stats.filter("repeats > 1 OR NOT kept"))

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        condition = documents["doc_id"].eqNullSafe(keys["doc_id"]) & (
            text_hash(documents["text"]) == keys["text_hash"]
        )
        return documents.join(broadcast_if_small(keys), condition, how)

    deduplicated = join_documents(
        flagged_keys.filter("kept"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_documents(flagged_keys, "left_anti").union(deduplicated)
