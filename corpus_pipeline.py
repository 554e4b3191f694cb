"""Corpus pipeline: toxicity filtering, exact deduplication, near deduplication and sequence packing.

Every stage takes the Spark session, the previous stage's output and the input table directory. The first three
preserve all document columns, including extra ones. Null text is treated as empty, ids may be null or duplicated,
and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.jobs import build_packing_plan, fit_toxicity_model
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.similarity import SimilarityConfig
from riskloom.llm.toxicity import drop_toxic_documents
from riskloom.sources.tables import read_table, write_table
from riskloom.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.5 or more under a model fit on the ``labels`` table. Without labels, keep all rows."""
    return drop_toxic_documents(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, including blank ones, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similar 5-word shingles). Texts without words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Longer documents are cut to fit; empty ones are just an end token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, write each output to a table named after its stage, and return the last."""
    resolved_output_dir = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), resolved_output_dir, name)
    return docs
