"""Jobs that apply the training-data operators to a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import read_merge_ranks, encode_and_decode
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.language_model import score_documents
from riskloom.llm.near_dedup import find_near_duplicates
from riskloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from riskloom.llm.similarity import SimilarityConfig
from riskloom.llm.token_counts import with_token_counts
from riskloom.llm.tokenizer_files import resolve_tokenizer_path
from riskloom.llm.toxicity import (
    ToxicityModel,
    sample_labelled_texts,
    train_toxicity_model,
    with_toxicity_score,
)
from riskloom.llm.vector_search import build_index, calibrate_probes, search
from riskloom.sources.tables import read_table

MAX_SEQUENCE_LENGTH = 4_096
END_OF_DOCUMENT_ID = 1

# Hold out the labels of 20% of the ids to evaluate the toxicity model.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_claim AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER by_claim = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW by_claim AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def near_duplicate_components(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold`` on five-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold)
    ).drop("text_hash")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep in each group."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those with more tokens than ``limit``."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    with_counts = with_token_counts(read_documents(spark, data_dir), tokenizer_path)
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    documents = read_documents(spark, data_dir)
    return with_toxicity_score(
        documents, fit_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram model. High perplexity indicates low-quality text."""
    return score_documents(read_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    ranks = read_merge_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return encode_and_decode(read_documents(spark, data_dir), ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, count: int = 10, recall: float = 0.95
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of those whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS id", "embedding AS vector"
    )
    index = build_index(vectors)
    queries = vectors.filter("id % 100 = 0")
    neighbours = search(
        index, queries, calibrate_probes(index, queries, count, recall).visits, count
    )
    return neighbours.selectExpr(
        "query_id", "rank", "id AS vec_id", "distance AS score"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return the position of each chunk."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise and pack all documents, returning each sequence's token ids and document start offsets."""
    chunks = chunk_documents(
        read_documents(spark, data_dir), tokenizer_file, end_id, capacity
    )
    return assemble_sequences(pack_chunks(chunks, capacity))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are fewer partitions than cores, as text processing is expensive."""
    documents = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        documents
        if documents.rdd.getNumPartitions() >= num_cores
        else documents.repartition(num_cores, "doc_id")
    )


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return train_toxicity_model(
        sample_labelled_texts(documents, labels.filter(f"NOT {HOLDOUT_CONDITION}"))
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in its document and sequence, with a checksum in place of its token ids."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = chunk_documents(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, MAX_SEQUENCE_LENGTH
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MAX_SEQUENCE_LENGTH
    )
