"""Near-duplicate detection using SetSketch LSH, exact Jaccard verification and connected components.

1. Documents with identical shingle sets are deduplicated into one node, so exact duplicates add no further cost.
2. Nodes whose registers match in a band share an LSH bucket. Only the texts of these candidates are read again.
3. Each node is compared within a small cell, grouped by the most frequent leader (minimum node id) of its buckets.
   This connects a cluster of near duplicates of any size in linear time.
4. Buckets that still contain several components are searched exhaustively, in tiles of bounded size: every node
   outside the largest component is compared with all others. Maximum-likelihood Jaccard estimates from the sketches
   determine which texts are shuffled to a tile.

Candidate pairs exist only inside a task, which returns a spanning forest. Bucket sizes are not capped, so the only
false negatives are edges that the sketches miss, with the probability set in :class:`SimilarityConfig`. Step 4 takes
quadratic time for a large group whose members are similar but below the threshold.

Texts and sketches are never collected to the driver. Only a bounded-size bitmap and size-checked id tables are
broadcast.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskloom.llm.components import MAX_BROADCAST_NODES, connected_components
from riskloom.llm.documents import filter_kept_documents, text_hash, text_or_empty
from riskloom.llm.setsketch import compute_sketch
from riskloom.llm.similarity import (
    ANY_BAND,
    MAX_BANDS,
    SimilarityConfig,
    screen_by_sketch,
    verify_candidates,
)
from riskloom.llm.tasks import rebatch_by_group
from riskloom.operators.joins import (
    join_lookup,
    join_large_lookup,
    broadcast_if_small,
    disable_broadcast,
    prefilter_by_key_bitmap,
)
from riskloom.operators.reshaping import aggregate
from riskloom.workspace import materialize_parquet

DOCUMENTS_PER_BLOCK = 1_024

# A long text is weighted as one document per this many bytes, which also bounds the text size of a block.
_BYTES_PER_DOCUMENT = 8_192
_CELLS_PER_BLOCK = 16
_CELL_ASSIGNMENT_COLUMNS = ("cell", "band", "side", "node", "component")
_DOCUMENT_KEY_SQL = "struct(doc_id IS NULL AS nameless, doc_id, text_hash)"
_BITMAP_WORDS = 1 << 18


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A component is identified by its smallest
    document id (nulls last). That document is kept, along with any rows that have the same id and text. A null text,
    or one without words, has no shingles, matches nothing and is kept. Shingles are compared as 64-bit hashes.
    ``block_documents`` bounds task memory and does not affect the result.
    """
    sketches = materialize_parquet(_compute_sketches(documents, similarity))
    nodes = materialize_parquet(_deduplicate_shingle_sets(sketches))
    bucket_members = materialize_parquet(_find_lsh_candidates(nodes, similarity))
    candidates = materialize_parquet(
        _join_candidate_texts(nodes, bucket_members, documents)
    )

    initial_roots = connected_components(
        _find_verified_edges(
            _assign_cells_by_leader(bucket_members, block_documents),
            candidates,
            similarity,
        )
    )
    tiles = _screen_candidates(
        _tile_unresolved_buckets(bucket_members, initial_roots, block_documents),
        candidates,
        similarity,
    )
    merged_roots = connected_components(
        _find_verified_edges(tiles, candidates, similarity)
    )

    labelled_nodes = _relabel_components(
        _relabel_components(
            nodes.selectExpr("set_digest", "first", "node AS component"), initial_roots
        ),
        merged_roots,
    )
    representatives = join_large_lookup(
        labelled_nodes,
        aggregate(labelled_nodes, ["component"], "min(first) AS winner"),
        ["component"],
    )
    return join_large_lookup(
        sketches, representatives.select("set_digest", "winner"), ["set_digest"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles = 0, doc_id, winner.doc_id) AS component_id",
        "n_shingles = 0 OR (doc_id <=> winner.doc_id AND text_hash = winner.text_hash) AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per component found by :func:`find_near_duplicates`, preserving all columns."""
    return filter_kept_documents(documents, find_near_duplicates(documents, similarity))


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_text(text: pa.Scalar) -> tuple[int, bytes, bytes]:
        shingles = similarity.shingles(text.as_py())
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            compute_sketch(shingles, similarity.registers).tobytes(),
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sketch_values = zip(
                *map(sketch_text, batch["text"].cast(pa.large_binary()))
            )
            sketch_columns = dict(
                zip(
                    ("n_shingles", "set_digest", "registers"),
                    map(pa.array, sketch_values),
                )
            )
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "text_hash", "load")}
                | sketch_columns
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        text_hash(F.col("text")).alias("text_hash"),
        F.ceil(F.octet_length(text_or_empty()) / _BYTES_PER_DOCUMENT).alias("load"),
        text_or_empty().alias("text"),
    )
    schema = "doc_id bigint, text_hash bigint, load bigint, n_shingles bigint, set_digest binary, registers binary"
    return texts.mapInArrow(sketch_batches, schema)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty shingle set, with its smallest document key as ``first``."""
    first_document_expr = f"min(struct({_DOCUMENT_KEY_SQL} AS first, load, n_shingles, registers)) AS chosen"
    distinct_sets = aggregate(
        sketches.filter("n_shingles > 0"), ["set_digest"], first_document_expr
    )
    return distinct_sets.selectExpr(
        "monotonically_increasing_id() AS node", "set_digest", "chosen.*"
    )


def _find_lsh_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node``, ``load`` and ``leader`` for each member of a bucket with more than one node.

    The leader is the bucket's minimum node id. The low bits of a bucket id encode its band.
    """
    band_width = similarity.band_registers
    bucket_expr = f"xxhash64(substring(registers, band * {band_width} + 1, {band_width})) & -{MAX_BANDS} | band"
    banded = nodes.selectExpr(
        "node", "registers", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    banded = banded.selectExpr("node", f"{bucket_expr} AS bucket")
    shared_buckets = aggregate(
        banded, ["bucket"], "min(node) AS leader", "count(*) AS nodes"
    ).filter("nodes > 1")
    bucket_members = join_large_lookup(
        banded, shared_buckets.drop("nodes"), ["bucket"], "inner"
    )
    return bucket_members.join(disable_broadcast(nodes.select("node", "load")), "node")


def _join_candidate_texts(
    nodes: DataFrame, bucket_members: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return ``node``, ``n_shingles``, ``registers`` and ``text`` for the nodes that share a bucket.

    A bitmap prefilter on their text hashes keeps most other texts out of the shuffle.
    """
    colliding_nodes = nodes.join(
        disable_broadcast(bucket_members.select("node").distinct()), "node", "left_semi"
    )
    candidate_nodes = materialize_parquet(
        colliding_nodes.select("node", "first", "n_shingles", "registers")
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        "text",
        text_hash(F.col("text")).alias("text_hash"),
    )
    prefiltered_texts = prefilter_by_key_bitmap(
        texts, candidate_nodes.select("first.text_hash"), "text_hash", _BITMAP_WORDS
    )
    distinct_texts = prefiltered_texts.selectExpr(
        f"{_DOCUMENT_KEY_SQL} AS first", "text"
    ).dropDuplicates(["first"])
    return distinct_texts.join(disable_broadcast(candidate_nodes), "first").drop(
        "first"
    )


def _documents_per_cell(block_documents: int) -> int:
    return max(block_documents // _CELLS_PER_BLOCK, 2)


def _assign_cells_by_leader(
    bucket_members: DataFrame, block_documents: int
) -> DataFrame:
    """Group nodes by their most frequent bucket leader and split each group into cells.

    Large groups are salted with two independent hashes, so the cells overlap and their edges connect across cells.
    """
    followers = (
        bucket_members.filter("node != leader")
        .groupBy("node", "load")
        .agg(F.mode("leader", True).alias("leader"))
    )
    leaders = bucket_members.join(
        disable_broadcast(followers.selectExpr("leader AS node").distinct()),
        "node",
        "left_semi",
    )
    groups = followers.unionByName(
        leaders.selectExpr("node", "load", "node AS leader").distinct()
    )
    cell_counts = aggregate(
        groups,
        ["leader"],
        f"ceil(sum(load) / {_documents_per_cell(block_documents)}) AS cells",
    )
    salts_expr = "array_distinct(array(pmod(xxhash64(node, 0), cells), pmod(xxhash64(node, 1), cells)))"
    return (
        join_large_lookup(groups, cell_counts, ["leader"])
        .selectExpr("node", "leader", f"explode({salts_expr}) AS part")
        .selectExpr(
            "xxhash64(leader, part) AS cell",
            f"{ANY_BAND} AS band",
            "0 AS side",
            "node",
            "node AS component",
        )
    )


def _tile_unresolved_buckets(
    bucket_members: DataFrame, roots: DataFrame, block_documents: int
) -> DataFrame:
    """Split each bucket that spans several components into tiles, each of which pairs two of its blocks.

    The largest component fills the inner blocks, which need not be compared with each other, and the remaining nodes
    fill the outer blocks. Inner blocks are no larger than outer ones, so a huge component with a few nodes outside it
    is spread over many small tiles.
    """
    inner_size_expr = f"least(greatest(total - largest.load, {_documents_per_cell(block_documents)}), {block_documents})"
    labelled_members = _relabel_components(
        bucket_members.selectExpr("bucket", "node", "load", "node AS component"), roots
    )
    component_loads = aggregate(
        labelled_members, ["bucket", "component"], "sum(load) AS load"
    )
    bucket_layouts = (
        aggregate(
            component_loads,
            ["bucket"],
            "max(struct(load, component)) AS largest",
            "sum(load) AS total",
        )
        .filter("total > largest.load")
        .selectExpr(
            "bucket",
            "largest.component AS largest",
            f"ceil((total - largest.load) / {block_documents}) AS outer_blocks",
            f"ceil(largest.load / {inner_size_expr}) AS inner_blocks",
        )
    )
    inner_block_expr = "outer_blocks + pmod(hash(node), inner_blocks)"
    outer_block_expr = "pmod(hash(node), outer_blocks)"
    return (
        join_large_lookup(labelled_members, bucket_layouts, ["bucket"], "inner")
        .selectExpr(
            "*",
            f"IF(component = largest, {inner_block_expr}, {outer_block_expr}) AS block",
            "explode(sequence(0, outer_blocks + IF(component = largest, 0, inner_blocks) - 1)) AS partner",
        )
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS cell",
            f"int(bucket & {MAX_BANDS - 1}) AS band",
            "int(sign(block - partner)) AS side",
            "node",
            "component",
        )
    )


def _screen_candidates(
    cell_assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter the cell assignments to nodes whose sketch suggests a new edge within their cell."""

    def screen_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cells in rebatch_by_group(batches, "cell"):
            yield batch.select(_CELL_ASSIGNMENT_COLUMNS).filter(
                screen_by_sketch(batch, cells, similarity)
            )

    return _join_and_partition_by_cell(
        cell_assignments, candidates.drop("text")
    ).mapInArrow(
        screen_cells, cell_assignments.select(*_CELL_ASSIGNMENT_COLUMNS).schema
    )


def _find_verified_edges(
    cell_assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges between components, at most one per cell assignment."""

    def verify_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cells in rebatch_by_group(batches, "cell"):
            old_labels = batch["component"].to_numpy()
            new_labels = verify_candidates(batch, cells, similarity)
            yield pa.record_batch(
                {
                    "component": old_labels[old_labels != new_labels],
                    "reached": new_labels[old_labels != new_labels],
                }
            )

    return _join_and_partition_by_cell(cell_assignments, candidates).mapInArrow(
        verify_cells, "component bigint, reached bigint"
    )


def _join_and_partition_by_cell(
    cell_assignments: DataFrame, candidates: DataFrame
) -> DataFrame:
    return (
        join_large_lookup(cell_assignments, candidates, ["node"], "inner")
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(
        df,
        broadcast_if_small(roots, MAX_BROADCAST_NODES).toDF("component", "root"),
        ["component"],
    )
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")
