"""Near-duplicate criteria and the task-local pairwise comparison of the documents in a cell.

A cell is a bounded group of rows with ``n_shingles``, ``registers``, the current ``component`` label, a ``band`` and a
``side``. Rows with the same non-zero side are not compared with each other. If a band is set, a pair is compared only
when that is its first matching band, so each pair is evaluated once regardless of how many bands it shares.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from riskloom.llm.hashing import hash_ngrams, sorted_unique, hash_words
from riskloom.llm.setsketch import estimate_jaccard
from riskloom.llm.tasks import lengths_to_offsets, positions_in_lists

ANY_BAND = -1
MAX_BANDS = 256

_PAIR_BATCH_SIZE = 8_192
_SHINGLE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    The number of LSH bands is chosen so that a pair at the threshold has a false negative probability (no matching
    band) of at most ``miss_chance``. A candidate pair is verified unless its estimated similarity is more than
    ``doubt`` standard errors below the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_registers: int = 8
    miss_chance: float = 1e-5
    doubt: float = 5.0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "The threshold and the miss chance must lie between 0 and 1."
            )
        if min(self.shingle_words, self.band_registers) < 1:
            raise ValueError("A shingle needs a word, and a band a register.")
        if self.bands > MAX_BANDS:
            raise ValueError(
                f"A threshold of {self.threshold} needs fewer registers per band."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-(self.threshold**self.band_registers))
        )

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers

    @property
    def least_estimate(self) -> float:
        """The minimum Jaccard estimate at which a candidate pair is still verified."""
        return self.threshold - self.doubt * math.sqrt(
            self.threshold * (1 - self.threshold) / self.registers
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted hashes of a text's distinct shingles. A text shorter than a shingle counts as one."""
        word_hashes = hash_words(text.lower())
        return sorted_unique(
            hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes)))[-1]
        )

    def is_reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return whether ``intersection_size / union_size`` meets the threshold, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return intersection_size * denominator >= union_size * numerator


def screen_by_sketch(
    batch: pa.RecordBatch, cells: Sequence[slice], similarity: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the rows whose sketch suggests a match with a row of another component in the same cell."""
    is_candidate = np.zeros(len(batch), bool)
    for left, right in _iter_candidate_pairs(
        batch, cells, batch["component"].to_numpy(), similarity
    ):
        is_candidate[left] = is_candidate[right] = True
    return is_candidate


def verify_candidates(
    batch: pa.RecordBatch, cells: Sequence[slice], similarity: SimilarityConfig
) -> np.ndarray:
    """Return, for each row, the minimum component id reachable within its cell through verified edges.

    Edges are verified by exact Jaccard similarity on the shingle sets of ``text``. Pairs that are already connected
    are skipped, so a cell of duplicates needs only one comparison per row.
    """
    components = batch["component"].to_numpy().copy()
    texts = batch["text"].cast(pa.large_binary())
    set_sizes = batch["n_shingles"].to_numpy()
    cell_indices = np.repeat(
        np.arange(len(cells)), [cell.stop - cell.start for cell in cells]
    )
    current_cell, shingle_cache = None, {}

    def get_shingles(row: int) -> np.ndarray:
        if row not in shingle_cache:
            shingle_cache[row] = similarity.shingles(texts[row].as_py())
        return shingle_cache[row]

    for left_rows, right_rows in _iter_candidate_pairs(
        batch, cells, components, similarity
    ):
        is_group_start = np.diff(left_rows, prepend=-1) | np.diff(
            np.cumsum(set_sizes[right_rows]) // _SHINGLE_BATCH_SIZE, prepend=0
        )
        group_starts = np.flatnonzero(is_group_start)
        for left, candidates in zip(
            left_rows[group_starts].tolist(), np.split(right_rows, group_starts[1:])
        ):
            candidates = candidates[components[candidates] != components[left]]
            if not len(candidates):
                continue
            if cells[cell_indices[left]] != current_cell:
                current_cell, shingle_cache = cells[cell_indices[left]], {}
            overlaps = _intersection_sizes(
                get_shingles(left), list(map(get_shingles, candidates.tolist()))
            )
            matches = candidates[
                similarity.is_reached(
                    overlaps, set_sizes[left] + set_sizes[candidates] - overlaps
                )
            ]
            labels_to_merge = components[np.append(matches, left)]
            components[current_cell][
                np.isin(components[current_cell], labels_to_merge)
            ] = labels_to_merge.min()
    return components


def _intersection_sizes(
    query_set: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    elements = np.concatenate(candidate_sets)
    is_shared = (
        query_set.take(np.searchsorted(query_set, elements), mode="clip") == elements
    )
    return np.add.reduceat(
        is_shared,
        lengths_to_offsets(list(map(len, candidate_sets)))[:-1],
        dtype=np.int64,
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
    cells: Sequence[slice],
    components: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs (``left < right``) within each cell that pass the size and sketch filters."""
    set_sizes, sides, bands = (
        batch[name].to_numpy() for name in ("n_shingles", "side", "band")
    )
    registers = np.frombuffer(
        b"".join(batch["registers"].to_pylist()), np.uint8
    ).reshape(len(batch), -1)
    pairs_per_row = np.concatenate(
        [np.arange(cell.stop - cell.start)[::-1] for cell in cells]
    )
    for rows in np.split(
        np.arange(len(batch)),
        np.flatnonzero(np.diff(np.cumsum(pairs_per_row) // _PAIR_BATCH_SIZE)) + 1,
    ):
        left = np.repeat(rows, pairs_per_row[rows])
        right = left + 1 + positions_in_lists(pairs_per_row[rows])
        is_eligible = (components[left] != components[right]) & (
            sides[left] * sides[right] <= 0
        )
        is_eligible &= similarity.is_reached(
            np.minimum(set_sizes[left], set_sizes[right]),
            np.maximum(set_sizes[left], set_sizes[right]),
        )
        left = left[is_eligible]
        right = right[is_eligible]

        register_matches = (registers[left] == registers[right]).reshape(
            -1, similarity.bands, similarity.band_registers
        )
        passes_band_filter = (bands[left] == ANY_BAND) | (
            bands[left] == register_matches.all(axis=2).argmax(axis=1)
        )
        left = left[passes_band_filter]
        right = right[passes_band_filter]

        estimates = estimate_jaccard(
            registers[left], registers[right], set_sizes[left], set_sizes[right]
        )
        yield left[estimates >= similarity.least_estimate], right[
            estimates >= similarity.least_estimate
        ]
