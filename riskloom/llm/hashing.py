"""64-bit hashing of words and n-grams that is deterministic across processes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_ASCII_SYMBOLS_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_TEXT_BATCH_SIZE = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def normalise_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as lowercase UTF-8, replacing every character except letters, marks and digits with a space."""
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        lowered = pc.replace_substring_regex(
            pc.utf8_lower(texts.slice(start, _TEXT_BATCH_SIZE)),
            _NON_ASCII_SYMBOL_PATTERN,
            " ",
        )
        yield from (
            text.translate(_ASCII_SYMBOLS_TO_SPACE)
            for text in lowered.cast(pa.large_binary()).to_pylist()
        )


def hash_words(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and hash each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, order: int) -> list[np.ndarray]:
    """Return one array of n-gram hashes for each n from 1 to ``order``, indexed by start position."""
    ngrams = [word_hashes]
    for length in range(1, order):
        ngrams.append(mix64(ngrams[-1][:-1]) + word_hashes[length:])
    return ngrams


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the same indices as a stable ``np.argsort``, but faster.

    A plain sort with each index packed into the low bits leaves the hashes almost sorted for the final stable pass.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]
