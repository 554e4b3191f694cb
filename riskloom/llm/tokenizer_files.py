"""Load public tokenizer files on the driver and broadcast them to the executors."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.spans import BATCH_BYTES, SpanEncoder, no_boundaries, safe_boundaries
from riskloom.llm.tasks import cache_per_worker

# Pre-tokenization patterns for the byte-level and word-level BPE vocabularies. No match crosses a safe boundary.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

MAX_FILE_BYTES = 256 << 20

# SentencePiece replaces spaces with this marker and also prepends it to every input.
_WORD_BOUNDARY_MARKER = "\u2581"
# Matches about 1,000 characters, up to a single space between words. The next passage's marker replaces that space.
_PASSAGE_PATTERN = re.compile(r"(?s)(.{1024,}?\w(?= \w)|.+) ?")

_SPAN_SAFE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, raising ``ValueError`` if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer.")
    return Path(path).read_bytes()


def broadcast_encoder(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[], SpanEncoder]:
    """Broadcast a ``tokenizers`` (.json) or SentencePiece (.model) file and return an encoder getter for use in tasks.

    The encoder does not add special tokens, truncate or pad. Special-token strings that occur in a text get the
    library's default handling.
    """
    builders = {".json": _build_json_encoder, ".model": _build_sentencepiece_encoder}
    if Path(path).suffix not in builders:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
    factory = partial(builders[Path(path).suffix], batch_bytes=batch_bytes)
    return cache_per_worker(spark, factory, read_tokenizer_file(path))


def supports_span_encoding(config: dict) -> bool:
    """Return whether a ``tokenizers`` config is known to produce the same ids for a full text and for its spans."""
    pre_tokenizers = list(_flatten_steps(config["pre_tokenizer"], "pretokenizers"))
    return (
        all(
            step in _SPAN_SAFE_NORMALISERS
            for step in _flatten_steps(config["normalizer"], "normalizers")
        )
        and any(map(_is_word_splitter, pre_tokenizers[:1]))
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers[1:]
        )
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def is_word_bounded_bpe(model: SentencePieceProcessor) -> bool:
    """Return whether the model is BPE (scores are integer ranks), marks word starts and never merges across words."""
    piece_ids = range(len(model))
    return (
        model.normalize("a b") == f"{_WORD_BOUNDARY_MARKER}a{_WORD_BOUNDARY_MARKER}b"
        and all(model.get_score(piece_id).is_integer() for piece_id in piece_ids)
        and not any(
            _WORD_BOUNDARY_MARKER
            in model.id_to_piece(piece_id).lstrip(_WORD_BOUNDARY_MARKER)
            for piece_id in piece_ids
        )
    )


def _is_word_splitter(step: dict) -> bool:
    if step["type"] == "ByteLevel":
        return step.get("use_regex", True) and not step["add_prefix_space"]
    return (
        step["type"] == "Split"
        and step["pattern"].get("Regex") in (BYTE_LEVEL_PATTERN, WORD_LEVEL_PATTERN)
        and (step["behavior"], step["invert"]) == ("Removed", True)
    )


def _flatten_steps(step: dict | None, children_key: str) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step[children_key]:
            yield from _flatten_steps(child, children_key)
    elif step:
        yield step


def _build_json_encoder(content: bytes, batch_bytes: int) -> SpanEncoder:
    # Disable tokenizer threading because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    boundary_fn = (
        safe_boundaries
        if supports_span_encoding(json.loads(content))
        else no_boundaries
    )
    return SpanEncoder(encode, boundary_fn, batch_bytes)


def _build_sentencepiece_encoder(content: bytes, batch_bytes: int) -> SpanEncoder:
    """Build an encoder that splits long texts into passages where safe, as spans would gain an extra word marker."""
    model = SentencePieceProcessor(model_proto=content)
    encode = partial(model.encode, num_threads=1)

    def encode_passages(texts: list[str]) -> list[list[int]]:
        return [
            list(chain.from_iterable(encode(_PASSAGE_PATTERN.findall(text))))
            for text in texts
        ]

    return SpanEncoder(
        encode_passages if is_word_bounded_bpe(model) else encode,
        no_boundaries,
        batch_bytes,
    )
