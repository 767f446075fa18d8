"""Load byte-level BPE vocabularies and split texts at boundaries that preserve tokenization.

Vocabularies are sent to the executors in the JSON format of the `tokenizers` library, so the
vocabulary file only needs to be readable on the driver.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, models, pre_tokenizers

from depositlens.llm.workers import to_binary_array, from_binary_array

# Pre-tokenization pattern for byte-level BPE. Each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The size is capped because the tokenizer definition is broadcast.
MAX_VOCABULARY_BYTES = 64 << 20

_find_pieces = regex.compile(SPLIT_PATTERN).findall
_find_non_latin = re.compile(r"[^\x00-\u036f\u1e00-\u1eff\u2000-\u205f]").search
_PRE_TOKENIZER = pre_tokenizers.ByteLevel(add_prefix_space=False)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def byte_characters() -> dict[int, int]:
    """Map each byte to a visible code point. Visible Latin-1 bytes map to themselves."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256)} | {
        b: 256 + i for i, b in enumerate(invisible_bytes)
    }


def load_tokenizer_definition(path: str) -> str:
    """Load a byte-level BPE from a `.json` or `.tiktoken` file and return its JSON definition."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    content = Path(path).read_text("utf-8")
    if path.endswith(".tiktoken"):
        return _convert_tiktoken_ranks(content)
    definition = json.loads(content)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(_is_context_sensitive(token) for token in definition["added_tokens"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    return json.dumps(definition | {"truncation": None, "padding": None})


def _is_context_sensitive(token: dict) -> bool:
    return (
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
    )


def _convert_tiktoken_ranks(content: str) -> str:
    """Convert a tiktoken rank file to a `tokenizers` JSON definition.

    Any two tokens that concatenate to a third form a merge, ordered by the third token's rank.
    """
    byte_to_unicode = byte_characters()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_unicode): int(rank)
        for token, rank in map(str.split, filter(None, content.splitlines()))
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = _PRE_TOKENIZER
    return tokenizer.to_str()


def split_pieces(text: str) -> list[str]:
    """Split text into matches of `SPLIT_PATTERN`, exactly as the `tokenizers` library does.

    Which characters count as letters depends on the Unicode version, except in the fully assigned
    Latin blocks. The faster `regex` path is only guaranteed to agree for those.
    """
    if _find_non_latin(text):
        return [
            text[start:end] for _, (start, end) in _PRE_TOKENIZER.pre_tokenize_str(text)
        ]
    return _find_pieces(text)


class ChunkedTexts(NamedTuple):
    """Dictionary-encoded text chunks: text `i` is `distinct[order[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    order: pa.Array
    bounds: np.ndarray


def split_into_chunks(texts: pa.Array) -> ChunkedTexts:
    """Split texts before each space that follows a non-whitespace character.

    No match of `SPLIT_PATTERN` spans or looks ahead across such a boundary. Chunks are mostly
    single words and repeat often, so expensive work runs only once per distinct chunk in a batch.
    """
    data, text_offsets = from_binary_array(texts)
    is_boundary = _safe_split_mask(data)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
    distinct_chunks = chunks.dictionary.cast(pa.string())
    return ChunkedTexts(
        distinct_chunks, chunks.indices, np.searchsorted(chunk_offsets, text_offsets)
    )


def join_chunks(chunks: pa.Array, max_chunks: int) -> list[str]:
    """Concatenate up to `max_chunks` consecutive chunks wherever tokenization is unaffected."""
    data, offsets = from_binary_array(chunks)
    keep_boundary = ~_safe_split_mask(data)[offsets]
    keep_boundary[::max_chunks] = True
    return to_binary_array(data, offsets[keep_boundary]).cast(pa.string()).to_pylist()


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[spaces] = ~_build_whitespace_suffix_table()[
        data[spaces - 2], data[spaces - 1]
    ]
    return is_safe


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of whether UTF-8 text ending in a byte pair may end in whitespace."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x10000))):
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table
