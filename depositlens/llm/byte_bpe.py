"""Byte-level BPE encoding and decoding, using the `tokenizers` library over Arrow batches.

Neither operation shuffles. The library represents each byte as one printable character. Decoding
reverses that mapping for each token and concatenates the bytes before decoding them as UTF-8,
because a token may contain only part of a multi-byte character.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from depositlens.llm.documents import select_texts
from depositlens.llm.vocabulary import (
    byte_characters,
    split_into_chunks,
    join_chunks,
    load_tokenizer_definition,
)
from depositlens.llm.workers import (
    Columns,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    map_batches,
    release_memory,
)

# Token ids and offsets use five times the memory of the text, in both the worker and the JVM.
_ENCODING_BATCH_BYTES = 1 << 20
_CHUNKS_PER_CALL = 64
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode_texts(
    docs: DataFrame, vocabulary_file: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, token `ids`, and `starts` and `ends` offsets.

    Offsets are in characters and end-exclusive. Tokens that split a character each span the whole
    character. No special tokens, padding or truncation are applied, regardless of text length. A
    rank file defines no special tokens; those defined in a `.json` file are recognised in the
    text. Null or empty text yields no tokens. Null ids and duplicate rows are preserved, and other
    columns are ignored. Empty input yields empty output.

    `round_trip` adds a `data` column with the decoded bytes. This uses one Python worker per task,
    whereas chaining `decode_ids` would need a second.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer_definition(vocabulary_file)
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(definition.value)
        ids, offsets = codec.encode(batch["text"])
        starts, ends = _compute_char_offsets(batch["text"], codec.sizes[ids], offsets)
        per_token = {"ids": ids, "starts": starts, "ends": ends}
        columns = {
            name: to_list_array(values, offsets) for name, values in per_token.items()
        }
        if round_trip:
            columns["data"] = codec.decode(columns["ids"])
        return {"doc_id": batch["doc_id"], **columns}

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    schema += ", data binary" if round_trip else ""
    return map_batches(select_texts(docs), encode_batch, schema, _ENCODING_BATCH_BYTES)


def decode_ids(
    encoded: DataFrame, vocabulary_file: str, *, errors: str = "replace"
) -> DataFrame:
    """Decode token ids, returning `doc_id`, `ids`, the raw bytes as `data`, and `text`.

    A token window may start or end mid-character. `errors` controls how partial characters appear
    in `text`: "replace" substitutes U+FFFD and "ignore" drops them. A null list is treated as
    empty, and a null or unknown token id decodes to U+FFFD. Duplicate rows are preserved and other
    columns are ignored.
    """
    definition = encoded.sparkSession.sparkContext.broadcast(
        load_tokenizer_definition(vocabulary_file)
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        data = _get_codec(definition.value).decode(batch["ids"])
        texts = [content.decode("utf-8", errors) for content in data.to_pylist()]
        return {
            "doc_id": batch["doc_id"],
            "ids": batch["ids"],
            "data": data,
            "text": texts,
        }

    inputs = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return map_batches(
        inputs, decode_batch, "doc_id long, ids array<int>, data binary, text string"
    )


class _Codec:
    """A tokenizer with an id-to-bytes lookup table whose last entry is used for unknown ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        char_to_byte = {
            character: byte for byte, character in byte_characters().items()
        }
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        id_to_bytes = {
            id_: token.translate(char_to_byte).encode("latin-1")
            for token, id_ in vocab.items()
        }
        for id_, added_token in self._tokenizer.get_added_tokens_decoder().items():
            id_to_bytes[id_] = added_token.content.encode()
        self._bytes = pa.array(
            [
                id_to_bytes.get(id_, _REPLACEMENT_BYTES)
                for id_ in range(max(id_to_bytes) + 2)
            ]
        )
        self.sizes = np.diff(from_binary_array(self._bytes)[1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        chunks = split_into_chunks(texts)
        encodings = (
            self._tokenizer.encode_batch_fast([segment], add_special_tokens=False)[
                0
            ].ids
            for segment in join_chunks(chunks.distinct, _CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        chunk_offsets = np.searchsorted(
            lengths_to_offsets(self.sizes[ids]), from_binary_array(chunks.distinct)[1]
        )
        ids, offsets = from_list_array(
            to_list_array(ids, chunk_offsets).take(chunks.order)
        )
        return ids, offsets[chunks.bounds]

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._bytes) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = from_binary_array(self._bytes.take(ids))
        return to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> _Codec:
    """Return the codec, cached per Python worker.

    Tokenizer parallelism is disabled by default because Spark allocates one core per task.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    codec = _Codec(definition)
    release_memory()
    return codec


def _compute_char_offsets(
    texts: pa.Array, token_sizes: np.ndarray, id_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each token's byte span to start and end character offsets within its text."""
    data, text_byte_offsets = from_binary_array(texts)
    cumulative_chars = lengths_to_offsets((data & 0xC0) != 0x80)
    token_byte_offsets = lengths_to_offsets(token_sizes)
    chars_before_text = np.repeat(
        cumulative_chars[text_byte_offsets[:-1]], np.diff(id_offsets)
    )
    starts = cumulative_chars[token_byte_offsets[:-1] + 1] - 1 - chars_before_text
    return starts, cumulative_chars[token_byte_offsets[1:]] - chars_before_text
