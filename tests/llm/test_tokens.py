"""Tests that encoding, decoding and prefix counts match the tokenizer libraries on edge-case texts."""

import base64
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import tiktoken
from tokenizers import Tokenizer

from depositlens.llm import jobs
from depositlens.llm.byte_bpe import decode_ids, encode_texts
from depositlens.llm.token_counts import (
    count_prefix_tokens,
    tokens_in_prefix,
    truncate_to_tokens,
)
from depositlens.llm.vocabulary import (
    SPLIT_PATTERN,
    load_tokenizer_definition,
    resolve_tokenizer_path,
)
from tests.llm.corpora import table, write_corpus
from tests.support.comparing import to_multiset, collect_rows

FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{IDEOGRAPHIC SPACE}",
    ),
    *("'", "'re", "'ll", "'s", "a", "aaa", "the", "ing", "r", "e", "12", ".", "--"),
    *("é", "漢字", "😀", chr(0x558), "<|endoftext|>", "<|"),
]
RNG = Random(8)
TEXTS = ["".join(RNG.choices(FRAGMENTS, k=RNG.randrange(14))) for _ in range(1500)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def corpus(spark, sample_book, tmp_path_factory):
    """Return the rows and directory of a corpus of generated, edge-case, null, duplicate and long texts."""
    generated_df = jobs.read_corpus_table(spark, sample_book, "documents").select(
        "doc_id", "text"
    )
    rows = [
        *collect_rows(generated_df)[:200],
        *enumerate(TEXTS),
        (None, None),
        (None, None),
        (1, ""),
    ]
    rows += [(2, "word after word " * 40_000), (3, "ab" * 10_000), (4, " " * 5000)]
    return rows, write_corpus(spark, tmp_path_factory.mktemp("corpus"), documents=rows)


def test_prefix_counts_and_truncation_match_library(spark, library):
    docs = table(spark, "documents", enumerate(TEXTS))
    counts_df = count_prefix_tokens(
        docs, resolve_tokenizer_path(jobs.COUNTING_VOCABULARY)
    )
    rows = collect_rows(
        counts_df.select(
            "text", "prefix_tokens", tokens_in_prefix(7), truncate_to_tokens(4)
        )
    )
    assert len(rows) == len(TEXTS)
    for text, counts, prefix_count, truncated in rows:
        expected = [len(library.encode(text[:end])) for end in range(len(text) + 1)]
        assert (counts, prefix_count) == (expected[1:], expected[:8][-1])
        assert (
            truncated
            == text[: max(end for end, count in enumerate(expected) if count <= 4)]
        )


def test_document_token_counts_match_library(spark, library, corpus):
    rows, data_dir = corpus
    counts = [
        (doc_id, (text or "").encode(), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(data), count, count > 512) for doc_id, data, count in counts
    ]
    assert to_multiset(jobs.document_token_counts(spark, data_dir)) == to_multiset(
        expected
    )


def test_rank_file_encoding_matches_tiktoken_and_round_trips(spark, corpus):
    lines = (
        Path(resolve_tokenizer_path(jobs.ENCODING_VOCABULARY)).read_text().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def compute_digests(text):
        ids = encoding.encode_ordinary(text)
        return len(ids), *(
            sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text)
        )

    rows, data_dir = corpus
    expected = [(doc_id, *compute_digests(text or "")) for doc_id, text in rows]
    assert to_multiset(jobs.token_round_trip(spark, data_dir)) == to_multiset(expected)


def test_ids_and_offsets_match_library(spark, library):
    untrimmed_tokenizer = Tokenizer.from_str(library.to_str())
    untrimmed_tokenizer.post_processor = None
    docs = table(spark, "documents", enumerate(TEXTS))
    encoded = sorted(
        collect_rows(
            encode_texts(docs, resolve_tokenizer_path(jobs.COUNTING_VOCABULARY))
        )
    )
    actual = [(ids, list(zip(starts, ends))) for _, ids, starts, ends in encoded]
    assert actual == [
        (encoding.ids, encoding.offsets)
        for encoding in map(untrimmed_tokenizer.encode, TEXTS)
    ]


def test_decodes_partial_characters_and_unknown_ids(spark, library):
    letter_id, *emoji_ids = library.encode("a😀").ids
    rows = [
        (1, [letter_id, emoji_ids[0]]),
        (2, emoji_ids[1:]),
        (3, None),
        (4, [None, -1, 10**6]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    tokenizer_path = resolve_tokenizer_path(jobs.COUNTING_VOCABULARY)
    head, tail, null, unknown = sorted(decode_ids(encoded_df, tokenizer_path).collect())
    assert (head.data + tail.data).decode() == "a😀"
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert (head.text, null.text, unknown.text) == (
        f"a{replacement_char}",
        "",
        replacement_char * 3,
    )
    assert (
        min(decode_ids(encoded_df, tokenizer_path, errors="ignore").collect()).text
        == "a"
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_has_zero_tokens(spark, rows):
    docs = table(spark, "documents", rows)
    counts_df = count_prefix_tokens(
        docs, resolve_tokenizer_path(jobs.COUNTING_VOCABULARY)
    )
    for result in (counts_df, jobs.compute_round_trip_digests(docs)):
        assert collect_rows(result.select("n_tokens")) == [(0,)] * len(rows)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer_definition(resolve_tokenizer_path("word_bpe_49k.json"))
