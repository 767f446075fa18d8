"""Tests that sketches estimate Jaccard similarity and clusters match an all-pairs comparison."""

from random import Random

import numpy as np
import pytest

from depositlens.llm import linking, tiles
from depositlens.llm.jobs import near_duplicate_documents
from depositlens.llm.linking import find_connected_components
from depositlens.llm.near_duplicates import (
    cluster_near_duplicates,
    compute_similarity_sketches,
)
from depositlens.llm.shingles import RaggedHashes
from depositlens.llm.similar_sets import LshBanding, JaccardSimilarity
from tests.llm.corpora import (
    are_similar,
    assert_matches_sql,
    edited,
    generate_random_words,
    reference_connected_components,
    reference_shingles,
    plain_words,
    table,
    write_corpus,
)
from tests.support.comparing import to_multiset, collect_rows


@pytest.mark.parametrize("scale", [1, 10, 300])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(scale):
    hashes = np.random.default_rng(scale).integers(
        1 << 63, size=(200, 4 * scale), dtype=np.uint64
    )
    left, right = (
        compute_similarity_sketches(
            RaggedHashes(subset.ravel(), np.arange(201) * 3 * scale), 128
        )
        for subset in (hashes[:, : 3 * scale], hashes[:, scale:])
    )
    estimates = (left == right).mean(axis=1)
    assert left.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.15 * (0.25 / 128) ** 0.5


def test_lsh_uses_fewest_bands_that_meet_false_negative_rate():
    bands = LshBanding.tuned(0.8, 5, 1e-6).bands
    assert (1 - 0.8**5) ** bands <= 1e-6 < (1 - 0.8**5) ** (bands - 1)


def test_clusters_match_all_pairs_reference_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 8)
    rng, texts = Random(4), []
    for copies in (2, 3, 10, 70):
        original = generate_random_words(rng, 120)
        texts += [
            edited(rng, original, n) for n in rng.choices([0, 1, 2, 2, 3, 6], k=copies)
        ]
    for _ in range(25):
        texts.append(edited(rng, texts[-1], 2))
    passage = generate_random_words(rng, 80)
    texts += [
        passage + generate_random_words(rng, rng.randint(9, 30)) for _ in range(40)
    ]
    rng.shuffle(texts)

    texts = list(map(" ".join, texts))
    shingle_sets = [reference_shingles(plain_words(text), 5) for text in texts]
    component_ids = reference_connected_components(shingle_sets, are_similar)
    expected = [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in enumerate(component_ids)
    ]
    assert 20 < len(set(component_ids)) < 100
    assert to_multiset(
        cluster_near_duplicates(table(spark, "documents", enumerate(texts)))
    ) == to_multiset(expected)


def test_shared_template_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, max_open_blocks = Random(6), []
    template = generate_random_words(rng, 60)
    texts = [template + generate_random_words(rng, 40) for _ in range(1500)]
    texts += [text[:-1] for text in texts]

    def spy_compare_in_tiles(groups, *args):
        max_open_blocks.append(
            tiles.estimate_tile_loads(groups).agg({"open_blocks": "max"}).first()[0]
        )
        return tiles.compare_in_tiles(groups, *args)

    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 32)
    monkeypatch.setattr(linking, "compare_in_tiles", spy_compare_in_tiles)
    clusters = cluster_near_duplicates(
        table(spark, "documents", enumerate(map(" ".join, texts)))
    )
    actual = sorted(collect_rows(clusters.select("doc_id", "component_id")))
    assert actual == [(n, n % 1500) for n in range(3000)]
    assert max_open_blocks == [1]


def test_finds_similar_pairs_when_pivot_is_dissimilar(spark):
    rows = [
        (0, [99]),
        (1, [1, 2, 3, 4]),
        (2, [1, 2, 3, 4, 5]),
        (3, [1, 2, 3]),
        (4, [7]),
        (5, [7]),
    ]
    payloads = spark.createDataFrame(rows, "node long, payload array<long>")
    buckets = payloads.selectExpr("node", "0 AS bucket")
    roots = find_connected_components(
        buckets, lambda _: payloads, JaccardSimilarity(0.8)
    )
    assert dict(collect_rows(roots)) == {2: 1, 5: 4}


def test_tiles_have_bounded_size_and_skip_settled_pairs(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 50)
    members = spark.range(2000).selectExpr(
        "0 AS group", "id node", "id >= 70 settled", "1 share"
    )
    summaries = tiles.compare_in_tiles(
        members,
        members.selectExpr("node", "array(1) AS payload"),
        lambda payloads: np.ones((len(payloads),) * 2, bool),
        lambda nodes, adjacency: {
            "members": [len(nodes)],
            "pairs": [adjacency.sum() // 2],
        },
        "members long, pairs long",
    ).collect()
    assert sum(tile.pairs for tile in summaries) == 70 * 69 // 2 + 70 * 1930
    assert max(tile.members for tile in summaries) < 120
    assert sum(tile.members for tile in summaries) < 4 * 2000


def test_edge_case_rows(spark, tmp_path):
    long_doc = generate_random_words(Random(5), 200_000)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Word", 1, 4),
        (5, "\tword\r\n", 1, 4),
        (None, "WORD", 1, 4),
        (6, "É é", 1, 6),
        (7, "é é é é", 1, 7),
        *[(8, "a b c d e", 4, 8)] * 2,
        (9, "a b c d e f", 5, 8),
        (9, "a b c d", 3, 9),
        (None, "alone", 1, None),
        (10, " ".join(long_doc), 199_999, 10),
        (11, " ".join(long_doc[30_000:]), 169_999, 10),
        (12, " ".join(long_doc[:150_000]), 149_999, 12),
    ]
    data_dir = write_corpus(spark, tmp_path, documents=[case[:2] for case in cases])
    expected = [(doc_id, size, root, doc_id == root) for doc_id, _, size, root in cases]
    assert to_multiset(near_duplicate_documents(spark, data_dir)) == to_multiset(
        expected
    )
    assert cluster_near_duplicates(table(spark, "documents", [])).count() == 0


def test_job_matches_reference_sql(spark, sample_book):
    assert_matches_sql(spark, near_duplicate_documents, sample_book)
