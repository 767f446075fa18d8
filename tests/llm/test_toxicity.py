"""Tests for exact index search and for toxicity accuracy and calibration on held-out labels."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from depositlens.llm import block_max
from depositlens.llm.block_max import BlockMaxIndex, SparseRows
from depositlens.llm.examples import build_training_examples
from depositlens.llm.jobs import is_held_out, read_corpus_table, toxicity_scores
from depositlens.llm.terms import OOV_TOKEN, count_terms
from depositlens.llm.toxicity import fit_toxicity, score_toxicity
from depositlens.llm.workers import lengths_to_offsets
from tests.llm.corpora import (
    edited,
    generate_random_words,
    table,
    with_conflicting_columns,
)
from tests.support.comparing import collect_rows

# Synthetic placeholders for toxic terms.
TOXIC_TERMS = ["zxq", "qwv", "jjx"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents (every fifth is toxic) and labels that include nulls and duplicate IDs."""
    rng = Random(9)
    texts = [generate_random_words(rng, 60) for _ in range(200)]
    for text in texts[::5]:
        text += rng.choices(TOXIC_TERMS, k=3)
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = table(
        spark, "documents", [*enumerate(map(" ".join, texts)), (None, "x"), (3, None)]
    )
    return with_conflicting_columns(docs), table(spark, "labels", labels)


def test_index_returns_top_k_dot_products_and_prunes_most_blocks(monkeypatch):
    monkeypatch.setattr(block_max, "_DENSE_TERMS", 9)
    rng = np.random.default_rng(5)
    dense = rng.integers(1, 9, (3000, 40)) * (rng.random((3000, 40)) < 0.05)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    vectors = SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        dense.nonzero()[1],
        dense[dense > 0],
    )
    index = BlockMaxIndex(vectors, 40, block_rows=16)
    block_counts = []
    score_fn = index._sparse_scores
    monkeypatch.setattr(
        index,
        "_sparse_scores",
        lambda *args: block_counts.append(args[0].sum()) or score_fn(*args),
    )

    for query, (rows, scores) in enumerate(
        zip(*index.nearest(vectors.part(0, 100), k=10))
    ):
        rows, scores, products = (
            rows[rows >= 0],
            scores[rows >= 0],
            dense @ dense[query],
        )
        assert scores == pytest.approx(np.sort(products[products > 0])[::-1][:10])
        assert scores == pytest.approx(products[rows]) and len(set(rows)) == len(rows)
    assert sum(block_counts) < 0.25 * 100 * 3000 / 16


def test_count_terms_counts_words_stems_and_oov_tokens():
    texts = pa.array(["", "Éléphants, éléphant-cub!", "..."])
    counts, vocabulary = count_terms(texts)
    assert counts.bounds.tolist() == [0, 0, 5, 5]
    assert dict(zip(vocabulary.take(counts.terms).to_pylist(), counts.values)) == {
        **{"éléphants": 1, "éléphant": 1, "cub": 1},
        **{"éléph*": 2, "éléphan*": 2},
    }
    assert count_terms(texts, pa.array(["cub", OOV_TOKEN]))[0].values.tolist() == [1, 2]


@given(st.text(" \t\n_'.-aZ7½éİß東\u0301\u00a0“😀"))
def test_tokenizes_runs_of_letters_marks_and_digits(text):
    counts, vocabulary = count_terms(pa.array([text]))
    term_counts = zip(vocabulary.take(counts.terms).to_pylist(), counts.values)
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", pc.utf8_lower(text).as_py())
    assert {term: n for term, n in term_counts if not term.endswith("*")} == Counter(
        words
    )


def test_predicts_held_out_labels_without_leakage(spark, large_book):
    labels = read_corpus_table(spark, large_book, "labels")
    scored = (
        toxicity_scores(spark, large_book).join(labels, "doc_id", "left").toPandas()
    )
    holdout = scored[scored.held_out & scored.toxic.notna()]
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert holdout[holdout.predicted == 1].toxic.mean() > 0.95
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.85
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.02)

    evidence_ids = {
        example["doc_id"] for evidence in scored.evidence for example in evidence
    }
    assert evidence_ids.isdisjoint(
        row.doc_id for row in labels.where(is_held_out()).collect()
    )


def test_scores_edge_case_rows(spark, labelled):
    filler = "plain " * 200_000
    texts = [
        None,
        "",
        "so " * 40 + "ZXQ! qwv",
        filler + "zxq",
        filler + "zxq qwv " * 5000,
    ]
    docs = table(spark, "documents", [*enumerate(texts), (None, texts[2])])
    docs = with_conflicting_columns(docs).withColumn("score", lit("old"))
    scored = score_toxicity(docs, fit_toxicity(*labelled))
    assert scored.columns == [*docs.columns, "evidence"]

    rows = {
        row.doc_id: row
        for row in scored.select("doc_id", "score", "evidence").collect()
    }
    assert [rows[n].score >= 0.7 for n in range(5)] == [False, False, True, False, True]
    assert rows[None][1:] == rows[2][1:] and rows[0].evidence == []
    assert [(example.doc_id % 5, example.toxic) for example in rows[2].evidence] == [
        (0, True)
    ] * 3


def build_labelled_corpus(spark, toxic, clean):
    """Build document and label DataFrames from toxic and clean texts, each a list of words."""
    docs = table(spark, "documents", enumerate(map(" ".join, toxic + clean)))
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    return docs, table(spark, "labels", labels)


def get_predictive_terms(corpus):
    """Return the number of training examples and the set of upweighted terms."""
    examples = build_training_examples(
        *corpus, max_examples=1000, max_indexed_bytes=10**6
    )
    return len(examples.doc_ids), set(
        examples.vocabulary.filter(examples.purity > 0).to_pylist()
    )


def test_scores_and_evidence_match_dense_reference_including_ties(spark):
    rng = Random(12)
    words = [*(f"w{n}" for n in range(700)), *TOXIC_TERMS]
    texts = [rng.choices(words[: rng.choice([30, 700])], k=40) for _ in range(400)]
    toxic, clean = [text + rng.choices(TOXIC_TERMS, k=2) for text in texts[:60]], texts[
        60:
    ]
    # Reversed toxic texts have identical vectors, which creates ties with opposite labels.
    clean += [text[::-1] for text in toxic[:4]]
    docs, labels = build_labelled_corpus(spark, toxic, clean)
    model = fit_toxicity(docs, labels)

    counts = np.array([[text.count(word) for word in words] for text in toxic + clean])
    weights = 1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))
    for term in map(words.index, get_predictive_terms((docs, labels))[1]):
        weights[term] *= 1 + 14 * np.mean(np.flatnonzero(counts[:, term]) < 60) ** 2
    vectors = np.sqrt(counts) * weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in score_toxicity(docs, model).collect():
        cosines = vectors[model.doc_ids] @ vectors[row.doc_id]
        nearest = np.argsort(-cosines.round(12), kind="stable")[:15]
        doc_ids, votes = model.doc_ids[nearest], cosines[nearest] / (
            1.1 - cosines[nearest]
        )
        log_odds = model.curve[0] + model.curve[1] * votes[doc_ids < 60].sum() / (
            votes.sum() + 1
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-log_odds)))
        assert [(example.doc_id, example.toxic) for example in row.evidence] == [
            (doc_id, doc_id < 60) for doc_id in doc_ids[:3]
        ]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            cosines[nearest[:3]]
        )


def test_terms_that_only_cooccur_with_stronger_terms_are_predictive(spark):
    rng = Random(10)
    # Synthetic placeholders for toxic terms.
    strong = [*TOXIC_TERMS, "vvz"]
    weak = ["wqj", "xjw", "zzv", "qxx"]
    toxic = [
        generate_random_words(rng, 60) + strong + weak * (n % 2) for n in range(40)
    ]
    corpus = build_labelled_corpus(
        spark, toxic, [generate_random_words(rng, 60) for _ in range(160)]
    )
    text = " ".join(generate_random_words(rng, 30) + weak * 2)
    assert fit_toxicity(*corpus).judge(pa.array([text]))["score"][0] >= 0.7
    assert get_predictive_terms(corpus) == (200, {*strong, *weak})


def test_near_duplicates_count_once_per_term(spark):
    rng = Random(11)
    original = generate_random_words(rng, 100)
    clean = [generate_random_words(rng, 100) for _ in range(160)]
    near_duplicates = [edited(rng, original, 1) for _ in range(8)]
    corpus = build_labelled_corpus(
        spark, near_duplicates + [text + TOXIC_TERMS for text in clean[:3]], clean
    )
    assert get_predictive_terms(corpus) == (171, set(TOXIC_TERMS))


def test_calibration_uses_all_examples(spark):
    model = fit_toxicity(
        *build_labelled_corpus(spark, [], [[str(n)] for n in range(12_000)])
    )
    # With only clean examples, Platt scaling gives 1 / (examples + 2).
    assert model.judge(pa.array(["plain"]))["score"][0] == pytest.approx(1 / 12_002)


def test_size_limits_drop_whole_examples_without_truncating(labelled):
    docs = labelled[0].select("doc_id", "text").dropna()
    model = fit_toxicity(docs, labelled[1], max_examples=120, max_indexed_bytes=30_000)
    texts = dict(collect_rows(docs))
    indexed_text = " ".join(texts[doc_id] for doc_id in model.doc_ids)
    assert (
        20_000 < len(indexed_text.encode()) < 30_000 and 0.3 < model.toxic.mean() < 0.5
    )
    assert set(model.vocabulary.to_pylist()) == {*indexed_text.split(), OOV_TOKEN}


def test_score_defaults_to_half_without_labels(spark):
    model = fit_toxicity(table(spark, "documents", []), table(spark, "labels", []))
    docs = table(spark, "documents", [(1, "zxq")])
    assert collect_rows(score_toxicity(docs, model)) == [(1, "zxq", 0.5, [])]
    assert score_toxicity(docs.limit(0), model).count() == 0
