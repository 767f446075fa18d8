"""Toxicity scoring by exact k-nearest-neighbour search with TF-IDF cosine similarity.

With plain TF-IDF, a text's nearest examples are those on the same topic, since a few insults barely
change its vector. Terms that discriminate between the labels are therefore boosted several-fold.
All other terms keep their plain weight, and none are dropped.

Neighbours cast distance-weighted votes, and a logistic curve fitted to leave-one-out votes converts
the toxic vote share into a probability. The examples are a bounded sample, so their index is
broadcast and scoring needs no shuffle. Document frequencies are computed over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from depositlens.llm.block_max import BlockMaxIndex, SparseRows
from depositlens.llm.documents import select_texts
from depositlens.llm.examples import TrainingExamples, build_training_examples
from depositlens.llm.terms import count_terms
from depositlens.llm.workers import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    map_column,
    map_partitions,
    release_memory,
)

TOXICITY_THRESHOLD = 0.7

_SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, toxic: boolean, cosine: double>>"
)
_NUM_EVIDENCE_EXAMPLES = 3
# IDF multiplier for a discriminative term that occurs only in toxic texts.
_MAX_TERM_BOOST = 15
# Vote weight is cosine / (distance + offset). A "clean" vote of weight 1 is always added.
_DISTANCE_OFFSET = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples and a calibration `curve` (intercept, slope) from toxic share to log odds."""

    vocabulary: pa.Array
    term_weights: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def judge(self, texts: pa.Array) -> Columns:
        """Return the `score` and `evidence` for each text."""
        counts, _ = count_terms(texts.fill_null(""), self.vocabulary)
        vectors = _to_unit_vectors(counts, self.term_weights[counts.terms])
        release_memory()
        indices, cosines = self.index.nearest(vectors, self.neighbours)
        scores = _sigmoid(
            self.curve[0] + self.curve[1] * self.toxic_shares(indices, cosines)
        )
        return {"score": scores, "evidence": self._evidence(indices, cosines)}

    def toxic_shares(self, indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the weighted share of toxic votes for each row of neighbour indices."""
        votes = cosines / (1 - cosines + _DISTANCE_OFFSET)
        return (votes * np.append(self.toxic, False)[indices]).sum(axis=1) / (
            votes.sum(axis=1) + 1
        )

    def _evidence(self, indices: np.ndarray, cosines: np.ndarray) -> pa.ListArray:
        is_evidence = (cosines > 0) & (
            np.arange(self.neighbours) < _NUM_EVIDENCE_EXAMPLES
        )
        fields = (
            self.doc_ids[indices[is_evidence]],
            self.toxic[indices[is_evidence]],
            cosines[is_evidence],
        )
        examples = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "cosine"])
        return to_list_array(examples, lengths_to_offsets(is_evidence.sum(axis=1)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_indexed_bytes: int = 16_000_000,
) -> ToxicityModel:
    """Fit a model on the documents that appear in `labels` (`doc_id`, `toxic` as 0 or 1).

    Discriminative terms are selected from a sample of at most `max_examples` distinct texts. As
    many whole sampled texts as fit in `max_indexed_bytes`, half per label, are indexed as voting
    examples, which bounds the model at a few times that size. Null labels and ids are ignored, and
    a text with conflicting labels is treated as toxic. Without labels, every score is 0.5.
    """
    examples = build_training_examples(docs, labels, max_examples, max_indexed_bytes)
    weights = _compute_idf(docs, examples.vocabulary) * _compute_term_boost(
        examples.purity
    )
    vectors = _to_unit_vectors(examples.counts, weights[examples.counts.terms])
    index = BlockMaxIndex(vectors, len(weights))
    model = ToxicityModel(
        examples.vocabulary,
        weights,
        index,
        examples.doc_ids,
        examples.toxic,
        neighbours,
    )
    shares = _compute_leave_one_out_shares(docs.sparkSession, model, examples)
    return replace(
        model, curve=_fit_platt_scaling(shares, examples.toxic, examples.stands_for)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and its supporting `evidence`.

    The evidence lists the three nearest examples with their `doc_id`, label and cosine similarity;
    ties are broken by sampling order. Scores depend only on the text, so duplicate texts score the
    same. Texts are never truncated, and a null text or one without words has no neighbours and gets
    the lowest score. Other columns are passed through, except that existing `score` and `evidence`
    columns are replaced. Empty input gives empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = map_column(
        docs.sparkSession, lambda texts: model_bc.value.judge(texts), _SCORE_SCHEMA
    )
    struct_cols = struct("*").alias("row"), score_udf("text").alias("verdict")
    return (
        docs.drop("score", "evidence").select(*struct_cols).select("row.*", "verdict.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below `threshold`, with all columns unchanged."""
    scored_df = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored_df.where(col("score") < threshold).select("row.*")


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute IDF over all documents. Out-of-vocabulary words get the rarest known term's IDF.

    Such words match no example, so they only increase a vector's norm and do not affect the ranking
    of its neighbours.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_counts = np.zeros(len(vocabulary_bc.value), np.int64)
        for batch in batches:
            counts, _ = count_terms(batch["text"], vocabulary_bc.value)
            doc_counts[:-1] += np.bincount(counts.terms, minlength=len(doc_counts))[:-1]
            doc_counts[-1] += batch.num_rows
        yield {
            "term": np.flatnonzero(doc_counts),
            "documents": doc_counts[doc_counts > 0],
        }

    partial_counts_df = map_partitions(
        select_texts(docs), count_documents, "term long, documents long"
    )
    terms, doc_totals = (
        partial_counts_df.groupBy("term").sum("documents").toArrow().columns
    )
    doc_freqs = np.zeros(len(vocabulary))
    doc_freqs[terms.to_numpy()] = doc_totals.to_numpy()
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))
    idf[-1] = idf.max()
    return idf


def _compute_term_boost(purity: np.ndarray) -> np.ndarray:
    return 1 + (_MAX_TERM_BOOST - 1) * purity**2


def _to_unit_vectors(counts: SparseRows, weights: np.ndarray) -> SparseRows:
    """Build L2-normalised vectors. Square-root TF keeps the direction of a text that is repeated."""
    values = np.sqrt(counts.values) * weights
    rows = counts.rows
    return counts._replace(values=values / np.sqrt(np.bincount(rows, values**2))[rows])


def _compute_leave_one_out_shares(
    spark: SparkSession, model: ToxicityModel, examples: TrainingExamples
) -> np.ndarray:
    """Compute each example's leave-one-out toxic vote share, running the searches on executors.

    For a toxic example, terms that would not be discriminative without it are not boosted.
    """
    model_and_examples_bc = spark.sparkContext.broadcast((model, examples))

    def compute_shares(batch: pa.RecordBatch) -> Columns:
        (knn_model, train_set), query_ids = (
            model_and_examples_bc.value,
            batch["id"].to_numpy(),
        )
        counts = train_set.counts.part(query_ids[0], query_ids[-1] + 1)
        has_label_leakage = (
            ~train_set.is_firm[counts.terms] & train_set.toxic[query_ids][counts.rows]
        )
        leaked_boost = _compute_term_boost(
            train_set.purity[counts.terms] * has_label_leakage
        )
        weights = knn_model.term_weights[counts.terms] / leaked_boost
        indices, cosines = knn_model.index.nearest(
            _to_unit_vectors(counts, weights), knn_model.neighbours + 1
        )
        is_not_self = indices != query_ids[:, None]
        is_top_k = is_not_self & (
            np.cumsum(is_not_self, axis=1) <= knn_model.neighbours
        )
        return {
            "id": query_ids,
            "share": knn_model.toxic_shares(indices, cosines * is_top_k),
        }

    shares_df = map_batches(
        spark.range(examples.counts.row_count), compute_shares, "id long, share double"
    )
    try:
        return shares_df.toArrow().sort_by("id")["share"].to_numpy()
    finally:
        model_and_examples_bc.unpersist()


def _fit_platt_scaling(
    shares: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Uninformative votes give a flat curve."""
    toxic_count = weights[toxic].sum()
    clean_count = weights[~toxic].sum()
    targets = np.where(
        toxic, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    features = np.column_stack([np.ones(len(shares)), shares])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
    return (
        tuple(coefs)
        if coefs[1] >= 0
        else _fit_platt_scaling(np.zeros_like(shares), toxic, weights)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
