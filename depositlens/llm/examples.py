"""Build a bounded sample of labelled training texts and select terms predictive of toxicity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    octet_length,
    struct,
    try_divide,
    xxhash64,
)

from depositlens.llm.block_max import SparseRows
from depositlens.llm.documents import select_keyed_texts, join_texts
from depositlens.llm.near_duplicates import cluster_near_duplicates
from depositlens.llm.staging import broadcast_if_small, stage, working_tables
from depositlens.llm.terms import OOV_TOKEN, STEM_MARKER, count_terms
from depositlens.llm.workers import Columns, to_list_array, from_list_array, map_batches
from depositlens.operators.joins import skew_safe_join

# Critical value of the G-test at p = 0.001.
_G_STATISTIC_THRESHOLD = 10.8
_MIN_TOXIC_TEXTS = 2
# Two-word shingles detect near-duplicates even when edits are spread throughout the text.
_DEDUP_SHINGLE_WORDS = 2


@dataclass(frozen=True)
class TrainingExamples:
    """Term `counts` of the examples, in random order, over a vocabulary ending in `OOV_TOKEN`.

    The vocabulary contains every word in the examples, plus their discriminative stems. `purity`
    is the fraction of texts containing a discriminative term that are toxic, and 0 for other
    terms. `is_firm` marks terms that remain discriminative after removing one toxic text and its
    near-duplicates. `stands_for` is each example's sample weight: the number of sampled texts with
    the same label that it represents.
    """

    doc_ids: np.ndarray
    toxic: np.ndarray
    stands_for: np.ndarray
    counts: SparseRows
    vocabulary: pa.Array
    purity: np.ndarray
    is_firm: np.ndarray


def build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_indexed_bytes: int
) -> TrainingExamples:
    """Score terms on a sample of labelled texts and collect the examples within the byte budget."""
    with working_tables(docs.sparkSession):
        sample = stage(_sample_labelled_texts(docs, labels, max_examples), "examples")
        indexed, label_weights = _limit_to_byte_budget(sample, max_indexed_bytes)
        terms = _build_vocabulary(
            indexed, _select_discriminative_terms(_add_duplicate_groups(sample))
        )
        vocabulary = pa.concat_arrays([*terms["term"].chunks, pa.array([OOV_TOKEN])])
        term_counts = _collect_term_counts(indexed, vocabulary)
    term_ids, offsets = from_list_array(term_counts["terms"].combine_chunks())
    toxic = term_counts["toxic"].to_numpy()
    return TrainingExamples(
        term_counts["doc_id"].to_numpy(),
        toxic,
        label_weights[toxic.astype(int)],
        SparseRows(
            offsets,
            term_ids,
            from_list_array(term_counts["counts"].combine_chunks())[0],
        ),
        vocabulary,
        *(np.append(terms[name].to_numpy(), False) for name in ("purity", "is_firm")),
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Deduplicate the labelled texts and sample the `sample_size` with the smallest hashes."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    text_hashes = select_keyed_texts(docs).select(
        "doc_id", "document", xxhash64("text").alias("draw")
    )
    first_document = F.min(struct("doc_id", "document"))["document"].alias("document")
    labelled = skew_safe_join(text_hashes, valid_labels.distinct(), ["doc_id"], "inner")
    deduplicated = labelled.groupBy("draw").agg(
        first_document, F.max("toxic").alias("toxic")
    )
    return join_texts(deduplicated.orderBy("draw").limit(sample_size), docs)


def _limit_to_byte_budget(
    sample: DataFrame, max_bytes: int
) -> tuple[DataFrame, np.ndarray]:
    """Keep texts in hash order, up to half of `max_bytes` per label.

    Returns the selected texts and the sample weight for each label.
    """
    sizes = sample.select("draw", "toxic", octet_length("text").alias("size")).toArrow()
    hashes, toxic, sizes = (
        column.to_numpy() for column in sizes.sort_by("draw").columns
    )
    is_selected = lit(False)
    label_weights = np.ones(2)
    for label in (0, 1):
        is_eligible = (toxic == label) & (sizes <= max_bytes // 2)
        selected_hashes = hashes[is_eligible][
            np.cumsum(sizes[is_eligible]) <= max_bytes // 2
        ]
        if len(selected_hashes):
            is_selected |= (col("toxic") == bool(label)) & (
                col("draw") <= int(selected_hashes[-1])
            )
            label_weights[label] = np.count_nonzero(toxic == label) / len(
                selected_hashes
            )
    within_budget = sample.where(is_selected & (octet_length("text") <= max_bytes // 2))
    return stage(within_budget, "indexed-examples"), label_weights


def _add_duplicate_groups(sample: DataFrame) -> DataFrame:
    """Add each text's near-duplicate cluster id as `group`, or null if it has no duplicates."""
    texts = sample.select(col("draw").alias("doc_id"), "text")
    clusters = cluster_near_duplicates(texts, shingle_words=_DEDUP_SHINGLE_WORDS)
    members = explode(array("doc_id", "component_id")).alias("draw")
    groups = clusters.where(~col("kept")).select(
        members, col("component_id").alias("group")
    )
    return skew_safe_join(
        sample, broadcast_if_small(stage(groups.distinct(), "example-groups")), ["draw"]
    )


def _select_discriminative_terms(sample: DataFrame) -> DataFrame:
    """Select terms that occur mostly in toxic texts and are significant under the G-test.

    Near-duplicates of one toxic text would make all its rare words look toxic, so each `group`
    counts once per label for every term that appears in its texts.
    """

    def count_by_label(batch: pa.RecordBatch) -> Columns:
        counts, terms = count_terms(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[counts.rows]
        return {
            "term": terms,
            "toxic": np.bincount(counts.terms[is_toxic], minlength=len(terms)),
            "clean": np.bincount(counts.terms[~is_toxic], minlength=len(terms)),
        }

    def explode_terms(batch: pa.RecordBatch) -> Columns:
        counts, terms = count_terms(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[counts.rows]
        return {
            "term": terms.take(counts.terms),
            "toxic": is_toxic.astype(np.int64),
            "clean": (~is_toxic).astype(np.int64),
            "group": batch["group"].take(counts.rows),
        }

    deduplicated = sample.select(coalesce("group", "draw"), "toxic").distinct()
    num_texts, num_toxic_texts = deduplicated.agg(count("*"), count_if("toxic")).first()
    base_rate = (num_toxic_texts + 1) / (num_texts + 2)
    toxic, clean = F.sum("toxic"), F.sum("clean")

    def is_discriminative(toxic_count: Column) -> Column:
        is_mostly_toxic = toxic_count >= greatest(
            clean, (toxic_count + clean) * base_rate, lit(_MIN_TOXIC_TEXTS)
        )
        return is_mostly_toxic & (
            _g_statistic(toxic_count, clean, base_rate) >= _G_STATISTIC_THRESHOLD
        )

    schema = "term string, toxic long, clean long"
    is_singleton = col("group").isNull()
    group_terms = map_batches(
        sample.where(~is_singleton), explode_terms, f"{schema}, group long"
    ).distinct()
    partial_counts = map_batches(
        sample.where(is_singleton), count_by_label, schema
    ).union(group_terms.drop("group"))
    term_stats = partial_counts.groupBy("term").agg(
        (toxic / (toxic + clean)).alias("purity"),
        is_discriminative(toxic).alias("is_telling"),
        is_discriminative(toxic - 1).alias("is_firm"),
    )
    return term_stats.where("is_telling")


def _g_statistic(toxic: Column, clean: Column, base_rate: float) -> Column:
    """Compute the G statistic of the observed counts against the sample's toxic `base_rate`."""

    def log_ratio_term(observed: Column, probability: float) -> Column:
        expected = (toxic + clean) * probability
        return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))

    return 2 * (log_ratio_term(toxic, base_rate) + log_ratio_term(clean, 1 - base_rate))


def _build_vocabulary(indexed: DataFrame, discriminative_terms: DataFrame) -> pa.Table:
    """Collect the distinct terms of the indexed texts with their stats, sorted by `term`.

    Non-discriminative stems are dropped because they would be redundant with their words.
    """
    terms = map_batches(
        indexed.select("text"),
        lambda batch: {"term": count_terms(batch["text"])[1]},
        "term string",
    )
    term_stats = (
        terms.distinct()
        .join(discriminative_terms, "term", "left")
        .fillna(False)
        .fillna(0)
    )
    vocabulary = term_stats.where(
        col("is_telling") | ~col("term").endswith(STEM_MARKER)
    )
    return vocabulary.toArrow().sort_by("term")


def _collect_term_counts(indexed: DataFrame, vocabulary: pa.Array) -> pa.Table:
    """Collect the term counts of the indexed texts to the driver, sorted by text hash (`draw`)."""
    broadcast_vocabulary = indexed.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts, _ = count_terms(batch["text"], broadcast_vocabulary.value)
        return {name: batch[name] for name in ("draw", "doc_id", "toxic")} | {
            "terms": to_list_array(counts.terms, counts.bounds),
            "counts": to_list_array(counts.values.astype(np.int32), counts.bounds),
        }

    schema = (
        "draw long, doc_id long, toxic boolean, terms array<int>, counts array<int>"
    )
    return map_batches(indexed, count_batch, schema).toArrow().sort_by("draw")
