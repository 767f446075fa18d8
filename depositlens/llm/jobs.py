"""Jobs that apply each corpus operator to the full tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
)

from depositlens.llm import warc
from depositlens.llm.byte_bpe import encode_texts
from depositlens.llm.collocations import mine_collocations
from depositlens.llm.decontamination import measure_contamination
from depositlens.llm.documents import document_key
from depositlens.llm.embedding_duplicates import cluster_duplicate_embeddings
from depositlens.llm.main_text import extract_main_text
from depositlens.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from depositlens.llm.near_duplicates import cluster_near_duplicates
from depositlens.llm.repeated_passages import remove_repeated_passages
from depositlens.llm.sharding import assign_shards
from depositlens.llm.spelling_variants import group_spelling_variants, extract_words
from depositlens.llm.staging import stage
from depositlens.llm.token_counts import count_prefix_tokens
from depositlens.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from depositlens.llm.vocabulary import resolve_tokenizer_path
from depositlens.llm.word_ranges import total_length
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import append
from depositlens.sources.scratch import new_scratch_path
from depositlens.sources.tables import table_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `embeddings`, `benchmark` or `labels` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_reference_sql(job: Callable[..., DataFrame]) -> str:
    """Load the DuckDB query in `sql/<job name>.sql` that tests validate the job against."""
    return (files(__package__) / "sql" / f"{job.__name__}.sql").read_text("utf-8")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its length in characters."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by word 13-grams from the benchmark.

    `items_sha256` is the digest of the matched item IDs, sorted as strings and joined with commas.
    """
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report the removed spans."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        (size("removed") > 0).alias("has_repeats"),
        total_length("removed").alias("n_removed_chars"),
        col("removed").alias("removed_spans"),
    )


def is_held_out() -> Column:
    """Flag the third of document IDs whose labels are held out of training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in `data_dir`, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting examples."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and link count at a cosine threshold of 0.9, ignoring labels."""
    return cluster_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def training_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards with equal row counts, each preserving the corpus's mixture.

    `size` is the text's byte length plus a separator. Null text is checksummed as an empty string.
    Adding a shard redistributes rows across all shards, so `grown_shard` is always null.
    """
    content = coalesce("text", lit("")).cast("binary")
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shards
    ).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than `limit` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_prefix_tokens(
        docs, resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def compute_round_trip_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token `ids`, their count and both digests."""
    vocabulary_path = resolve_tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir)
    return encode_texts(docs, vocabulary_path, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("data", 256).alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return compute_round_trip_digests(docs, tokenizer_dir).drop("ids")


def archived_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, normalize the archives, and read the records back.

    Sizes and digests are computed from the payloads read back. A revisit record inherits them from
    the response record it references, and `refers_to` is that record's page ID.
    """
    archive_dir = store_dir or new_scratch_path(spark, "archives")
    streams = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{archive_dir}/streams"
    )
    seekable = warc.normalise_archives(streams, f"{archive_dir}/seekable")
    if corrupt_archive := seekable.where(col("error").isNotNull()).first():
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.error}")

    records = warc.read_records(warc.read_index(seekable)).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        coalesce("refers_to_record", "record_id").alias("holder"),
    )
    records = stage(records, "records")
    responses = records.where(col("record_type") == "response")
    revisits = records.where(col("record_type") == "revisit")
    payloads = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = skew_safe_join(
        revisits.select("page_id", "record_type", "holder"), payloads, ["holder"]
    )
    return append(responses, resolved).drop("holder")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to the more frequent spelling it is a variant of."""
    return group_spelling_variants(
        extract_words(read_corpus_table(spark, data_dir, "documents"))
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, top: int = 2000
) -> DataFrame:
    """Return the highest-scoring collocations of two to four words for each language."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"), top=top)


def source_mixture(
    spark: SparkSession, data_dir: str, epochs: float = 1.5, max_epochs: int = 2
) -> DataFrame:
    """Mix sources with cyclic weights 5, 2 and 1, and report the words `taken` per document."""
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        document_key().alias("document"),
        word_count("text").alias("size"),
    )
    doc_sizes = stage(doc_sizes, "sizes")
    weights = assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    mixed = mix_sources(
        doc_sizes, weights, epochs=epochs, max_epochs=max_epochs, keys=["document"]
    )
    sampled_words = (col("repeats") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )
