"""Positional inverted index with exact phrase and proximity search.

Uses only DataFrame operations. Each posting is a row of three numbers, and posting lists are never
collected, so there is no limit on term frequency. A search joins only the posting lists of each
phrase's rarest terms. Subtracting a term's offset in the phrase from its positions gives candidate
start positions, which are intersected across terms. The few remaining candidates are then verified
against the document text, which also eliminates false positives from hash collisions.

Postings are partitioned by term group and stored alongside term counts and document lengths. A
search selects posting lists by term count, then scans only the partitions that contain them, once.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from depositlens.llm.documents import select_keyed_texts, join_texts
from depositlens.llm.staging import broadcast_if_small, sparse_lookup, stage
from depositlens.operators.joins import skew_safe_join
from depositlens.operators.rows import collect_distinct_values
from depositlens.sources.scratch import new_scratch_path

# Matches runs of ASCII digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PART_SCHEMAS = {
    "postings": "term int, document long, position int, term_group int",
    "terms": "term int, term_group int, count long",
    "lengths": "document long, n_words long",
}


def tokenize_words(text_col: str) -> Column:
    """Tokenize a text column into words, lowercasing A-Z. Null text yields an empty array."""
    lowercased = translate(
        coalesce(text_col, lit("")), ascii_uppercase, ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index with `postings` for every word in `docs`.

    `terms` holds the `count` of each term, and `lengths` holds `n_words` for each `document` that has
    at least one word.
    """

    docs: DataFrame
    postings: DataFrame
    terms: DataFrame
    lengths: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, term_groups: int = 64
    ) -> PositionalIndex:
        """Write the index to a new directory (a scratch path by default) without shuffling postings.

        Each task sorts its postings into `term_groups` partitions. A single group avoids that sort, and
        suits an index that is searched only once for terms spread across the vocabulary.
        """
        spark = docs.sparkSession
        path = path or new_scratch_path(docs.sparkSession, "index")
        words = posexplode(tokenize_words("text")).alias("position", "word")
        tokens = select_keyed_texts(docs).select("document", words)
        postings = tokens.select(F.hash("word").alias("term"), "document", "position")
        if term_groups == 1:
            postings.write.parquet(f"{path}/postings/term_group=0")
        else:
            grouped = postings.withColumn("term_group", pmod("term", term_groups))
            grouped.write.partitionBy("term_group").parquet(f"{path}/postings")
        postings = _read_part(spark, path, "postings")
        postings.groupBy("term", "term_group").count().write.parquet(f"{path}/terms")
        n_words = (F.max("position").cast("long") + 1).alias("n_words")
        postings.groupBy("document").agg(n_words).write.parquet(f"{path}/lengths")
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Load an index previously written by `build` for the same documents."""
        return cls(
            docs,
            *(_read_part(docs.sparkSession, path, table) for table in _PART_SCHEMAS),
        )

    def search(self, phrases: DataFrame, *, slop: int = 0, lists: int = 3) -> DataFrame:
        """Find every occurrence of each `phrase`, an array of words as produced by `tokenize_words`.

        The words must appear in order, with at most `slop` intervening words in total. Returns
        `document`, `doc_id`, `phrase` and the shortest zero-based word range [`start`, `end`) for each
        start position. Duplicate phrases and rows are reported once, and null or empty phrases never
        match. `lists`, the number of posting lists to intersect, affects only performance.
        """
        if slop < 0 or lists < 1:
            raise ValueError("slop must be at least 0 and lists at least 1")
        distinct_phrases = (
            phrases.select("phrase").distinct().withColumn("key", xxhash64("phrase"))
        )
        distinct_phrases = stage(distinct_phrases, "phrases")
        candidates = self._intersect(
            self._rarest_terms(distinct_phrases, lists), lists, slop
        )

        starts = candidates.groupBy("document", "key").agg(
            collect_set("start").alias("starts")
        )
        candidate_phrases = collect_list(struct("phrase", "starts")).alias("suspected")
        candidate_docs = (
            skew_safe_join(starts, distinct_phrases, ["key"], "inner")
            .groupBy("document")
            .agg(candidate_phrases)
        )
        return (
            join_texts(candidate_docs, self.docs)
            .select(
                "document", "doc_id", "suspected", tokenize_words("text").alias("words")
            )
            .select("document", "doc_id", "words", inline("suspected"))
            .withColumn("start", explode("starts"))
            .select(
                "document", "doc_id", "phrase", "start", _match_end(slop).alias("end")
            )
            .where(col("end").isNotNull())
        )

    def _rarest_terms(self, phrases: DataFrame, lists: int) -> DataFrame:
        """Return `term<n>` and `offset<n>` of the rarest terms for each phrase `key`.

        Phrases containing a term that is not in the index are dropped.
        """
        terms = phrases.select("key", posexplode("phrase").alias("offset", "word"))
        terms = terms.withColumn("term", F.hash("word"))
        term_counts = skew_safe_join(terms, self.terms, ["term"])
        term_structs = collect_list(struct("count", "offset", "term", "term_group"))
        terms_by_count = sort_array(term_structs).alias("terms")
        ranked = (
            term_counts.groupBy("key")
            .agg(terms_by_count)
            .where(col("terms")[0]["count"] > 0)
        )
        rarest_cols = (
            element_at("terms", least(lit(n + 1), size("terms")))[field].alias(
                f"{field}{n}"
            )
            for n in range(lists)
            for field in ("term", "offset")
        )
        lookup_terms = F.slice("terms", 1, lists).alias("wanted")
        return stage(ranked.select("key", *rarest_cols, lookup_terms), "rarest-terms")

    def _read_lists(self, terms: DataFrame) -> DataFrame:
        """Read the postings for the given terms, pruning the partitions of other term groups."""
        terms = stage(terms.select("term", "term_group").distinct(), "wanted-terms")
        pruned_postings = self.postings.where(
            col("term_group").isin(collect_distinct_values(terms, "term_group"))
        )
        term_postings = sparse_lookup(
            pruned_postings.drop("term_group"), terms.select("term"), "term", "inner"
        )
        return stage(term_postings, "lists")

    def _intersect(self, rarest_terms: DataFrame, lists: int, slop: int) -> DataFrame:
        """Intersect each phrase's selected posting lists into (`key`, `document`, `start`) candidates."""
        postings = self._read_lists(rarest_terms.select(inline("wanted")))
        if slop:
            # Shift each position back by 0 to `slop` to allow for intervening words before the term.
            shifted_positions = sequence(col("position") - slop, col("position"))
            postings = postings.withColumn("position", explode(shifted_positions))
        anchor_terms = broadcast_if_small(
            rarest_terms.drop("wanted").withColumnRenamed("term0", "term")
        )
        candidates = skew_safe_join(postings, anchor_terms, ["term"], "inner").where(
            "position >= offset0"
        )
        candidates = candidates.withColumn("start", col("position") - col("offset0"))
        for n in range(1, lists):
            terms = broadcast_if_small(
                rarest_terms.select(col(f"term{n}").alias("term")).distinct()
            )
            term_postings = skew_safe_join(postings, terms, ["term"], "left_semi")
            join_keys = {
                "term": col(f"term{n}"),
                "position": col("start") + col(f"offset{n}"),
            }
            candidates = candidates.withColumns(join_keys).join(
                term_postings, term_postings.columns, "left_semi"
            )
        return candidates.select("key", "document", "start")


def _read_part(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(_PART_SCHEMAS[table]).parquet(f"{path}/{table}")


def _match_end(slop: int) -> Column:
    """Return the exclusive end position if `phrase` matches `words` at `start`, otherwise null."""
    phrase = col("phrase")
    start = col("start")
    length = size("phrase")
    window = F.slice("words", start + 1, length + slop)
    if not slop:
        return when(window == phrase, start + length)

    def advance(state: Column, word: Column) -> Column:
        n_matched = state["found"] + (word == get(phrase, state["found"])).cast("int")
        next_state = struct(n_matched.alias("found"), (state["end"] + 1).alias("end"))
        return when(state["found"] < length, next_state).otherwise(state)

    def finish(state: Column) -> Column:
        return when(
            (state["found"] == length) & (get(window, 0) == phrase[0]), state["end"]
        )

    initial_state = struct(lit(0).alias("found"), start.alias("end"))
    return aggregate(window, initial_state, advance, finish)
