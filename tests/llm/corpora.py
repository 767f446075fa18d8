"""Helpers for small test corpora, and pure-Python reference implementations. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from depositlens.llm.jobs import load_reference_sql
from depositlens.sources.tables import table_path
from tests.support.comparing import assert_same_table

SCHEMAS = {
    "documents": "doc_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, toxic int",
}

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "bucket count document key node position rank root row slice start term toxic".split()


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from the rows, using the schema of the named corpus table."""
    return spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, and a map that can't be hashed or sorted."""
    extra_columns = (
        lit("extra").alias(name) for name in [*_CONFLICTING_COLUMNS, "with.dot"]
    )
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("payload"))


def write_corpus(spark: SparkSession, data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as Parquet with the conflicting columns added, and return the directory."""
    for name, rows in tables.items():
        with_conflicting_columns(table(spark, name, rows)).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def assert_matches_sql(spark: SparkSession, job: Callable, data_dir: str) -> None:
    """Assert that the job's output matches its reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        assert_same_table(
            job(spark, data_dir),
            connection.sql(load_reference_sql(job)).to_arrow_table(),
        )


def generate_random_words(rng: Random, count: int) -> list[str]:
    """Generate random six-letter words that are unlikely to collide."""
    return ["".join(rng.choices("abcdefghiklmnoprstué", k=6)) for _ in range(count)]


def edited(rng: Random, words: Sequence[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` of them replaced by random words."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        generate_random_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def plain_words(text: str | None) -> list[bytes]:
    """Tokenise on ASCII whitespace, lowercasing only A to Z."""
    return re.findall(rb"\S+", (text or "").encode().lower())


def reference_shingles(words: Sequence[bytes], length: int) -> set[tuple]:
    """Return the shingles of `length` words, or one shingle of all words if there are fewer."""
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return {tuple(words[start : start + length]) for start in starts}


def are_similar(left: set, right: set) -> bool:
    """Return whether the Jaccard similarity is at least 0.8."""
    return bool(left) and 5 * len(left & right) >= 4 * len(left | right)


def reference_connected_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Label each item with the lowest index in its connected component, checking all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
