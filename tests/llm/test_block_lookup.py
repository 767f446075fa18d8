"""Tests that block lookup matches a naive lookup and shuffles a hot key only once per block."""

from random import Random

import numpy as np
import pyarrow.compute as pc

from depositlens.llm.block_lookup import map_with_lookup
from depositlens.llm.workers import to_list_array, from_list_array
from tests.support.comparing import collect_rows
from tests.support.metrics import measure_job


def lookup_even_key_squares(spark, key_lists, block_bytes):
    """Return each list's index (`row`), looked-up `squares`, and block row count (`rows`)."""

    def map_block(block, lookup_rows):
        keys, offsets = from_list_array(block["keys"])
        assert sorted(lookup_rows["key"].to_pylist()) == sorted({*keys[keys % 2 == 0]})
        squares = (
            lookup_rows["square"]
            .take(pc.index_in(keys, lookup_rows["key"]))
            .combine_chunks()
        )
        block_sizes = np.full(len(block), len(block))
        return {
            "row": block["row"],
            "squares": to_list_array(squares, offsets),
            "rows": block_sizes,
        }

    return map_with_lookup(
        spark.createDataFrame(
            [*enumerate(key_lists)], "row long, keys array<long>"
        ).coalesce(2),
        spark.range(0, 100, 2).selectExpr("id AS key", "id * id AS square"),
        ["key"],
        lambda block: {"key": block["keys"].flatten()},
        map_block,
        "row long, squares array<long>, rows long",
        block_bytes,
    )


def test_each_block_receives_exactly_its_matching_lookup_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(1)
    key_lists = [rng.choices(range(100), k=10) for _ in range(300)] + [[1] * 10] * 50
    key_lists += [[], None, [2] * 5000]
    actual = sorted(
        collect_rows(lookup_even_key_squares(spark, key_lists, block_bytes=1000))
    )
    assert [squares for _, squares, _ in actual] == [
        [None if key % 2 else key * key for key in keys or []] for keys in key_lists
    ]
    assert 7 < max(block_size for *_, block_size in actual) <= 25


def test_hot_key_is_not_shuffled_per_occurrence(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_lists = [[4] * 990 + [*range(10)]] * 100
    assert (
        measure_job(
            spark, lambda: lookup_even_key_squares(spark, key_lists, 100_000)
        ).shuffled
        < 1000
    )


def test_empty_input_returns_no_rows(spark):
    assert lookup_even_key_squares(spark, [], 1000).count() == 0
