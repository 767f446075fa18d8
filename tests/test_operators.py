"""Test the custom operators against their native Spark or reference equivalents."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number, to_json, zeroifnull

from depositlens import open_tables
from depositlens.operators.graphs import find_chain_roots, connected_components
from depositlens.operators.joins import (
    join_many,
    left_join_many,
    skew_safe_join,
    join_aggregates_or_zero,
)
from depositlens.operators.matching import with_matching_names
from depositlens.operators.rows import create_literal_df
from depositlens.operators.snapshots import latest
from depositlens.operators.updates import (
    update_from_aggregates,
    update_from_name_match,
    update_where,
)
from depositlens.operators.windows import SlicedWindow
from tests.support.comparing import to_multiset, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys (one null) and nulls in the sort and value columns."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
        "nullif(pmod(hash(id), 40), 7) AS position",
        "id",
        "nullif(pmod(hash(id, 1), 4) - 1, 0) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_native_window(skewed, keys):
    sliced_window = SlicedWindow(skewed, keys, ["position", "id"])
    asc_window = Window.partitionBy(*keys).orderBy("position", "id")
    desc_window = Window.partitionBy(*keys).orderBy(desc("position"), desc("id"))
    cases = [
        (sliced_window.row_number(skewed, "x"), row_number().over(asc_window)),
        (
            sliced_window.row_number(skewed, "x", descending=True),
            row_number().over(desc_window),
        ),
        (
            sliced_window.running_sum(skewed, "value", "x"),
            F.sum(zeroifnull("value")).over(asc_window),
        ),
        (sliced_window.lag(skewed, "value", "x"), lag("value").over(asc_window)),
        (sliced_window.lead(skewed, "value", "x"), lead("value").over(asc_window)),
    ]
    for actual_df, native_expr in cases:
        assert to_multiset(actual_df) == to_multiset(
            skewed.withColumn("x", native_expr)
        )


def test_sliced_window_lag_skips_empty_slices(skewed):
    sparse_df = skewed.where("position IN (3, 30)")
    actual_df = SlicedWindow(skewed, ["key"], ["position", "id"]).lag(
        sparse_df, "id", "x"
    )
    native_expr = lag("id").over(Window.partitionBy("key").orderBy("position", "id"))
    assert to_multiset(actual_df) == to_multiset(sparse_df.withColumn("x", native_expr))


@pytest.mark.parametrize(
    ("join", "how"), [(join_many, "inner"), (left_join_many, "left")]
)
def test_salted_joins_match_native_joins(spark, skewed, join, how):
    left_df = create_literal_df(
        spark, ["key"], [("hot",), ("hot",), ("1",), ("absent",), (None,)]
    )
    right_df = skewed.select("key", "value")
    assert to_multiset(join(left_df, right_df, ["key"])) == to_multiset(
        left_df.join(right_df, "key", how)
    )


def test_null_join_keys_match_only_when_enabled(spark):
    df = create_literal_df(spark, ["key"], [("",), (None,)])
    lookup_df = create_literal_df(spark, ["key", "value"], [("", 1), (None, 2)])
    assert to_multiset(skew_safe_join(df, lookup_df, ["key"])) == to_multiset(
        [("", 1), (None, None)]
    )
    assert to_multiset(
        skew_safe_join(df, lookup_df, ["key"], match_nulls=True)
    ) == to_multiset([("", 1), (None, 2)])


def test_zero_fill_keeps_all_left_rows_and_drops_unmatched_facts(spark):
    left_df = create_literal_df(spark, ["key"], [("a",), ("a",), ("b",)])
    facts_df = create_literal_df(
        spark, ["key", "value"], [("a", 1), ("a", 2), ("c", 4)]
    )
    filled_df = join_aggregates_or_zero(
        left_df, facts_df, ["key"], {"total": F.sum("value")}
    )
    assert to_multiset(filled_df) == to_multiset([("a", 3), ("a", 3), ("b", 0)])


def test_update_where_assignments_use_original_values(spark):
    df = create_literal_df(spark, ["a", "b"], [(1, 2), (4, 3), (None, 5)])
    swapped_df = update_where(df, col("a") < col("b"), {"a": col("b"), "b": col("a")})
    assert collect_rows(swapped_df) == [(2, 1), (4, 3), (None, 5)]


def test_update_from_aggregates_zeroes_unmatched_rows_and_skips_excluded_rows(spark):
    target_df = create_literal_df(
        spark, ["key", "total"], [("a", 9), ("b", 9), ("c", 9)]
    )
    facts_df = create_literal_df(
        spark, ["key", "value"], [("a", 1), ("a", 2), ("c", 4)]
    )
    updated_df = update_from_aggregates(
        target_df, facts_df, ["key"], {"total": F.sum("value")}, col("key") != "c"
    )
    assert to_multiset(updated_df) == to_multiset([("a", 3), ("b", 0), ("c", 9)])


def test_latest_can_break_ties_by_sequence_column(spark):
    ledger_df = create_literal_df(
        spark, ["key", "txn_ts", "no", "balance"], [(1, 5, 1, 90), (1, 5, 2, 10)]
    )
    assert collect_rows(latest(ledger_df, ["key"])) == [(1, 5, 90)]
    assert collect_rows(latest(ledger_df, ["key"], ["txn_ts", "no", "balance"])) == [
        (1, 5, 2, 10)
    ]


@pytest.mark.parametrize("book", ["odd_book", "sample_book"])
def test_join_based_name_matching_equals_inline_matching(spark, request, book):
    tables = open_tables(spark, request.getfixturevalue(book))

    def collect_matches(max_inline):
        names_df = tables.types.select("type_name")
        matched_df = with_matching_names(
            tables.customers, "customer_name", names_df, max_inline
        )
        return to_multiset(
            matched_df.withColumn("matching_names", to_json("matching_names"))
        )

    assert collect_matches(max_inline=0) == collect_matches(max_inline=100)


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_connected_components_on_paths_cycles_stars_and_random_edges(spark):
    rng = Random(3)
    cycle_nodes = rng.sample(range(200, 260), 60)
    edges = [
        *pairwise(range(130)),
        *pairwise(cycle_nodes + cycle_nodes[:1]),
        *((399, leaf) for leaf in range(300, 399)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)),
        (700, 700),
        (701, 702),
        (702, 701),
    ]
    components_df = connected_components(
        create_literal_df(spark, ["one", "other"], [*edges, (703, None)])
    )
    assert to_multiset(components_df) == to_multiset(
        reference_connected_components(edges)
    )


def test_find_chain_roots_handles_any_chain_length(spark):
    nodes = Random(4).sample(range(1000), 140)
    chains = [nodes[:2], nodes[2:5], nodes[5:10], nodes[10:]]
    edges = [(child, parent) for chain in chains for parent, child in pairwise(chain)]
    expected = [
        (node, chain[0], depth)
        for chain in chains
        for depth, node in enumerate(chain)
        if depth
    ]
    assert to_multiset(
        find_chain_roots(create_literal_df(spark, ["node", "parent"], edges))
    ) == to_multiset(expected)


def test_find_chain_roots_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_chain_roots(
            create_literal_df(spark, ["node", "parent"], [(1, 2), (2, 3), (3, 1)])
        )


def test_update_from_name_match_uses_longest_match(spark):
    target_rows = [("State Ltd", 1), ("Ltd", 1), ("Other", 1), (None, 1), ("Ltd", -1)]
    facts_df = create_literal_df(
        spark, ["name", "x"], [("Ltd", 2), ("Ltd", 3), ("St_te Ltd", 7), (None, 9)]
    )
    target_df = create_literal_df(spark, ["label", "total"], target_rows)
    aggregations = {"total": F.sum("x")}
    updated_df = update_from_name_match(
        target_df, facts_df, "label", "name", aggregations, col("total") > 0
    )
    assert to_multiset(updated_df) == to_multiset(
        [("State Ltd", 7), ("Ltd", 5), ("Other", 0), (None, 0), ("Ltd", -1)]
    )
