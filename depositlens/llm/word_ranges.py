"""Half-open ranges [`start`, `end`) of word positions within a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each `document`'s overlapping or adjacent ranges into a sorted, disjoint `ranges` array.

    A document has at most a few ranges per word, so group size is bounded by document length.
    """
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("reached", prev_max_end)
        .groupBy("document")
        .agg(
            _find_gaps().alias("gaps"),
            F.min("start").alias("first"),
            F.max("end").alias("last"),
        )
        .withColumn("start", concat(array("first"), "gaps.start"))
        .withColumn("end", concat("gaps.reached", array("last")))
        .select("document", arrays_zip("start", "end").alias("ranges"))
    )


def total_length(ranges_col: str) -> Column:
    """Return the number of positions covered by an array of disjoint ranges."""
    return aggregate(
        ranges_col, lit(0).cast("long"), lambda acc, r: acc + r["end"] - r["start"]
    )


def _find_gaps() -> Column:
    """Collect the gaps where a range starts after `reached`, the maximum end of earlier ranges."""
    gap = when(col("start") > col("reached"), struct("reached", "start"))
    return sort_array(collect_list(gap))
