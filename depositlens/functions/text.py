"""String helpers for labels, name matching and code normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    like,
    lit,
    replace,
    rtrim,
    translate,
)

from depositlens.functions.columns import ColumnLike, as_column


def label(*parts: ColumnLike) -> Column:
    """Concatenate the parts as strings, skipping nulls."""
    return concat_ws("", *(as_column(part).cast("string") for part in parts))


def like_name(text: ColumnLike, name: ColumnLike) -> Column:
    """Check whether `name` matches anywhere in `text`; null if either is null.

    In `name`, `%` and `_` are SQL LIKE wildcards. All other characters match literally.
    """
    escaped = replace(name, lit("\\"), lit("\\\\"))
    return like(text, concat(lit("%"), escaped, lit("%")))


def loose_code(code: ColumnLike) -> Column:
    """Normalize a code by trimming trailing spaces and uppercasing ASCII letters only."""
    return translate(rtrim(code), ascii_lowercase, ascii_uppercase)
