"""Column expressions and joins shared by the corpus operators. All run entirely in the JVM."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Derive = Callable[[Column], Mapping[str, Column]]


def column(name: str) -> Column:
    """Return a top-level column by name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def valid_utf8_text(name: str) -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD.

    Spark accepts invalid UTF-8, but Python does not.
    """
    return F.make_valid_utf8(text_or_empty(name))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that sorts documents by id (nulls last), then by text hash.

    Rows with the same id and text share a key and are treated as duplicates of one document.
    """
    doc_id = column(id_col).cast("long")
    return F.struct(
        doc_id.isNull().alias("unnumbered"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("digest"),
    )


def constant_array(values: Iterable[int | float | bool], element_type: str) -> Column:
    """Build a lookup array from a single literal. ``F.lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even with repeated or nested references."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(df: DataFrame, value: Column, derive: Derive) -> DataFrame:
    """Add the columns that ``derive`` builds from a single expensive ``value`` expression."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, derive: Derive
) -> DataFrame:
    """Left join ``lookup_df`` on ``join_key`` and add the columns ``derive`` builds from the match.

    ``lookup_df`` must have a unique ``key`` column. ``derive`` receives the other columns as a
    struct, which is null for unmatched rows. For skewed join keys, see ``lookups``.
    """
    key_col = unique_column_name(df, "key")
    values_col = unique_column_name(df, "facts")
    values = F.struct(*(name for name in lookup_df.columns if name != "key"))
    packed_df = lookup_df.select(F.col("key").alias(key_col), values.alias(values_col))
    joined_df = df.join(packed_df, join_key == F.col(key_col), "left")
    return joined_df.withColumns(dict(derive(F.col(values_col)))).drop(
        key_col, values_col
    )
