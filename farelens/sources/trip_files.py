"""Parse headerless CSV files containing the 17 trip fields.

Parsing is permissive: a malformed line still produces a row. Fields are mapped by position and
extra fields are ignored. An empty or missing field, or an invalid number, becomes null without
affecting the rest of the row.

Files are read as text and split here, so batch reads, streams and audits share one parser. Spark's
CSV reader would skip lines of control characters, fail on lines with too many fields, and parse
"5d" or "Infinity" as numbers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import TRIP_FIELDS, rate_limit_options

# A field is quoted only if quotes enclose all of it. Embedded quotes are escaped by doubling.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_NUMBER_PATTERNS = {
    "int": r"\A *+[+-]?\d++ *+\z",
    "double": r"\A *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN) *+\z",
}


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read one trip per non-blank line of a file, directory or glob. Fail on a missing path."""
    return _parse_trips(spark.read.text(path))


def stream_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trips from the files that land in ``folder``, parsed as in ``read_trips``."""
    return _parse_trips(
        spark.readStream.options(**rate_limit_options(spark)).text(folder)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``line`` with its ``file_name``, including blank lines."""
    return spark.read.text(path).selectExpr("_metadata.file_name", "value AS line")


def is_blank_line() -> Column:
    """Check whether ``line`` is empty or all spaces. Tabs do not count as blank."""
    return F.ltrim("line") == ""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column and add the trip fields as typed columns.

    Also adds ``n_fields``, the line's field count, in which all extra fields count as one.
    """
    max_fields = len(TRIP_FIELDS) + 1
    terminated_line = F.concat("line", F.lit(","))
    raw_fields = F.slice(
        F.regexp_extract_all(
            terminated_line, F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
        ),
        1,
        max_fields,
    )
    fields = F.when(
        F.col("line").contains('"'), F.transform(raw_fields, _unquote)
    ).otherwise(F.split("line", ",", max_fields))
    # explode() blocks predicate pushdown, which would make later filters split the line again.
    split_df = lines_df.select("*", F.explode(F.array(fields)).alias("fields"))
    field_exprs = (
        _parse_field_sql(index, *field)
        for index, field in enumerate(TRIP_FIELDS.items())
    )
    return split_df.selectExpr("*", "size(fields) AS n_fields", *field_exprs).drop(
        "fields"
    )


def restore_uploads(lines_df: DataFrame, folder: str) -> None:
    """Write archived lines verbatim as trip files to ``folder``, which must not exist yet."""
    lines_df.select("line").write.text(folder)


def _parse_trips(text_df: DataFrame) -> DataFrame:
    lines_df = text_df.selectExpr("value AS line").filter(~is_blank_line())
    return parse_lines(lines_df).select(*TRIP_FIELDS)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
        field
    )


def _parse_field_sql(index: int, name: str, data_type: str) -> str:
    value_expr = f"get(fields, {index})"
    if data_type not in _NUMBER_PATTERNS:
        return f"nullif({value_expr}, '') AS {name}"
    is_number = f"{value_expr} RLIKE r'{_NUMBER_PATTERNS[data_type]}'"
    return f"CASE WHEN {is_number} THEN try_cast({value_expr} AS {data_type}) END AS {name}"
