"""Read and write result tables as CSV with a header, ensuring a lossless round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The CSV reader parses any value equal to nullValue as null. Using a Unicode non-character
# distinguishes a quoted empty string from an empty field, which is always read as null.
_NULL_MARKER = "\uffff"


def write_results(rows: DataFrame, results_folder: str, name: str) -> None:
    """Export ``rows`` as the table ``name``, overwriting only that table's previous export."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(f"{results_folder}/{name}")


def read_results(
    spark: SparkSession, results_folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read back a table exported by ``write_results``."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_MARKER
    )
    return reader.csv(f"{results_folder}/{name}")
