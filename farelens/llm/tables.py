"""Read corpus tables from a warehouse."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality (0 or 1)
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(f"{warehouse}/{name}.parquet")
