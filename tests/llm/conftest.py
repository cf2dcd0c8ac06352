import pytest

from farelens.runtime import create_local_dataframe

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_facts",
    "_value",
    "id",
    "_id",
    "_lane",
    "document",
    "count",
    "a.b",
)
# Output columns that an operator must overwrite if they already exist.
STALE_COLUMNS = (
    "text",
    "matches",
    "secrets",
    "token_ids",
    "shard",
    "n_removed",
    "score",
    "fingerprint",
)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a multi-partition DataFrame from tuples."""

    def create_df(rows, schema):
        names = [field.split()[0] for field in schema.split(", ")]
        return create_local_dataframe(
            spark, [dict(zip(names, row)) for row in rows], schema
        ).repartition(3)

    return create_df


@pytest.fixture
def corpus(frame):
    """Return a factory for (id, text) DataFrames with extra columns that expose name collisions."""

    def create_corpus(rows, schema="doc_id long, text string"):
        df = frame(rows, schema)
        extra_cols = (
            name
            for name in (*CONFLICTING_COLUMNS, *STALE_COLUMNS)
            if name not in df.columns
        )
        return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_cols))

    return create_corpus


@pytest.fixture
def collected():
    """Return a helper that collects sorted rows and checks ``CONFLICTING_COLUMNS`` are intact."""

    def collect(df, order="doc_id"):
        assert len(set(df.columns)) == len(df.columns)
        rows = df.collect()
        assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
        return sorted(
            rows, key=lambda row: (row[order] is None, row[order] or 0, repr(row))
        )

    return collect
