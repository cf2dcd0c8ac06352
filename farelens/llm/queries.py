"""Predefined reports, each applying one corpus operator to a full warehouse table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import (
    bpe,
    decontamination,
    html_extraction,
    line_dedup,
    near_duplicates,
    quality,
    secret_scan,
    sharding,
    substring_dedup,
    top_k,
)
from farelens.llm.tables import read_table
from farelens.runtime import new_scratch_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SHARDS = 8
NEIGHBOURS = 5
QUERY_SPACING = 50


def benchmark_contamination(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each document's contamination flag, benchmark matches and highest similarity."""
    flagged_df = decontamination.flag_contamination(
        _read_document_texts(spark, warehouse),
        read_table(spark, warehouse, "benchmark"),
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        F.to_json("matches").alias("matches"),
    )


def secret_findings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the secrets found in each document.

    The counts and digest cover the base rules only; ``spans`` also includes the model's findings.
    """
    documents = _read_document_texts(spark, warehouse)
    model = secret_scan.train_markov_ratio(
        secret_scan.generate_training_samples(documents)
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return secret_scan.scan_secrets(documents, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = near_duplicates.near_duplicate_groups(
        _read_document_texts(spark, warehouse)
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode_and_decode(
        _read_document_texts(spark, warehouse), load_default_tokenizer()
    )
    return encoded_df.select("doc_id", *token_digests())


def shard_assignment(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign documents to shards balanced by bytes; ``slot`` is the position within the shard."""
    documents = _read_document_texts(spark, warehouse)
    slot_map_path = new_scratch_path(spark, "slot-maps")
    sharding.save_slot_map(
        spark, sharding.plan_shards(documents, SHARDS), slot_map_path
    )
    slot_map = sharding.load_slot_map(spark, slot_map_path)
    sized_df = documents.withColumns(
        {
            "size": sharding.record_size("text"),
            "text_crc32": F.crc32(F.coalesce("text", F.lit(""))),
        }
    )
    return sharding.assign_shards(sized_df, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def deduplicated_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's text with previously seen lines removed, and the number removed."""
    return line_dedup.dedup_lines(_read_document_texts(spark, warehouse))


def quality_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each document's quality score, predicted label and holdout flag."""
    scored_df = quality.score_quality(
        _read_document_texts(spark, warehouse),
        train_warehouse_quality_model(spark, warehouse),
    )
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    extracted_df = html_extraction.extract_main_text(
        read_table(spark, warehouse, "pages")
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_spans(spark: SparkSession, warehouse: str) -> DataFrame:
    """Remove spans seen in earlier documents; report word counts and a digest of the kept text."""
    return substring_dedup.remove_repeated_spans(
        _read_document_texts(spark, warehouse)
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantised inner product."""
    vectors_df = read_table(spark, warehouse, "embeddings").select(
        "vec_id", top_k.quantise(F.col("embedding")).alias("vector")
    )
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return top_k.top_k_search(queries_df, vectors_df, NEIGHBOURS)


def train_warehouse_quality_model(
    spark: SparkSession, warehouse: str
) -> quality.QualityModel:
    """Train the quality classifier on a warehouse's labels, excluding the 25% holdout set."""
    train_labels_df = read_table(spark, warehouse, "labels").filter(~_is_held_out())
    return quality.train_quality_model(
        _read_document_texts(spark, warehouse), train_labels_df
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY}.")
    return bpe.Tokenizer.from_rank_file(os.path.join(tokenizer_dir, VOCABULARY))


def token_digests() -> list[Column]:
    """Return token count and digest columns that summarise the output of ``encode_and_decode``."""
    token_ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _read_document_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
