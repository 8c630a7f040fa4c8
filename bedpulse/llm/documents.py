"""Corpus tables and the edge-case conventions shared by all operators.

A document is identified by its `doc_id` and text. Rows that match on both are duplicate rows of one
document and get the same result; rows with different texts are different documents, even if their
ids are equal or null. When one document must be chosen, the smallest id takes priority, with nulls
last and ties broken by text hash. Null text is treated as empty, and invalid UTF-8 as U+FFFD.
Operators read only the columns they name. Those that add columns overwrite existing columns of the
same name, and filters pass all columns through unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.llm.tasks import store
from bedpulse.operators.parsing import repartition_small_scan
from bedpulse.scratch import Counted
from bedpulse.sources.tables import table_location

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Broadcast up to this many document keys (about 30 MB as a hash table) to avoid shuffling the
# texts. Larger key tables use a shuffle join.
BROADCAST_KEYS = 500_000

_SAMPLE_BUCKETS = 1 << 52


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from a directory that stores each table as `<name>.parquet`."""
    return repartition_small_scan(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_location(data_dir, name))
    )


def sanitize_text(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def held_out(num_folds: int) -> Column:
    """Flag documents held out from training: one in `num_folds`, plus any with a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def document_key() -> list[Column]:
    """Return the composite key (`doc_id`, `text_key`) used in tables that omit the text."""
    return [F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key")]


def dedup_sort_key(*extra_columns: str) -> Column:
    """Build the sort key for deduplication; the document to keep sorts first."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key", *extra_columns
    )


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most `max_rows` distinct rows by hashing `key`."""
    bucket = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_BUCKETS))
    fraction = min(1, 2 * max_rows / max(rows.count(), 1))
    sampled_df = rows.where(bucket < int(fraction * _SAMPLE_BUCKETS)).distinct()
    return sampled_df.orderBy(bucket, *rows.columns).limit(max_rows)


def join_on_document_key(documents: DataFrame, keys: Counted, how: str) -> DataFrame:
    """Join documents to a stored table with a `document_key` and at most a few numeric columns."""
    keys_df = F.broadcast(keys.rows) if keys.size <= BROADCAST_KEYS else keys.rows
    same_id = documents["doc_id"].eqNullSafe(keys_df["doc_id"])
    return documents.join(
        keys_df, same_id & (F.xxhash64(documents["text"]) == keys_df.text_key), how
    )


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per `kept` document, given `decisions` with one row per input row."""
    changes = store(
        decisions.groupBy("doc_id", "text_key", "kept")
        .count()
        .where("NOT kept OR count > 1"),
        "dropped",
        repeated=F.count_if("kept"),
    )
    unchanged_df = join_on_document_key(documents, changes, "anti")
    if not changes.figures["repeated"]:
        return unchanged_df
    duplicates_df = join_on_document_key(
        documents, changes.reshaped(changes.rows.where("kept")), "semi"
    )
    return unchanged_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))
