"""Document keys and helpers that let operators work on narrow rows and avoid shuffling the text."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from rooftally.plans.checkpoints import materialise_as_parquet
from rooftally.plans.joins import broadcast_if_small

# The text hash distinguishes rows with duplicate or null ids.
KEY_COLUMNS = ["doc_id", "text_hash"]
KEY_SCHEMA = "doc_id long, text_hash long"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty(F.col("text")).alias("text"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :data:`KEY_COLUMNS` and ``text``."""
    return select_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )


def text_or_empty(text: Column) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def key_join_condition(docs: DataFrame, key: DataFrame | Column) -> Column:
    """Build a null-safe join condition between documents and a DataFrame or struct with the :data:`KEY_COLUMNS`."""
    return docs["doc_id"].eqNullSafe(key["doc_id"]) & (
        F.xxhash64(text_or_empty(docs["text"])) == key["text_hash"]
    )


def exclude_by_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join documents against ``excluded`` on the :data:`KEY_COLUMNS`, preserving all columns."""
    keys = broadcast_if_small(materialise_as_parquet(excluded.select(*KEY_COLUMNS)))
    return docs.join(keys, key_join_condition(docs, keys), "left_anti")


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate the documents whose :data:`KEY_COLUMNS` occur more than once in ``keys``.

    Only those rows are aggregated. If duplicates differ in other columns, the row whose JSON sorts first is kept.
    """
    duplicate_keys = materialise_as_parquet(
        keys.groupBy(*KEY_COLUMNS).count().filter("count > 1").select(*KEY_COLUMNS)
    )
    if not duplicate_keys.rows:
        return docs
    join_keys = broadcast_if_small(duplicate_keys)
    row = F.struct("*")
    unique_docs, duplicate_docs = (
        docs.join(join_keys, key_join_condition(docs, join_keys), how)
        for how in ("left_anti", "left_semi")
    )
    keyed_rows = duplicate_docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), row.alias("row")
    )
    deduplicated = keyed_rows.groupBy(*KEY_COLUMNS).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def large_row_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for megabyte-sized rows that keeps row groups small enough to read and split cheaply."""
    options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 4,
        "parquet.enable.dictionary": False,
    }
    return df.write.options(**options)
