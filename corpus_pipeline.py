"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm import bpe
from rooftally.llm.decontamination import drop_contaminated
from rooftally.llm.line_dedup import remove_duplicate_blocks
from rooftally.llm.near_duplicates import drop_near_duplicates
from rooftally.llm.quality_rules import drop_low_quality
from rooftally.llm.queries import TOKENIZER_FILENAME
from rooftally.llm.tokenizing import resolve_tokenizer_path
from rooftally.plans.checkpoints import scratch_folder
from rooftally.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents left with no words as a result.

    ``n_chars`` is recomputed if present. Rows with a null text or id pass through unchanged.
    """
    deduplicated_df = remove_duplicate_blocks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``decoded`` text and ``n_tokens`` for each row. Null text yields no tokens."""
    return bpe.round_trip(docs, resolve_tokenizer_path(TOKENIZER_FILENAME)).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each result in the shared checkpoint directory for the next."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
