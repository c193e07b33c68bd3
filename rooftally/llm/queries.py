"""Named queries over a directory containing the ``documents``, ``benchmark`` and ``labels`` tables.

Each query applies one operator to a full table and returns one row of metrics or digests per document.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm import bpe, chat, decontamination, sharding
from rooftally.llm.documents import text_or_empty
from rooftally.llm.line_dedup import remove_duplicate_blocks_with_stats
from rooftally.llm.near_duplicates import find_near_duplicate_groups
from rooftally.llm.quality_rules import build_quality_report
from rooftally.llm.site_quality import score_quality, train_quality
from rooftally.llm.token_files import read_token_files, write_token_files
from rooftally.llm.tokenizing import resolve_tokenizer_path
from rooftally.llm.toxicity import score_toxicity, train_toxicity
from rooftally.plans.checkpoints import scratch_folder
from rooftally.sources.tables import read_table

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 24


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram and summarise the matching benchmark items."""
    index = decontamination.write_index(read_table(spark, data_dir, "documents"))
    matches = decontamination.find_matches(
        index, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.compute_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, whether it fails the base length or repetition check, and its rule results."""
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return build_quality_report(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def site_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The table has no URLs, so ``source`` is used as host and ``lang`` as path."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, _read_training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model, F.col("source"), F.col("lang")).withColumn(
        "held_out", _is_holdout()
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token files, then read back each document's offset, length and checksum."""
    path = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs with a four-word shingle similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    ).drop("text_hash")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks already seen in earlier documents, returning the remaining text and the blocks' sources."""
    return remove_duplicate_blocks_with_stats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of similar byte size, keeping identical texts together."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(text_or_empty(F.col("text"))).alias("text_crc32"),
        sharding.text_group_key().alias("group"),
    )
    return sharding.assign_shards(
        sizes_df, NUM_SHARDS, F.col("group"), F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Parse formatted chat windows and hash each conversation's turns and the text selected by its loss mask.

    SHA-256 does not support partial aggregation, so unlike the formatter this audit collects each conversation
    into a single row.
    """
    turns = F.filter(
        chat.parse_turns(F.col("text")),
        lambda _, index: index >= F.col("n_repeated_turns"),
    )
    turn_texts = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join(
        chat.extract_loss_texts(F.col("text"), F.col("loss_spans")), ""
    )
    parsed_df = windows_df.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.struct(
            "first_turn", turn_texts.alias("turns"), loss_text.alias("loss")
        ).alias("part"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("chars"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "bigint(size(flatten(parts.turns))) AS n_turns",
        "sha2(array_join(flatten(parts.turns), ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "chars AS formatted_chars",
        "bigint(size(parts)) AS n_windows",
    )


def get_reference_sql(name: str) -> str:
    """Return a query's brute-force DuckDB reference SQL. Not every query has one."""
    return files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_holdout())
        .select("doc_id", F.col(label_col).alias("label"))
    )
