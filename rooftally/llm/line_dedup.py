"""Line-level deduplication: align documents and remove blocks of lines that appear in an earlier one.

Each minimal block is mapped to the first document containing it, so a document's candidate pairs grow linearly with
its line count, however many documents share those lines. Only hashes are shuffled; the text is edited map-side.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.batches import map_batches
from rooftally.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    key_join_condition,
    select_keyed_texts,
)
from rooftally.llm.line_runs import RUN_SCHEMA, hash_runs
from rooftally.llm.patience import find_common_blocks, find_moved_blocks
from rooftally.plans.checkpoints import checkpoint, materialise_as_parquet
from rooftally.plans.joins import broadcast_if_small, lookup, salted_lookup
from rooftally.plans.shapes import unique_column_name

MIN_BLOCK_CHARS = 100

_PADDING = " \t\r\v\f"


def find_duplicate_lines(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return the key, ``removed`` line numbers and ``copied_from`` source ids of each document with duplicate blocks.

    A block is a run of consecutive lines that has at least ``min_block_chars`` characters or is the whole document.
    Every block found in an earlier document is marked for removal, however frequent its lines are; an isolated short
    boilerplate line is kept. Each document is aligned with the first document containing each of its minimal blocks.
    Alignment preserves line order, so each pair is also searched for moved or repeated blocks.

    Lines are split on line feeds and trimmed before comparison. Earlier means a smaller ``doc_id``, so the first
    document containing a line always keeps it. Rows with equal ids are not compared with each other, and rows with a
    null id or no text are skipped.
    """
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    doc_lines = (
        select_keyed_texts(docs)
        .filter("doc_id IS NOT NULL")
        .select(*KEY_COLUMNS, lines.alias("lines"))
    )
    hashed = doc_lines.selectExpr(
        *KEY_COLUMNS,
        "transform(lines, line -> xxhash64(line)) AS hashes",
        "transform(lines, line -> length(line)) AS chars",
    )
    min_chars = F.least(
        F.lit(min_block_chars),
        F.expr("aggregate(chars, 0, (total, more) -> total + more)"),
    )
    line_hashes = materialise_as_parquet(
        hashed.dropDuplicates(KEY_COLUMNS).withColumn("needed", min_chars)
    ).frame

    sources = line_hashes.selectExpr(
        "doc_id AS first_id", "text_hash AS first_hash", "hashes AS first_hashes"
    )
    pairs = salted_lookup(
        _find_candidate_pairs(line_hashes, min_block_chars),
        sources,
        ["first_id", "first_hash"],
        "inner",
    )
    aligned = map_batches(
        pairs.join(line_hashes.hint("merge"), KEY_COLUMNS),
        _align_pairs,
        f"{KEY_SCHEMA}, first_id long, line int",
    )
    return aligned.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("line")).alias("removed"),
        F.sort_array(F.collect_set("first_id")).alias("copied_from"),
    )


def remove_duplicate_blocks_with_stats(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` from ``text``, keeping every row.

    Adds or replaces ``n_lines_removed`` and ``copied_from``. Text without duplicates, including null text, is
    unchanged. A fully duplicated document is left with empty text.
    """
    edited, edit_col_name = _apply_line_removals(
        docs, find_duplicate_lines(docs, min_block_chars)
    )
    stats = {
        "n_lines_removed": F.zeroifnull(
            F.array_size(F.col(edit_col_name)["removed"])
        ).cast("long"),
        "copied_from": F.coalesce(F.col(edit_col_name)["copied_from"], F.array()),
    }
    return edited.withColumns(stats).drop(edit_col_name)


def remove_duplicate_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Like :func:`remove_duplicate_blocks_with_stats`, but add no columns and drop rows that removal leaves blank."""
    edited, edit_col_name = _apply_line_removals(
        docs, find_duplicate_lines(docs, min_block_chars)
    )
    return edited.filter(
        F.col(edit_col_name).isNull() | F.col("text").rlike(r"\S")
    ).drop(edit_col_name)


def _find_candidate_pairs(line_hashes: DataFrame, min_block_chars: int) -> DataFrame:
    runs = map_batches(line_hashes, partial(hash_runs, min_block_chars), RUN_SCHEMA)
    last_id = F.max(F.when(F.col("is_block"), F.col("doc_id")))
    run_stats = runs.groupBy("run").agg(
        F.min(F.struct(*KEY_COLUMNS)).alias("first"), last_id.alias("last_id")
    )
    shared_runs = run_stats.filter("first.doc_id < last_id").selectExpr(
        "run", "first.doc_id AS first_id", "first.text_hash AS first_hash"
    )
    duplicate_runs = lookup(
        runs.filter("is_block"), shared_runs, ["run"], "inner"
    ).filter("first_id < doc_id")
    return checkpoint(
        duplicate_runs.select(*KEY_COLUMNS, "first_id", "first_hash").distinct()
    )


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, line_numbers = [], []
        for row_idx, values in enumerate(
            zip(*batch.select(["first_hashes", "hashes", "chars", "needed"]).columns)
        ):
            source, target, line_lengths, min_chars = (
                value.as_py() for value in values
            )
            aligned_blocks = find_common_blocks(source, target)
            char_offsets = [0, *accumulate(line_lengths)]
            last_stop = 0
            for block in sorted(
                aligned_blocks + find_moved_blocks(source, target, aligned_blocks),
                key=lambda block: block.start,
            ):
                if (
                    block.stop > last_stop
                    and char_offsets[block.stop] - char_offsets[block.start]
                    >= min_chars
                ):
                    lines_to_remove = range(max(block.start, last_stop), block.stop)
                    last_stop = block.stop
                    row_indices += [row_idx] * len(lines_to_remove)
                    line_numbers += lines_to_remove
        pairs = batch.select([*KEY_COLUMNS, "first_id"]).take(
            pa.array(row_indices, pa.int32())
        )
        yield pairs.append_column("line", pa.array(line_numbers, pa.int32()))


def _apply_line_removals(
    docs: DataFrame, duplicate_lines: DataFrame
) -> tuple[DataFrame, str]:
    """Return the edited documents and the name of the struct column that records each document's removals."""
    edit_col_name = unique_column_name(docs, "_edit")
    edits = broadcast_if_small(
        materialise_as_parquet(
            duplicate_lines.select(F.struct("*").alias(edit_col_name))
        )
    )
    edit, text = F.col(edit_col_name), F.col("text")
    edited_text = F.when(edit.isNull(), text).otherwise(
        _remove_lines(text, edit["removed"])
    )
    return (
        docs.join(edits, key_join_condition(docs, edit), "left").withColumn(
            "text", edited_text
        ),
        edit_col_name,
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), filter_lines)[0], "\n"
    )
