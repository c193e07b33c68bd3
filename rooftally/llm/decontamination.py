"""Benchmark decontamination of training documents using a positional inverted index.

The index is partitioned by document: every few megabytes of text become one segment with its own posting lists.
Very frequent terms are therefore spread across all segments without skew, and neither indexing nor searching
shuffles postings. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftally.llm.arrays import to_single_list_array
from rooftally.llm.batches import map_batches, split_text_batches
from rooftally.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    large_row_writer,
    text_or_empty,
    exclude_by_key,
)
from rooftally.llm.postings import Phrases, Segment
from rooftally.plans.checkpoints import (
    scratch_folder,
    materialise,
    materialise_as_parquet,
)
from rooftally.plans.joins import lookup
from rooftally.plans.running import exclusive_running_totals
from rooftally.plans.shapes import union_by_name

NGRAM_SIZE = 13
BLOCK_BYTES = 2 << 20

_INDEX_SCHEMA = (
    "doc_id array<long>, text_hash array<long>, n_words array<long>, "
    "terms array<string>, counts array<int>, positions binary"
)
_MATCH_SCHEMA = f"{KEY_SCHEMA}, item_id string, start long, end long"


def write_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Build the inverted index, write it to a new path (a scratch folder by default) and return the stored index."""
    path = path or scratch_folder(docs.sparkSession, "postings")
    large_row_writer(
        map_batches(select_keyed_texts(docs), _build_inverted_index, _INDEX_SCHEMA)
    ).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored index so that more benchmarks can be checked without rescanning the corpus."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every occurrence of an n-gram of ``window`` words from a benchmark item ``(item_id, text)``.

    Returns ``doc_id``, ``text_hash``, ``item_id`` as a string, and word positions ``start`` and ``end`` (exclusive).
    A match may contain up to ``slop`` extra words. An item shorter than ``window`` is treated as a single n-gram,
    and an item with no words matches nothing. Duplicate documents and items produce duplicate matches.

    The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item. Each block scans the whole index.
    """
    if window < 1 or slop < 0:
        raise ValueError("the window must be positive and the slop not negative")
    sc = index.sparkSession.sparkContext
    return union_by_name(
        map_batches(
            index,
            partial(_search_index, sc.broadcast(block), window, slop),
            _MATCH_SCHEMA,
        )
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )


def compute_contamination(
    index: DataFrame, matches: DataFrame, min_hit_percent: int = 5
) -> DataFrame:
    """Compute contamination statistics for each indexed document, including those with null or duplicate ids.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by any match), the sorted distinct
    ``item_ids`` and ``contaminated``, which is true if ``n_hit`` is positive and at least ``min_hit_percent`` of
    ``n_words``. Null or empty text is never contaminated. Items with a null id count towards ``n_hit`` but are
    omitted from ``item_ids``.
    """
    preceding_matches = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_hit = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_matches)),
        F.lit(0),
    )
    hits = (
        matches.distinct()
        .withColumn("newly_hit", newly_hit)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    documents = index.select(F.inline(F.arrays_zip(*KEY_COLUMNS, "n_words")))
    n_hit = F.zeroifnull("n_hit")
    return lookup(documents, hits, KEY_COLUMNS).select(
        *KEY_COLUMNS,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE, slop: int = 0
) -> DataFrame:
    """Drop rows flagged by :func:`compute_contamination`, preserving all columns. An empty benchmark drops nothing."""
    index = write_index(docs)
    return exclude_by_key(
        docs,
        compute_contamination(
            index, find_matches(index, benchmark, window, slop)
        ).filter("contaminated"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = materialise(
        benchmark.select(
            F.col("item_id").cast("string"), text_or_empty(F.col("text"))
        ).toDF("item_id", "text")
    )
    if items.size <= block_bytes:
        yield items.frame.toArrow()
        return
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8
    with_offsets = exclusive_running_totals(
        items.frame, [], ["item_id", "text"], {"offset": item_bytes}
    )
    blocks = materialise_as_parquet(
        with_offsets.withColumn("block", F.floor(F.col("offset") / block_bytes)),
        ids=F.collect_set("block"),
    )
    for block in blocks.figures["ids"]:
        yield blocks.frame.filter(F.col("block") == block).select(
            "item_id", "text"
        ).toArrow()


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        segment = Segment.of(batch["text"])
        arrays = {
            **{name: batch[name] for name in KEY_COLUMNS},
            "n_words": segment.lengths,
            "terms": segment.terms,
            "counts": segment.counts.astype(np.int32),
        }
        columns = {
            name: to_single_list_array(values) for name, values in arrays.items()
        }
        yield pa.record_batch({**columns, "positions": [segment.positions.tobytes()]})


def _search_index(
    block: Broadcast, window: int, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, texts = (column.combine_chunks() for column in block.value.columns)
    phrases = Phrases.windows_of(texts, window)
    for batch in batches:
        for doc_ids, text_hashes, lengths, terms, counts, packed_positions in zip(
            *batch.columns
        ):
            positions = np.frombuffer(packed_positions.as_buffer(), "<u4")
            segment = Segment(
                lengths.values.to_numpy(),
                terms.values,
                counts.values.to_numpy(),
                positions,
            )
            for doc_idx, item_idx, start, end in segment.search(phrases, slop):
                match_columns = [
                    doc_ids.values.take(doc_idx),
                    text_hashes.values.take(doc_idx),
                    item_ids.take(item_idx),
                    start,
                    end,
                ]
                yield pa.record_batch(
                    match_columns, names=[*KEY_COLUMNS, "item_id", "start", "end"]
                )
