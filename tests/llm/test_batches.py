"""Tests for the size limits on Arrow batches passed to Python."""

import pyarrow as pa
import pytest

from rooftally.llm.batches import (
    BATCH_BYTES,
    MAX_BATCH_BYTES,
    map_batches,
    split_text_batches,
)

ROWS, ROW_BYTES = 200, 100_000


@pytest.mark.parametrize("chosen", [None, 1 << 20])
def test_map_batches_limits_batch_size_and_respects_session_override(spark, chosen):
    def count_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)]})

    session = spark.newSession()
    if chosen:
        session.conf.set(MAX_BATCH_BYTES, str(chosen))
    texts = session.range(ROWS, numPartitions=1).selectExpr(
        f"repeat('x', {ROW_BYTES}) AS text"
    )
    row_counts = [
        batch.rows for batch in map_batches(texts, count_rows, "rows long").collect()
    ]
    assert sum(row_counts) == ROWS
    assert max(row_counts) == (chosen or BATCH_BYTES) // ROW_BYTES + 1


def test_split_text_batches_preserves_texts_and_order():
    batch = pa.record_batch({"text": ["ab", None, "cd", "much too long", "", "e"]})
    slices = [part["text"].to_pylist() for part in split_text_batches([batch], 4)]
    assert slices == [["ab", None, "cd"], ["much too long"], ["", "e"]]
