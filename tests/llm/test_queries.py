"""Test the named queries on the sample tables against reference SQL, pure Python or held-out labels."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from rooftally.llm import queries
from rooftally.llm.chat import Budget, format_windows
from rooftally.sources.tables import read_table, table_path
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.test_quality_rules import COUNT_COLUMNS, counts


def table(data_dir, name):
    return pd.read_parquet(table_path(data_dir, name))


def texts(data_dir):
    return sorted(
        table(data_dir, "documents")[["doc_id", "text"]].itertuples(
            index=False, name=None
        )
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicate_components]
)
def test_query_matches_reference_sql(spark, small_market, query):
    assert_matches_sql(
        query(spark, small_market),
        queries.get_reference_sql(query.__name__),
        small_market,
    )


def test_quality_report_matches_reference_counts_and_labels(spark, market):
    report = queries.quality_rule_report(spark, market).toPandas()
    assert_rows_equal(
        report[["doc_id", *COUNT_COLUMNS]].values.tolist(),
        [(doc_id, *counts(text)) for doc_id, text in texts(market)],
    )
    assert not (report.base_failed & report.kept).any()
    labeled = report[~report.base_failed].merge(table(market, "labels"))
    assert (labeled.kept == labeled.quality).mean() > 0.98


def test_quality_accuracy_on_held_out_data(spark, market):
    scored = (
        queries.site_quality_scores(spark, market)
        .where("held_out")
        .toPandas()
        .merge(table(market, "labels"))
    )
    assert (scored.kept == scored.quality).mean() > 0.95


def test_toxicity_metrics_on_held_out_data(spark, large_market):
    scored = (
        queries.toxicity_scores(spark, large_market)
        .where("held_out")
        .toPandas()
        .merge(table(large_market, "labels"))
    )
    toxic, non_toxic = (scored[scored.toxic == label] for label in (1, 0))
    assert toxic.predicted.mean() > 0.85 and non_toxic.predicted.mean() < 0.03
    assert np.greater.outer(toxic.score.values, non_toxic.score.values).mean() > 0.95


def test_token_digests_match_reference_tokenizer(spark, small_market, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_round_trips = []
    expected_contents = []
    offset = 0
    for doc_id, text in texts(small_market):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected_round_trips.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
        expected_contents.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        offset += len(ids) + 1
    assert_rows_equal(queries.bpe_round_trip(spark, small_market), expected_round_trips)
    assert_rows_equal(
        queries.token_file_contents(spark, small_market), expected_contents
    )


def test_shard_sizes_are_balanced(spark, market):
    rows = queries.balanced_shards(spark, market).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts(market)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    shard_sizes, group_sizes = Counter(), Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
        group_sizes[row.text_crc32] += row.size
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < shard_sizes.total() / 24 + max(group_sizes.values())


def test_line_dedup_keeps_first_occurrences_and_removes_long_duplicates(spark, market):
    deduplicated = dict(
        queries.deduplicated_lines(spark, market).select("doc_id", "text").collect()
    )
    seen = set()
    for doc_id, text in texts(market):
        lines, kept_lines = (
            {line.strip() for line in version.split("\n")}
            for version in (text, deduplicated[doc_id])
        )
        assert lines - seen <= kept_lines and not any(
            len(line.split()) > 50 for line in kept_lines & seen
        )
        seen |= lines


def test_conversations_round_trip_through_small_windows(spark, market):
    expected = []
    for conv_id, turns in (
        table(market, "conversations").sort_values("turn").groupby("conv_id")
    ):
        loss_text = "".join(turns.text[turns.role == "assistant"])
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex("".join(turns.role + "\n" + turns.text + "\n")),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    windows = format_windows(
        read_table(spark, market, "conversations"), Budget(max_tokens=300)
    )
    assert_rows_equal(
        queries.compute_conversation_digests(windows).drop(
            "formatted_chars", "n_windows"
        ),
        expected,
    )
