"""Test shrinkage on simulated sites and the quality classifier on edge-case rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rooftally.llm.fitting import sample_by_label
from rooftally.llm.site_quality import (
    apply_site_priors,
    score_quality,
    parse_site,
    train_quality,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    labels,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, host string, path string, evidence double"


def make_site_rows(host, path, num_good, num_bad):
    return [(0, host, path, 6.0)] * num_good + [(0, host, path, -6.0)] * num_bad


def test_site_priors_shift_ambiguous_scores_in_proportion_to_site_evidence(
    spark, either_plan
):
    site_rows = [
        *make_site_rows("library", "books", 95, 5),
        *make_site_rows("library", "essays", 90, 10),
        *make_site_rows("library", "forum", 30, 70),
        *make_site_rows("farm", "deals", 5, 95),
        *make_site_rows("farm", None, 10, 90),
        *make_site_rows(None, None, 0, 1),
    ]
    sites = [
        ("library", "books"),
        ("library", "new"),
        ("unknown", "x"),
        (None, None),
        ("farm", None),
        ("library", "forum"),
    ]
    ambiguous_rows = [(doc_id, *site, 0.0) for doc_id, site in enumerate(sites, 1)]
    rows = apply_site_priors(
        spark.createDataFrame(
            [*site_rows, *ambiguous_rows, (7, "farm", "deals", 8.0)], SCHEMA
        ),
        0.5,
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert scores[1] > 0.9 > scores[2] > scores[3] > scores[4] > scores[5]
    assert scores[3] == pytest.approx(
        np.mean([row.text_score for row in rows]), abs=1e-3
    )
    assert scores[6] < 0.35 and scores[7] > 0.95


def test_pooling_improves_accuracy_when_sites_differ_and_preserves_it_otherwise(spark):
    rng = np.random.default_rng(1)
    host = rng.zipf(1.3, 6000) % 300
    path = rng.integers(0, 3, 6000)
    accuracy_gains = []
    for spread in (2.5, 0.0):
        log_odds = spread * (
            rng.normal(size=300)[host] + 0.4 * rng.normal(size=(300, 3))[host, path]
        )
        is_good = rng.random(6000) < 1 / (1 + np.exp(-log_odds))
        evidence = 1.5 * rng.normal(1.5 * (is_good - 0.5))
        evidence_pdf = pd.DataFrame(
            {
                "doc_id": range(6000),
                "host": host.astype(str),
                "path": path.astype(str),
                "evidence": evidence,
            }
        )
        scored = (
            apply_site_priors(
                spark.createDataFrame(evidence_pdf, SCHEMA), is_good.mean()
            )
            .toPandas()
            .sort_values("doc_id")
        )
        accuracy_gains.append(
            (scored.kept == is_good).mean()
            - ((scored.text_score >= 0.5) == is_good).mean()
        )
    assert accuracy_gains[0] > 0.02 and abs(accuracy_gains[1]) < 0.005


def test_parse_site_extracts_host_and_top_level_directory(spark):
    urls = [
        "https://WWW.Example.org:80/en/a/b?x=1#top",
        "http://example.org/page.html",
        "not a url",
        None,
    ]
    sites_df = make_documents(spark, enumerate(urls)).select(
        "doc_id", *parse_site(F.col("text"))
    )
    assert_rows_equal(
        sites_df,
        [
            (0, "example.org", "en"),
            (1, "example.org", ""),
            (2, None, None),
            (3, None, None),
        ],
    )


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    docs = make_documents(spark, [(doc_id, str(doc_id)) for doc_id in range(50)])
    labels_df = labels(spark, enumerate([1] * 3 + [0] * 90))
    sample = sample_by_label(docs, labels_df, 10).collect()
    assert sorted(row.label for row in sample) == [0] * 10 + [1] * 3
    assert_rows_equal(
        sample_by_label(docs.repartition(5), labels_df.repartition(4), 10), sample
    )


def test_handles_edge_case_rows(spark):
    training_rows = [
        (
            doc_id,
            random_text(doc_id, 60) + "." if doc_id % 2 else "buy### " * (20 + doc_id),
        )
        for doc_id in range(100, 180)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 50)),
        (50, "buy### " * 40),
        (50, "buy### " * 40),
        (51, random_text(2, 200_000)),
    ]
    docs = with_clashing_columns(make_documents(spark, training_rows + edge_case_rows))
    model = train_quality(
        docs,
        labels(
            spark,
            [
                *((doc_id, doc_id % 2) for doc_id, _ in training_rows),
                (0, None),
                (None, 1),
            ],
        ),
    )
    scored = score_quality(docs, model, F.col("doc_id") % 3, F.lit(None)).collect()
    kept_by_id = {row.doc_id: row.kept for row in scored}
    assert len(scored) == len(training_rows + edge_case_rows) and all(
        math.isfinite(row.score) for row in scored
    )
    assert kept_by_id[None] and not any(kept_by_id[doc_id] for doc_id in (0, 1, 2, 50))


def test_handles_empty_input(spark):
    model = train_quality(make_documents(spark, []), labels(spark, []))
    assert (
        score_quality(
            make_documents(spark, []), model, F.lit("host"), F.lit("path")
        ).collect()
        == []
    )
    scored_df = score_quality(
        make_documents(spark, [(1, "some words")]), model, F.lit("host"), F.lit("path")
    )
    assert_rows_equal(scored_df.select("evidence", "score"), [(0.0, 0.5)])
