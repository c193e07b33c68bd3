"""Test the quality rules against counts computed in pure Python."""

import random
import re
from collections import Counter

from rooftally.llm.quality_rules import (
    QualityRule,
    drop_low_quality,
    build_quality_report,
)
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_clashing_values,
    make_documents,
    random_text,
    with_clashing_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_valid_text(seed, num_words=60):
    return "The cat and the dog " + random_text(seed, num_words - 5)


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#é  \n\r\t", k=rng.randrange(80))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "x " * 100_000,
        random_text(1, 200_000, vocabulary=300),
    ]
    report = build_quality_report(make_documents(spark, enumerate(texts)))
    assert_rows_equal(
        report.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_rejects_violating_documents(spark):
    lines = [make_valid_text(seed, 20) for seed in range(4)]
    cases = [
        (make_valid_text(1, 50), []),
        (make_valid_text(1, 49), ["n_words"]),
        (make_valid_text(1) + " " + "x" * 900, ["mean_word_length"]),
        (make_valid_text(1) + "#" * 6, []),
        (make_valid_text(1) + "#" * 7, ["symbols_per_word"]),
        (random_text(1, 60), ["stop_word_ratio"]),
        (make_valid_text(1) + " " + make_valid_text(1), ["repeat_word_ratio"]),
        (make_valid_text(1) + "\nmenu" * 4, ["dup_line_ratio"]),
        ("\n".join(f" • {line}" for line in lines), ["bullet_line_ratio"]),
        ("...\r\n".join(lines), ["ellipsis_line_ratio"]),
        (None, ["n_words", "mean_word_length", "stop_word_ratio"]),
    ]
    report = build_quality_report(
        make_documents(spark, enumerate(text for text, _ in cases))
    )
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, (_, failed_rules) in enumerate(cases)
    ]
    assert_rows_equal(report.select("doc_id", "failed_rules", "kept"), expected)


def test_supports_custom_rules(spark):
    docs = make_documents(spark, [(1, "ja nee"), (2, "nee nee"), (3, "ja ja ja")])
    rules = [QualityRule("n_words", at_most=2), QualityRule("n_stop_words", at_least=1)]
    assert_rows_equal(drop_low_quality(docs, rules, stop_words={"ja"}), [(1, "ja nee")])
    assert drop_low_quality(docs, rules=[]).count() == 3


def test_evaluates_edge_case_rows_independently_without_udfs_or_shuffle(spark):
    docs = with_clashing_columns(
        make_documents(
            spark,
            [
                (1, make_valid_text(1)),
                (1, make_valid_text(1)),
                (None, make_valid_text(2)),
                (2, None),
                (3, ""),
            ],
        )
    )
    filtered_df = drop_low_quality(docs)
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (1,), (None,)])
    assert collect_clashing_values(filtered_df) == {"theirs"}
    plan = physical_plan(build_quality_report(docs))
    assert (
        not re.search("Exchange|Python|Arrow|Generate", plan)
        and plan.count("array_remove(") == 1
    )
    assert build_quality_report(make_documents(spark, [])).collect() == []
