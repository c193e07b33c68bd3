"""Test the string kernel against a brute-force reference and the toxicity classifier on held-out texts.

All sentences and misspellings are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rooftally.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from rooftally.llm.toxicity import score_toxicity, split_sentences, train_toxicity
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    labels,
    with_clashing_columns,
)

INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
NON_TOXIC_WORDS = """
    you are a such the this what an idea idiom studio student worth wordless path poetic garden river morning table
    quiet green walks reads over under today very kind neighbour letter window bright slowly music bread coffee
""".split()


def make_sentence(rng, insult=None):
    words = rng.choices(NON_TOXIC_WORDS, k=rng.randint(3, 12))
    if insult:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words).capitalize() + "."


def reference_kernel(kernel, a, b):
    def vectorize(word):
        padded, weights = f"^{word}$", Counter()
        for positions in combinations(range(len(padded)), kernel.length):
            gaps = positions[-1] - positions[0] + 1 - kernel.length
            weights[tuple(padded[position] for position in positions)] += (
                kernel.decay**gaps
            )
        return weights

    vector_a, vector_b = vectorize(a), vectorize(b)
    dot_product = sum(
        weight * vector_b[subsequence] for subsequence, weight in vector_a.items()
    )
    return (
        dot_product / math.hypot(*vector_a.values()) / math.hypot(*vector_b.values())
    ) ** kernel.degree


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        make_sentence(rng, rng.choice(INSULTS) if doc_id % 2 else None)
        for doc_id in range(600)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(600)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (600, 1),
        (999, 0),
    ]
    return train_toxicity(
        with_clashing_columns(make_documents(spark, enumerate([*texts, None]))),
        labels(spark, label_rows),
    )


def predictions(spark, model, texts):
    return [
        row.predicted
        for row in sorted(
            score_toxicity(make_documents(spark, enumerate(texts)), model).collect()
        )
    ]


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(length=2, decay=0.5, degree=1)]
)
def test_kernel_matches_brute_force_reference(kernel):
    words = ["a", "aaaaaa", "idiot", "idxiot", "idiom", "toidi", "dümmer🙂", "banana"]
    actual = LandmarkIndex(kernel, pa.array(words[1:])).matrix(pa.array(words))
    np.testing.assert_allclose(
        actual,
        [[reference_kernel(kernel, a, b) for b in words[1:]] for a in words],
        atol=1e-6,
    )


def test_kernel_includes_all_subsequences_of_long_words():
    kernel = SubsequenceKernel(decay=0.95, degree=1)
    cjk_chars = "".join(map(chr, range(0x4E00, 0x4E80)))
    words = ["idiot", "id" + "x" * 70 + "iot", f"id{cjk_chars}ot"]
    landmarks = ["idiot", "i" * 60 + "dot", f"i{cjk_chars}t"]
    actual = LandmarkIndex(kernel, pa.array(landmarks)).matrix(pa.array(words))
    np.testing.assert_allclose(
        actual,
        [[reference_kernel(kernel, a, b) for b in landmarks] for a in words],
        rtol=1e-5,
    )


def test_splits_text_into_sentences_and_words():
    words, sentences = split_sentences(
        pa.array(
            ["You I.D.I.O.T! So s t u p i d\nreally", None, "x", "y " + "word " * 20]
        )
    )
    assert words.strings().to_pylist()[:7] == [
        "you",
        "idiot",
        "so",
        "stupid",
        "really",
        "x",
        "y",
    ]
    assert np.diff(sentences.bounds).tolist() == [2, 2, 1, 1, 16, 5]
    assert np.diff(sentences.texts).tolist() == [3, 0, 1, 2]


def test_classifies_unseen_sentences(spark, model):
    rng = random.Random(2)
    expected = [i % 2 for i in range(200)]
    assert (
        predictions(
            spark,
            model,
            [
                make_sentence(rng, rng.choice(INSULTS) if is_toxic else None)
                for is_toxic in expected
            ],
        )
        == expected
    )


def test_detects_insults_with_inserted_characters(spark, model):
    spellings = [
        "idxiot",
        "idiiot",
        "stuupid",
        "stupzid",
        "worthlqess",
        "path3etic",
        "id*iot",
        "s.t.u.p.i.d",
        "i d i o t",
    ]
    assert predictions(
        spark, model, [f"You are very {word} today." for word in spellings]
    ) == [1] * len(spellings)


def test_detects_split_and_elongated_insults_without_flagging_similar_words(
    spark, model
):
    toxic = ["stu pid", "id iot", "pa the tic", "worth less", "stuuuupid"]
    non_toxic = ["idiom", "stu dio", "stu dent"]
    texts = [f"You are very {word} today." for word in toxic + non_toxic] + [
        "You are very stu",
        "pid today.",
    ]
    assert predictions(spark, model, texts) == [1] * len(toxic) + [0] * (
        len(non_toxic) + 2
    )


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    non_toxic_text = " ".join(make_sentence(rng) for _ in range(40_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "idiot"),
        (50, "idiot"),
        (50, "idiot"),
        (60, non_toxic_text),
        (61, f"{non_toxic_text} Stupid idiot."),
    ]
    scored = score_toxicity(
        with_clashing_columns(make_documents(spark, rows)), model
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert_rows_equal(
        [(row.doc_id,) for row in scored if row.score == 0], [(0,), (1,), (2,)]
    )
    assert_rows_equal(
        [(row.doc_id,) for row in scored if row.predicted],
        [(None,), (50,), (50,), (61,)],
    )


@pytest.mark.parametrize(
    "marks, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 0)], 1.0)]
)
def test_falls_back_to_base_rate_without_examples_of_both_classes(spark, marks, score):
    docs = make_documents(spark, [(1, "some words"), (2, "")])
    assert_rows_equal(
        score_toxicity(docs, train_toxicity(docs, labels(spark, marks))),
        [(1, score, int(score)), (2, 0.0, 0)],
    )


def test_handles_empty_input(spark, model):
    assert score_toxicity(make_documents(spark, []), model).collect() == []
