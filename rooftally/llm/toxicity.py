"""Toxicity scoring using a sentence-level support vector machine (SVM) with a subsequence string kernel.

The kernel between two sentences is the sum of the subsequence kernel over all word pairs, approximated with
Nyström landmarks. A sentence's margin is therefore a sum over its words, and a worker scores each distinct word once.

The kernel tolerates inserted and repeated letters (``idxiot``). Punctuation inside a word is ignored (``id*iot``),
and spaced-out letters (``i d i o t``) are merged into one word. Where it raises the sentence's toxicity, consecutive
words that form a landmark (``stu pid``) are also merged, and runs of a repeated letter (``stuuuupid``) are collapsed
to one or two characters.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    lengths_to_offsets,
    owners,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
)
from rooftally.llm.batches import map_batches, split_text_batches
from rooftally.llm.documents import select_texts
from rooftally.llm.fitting import fit_logistic, fit_svm, sample_by_label, sigmoid
from rooftally.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from rooftally.llm.word_memo import RaggedArray, WordCache, get_or_build_per_worker
from rooftally.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    Words,
    build_byte_map,
    split_words,
)

_ALPHANUMERIC_BYTE_MAP = build_byte_map(NOT_ALPHANUMERIC, lower=True)
_IS_WHITESPACE = np.isin(np.arange(256), list(WHITESPACE))
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_MAX_SENTENCE_WORDS = 16
_CHUNK_BYTES = 1 << 20
_WORDS_PER_CHUNK = 1 << 14
_TRAINING_ROUNDS = 3

# A word is a landmark candidate if it is this many times more likely to appear in toxic texts than in clean ones.
_INFORMATIVE_ODDS_THRESHOLD = 3.0


@dataclass(frozen=True)
class Sentences:
    """Sentence boundaries: ``bounds`` holds word offsets per sentence, and ``texts`` holds sentence offsets per text."""

    bounds: np.ndarray
    texts: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values within each sentence."""
        return np.add.reduceat(word_values, self.bounds[:-1], dtype=float)

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the top-scoring sentence for each text that has any, taking the first on ties."""
        text_ids = owners(self.texts)
        counts = np.diff(self.texts)
        max_indices = np.flatnonzero(
            scores
            == np.repeat(
                np.maximum.reduceat(scores, self.texts[:-1][counts > 0]),
                counts[counts > 0],
            )
        )
        return max_indices[run_start_mask(text_ids[max_indices])]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM: per-landmark ``weights``, a ``bias``, and ``calibration`` coefficients that map margins to scores.

    A model trained on fewer than two classes has no landmarks and assigns ``base_rate`` to every text with words.
    """

    base_rate: float
    landmarks: LandmarkIndex | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0
    calibration: np.ndarray | None = None

    def score(self, texts: pa.Array, cache: WordCache) -> np.ndarray:
        """Return a score in [0, 1] for each text, or 0 if it has no words. ``cache`` stores the per-word scores."""
        words, sentences = split_sentences(texts)
        scores = np.zeros(len(texts))
        has_words = np.diff(sentences.texts) > 0
        if self.landmarks is None:
            return has_words * self.base_rate

        def score_words(uncached_words: pa.Array) -> RaggedArray:
            return np.ones(len(uncached_words), np.int64), self._weigh(uncached_words)

        word_scores = cache.lookup(words, score_words)[1]
        margins = (
            sentences.totals(word_scores + self._spellings.gains(words, word_scores))
            + self.bias
        )
        scores[has_words] = sigmoid(
            _aggregate_sentence_margins(sentences, margins) @ self.calibration[:-1]
            + self.calibration[-1]
        )
        return scores

    def _weigh(self, words: pa.Array) -> np.ndarray:
        scores = self.landmarks.weigh(words, self.weights)
        strings = words.to_pylist()
        elongated_indices = [
            i for i, word in enumerate(strings) if _REPEATED_CHAR_PATTERN.search(word)
        ]
        for replacement in (r"\1", r"\1\1"):
            collapsed = pa.array(
                [
                    _REPEATED_CHAR_PATTERN.sub(replacement, strings[i])
                    for i in elongated_indices
                ],
                pa.string(),
            )
            scores[elongated_indices] = np.maximum(
                scores[elongated_indices], self.landmarks.weigh(collapsed, self.weights)
            )
        return scores

    @cached_property
    def _spellings(self) -> "_Spellings":
        return _Spellings(
            self.landmarks.words,
            self.landmarks.weigh(self.landmarks.words, self.weights),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmark_count: int = 256,
    rows_per_class: int = 1_500,
    max_sample_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a model on the texts that ``labels`` ``(doc_id, label)`` marks as toxic (1) or clean (0).

    A labelled text may be a sentence or a document. Training uses multiple-instance learning (Andrews et al.,
    NIPS 2002): all sentences of a clean text are clean, and a toxic text is represented by its most toxic sentence,
    reselected each round, plus a misspelt copy of that sentence.

    The model is fitted on a sample of whole texts, capped at ``rows_per_class`` per label and ``max_sample_bytes``
    in total. Null labels and texts without words are ignored.
    """
    sample = sample_by_label(docs, labels, rows_per_class)
    remaining_bytes = [max_sample_bytes // 2] * 2
    sample_keys = []
    for sample_key, label, size in sorted(
        sample.select("draw", "label", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            sample_keys.append(sample_key)
    sample_keys_df = F.broadcast(
        docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(sample_keys, pa.int64())})
        )
    )
    rows = sample.join(sample_keys_df, "draw", "left_semi").toArrow().sort_by("draw")
    return fit_toxicity(
        rows["text"].combine_chunks(), rows["label"].to_numpy(), kernel, landmark_count
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the document-level ``score`` and ``predicted`` (1 if the score is at least 0.5).

    Null or wordless texts score 0. Rows are scored independently, regardless of id, and other columns are ignored.
    """
    worker_state = docs.sparkSession.sparkContext.broadcast({})
    scored = map_batches(
        select_texts(docs),
        partial(_score_batches, model, worker_state),
        "doc_id long, score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, kernel: SubsequenceKernel, landmark_count: int
) -> ToxicityModel:
    """Fit the model on in-memory texts."""
    sample = _Sample.of(texts, labels == 1)
    sentences = sample.sentences
    is_toxic = sample.toxic[np.diff(sentences.texts) > 0]
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(float(is_toxic.any()))

    informative_ids, word_scores = sample.telling_words(max(landmark_count * 3 // 4, 1))
    hard_negative_ids = sample.lookalikes(
        kernel, informative_ids, landmark_count - len(informative_ids)
    )
    landmarks = LandmarkIndex(
        kernel, sample.vocabulary.take(np.append(informative_ids, hard_negative_ids))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.matrix(landmarks.words).astype(float)
    )
    nystrom = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    # Seed the negatives with zero vectors, so that unfamiliar text resembling no landmark is classified as clean.
    negatives = np.zeros((len(is_toxic), nystrom.shape[1]))
    for _ in range(_TRAINING_ROUNDS):
        top_sentence_ids = sentences.highest(
            sentences.totals(word_scores[sample.words])
        )
        negatives = np.concatenate(
            [negatives, sample.kernel(landmarks, top_sentence_ids[~is_toxic]) @ nystrom]
        )
        misspelt = sample.kernel(landmarks, top_sentence_ids[is_toxic], misspelt=True)
        positives = (
            np.concatenate(
                [sample.kernel(landmarks, top_sentence_ids[is_toxic]), misspelt]
            )
            @ nystrom
        )
        examples = np.concatenate([positives, negatives])
        coefficients = fit_svm(
            examples, np.arange(len(examples)) < len(positives), penalty=1.0
        )
        weights = nystrom @ coefficients[:-1]
        bias = coefficients[-1]
        word_scores = landmarks.weigh(sample.vocabulary, weights)
    calibration_features = _aggregate_sentence_margins(
        sentences, sentences.totals(word_scores[sample.words]) + bias
    )
    return ToxicityModel(
        is_toxic.mean(),
        landmarks,
        weights,
        bias,
        fit_logistic(calibration_features, is_toxic, penalty=2.0),
    )


def split_sentences(texts: pa.Array) -> tuple[Words, Sentences]:
    """Split texts into lowercase, punctuation-free words and group them into sentences, chunking long sentences."""
    runs = split_words(texts, _ALPHANUMERIC_BYTE_MAP)
    gap_starts = np.append(0, runs.ends)[:-1]
    gap_offsets = lengths_to_offsets(runs.starts - gap_starts)
    gap_bytes = np.frombuffer(runs.original, np.uint8)[
        concat_ranges(gap_starts, runs.starts - gap_starts)
    ]
    after_whitespace, after_sentence_end = (
        np.diff(lengths_to_offsets(mask[gap_bytes])[gap_offsets]) > 0
        for mask in (_IS_WHITESPACE, _IS_SENTENCE_END)
    )
    is_text_start = np.zeros(len(runs.starts) + 1, bool)
    is_text_start[runs.bounds] = True

    is_single_byte = runs.ends - runs.starts == 1
    first_runs = np.flatnonzero(
        is_text_start[:-1]
        | (after_whitespace & ~(is_single_byte & np.roll(is_single_byte, 1)))
    )
    word_bytes = runs.data.translate(None, b" ")
    offsets = lengths_to_offsets(runs.ends - runs.starts)[
        np.append(first_runs, len(is_single_byte))
    ]
    words = Words(
        word_bytes,
        word_bytes,
        offsets[:-1],
        offsets[1:],
        np.searchsorted(first_runs, runs.bounds),
    )

    sentence_offsets = np.append(
        np.flatnonzero((is_text_start[:-1] | after_sentence_end)[first_runs]),
        len(first_runs),
    )
    word_positions = concat_ranges(
        np.zeros(len(sentence_offsets) - 1, np.int64), np.diff(sentence_offsets)
    )
    starts = np.flatnonzero(word_positions % _MAX_SENTENCE_WORDS == 0)
    return words, Sentences(
        np.append(starts, len(first_runs)), np.searchsorted(starts, words.bounds)
    )


class _Spellings:
    """Prefix index that matches known words split into any number of fragments."""

    def __init__(self, known_words: pa.Array, scores: np.ndarray) -> None:
        words = split_words(known_words, _ALPHANUMERIC_BYTE_MAP)
        lengths = words.ends - words.starts
        word_ids = owners(lengths_to_offsets(lengths))
        prefix_ends = concat_ranges(words.starts + 1, lengths)
        prefix_hashes, prefix_ids = np.unique(
            replace(words, starts=words.starts[word_ids], ends=prefix_ends).hashes(),
            return_inverse=True,
        )
        self._beginnings = pd.Index(prefix_hashes)
        self._values = np.full(len(prefix_hashes), -np.inf)
        self._values[prefix_ids[prefix_ends == words.ends[word_ids]]] = np.where(
            scores > 0, scores, -np.inf
        )

    def gains(self, words: Words, scores: np.ndarray) -> np.ndarray:
        """Return the score gained by merging each word with the following words to form a known word."""
        gains = np.zeros(len(scores))
        text_ends = words.bounds[owners(words.bounds) + 1]
        first = last = np.flatnonzero(self._beginnings.get_indexer(words.hashes()) >= 0)
        unmerged_scores = scores[first]
        while len(first):
            has_next = last + 1 < text_ends[first]
            first, last = first[has_next], last[has_next] + 1
            unmerged_scores = unmerged_scores[has_next] + scores[last]
            merged = replace(words, starts=words.starts[first], ends=words.ends[last])
            prefix_ids = self._beginnings.get_indexer(merged.hashes())
            first, last, unmerged_scores, prefix_ids = (
                column[prefix_ids >= 0]
                for column in (first, last, unmerged_scores, prefix_ids)
            )
            gains[first] = np.maximum(
                gains[first], self._values[prefix_ids] - unmerged_scores
            )
        return gains


@dataclass(frozen=True)
class _Sample:
    """Training sample: ``words`` as ``vocabulary`` indices, sentence boundaries, and a ``toxic`` flag per text."""

    vocabulary: pa.Array
    words: np.ndarray
    sentences: Sentences
    toxic: np.ndarray

    @staticmethod
    def of(texts: pa.Array, is_toxic: np.ndarray) -> "_Sample":
        strings = [pa.array([], pa.string())]
        lengths = [np.empty(0, int)]
        counts = [np.empty(0, int)]
        for batch in split_text_batches(
            [pa.record_batch({"text": texts})], _CHUNK_BYTES
        ):
            words, sentences = split_sentences(batch["text"])
            strings.append(words.strings())
            lengths.append(np.diff(sentences.bounds))
            counts.append(np.diff(sentences.texts))
        encoded_words = pa.concat_arrays(strings).dictionary_encode()
        sentences = Sentences(
            lengths_to_offsets(np.concatenate(lengths)),
            lengths_to_offsets(np.concatenate(counts)),
        )
        return _Sample(
            encoded_words.dictionary,
            encoded_words.indices.to_numpy(),
            sentences,
            is_toxic,
        )

    def telling_words(self, max_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of up to ``max_words`` words that indicate toxicity, and a score for every vocabulary word.

        Selection is greedy, and a text's weight is halved for each selected word it contains. This stops ordinary words
        in a heavily duplicated toxic text from crowding out rarer insults. Unselected words score 0.
        """
        vocab_size = len(self.vocabulary)
        is_toxic = self.toxic
        text_word_keys = np.sort(self._text_of_word() * vocab_size + self.words)
        text_ids, word_ids = np.divmod(
            text_word_keys[run_start_mask(text_word_keys)], vocab_size
        )
        toxic_counts, clean_counts = (
            np.bincount(word_ids[mask[text_ids]], minlength=vocab_size)
            for mask in (is_toxic, ~is_toxic)
        )
        odds = (toxic_counts / is_toxic.sum()) / (
            (clean_counts + 1) / ((~is_toxic).sum() + 1)
        )
        word_scores = np.log(np.maximum(odds, 1)) ** 2
        is_candidate = (
            is_toxic[text_ids]
            & (odds >= min(_INFORMATIVE_ODDS_THRESHOLD, odds.max()))[word_ids]
        )
        text_ids, word_ids = text_ids[is_candidate], word_ids[is_candidate]
        candidates, word_ids = np.unique(word_ids, return_inverse=True)

        selected_ids = []
        candidate_scores = word_scores[candidates] + 1e-9
        text_weights = np.ones(len(is_toxic))
        for _ in range(min(max_words, len(candidates))):
            best = np.argmax(
                candidate_scores * np.bincount(word_ids, text_weights[text_ids])
            )
            selected_ids.append(candidates[best])
            text_weights[text_ids[word_ids == best]] /= 2
            candidate_scores[best] = -1
        return np.array(selected_ids), np.where(
            np.isin(np.arange(vocab_size), selected_ids), word_scores, 0
        )

    def lookalikes(
        self, kernel: SubsequenceKernel, informative_ids: np.ndarray, max_words: int
    ) -> np.ndarray:
        """Select words from clean texts that resemble the informative words, so the SVM can learn to separate them."""
        clean_counts = np.bincount(
            self.words[~self.toxic[self._text_of_word()]],
            minlength=len(self.vocabulary),
        )
        clean_counts[informative_ids] = 0
        candidates = np.flatnonzero(clean_counts > 1)
        similarity_chunks = LandmarkIndex(
            kernel, self.vocabulary.take(informative_ids)
        ).similarities(self.vocabulary.take(candidates))
        max_similarity = np.concatenate(
            [np.empty(0), *(chunk.max(axis=1) for chunk in similarity_chunks)]
        )
        return candidates[
            np.argsort(
                -max_similarity * np.log1p(clean_counts[candidates]), kind="stable"
            )[:max_words]
        ]

    def kernel(
        self, landmarks: LandmarkIndex, sentence_ids: np.ndarray, misspelt: bool = False
    ) -> np.ndarray:
        """Compute the sentence-by-landmark kernel matrix, inserting a noise character in each word if ``misspelt``."""
        offsets = self.sentences.bounds
        lengths, rows = np.diff(offsets)[sentence_ids], []
        for chunk in chunk_by_size(lengths, _WORDS_PER_CHUNK):
            words = self.vocabulary.take(
                self.words[concat_ranges(offsets[sentence_ids[chunk]], lengths[chunk])]
            )
            if misspelt:
                # Inserting in the middle of a word is the worst case, because it breaks the most subsequences.
                insertions = (
                    (word, (len(word) + i % 2) // 2)
                    for i, word in enumerate(words.to_pylist())
                )
                words = pa.array(
                    [
                        f"{word[:midpoint]}*{word[midpoint:]}"
                        for word, midpoint in insertions
                    ]
                )
            encoded_words = words.dictionary_encode()
            word_similarities = landmarks.matrix(encoded_words.dictionary)[
                encoded_words.indices.to_numpy()
            ]
            rows.append(
                np.add.reduceat(
                    word_similarities, lengths_to_offsets(lengths[chunk])[:-1]
                )
            )
        return np.concatenate(rows)

    def _text_of_word(self) -> np.ndarray:
        return owners(self.sentences.bounds[self.sentences.texts])


def _aggregate_sentence_margins(
    sentences: Sentences, margins: np.ndarray
) -> np.ndarray:
    """Return the clipped max margin and log-scaled toxic and total sentence counts for each text with words."""
    counts = np.diff(sentences.texts)
    soft_toxic_counts = np.add.reduceat(
        np.clip(margins + 0.5, 0, 1), sentences.texts[:-1][counts > 0]
    )
    max_margins = np.clip(margins[sentences.highest(margins)], -2, 2)
    return np.column_stack(
        [max_margins, np.log1p(soft_toxic_counts), np.log(counts[counts > 0])]
    )


def _score_batches(
    model: ToxicityModel, state: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = get_or_build_per_worker(state, lambda _: WordCache(np.float32))
    for batch in split_text_batches(batches, _CHUNK_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": model.score(batch["text"], cache)}
        )
