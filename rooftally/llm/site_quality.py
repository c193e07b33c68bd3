"""A document quality classifier with site-level priors, using hierarchical empirical Bayes.

A logistic regression computes each text's evidence (a log-likelihood ratio). The resulting probabilities are
aggregated by path and by host. Host means are shrunk toward the corpus mean and path means toward the host mean, with
prior strengths estimated from the between-host and between-path variance. The path posterior is the document's prior.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import from_list_array, owners, run_start_mask, to_list_array
from rooftally.llm.batches import map_batches, split_text_batches
from rooftally.llm.documents import text_or_empty
from rooftally.llm.fitting import fit_logistic, sample_by_label
from rooftally.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    build_byte_map,
    split_words,
)
from rooftally.plans.checkpoints import materialise, materialise_as_parquet
from rooftally.plans.joins import lookup

_WORD_BYTE_MAP = build_byte_map(WHITESPACE, lower=True)
_WORD_BINS = 128
_MAX_EVIDENCE = 12.0
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e9)
_MAX_PRIOR = 0.999

# Character classes: sentence terminators, other punctuation, symbols, digits and uppercase letters.
_PUNCTUATION = (b".!?", b",;:'\"()-")
_CHAR_CLASSES = (
    *_PUNCTUATION,
    NOT_ALPHANUMERIC.translate(None, b"".join(_PUNCTUATION)),
    b"0123456789",
    bytes(range(65, 91)),
)
_BYTE_TO_CHAR_CLASS = sum(
    np.isin(np.arange(256), list(chars)) * class_id
    for class_id, chars in enumerate(_CHAR_CLASSES, 1)
)


@dataclass(frozen=True)
class QualityModel:
    """The positive rate among labelled documents and, if fitted, the logistic regression ``weights``."""

    base_rate: float
    weights: np.ndarray | None = None

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's clipped log-likelihood ratio of high versus low quality."""
        features = extract_text_features(texts)
        evidence = (
            np.zeros(len(texts))
            if self.weights is None
            else features @ self.weights[:-1] + self.weights[-1]
        )
        return np.where(
            features[:, 0] > 0,
            np.clip(evidence, -_MAX_EVIDENCE, _MAX_EVIDENCE),
            -_MAX_EVIDENCE,
        )


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first path directory, or nulls if it is malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def train_quality(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 5_000
) -> QualityModel:
    """Train a quality model from ``labels`` ``(doc_id, label)``, where 1 is high quality and 0 is low quality.

    The classifier is fitted on at most ``rows_per_class`` documents per class, while the base rate uses all labels.
    Null labels are ignored. If either class is missing, the model has only a base rate and no weights.
    """
    label = F.col("label").cast("int")
    num_positive, num_negative = labels.agg(
        F.count_if(label == 1), F.count_if(label == 0)
    ).first()
    base_rate = (num_positive + 1) / (num_positive + num_negative + 2)
    sample_df = sample_by_label(docs, labels, rows_per_class)
    examples = (
        map_batches(
            sample_df,
            _featurize_batches,
            "draw long, label int, features array<double>",
        )
        .toArrow()
        .sort_by("draw")
    )
    is_positive = examples["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return QualityModel(base_rate)
    features = from_list_array(examples["features"].combine_chunks())[1].reshape(
        len(examples), -1
    )
    weights = fit_logistic(features, is_positive, penalty=0.02)
    weights[-1] -= _log_odds(is_positive.mean())
    return QualityModel(base_rate, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Compute the model's evidence for each document's full text and score it with :func:`apply_site_priors`.

    Null or blank texts get the minimum evidence. Rows are not deduplicated or filtered by id, and other columns are
    ignored.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        host.cast("string"),
        path.cast("string"),
        text_or_empty(F.col("text")),
    )
    schema = "doc_id long, host string, path string, evidence double"
    evidence_df = map_batches(
        input_df.toDF("doc_id", "host", "path", "text"), partial(_weigh, model), schema
    )
    return apply_site_priors(evidence_df, model.base_rate)


def apply_site_priors(evidence_df: DataFrame, base_rate: float) -> DataFrame:
    """Compute quality scores from rows of ``doc_id``, ``host``, ``path`` and ``evidence``.

    Adds ``text_score`` (without site priors), ``host_posterior``, ``path_posterior``, the final ``score`` and ``kept``
    (``score >= 0.5``). Both posteriors are leave-one-out, so a document's evidence is not double-counted and a site
    with no other documents falls back to its parent level's prior. A null host or path is treated as a regular key.
    """
    scored_df = materialise_as_parquet(
        evidence_df.withColumn(
            "text_score", _sigmoid(F.col("evidence") + _log_odds(base_rate))
        )
    ).frame
    path_stats = materialise(
        scored_df.groupBy("host", "path").agg(
            F.expr("double(count(*)) AS path_rows"),
            F.expr("sum(text_score) AS path_sum"),
            F.expr("sum(text_score * text_score) AS squares"),
        ),
        squares=F.expr("sum(squares)"),
        by_path=F.expr("sum(path_sum * path_sum / path_rows)"),
    )
    host_stats = materialise(
        path_stats.frame.groupBy("host").agg(
            F.expr("sum(path_rows) AS host_rows"),
            F.expr("sum(path_sum) AS host_sum"),
            F.expr("sum(path_rows * path_rows) AS path_pairs"),
        ),
        rows=F.expr("sum(host_rows)"),
        total=F.expr("sum(host_sum)"),
        by_host=F.expr("sum(host_sum * host_sum / host_rows)"),
        path_pairs=F.expr("sum(path_pairs)"),
        path_pairs_by_host=F.expr("sum(path_pairs / host_rows)"),
        host_pairs=F.expr("sum(host_rows * host_rows)"),
    )
    moments = _Moments(
        path_stats.rows, host_stats.rows, **path_stats.figures, **host_stats.figures
    )
    mean, host_strength, path_strength = (
        moments.priors(base_rate)
        if path_stats.rows
        else (base_rate, *_PRIOR_STRENGTH_BOUNDS)
    )

    def compute_posterior(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_sum = F.col(f"{level}_sum") - F.col("text_score")
        return (leave_one_out_sum + strength * prior) / (
            F.col(f"{level}_rows") - 1 + strength
        )

    prior = F.least(
        F.greatest("path_posterior", F.lit(1 - _MAX_PRIOR)), F.lit(_MAX_PRIOR)
    )
    return (
        lookup(
            scored_df, lookup(path_stats.frame, host_stats, ["host"]), ["host", "path"]
        )
        .withColumn(
            "host_posterior", compute_posterior("host", F.lit(mean), host_strength)
        )
        .withColumn(
            "path_posterior",
            compute_posterior("path", F.col("host_posterior"), path_strength),
        )
        .withColumn("score", _sigmoid(F.col("evidence") + F.log(prior / (1 - prior))))
        .select(
            *scored_df.columns,
            "host_posterior",
            "path_posterior",
            "score",
            F.expr("score >= 0.5 AS kept"),
        )
    )


@dataclass(frozen=True)
class _Moments:
    """Summary statistics for a nested ANOVA: sums of squared scores and of squared group totals and sizes per level."""

    paths: int
    hosts: int
    squares: float
    by_path: float
    rows: float
    total: float
    by_host: float
    path_pairs: float
    path_pairs_by_host: float
    host_pairs: float

    def priors(self, base_rate: float) -> tuple[float, float, float]:
        """Return the corpus mean and the host and path prior strengths, as document pseudo-counts."""
        mean = (self.total + base_rate) / (self.rows + 1)
        residual_dof = self.rows - self.paths
        residual_var = (
            _safe_ratio(self.squares - self.by_path, residual_dof)
            if residual_dof > 0
            else mean * (1 - mean)
        )
        path_var = _safe_ratio(
            self.by_path - self.by_host - (self.paths - self.hosts) * residual_var,
            self.rows - self.path_pairs_by_host,
        )
        within_host_term = (self.hosts - 1) * residual_var + path_var * (
            self.path_pairs_by_host - self.path_pairs / self.rows
        )
        host_var = _safe_ratio(
            self.by_host - self.total**2 / self.rows - within_host_term,
            self.rows - self.host_pairs / self.rows,
        )
        strengths = (
            residual_var / variance if variance > 1e-12 else math.inf
            for variance in (host_var, path_var)
        )
        return mean, *(
            float(np.clip(strength, *_PRIOR_STRENGTH_BOUNDS)) for strength in strengths
        )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    Features cover text length, lexical diversity, mean word length, the character classes that words start and end
    with, and hashed word frequencies.
    """
    words = split_words(texts, _WORD_BYTE_MAP)
    text_ids = owners(words.bounds)
    word_counts = np.diff(words.bounds)
    hashes = words.hashes()
    inv_counts = 1 / np.maximum(word_counts, 1)

    def compute_sqrt_frequencies(bin_ids: np.ndarray, num_bins: int) -> np.ndarray:
        return np.sqrt(
            np.bincount(
                text_ids * num_bins + bin_ids, minlength=len(texts) * num_bins
            ).reshape(-1, num_bins)
            * inv_counts[:, None]
        )

    def compute_distinct_ratio(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                text_ids,
                run_start_mask(np.sort(text_ids << 32 | (values >> 32).view(np.int64))),
                len(texts),
            )
            * inv_counts
        )

    prev_hashes = np.roll(hashes, 1) * ~run_start_mask(text_ids)
    raw_bytes = np.frombuffer(words.original, np.uint8)
    return np.column_stack(
        [
            np.log1p(word_counts) / 4,
            10 / (word_counts + 10),
            np.log1p(
                np.bincount(text_ids, words.ends - words.starts, len(texts))
                * inv_counts
            ),
            compute_distinct_ratio(hashes),
            compute_distinct_ratio(hashes + 3 * prev_hashes),
            compute_sqrt_frequencies(
                _BYTE_TO_CHAR_CLASS[raw_bytes[words.starts]], len(_CHAR_CLASSES) + 1
            ),
            compute_sqrt_frequencies(
                _BYTE_TO_CHAR_CLASS[raw_bytes[words.ends - 1]], len(_CHAR_CLASSES) + 1
            ),
            compute_sqrt_frequencies((hashes % _WORD_BINS).view(np.int64), _WORD_BINS)
            / 2,
        ]
    )


def _safe_ratio(numerator: float, denominator: float) -> float:
    return max(numerator, 0) / denominator if denominator > 1e-9 else 0.0


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        features = extract_text_features(batch["text"])
        offsets = np.arange(len(features) + 1) * features.shape[1]
        yield batch.drop_columns("text").append_column(
            "features", to_list_array(offsets, features.ravel())
        )


def _weigh(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        yield batch.drop_columns("text").append_column(
            "evidence", pa.array(model.evidence(batch["text"]))
        )
