"""Heuristic quality rules: a table of thresholds compiled into a single Spark expression over the text.

Requires no shuffle and runs no Python on the executors. Words are delimited by ASCII whitespace.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.documents import text_or_empty


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds that ``measure``, a field of :func:`evaluate_quality`, must satisfy for a document to pass."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("mean_word_length", at_least=3, at_most=12),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("stop_word_ratio", at_least=0.03),
    QualityRule("repeat_word_ratio", at_most=0.5),
    QualityRule("dup_line_ratio", at_most=0.5),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this at are from have not or
    der die und in den von zu das mit sich des auf für dem ist im nicht ein eine als
    de la le et les des en un du une que pour est qui dans par pas sur au avec
    de la que el en y los se del un por las con no una su para es al lo
    """.split())

_SYMBOL_PATTERN = "[#*$%&|<>]"
_OTHER_WHITESPACE_PATTERN = r"[\x09-\x0D]"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_BULLET_PATTERN = r"^\s*[-*•‣◦]\s"


def evaluate_quality(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of counts, ratios, ``failed_rules`` (metric names) and ``kept`` (true if no rule failed).

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a repeated trigram. Null text is treated as empty, and ratios with
    a zero denominator are 0. Stop words match in lowercase, capitalised and uppercase forms.
    """
    counts = _counts(text_or_empty(text), stop_words)
    return _let(
        _let(counts, _with_ratios), lambda metrics: _with_rule_results(metrics, rules)
    )


def build_quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the :func:`evaluate_quality` fields for each row, computed from its text alone."""
    quality = evaluate_quality(F.col("text"), rules, stop_words).alias("quality")
    return docs.select("doc_id", quality).select("doc_id", "quality.*")


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    return docs.filter(evaluate_quality(F.col("text"), rules, stop_words)["kept"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in an array lambda, it would be evaluated per element."""
    return F.transform(F.array(value), body)[0]


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(tokens: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - F.size(tokens) + 1,
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    raw_tokens = F.split(F.regexp_replace(text, _OTHER_WHITESPACE_PATTERN, " "), " ")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
    )
    return _let(
        raw_tokens,
        lambda tokens: _let(
            F.array_remove(tokens, ""),
            lambda words: _let(
                non_blank_lines, lambda lines: build_counts(tokens, words, lines)
            ),
        ),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return _let(
        F.rtrim(F.replace(line, F.lit("\r"))),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams in O(n log n): sort by hash, then sort the candidates by text."""

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashed = F.transform(
        start_words,
        lambda _, start: F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(
            start
        ),
    )
    candidates = _find_duplicates_by_key(
        hashed, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _find_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda candidate: candidate["run"]
    )
    positions = F.flatten(
        F.transform(
            repeated, lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2)
        )
    )
    return F.size(F.array_distinct(positions))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def filter_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return _let(F.sort_array(items), filter_duplicates)


def _with_ratios(counts: Column) -> Column:
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    metrics = counts
    for name, (numerator, denominator) in ratios.items():
        metrics = metrics.withField(
            name, counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        )
    return metrics


def _with_rule_results(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    def check_rule(rule: QualityRule) -> Column:
        value = metrics[rule.measure]
        return F.when(
            (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most)), rule.measure
        )

    failed_rules = F.array_compact(
        F.array(*map(check_rule, rules)).cast("array<string>")
    )
    return metrics.withField("failed_rules", failed_rules).withField(
        "kept", F.size(failed_rules) == 0
    )
