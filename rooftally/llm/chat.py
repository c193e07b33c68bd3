"""Format conversations as training windows with a token budget and a loss mask, using only Spark expressions.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Within the text, a ``<`` followed by any number of
backslashes and a ``|`` is escaped with an extra backslash, which prevents marker injection and is reversible.
Roles are percent-encoded.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.documents import text_or_empty
from rooftally.plans.checkpoints import materialise
from rooftally.plans.joins import lookup
from rooftally.plans.running import exclusive_running_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_MARKER_TOKENS = 5


@dataclass(frozen=True)
class Budget:
    """Limits on window size and on the history repeated from earlier windows.

    ``section_turns`` caps how much of a conversation one task holds in memory: a new window starts after at most
    this many turns, and includes the system turn and history as usual.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 512

    def __post_init__(self) -> None:
        if (
            self.max_tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.section_turns
        ):
            raise ValueError(
                "need a positive budget and a history that is shorter than a section"
            )


def escape(text: Column) -> Column:
    """Escape text so that it cannot contain a turn marker."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def format_windows(
    conversations_df: DataFrame,
    config: Budget = Budget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as windows of complete turns.

    New turns are packed greedily into each window. A continuation window starts with the opening system turn, if
    any, followed by the most recent earlier turns that fit the history limits. The output columns are:

    - ``conv_id`` and ``first_turn``, the zero-based position in the conversation of the window's first new turn;
    - ``text``, ``n_tokens`` and ``n_repeated_turns``, the number of leading turns repeated from earlier windows;
    - ``loss_spans``: the zero-based ``start`` and the ``length``, in code points, of each new assistant text, so that
      every target is trained on exactly once;
    - ``over_budget``: whether the system turn and one new turn alone exceed the budget. Nothing is ever truncated.

    ``token_count`` is a row's token count, including markers; the default counts words and punctuation marks. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are ordered by
    ``turn``, nulls last, then by role and text. Duplicate rows are kept as separate turns. Other columns are ignored.
    """
    text = text_or_empty(F.col("text"))
    if token_count is None:
        token_count = F.regexp_count(text, F.lit(r"(?U)\w+|[^\w\s]")) + _MARKER_TOKENS
    turns_df = conversations_df.select(
        "conv_id",
        "turn",
        text_or_empty(F.col("role")),
        text,
        F.zeroifnull(token_count).cast("long"),
    )
    sections_df = _collect_section_turns(
        _assign_sections(
            turns_df.toDF("conv_id", "turn", "role", "text", "tokens"), config
        )
    )

    turns = F.col("turns")
    system_turns = F.filter(F.slice(turns, 1, 1), lambda turn: turn["pinned"])
    spans_df = sections_df.withColumn("system", system_turns).withColumn(
        "spans", _compute_window_spans(turns, config)
    )
    return spans_df.select(
        "conv_id",
        F.inline(F.transform("spans", lambda span, i: _build_window(span, i, config))),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into an array of ``(role, text)`` structs, one per turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        header = F.substring_index(formatted_turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(formatted_turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span["start"] + 1, span["length"])),
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text"), F.asc("tokens")]


def _assign_sections(turns_df: DataFrame, config: Budget) -> DataFrame:
    """Assign each turn a ``section``. Turns in long conversations also get a ``position`` and may be replicated.

    To provide context, the opening system turn is copied to every section, and each section's last turns to the next.
    """
    section_size = config.section_turns
    long_conversations = materialise(
        turns_df.groupBy("conv_id")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > section_size)
    )
    single_section_df = lookup(
        turns_df, long_conversations, ["conv_id"], "left_anti"
    ).selectExpr("*", "bigint(NULL) AS position", "0L AS section")
    if not long_conversations.rows:
        return single_section_df
    numbered_df = exclusive_running_totals(
        lookup(turns_df, long_conversations, ["conv_id"], "inner"),
        ["conv_id"],
        _turn_order(),
        {"position": F.lit(1)},
    )
    context_end_sql = f"IF(position = 0 AND role = 'system', length, position + {config.history_turns})"
    sections_sql = f"explode(sequence(position DIV {section_size}, least({context_end_sql}, length - 1) DIV {section_size}))"
    return single_section_df.unionByName(
        numbered_df.withColumn("section", F.expr(sections_sql)).drop("length")
    )


def _collect_section_turns(turns_df: DataFrame) -> DataFrame:
    """Collect each section's formatted ``turns`` into one row, numbered from 1, with token and character offsets."""
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "position", *_turn_order()
    )
    cumulative_window = section_window.rowsBetween(Window.unboundedPreceding, 0)
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    formatted_df = turns_df.withColumns(
        {
            "piece": F.concat(header, escape(F.col("text")), F.lit(TURN_END)),
            "header_chars": F.length(header),
        }
    )
    turn_number = F.row_number().over(section_window)
    position = F.coalesce("position", turn_number - 1)
    turn_struct = F.struct(
        turn_number.alias("number"),
        position.alias("position"),
        ((position == 0) & (F.col("role") == "system")).alias("pinned"),
        (F.col("role") == "assistant").alias("target"),
        (F.sum("tokens").over(cumulative_window) - F.col("tokens")).alias("begin"),
        F.sum("tokens").over(cumulative_window).alias("end"),
        (F.sum(F.length("piece")).over(cumulative_window) - F.length("piece")).alias(
            "chars_before"
        ),
        "header_chars",
        "piece",
    )
    turn_structs_df = formatted_df.select(
        "conv_id", "section", turn_struct.alias("turn")
    )
    return turn_structs_df.groupBy("conv_id", "section").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def _system_token_count() -> Column:
    return F.coalesce(F.get("system", 0)["end"], F.lit(0))


def _compute_window_spans(turns: Column, config: Budget) -> Column:
    """Return the turn numbers of each window's ``first`` turn after the system turn and its first ``new`` turn."""
    available_tokens = config.max_tokens - _system_token_count()

    def start_span(turn: Column) -> Column:
        def fits_as_history(prior_turn: Column) -> Column:
            within_history = (
                turn["begin"] - prior_turn["begin"] <= config.history_tokens
            )
            return (
                ~prior_turn["pinned"]
                & within_history
                & (turn["end"] - prior_turn["begin"] <= available_tokens)
            )

        history_start = F.greatest(turn["number"] - config.history_turns, F.lit(1))
        window_start = turn["number"] - F.size(
            F.filter(
                F.slice(turns, history_start, turn["number"] - history_start),
                fits_as_history,
            )
        )
        return F.struct(
            (window_start + turn["pinned"].cast("int")).alias("first"),
            turn["number"].alias("new"),
        )

    def add_turn(spans: Column, turn: Column) -> Column:
        window_start = F.try_element_at(spans, F.lit(-1))["first"]
        fits_in_window = (turn["number"] == window_start) | (
            turn["end"] - F.get(turns, window_start - 1)["begin"] <= available_tokens
        )
        return F.when(fits_in_window, spans).otherwise(
            F.array_append(spans, start_span(turn))
        )

    new_turns = F.filter(
        turns, lambda turn: turn["position"] >= F.col("section") * config.section_turns
    )
    return F.aggregate(
        new_turns, F.array().cast("array<struct<first: int, new: int>>"), add_turn
    )


def _build_window(span: Column, index: Column, config: Budget) -> Column:
    turns = F.col("turns")
    system_turns = F.col("system")
    stop = F.coalesce(F.get("spans", index + 1)["new"], F.size(turns) + 1)
    body_turns = F.slice(turns, span["first"], stop - span["first"])
    first_body_turn = F.get(turns, span["first"] - 1)
    n_tokens = _system_token_count() + F.coalesce(
        turns[stop - 2]["end"] - first_body_turn["begin"], F.lit(0)
    )
    char_offset = (
        F.length(F.array_join(system_turns["piece"], ""))
        - first_body_turn["chars_before"]
    )

    def build_loss_span(turn: Column) -> Column:
        start = char_offset + turn["chars_before"] + turn["header_chars"]
        length = F.length(turn["piece"]) - turn["header_chars"] - len(TURN_END)
        return F.struct(start.cast("int").alias("start"), length.alias("length"))

    target_turns = F.filter(
        body_turns, lambda turn: turn["target"] & (turn["number"] >= span["new"])
    )
    return F.struct(
        turns[span["new"] - 1]["position"].alias("first_turn"),
        F.array_join(F.concat(system_turns["piece"], body_turns["piece"]), "").alias(
            "text"
        ),
        n_tokens.alias("n_tokens"),
        (F.size(system_turns) + span["new"] - span["first"]).alias("n_repeated_turns"),
        F.transform(target_turns, build_loss_span).alias("loss_spans"),
        (n_tokens > config.max_tokens).alias("over_budget"),
    )
