"""Equi-joins that broadcast a table only if its measured size is small, and otherwise salt skewed keys.

Joins are null-safe, because every summary treats null as its own group.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.plans.checkpoints import Stored, checkpoint, materialise
from rooftally.plans.concurrency import run_concurrently
from rooftally.session import max_broadcast_bytes, max_group_rows

# Caps the broadcast list of skewed keys. At the cap, unlisted keys use the smallest listed salt count.
_MAX_HEAVY_KEYS = 200_000

# A stream's keys cannot be counted in advance, so they all use this fixed salt count.
_STREAM_SALTS = 16

# Column holding the task ID that :func:`distribute_to_tasks` assigns to each row.
TASK_COLUMN = "_task"


def broadcast_if_small(table: Stored) -> DataFrame:
    """Hint a broadcast join if the table's measured size fits, else a sort-merge join. Assumes no key skew."""
    return (
        F.broadcast(table.frame)
        if _is_broadcastable(table)
        else table.frame.hint("merge")
    )


def lookup(
    facts: DataFrame,
    table: DataFrame | Stored,
    on: Sequence[str],
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key; ``how`` is a left or inner join type.

    A large table requires counting skewed keys first. If a cheaper DataFrame has the same keys, pass it as ``keys``.
    """
    if isinstance(table, DataFrame):
        table = materialise(table)
    if _is_broadcastable(table):
        return _join(facts, F.broadcast(table.frame), on, how)
    return salted_lookup(facts, table.frame, on, how, keys)


def salted_lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`lookup`, but always use a salted shuffle join."""
    rows_per_salt = max_group_rows(facts.sparkSession)
    skewed_keys = (
        None
        if facts.isStreaming
        else _heavy_keys(facts if keys is None else keys, on, rows_per_salt)
    )
    return _join_salted(
        _add_salt(facts, on, skewed_keys, "_salt"), table, on, skewed_keys, how
    )


class RepeatedLookup:
    """Joins the same facts to a new lookup table on each iteration of a loop.

    Skewed keys are counted and the facts salted at most once, the first time a table is too large to broadcast.
    """

    def __init__(self, facts: DataFrame, on: Sequence[str]) -> None:
        self._facts, self._on = facts, on

    def join(self, table: Stored, how: str = "left") -> DataFrame:
        """Join the facts to ``table``, with the same result as :func:`lookup`."""
        if _is_broadcastable(table):
            return _join(self._facts, F.broadcast(table.frame), self._on, how)
        skewed_keys, salted_facts = self._salted
        return _join_salted(salted_facts, table.frame, self._on, skewed_keys, how)

    @cached_property
    def _salted(self) -> tuple[Stored, DataFrame]:
        skewed_keys = _heavy_keys(
            self._facts, self._on, max_group_rows(self._facts.sparkSession)
        )
        return skewed_keys, checkpoint(
            _add_salt(self._facts, self._on, skewed_keys, "_salt")
        )


def block_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    block_rows: int = 5_000,
    tasks: int | None = None,
) -> DataFrame:
    """Inner join on keys that may be skewed on either or both sides.

    A skewed key's rows are split into blocks of about ``block_rows``, and each pair of blocks is joined
    independently. If ``tasks`` is set, the join uses :func:`repartitioned_join`.
    """
    count_actions = (
        partial(_heavy_keys, side, on, block_rows) for side in (left, right)
    )
    left_skew, right_skew = run_concurrently(left.sparkSession, *count_actions)
    left = _replicate_per_salt(
        _add_salt(left, on, left_skew, "_left_block"), on, right_skew, "_right_block"
    )
    right = _replicate_per_salt(
        _add_salt(right, on, right_skew, "_right_block"), on, left_skew, "_left_block"
    )
    block_columns = ["_left_block", "_right_block"]
    if tasks:
        return repartitioned_join(left, right, [*on, *block_columns], tasks).drop(
            *block_columns
        )
    return _join(left, right, [*on, *block_columns], "inner").drop(*block_columns)


def distribute_to_tasks(
    df: DataFrame, groups: Iterable[Sequence[Column]], tasks: int
) -> DataFrame:
    """Hash-partition groups across tasks, sending each row once to every task assigned one of its ``groups``.

    Joins, windows and aggregates with :data:`TASK_COLUMN` among their keys then need no further shuffle.
    """
    task_ids = (
        F.pmod(F.xxhash64(*group), F.lit(tasks)).cast("int") for group in groups
    )
    return df.withColumn(
        TASK_COLUMN, F.explode(F.array_distinct(F.array(*task_ids)))
    ).repartitionById(tasks, TASK_COLUMN)


def repartitioned_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Inner join using a fixed number of tasks. The join keys must have the same types on both sides.

    Spark sizes a join's tasks by their input. Use this when the output is much larger than the input.
    Without ``tasks``, both sides must come from :func:`distribute_to_tasks` and are joined without a shuffle.
    Each task then holds its partition of ``right`` in memory, so the partition size must be bounded.
    """
    # A struct makes the join null-safe. Field nullability must match on both sides, or Spark shuffles them again.
    key_struct = F.struct(*on).cast(left.select(*on).schema.toNullable())
    # Sorting by the hash first keeps the sort cheap.
    keys = {"_key_hash": F.xxhash64(*on), "_key": key_struct}
    keyed_left, keyed_right = (
        side.withColumns(keys).drop(*on) for side in (left, right)
    )
    if tasks:
        joined = keyed_left.repartition(tasks, *keys).join(
            keyed_right.repartition(tasks, *keys).hint("merge"), list(keys)
        )
    else:
        joined = keyed_left.join(keyed_right.hint("shuffle_hash"), [*keys, TASK_COLUMN])
    return joined.select("_key.*", "*").drop(*keys)


def _is_broadcastable(table: Stored) -> bool:
    return table.size <= max_broadcast_bytes(table.frame.sparkSession)


def _join_salted(
    salted_facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    skewed_keys: Stored | None,
    how: str,
) -> DataFrame:
    # The hint prevents Spark from broadcasting the table when it underestimates its size.
    replicated_table = _replicate_per_salt(table, on, skewed_keys, "_salt").hint(
        "merge"
    )
    return _join(salted_facts, replicated_table, [*on, "_salt"], how).drop("_salt")


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    right_aliases = {key: f"_their_{key}" for key in on}
    condition = F.expr(
        " AND ".join(
            f"`{left_key}` <=> `{right_key}`"
            for left_key, right_key in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _heavy_keys(df: DataFrame, on: Sequence[str], rows_per_salt: int) -> Stored:
    """Return the hash and salt count of keys with more than ``rows_per_salt`` rows."""
    salt_counts = df.groupBy(F.xxhash64(*on).alias("_key_hash")).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    skewed_keys = (
        salt_counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HEAVY_KEYS)
    )
    return materialise(
        skewed_keys,
        unlisted_salts=F.expr(f"IF(count(*) < {_MAX_HEAVY_KEYS}, 1, min(_salts))"),
    )


def _with_salt_count(
    df: DataFrame, on: Sequence[str], skewed_keys: Stored | None
) -> DataFrame:
    if skewed_keys is None:
        return df.withColumn("_salts", F.lit(_STREAM_SALTS))
    if not skewed_keys.rows:
        return df.withColumn("_salts", F.lit(1))
    joined = df.join(
        F.broadcast(skewed_keys.frame), F.xxhash64(*on) == F.col("_key_hash"), "left"
    )
    return joined.drop("_key_hash").fillna(
        {"_salts": skewed_keys.figures["unlisted_salts"]}
    )


def _add_salt(
    df: DataFrame, on: Sequence[str], skewed_keys: Stored | None, salt_column: str
) -> DataFrame:
    """Assign each row one of its key's salts, hashed from the row's content so that retries are deterministic."""
    hash_columns = ["row_id"] if "row_id" in df.columns else df.columns
    salt = F.pmod(F.xxhash64(*hash_columns), F.col("_salts"))
    return (
        _with_salt_count(df, on, skewed_keys)
        .withColumn(salt_column, salt)
        .drop("_salts")
    )


def _replicate_per_salt(
    df: DataFrame, on: Sequence[str], skewed_keys: Stored | None, salt_column: str
) -> DataFrame:
    """Replicate each row once for every salt of its key."""
    all_salts = F.expr("explode(sequence(0L, _salts - 1L))")
    return (
        _with_salt_count(df, on, skewed_keys)
        .withColumn(salt_column, all_salts)
        .drop("_salts")
    )
