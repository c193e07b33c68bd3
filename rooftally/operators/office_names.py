"""Entity resolution for brokerages: map office name variants to one canonical name.

Case, whitespace, accents, punctuation and legal suffixes are normalised first; the result is the name's
*spelling*. String similarity alone is weak evidence, since distinct firms can be one letter apart. A spelling is
merged into a similar, more frequent one only if its agents mostly work there, or if it is rare and has no agents
of its own. Blocking avoids an all-pairs comparison: each spelling is compared only with the most frequent
spelling (the ``leader``) of each of its blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import strip
from rooftally.plans.checkpoints import checkpoint, materialise
from rooftally.plans.components import connected_components
from rooftally.plans.joins import lookup
from rooftally.plans.shapes import first_per_group, union_by_name

LEGAL_SUFFIXES = (
    "co",
    "company",
    "corp",
    "corporation",
    "inc",
    "incorporated",
    "llc",
    "llp",
    "lp",
    "ltd",
)

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüý"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuy"

_MAX_EDITS = 2
_CHARS_PER_EDIT = 8
_MIN_FREQUENCY_RATIO = 8


def office_mentions(sold: DataFrame, listings: DataFrame) -> DataFrame:
    """Unpivot the office roles of each record into ``(office_name, agent)`` rows, dropping null office names."""

    def full_name_sql(role: str) -> str:
        return f"concat({role}_agent_first_name, ' ', {role}_agent_last_name)"

    roles = f"""stack(3,
        list_office_name, list_agent_full_name,
        buyer_office_name, {full_name_sql("buyer")},
        co_list_office_name, {full_name_sql("co_list")})"""
    feeds = [
        sold.selectExpr(roles),
        listings.select("list_office_name", "list_agent_full_name"),
    ]
    return union_by_name(feed.toDF("office_name", "agent") for feed in feeds).dropna(
        subset="office_name"
    )


def resolve_office_names(mentions: DataFrame) -> DataFrame:
    """Map each ``office_name`` to its firm's ``canonical_name``, the most frequent variant.

    ``match_type`` is ``canonical``, ``formatting`` (same normalised spelling) or ``misspelling``.
    """
    mention_counts = mentions.groupBy("office_name", "agent").count()
    mention_counts = checkpoint(
        mention_counts.withColumn("spelling", normalise_name("office_name"))
    )
    firms = connected_components(_propose_corrections(mention_counts).toDF("a", "b"))

    names = mention_counts.groupBy("office_name", "spelling").agg(
        F.sum("count").alias("mentions")
    )
    names = lookup(
        names, firms.derive(firms.frame.toDF("spelling", "firm")), ["spelling"]
    )
    names = checkpoint(names.withColumn("firm", F.coalesce("firm", "spelling")))
    canonical_names = names.groupBy("firm").agg(
        F.expr(
            "min(struct(-mentions, length(office_name), office_name, spelling)) AS usual"
        ),
        F.expr("sum(mentions) AS firm_mentions"),
    )
    match_type = """CASE WHEN office_name = usual.office_name THEN 'canonical'
                         WHEN spelling = usual.spelling THEN 'formatting' ELSE 'misspelling' END"""
    return lookup(names, canonical_names, ["firm"]).select(
        "office_name",
        strip("usual.office_name").alias("canonical_name"),
        F.expr(match_type).alias("match_type"),
        "mentions",
        "firm_mentions",
    )


def with_canonical_offices(
    records: DataFrame, resolved: DataFrame, *columns: str
) -> DataFrame:
    """Replace the office names in the given columns with the canonical names from :func:`resolve_office_names`."""
    names = materialise(resolved.select("office_name", "canonical_name"))
    for column in columns:
        matched = lookup(
            records, names.derive(names.frame.toDF(column, "_canonical")), [column]
        )
        records = matched.withColumn(column, F.coalesce("_canonical", column)).drop(
            "_canonical"
        )
    return records


def normalise_name(column: str) -> Column:
    """Normalise a name to lower-case words without accents, punctuation or trailing legal suffixes."""
    unaccented = F.regexp_replace(
        F.translate(F.lower(column), _ACCENTED + ".'", _UNACCENTED), "&", " and "
    )
    words = F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
    without_suffixes = F.regexp_replace(
        words, rf"(?: (?:{'|'.join(LEGAL_SUFFIXES)})\b)++\z", ""
    )
    return F.coalesce(F.nullif(without_suffixes, F.lit("")), column)


def _propose_corrections(mention_counts: DataFrame) -> DataFrame:
    """Return ``(spelling, proposal)`` for each misspelling. The proposal is more frequent, so the graph is acyclic."""
    agent_counts = checkpoint(
        mention_counts.groupBy("spelling", "agent").agg(F.sum("count").alias("count"))
    )
    totals = materialise(
        agent_counts.groupBy("spelling").agg(F.sum("count").alias("total"))
    )

    known_agent_counts = lookup(
        agent_counts.dropna(subset="agent"), totals, ["spelling"]
    )
    employers = known_agent_counts.groupBy("agent").agg(
        F.expr("max(struct(count, total, spelling)) AS employer")
    )
    # Each mention counts as a vote for the spelling under which its agent appears most often.
    votes = checkpoint(
        lookup(known_agent_counts, employers, ["agent"])
        .groupBy(
            "spelling",
            "total",
            F.expr("struct(employer.total, employer.spelling) AS leader"),
        )
        .agg(F.sum("count").alias("votes"))
    )
    self_votes = votes.filter("spelling = leader.spelling").selectExpr(
        "spelling", "votes AS own_votes"
    )

    # Block on deletion variants: spellings one typo apart match after deleting at most one character from each.
    deletion_hashes = "transform(sequence(1, length(spelling) + 1), at -> xxhash64(overlay(spelling, '', at, 1)))"
    variants = totals.frame.withColumn("form", F.explode(F.expr(deletion_hashes)))
    blocks = variants.groupBy("form").agg(
        F.expr("max(struct(total, spelling)) AS leader"), F.min("total").alias("least")
    )
    fuzzy_matches = lookup(
        variants,
        blocks.filter(f"least * {_MIN_FREQUENCY_RATIO} <= leader.total"),
        ["form"],
        "inner",
    )
    rare_matches = fuzzy_matches.filter(
        f"total * {_MIN_FREQUENCY_RATIO} <= leader.total"
    ).withColumn("votes", F.lit(0))

    proposals = lookup(
        union_by_name([votes, rare_matches]).filter(_is_likely_typo()),
        self_votes,
        ["spelling"],
    )
    # An agent seen only once always votes for that spelling, so a single self-vote is not evidence.
    supported = proposals.filter("coalesce(own_votes, 0) <= greatest(votes, 1)")
    best_proposals = first_per_group(
        supported, ["spelling"], [F.desc("votes"), F.desc("leader")]
    )
    return best_proposals.selectExpr("spelling", "leader.spelling AS proposal")


def _is_likely_typo() -> Column:
    """Check that a spelling is less frequent than ``leader``, has the same digits and differs by one or two typos."""
    columns = ("spelling", "leader.spelling")
    spelling_digits, leader_digits = (
        F.regexp_replace(column, r"\D", "") for column in columns
    )
    spelling_chars, leader_chars = (
        F.sort_array(F.split(column, "")) for column in columns
    )
    edit_distance = F.levenshtein(*columns, _MAX_EDITS)
    # A transposition is two Levenshtein edits but counts as one typo.
    typo_count = F.when(spelling_chars == leader_chars, 1).otherwise(edit_distance)
    return (
        (F.col("total") < F.col("leader.total"))
        & (edit_distance > 0)
        & (spelling_digits == leader_digits)
        & (typo_count * _CHARS_PER_EDIT <= F.length("leader.spelling"))
    )
