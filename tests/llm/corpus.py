"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = (
    *(
        "text_hash",
        "kept",
        "score",
        "size",
        "start",
        "rank",
        "group",
        "row",
        "node",
        "line",
        "words",
        "quality",
    ),
    *(
        "label",
        "host",
        "tokens",
        "position",
        "section",
        "count",
        "removed",
        "_edit",
        "_salt",
        "_range",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "It's they'RE 'tis ''s ...'ll l'été 3.14 1,000 a_b x\x00y x\x1cy",
    "İstanbul ΣΟΦΟΣ ẞ ǅ J̌ é ́e Ⅻ ½ ªº µ soft­hyphen",
    "no break wide　space next\u0085line 漢字かな 한국어 🙂👍🏽",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext",
    "a" * 3000 + " " + "ab" * 700,
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random words determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame coalesced to two partitions."""
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(2)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Build a ``(doc_id, label)`` DataFrame."""
    ids, values = list(zip(*rows)) or ([], [])
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(values, pa.int32())}
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding names, which operators must ignore and pass through unchanged."""
    return df.withColumns({name: F.lit("theirs") for name in CLASHING_COLUMNS})


def collect_clashing_values(df: DataFrame) -> set:
    """Return the distinct values across ``CLASHING_COLUMNS``."""
    return {value for row in df.select(*CLASHING_COLUMNS).collect() for value in row}
