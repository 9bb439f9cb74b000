"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelweave.sources.tables import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñu".split()
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "rank",
        "block",
        "lines",
        "firsts",
        "removed",
        "n_words",
        "node",
        "digest",
        "kept",
    ),
    *(
        "ids",
        "length",
        "start",
        "host",
        "words",
        "toxic",
        "signals",
        "license",
        "count",
        "a.b",
    ),
)


def random_text(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate text whose word n-grams are unlikely to repeat, within or across seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"new{seed}at{i}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n\n",
    "word",
    "WORD",
    "Éclair ÉCLAIR éclair İ ß",
    "no break here\x00or\x1chere 😀 日本語",
    "  padded   on\tboth\r\nsides  ",
    "same " * 3000,
    "x" * 100_000,
    random_text(1, 30_000),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame, optionally with conflicting columns."""
    documents = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return documents.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if clashing}
    )


def by_id(result: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in result.toArrow().to_pylist()}
