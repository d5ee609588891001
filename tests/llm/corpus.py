"""Builders for small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0",
    "é" * 70_000,
    "\N{SUN WITH FACE} 12 !",
    "a b " * 200_000,
]

# Column names that operators use internally.
_CONFLICTING_COLUMNS = """id key label row score rank digest size block host cohort part low high copies count
    group vector signature serial first draw place links language gram _slice _row""".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze an el in or".split()


def words(pick: random.Random, count: int, syllables=_SYLLABLES) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(count)
    ]


def prose(pick: random.Random, sentences: int = 6, syllables=_SYLLABLES) -> str:
    """Generate random sentences, each capitalized and ending in a full stop."""
    raw_sentences = [
        " ".join(words(pick, pick.randint(5, 14), syllables)) for _ in range(sentences)
    ]
    return " ".join(f"{sentence.capitalize()}." for sentence in raw_sentences)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    extra_cols = {
        name: lit("extra") for name in _CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_cols)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and conflicting extra columns."""
    return with_conflicting_columns(
        make_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    )
