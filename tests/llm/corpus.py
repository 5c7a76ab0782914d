"""Small test corpora. All text is synthetic."""

import random
import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import create_local_df

# Names of the operators' output and intermediate columns, used to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "score Strength accepted findings blob_id fingerprint component identity slot offset planned copy rate size "
    "source_key _lookup_source_key row_key head count word grade severity prediction turn pieces own_findings "
    "weight weighed n_words Rank row _slot _partition digest winner group_size place"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate random sentences from a 2,000-word vocabulary with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "ré", "sa", "ti", "vo", "zu"]
    ranks = (int(2000 ** rng.random()) for _ in range(n_words))
    words = ("".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks)
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


EDGE_CASE_ROWS = [
    (0, None, "web"),
    (1, "", None),
    (2, " \t\r\n\x0b\x0c ", "web"),
    (3, "One", "Books"),
    (4, "Two  words\n", ""),
    (5, "ÄÖÜ İß 😀😀 中文 a  b  \n c\x00d \x1f e <|endoftext|> it's", "é"),
    (6, prose(6, 30_000), "web"),
    (7, "x" * 20_000, "Books"),
    (8, prose(8, 60), None),
    (8, prose(8, 60), None),
    (9, prose(8, 60), "web"),
    (10, prose(10, 40), "web"),
    (10, prose(11, 40), "web"),
    (None, prose(12, 50), "Books"),
    (-(2**63), prose(13, 50), "web"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents from ``EDGE_CASE_ROWS``, adding ``CONFLICTING_COLUMN_NAMES`` and a column with a dotted name."""
    base_df = create_local_df(
        spark, EDGE_CASE_ROWS, "doc_id bigint, text string, source string"
    ).coalesce(2)
    docs = base_df.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("bigint")}
    )
    return docs.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def fold_of(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
