"""Column expressions and naming helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
N_FOLDS = 5


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast to string, replacing null with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def in_fold(fold: int, doc_id: ColumnOrName = "doc_id") -> Column:
    """Check whether a document is in ``fold``, using CRC32 so other tools can reproduce it. False for null IDs."""
    return (F.crc32(as_column(doc_id).cast("string")) % N_FOLDS).eqNullSafe(fold)


def to_hex64(value: ColumnOrName) -> Column:
    """Format a 64-bit integer, interpreted as unsigned, as 16 lowercase hex digits."""
    return F.format_string("%016x", value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns or f"_lookup_{name}" in existing_columns:
        name += "_"
    return name
