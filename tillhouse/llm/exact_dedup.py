"""Skew-aware exact deduplication that keeps the most frequent texts out of the shuffle.

Texts are compared by SHA-256 digest. A Misra-Gries summary with k counters finds every digest that occurs in more
than 1 / (k + 1) of the rows. These candidates are counted exactly, and the row to keep for each confirmed heavy hitter
is broadcast, so its duplicates are resolved map-side. All other rows are shuffled by digest, and none of their groups
exceeds that fraction of the table.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions import ColumnOrName
from tillhouse.llm.columns import text_or_empty

# With more counters than shuffle partitions, no shuffled group is larger than an average partition.
MAX_COUNTERS = 10_000
MAX_BROADCAST_DIGESTS = 1_000_000

_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "count": pa.int64()})


def find_exact_duplicates(
    documents: DataFrame, text: ColumnOrName = "text", counters: int = MAX_COUNTERS
) -> DataFrame:
    """Flag exact duplicates. Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    ``text`` may be any expression, such as normalized text; null is treated as empty. Each duplicate group keeps the
    row with the largest ``doc_id``, with null sorting lowest. If several rows tie, exactly one is kept.
    The texts are scanned once and never shuffled, and ``counters`` does not affect the result.
    """
    digests = _build_digest_table(documents, text)
    joined = digests.join(
        F.broadcast(aggregate_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    shuffled = joined.filter(F.col("winner").isNull()).withColumns(
        {
            "winner": F.max("row").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        joined.filter(F.col("winner").isNotNull())
        .unionByName(shuffled)
        .select(
            "row.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row.number") == F.col("winner.number")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    documents: DataFrame,
    text: ColumnOrName = "text",
    counters: int = MAX_COUNTERS,
    broadcast_digests: int = MAX_BROADCAST_DIGESTS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged.

    If at most ``broadcast_digests`` distinct texts have duplicates, rows with unique text skip the shuffle.
    Otherwise they are shuffled too, with the same result.
    """
    digests = _build_digest_table(documents, text)
    rows = documents.select(
        F.struct("*").alias("row"), _text_digest(text).alias("digest")
    )
    duplicate_digests = materialize(
        digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    unique_rows = rows.limit(0)
    if duplicate_digests.count() <= broadcast_digests:
        rows, unique_rows = (
            rows.join(F.broadcast(duplicate_digests), "digest", how)
            for how in ("semi", "anti")
        )
    is_candidate = F.col("winner").isNull() | F.col("row.doc_id").eqNullSafe(
        F.col("winner.doc_id")
    )
    candidates = rows.join(
        F.broadcast(aggregate_heavy_hitters(digests, counters)), "digest", "left"
    ).filter(is_candidate)
    row_num = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("row.doc_id"))
    )
    return (
        candidates.withColumn("place", row_num)
        .filter("place = 1")
        .select("row.*")
        .union(unique_rows.select("row.*"))
    )


def aggregate_heavy_hitters(
    digests: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return the exact ``group_size`` and the row to keep (``winner``) for each heavy-hitter ``digest``.

    A heavy hitter is a duplicated digest that occurs in more than 1 / (counters + 1) of the rows. There are at most
    ``counters`` of them, so the result is safe to broadcast.
    """
    candidates = digests.join(
        F.broadcast(find_frequent_digests(digests, counters)), "digest", "semi"
    )
    groups = candidates.groupBy("digest").agg(
        F.max("row").alias("winner"), F.count("*").alias("group_size")
    )
    return materialize(
        groups.filter(F.col("group_size") > max(digests.count() // (counters + 1), 1))
    )


def find_frequent_digests(
    digests: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Compute the Misra-Gries summary of the ``digest`` column: at most ``counters`` rows of ``digest`` and ``count``.

    For n rows, counts are never overestimated and are underestimated by at most n / (counters + 1). Each partition is
    summarized separately, then the summaries are merged by summing and pruning again (Agarwal et al., PODS 2012).
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from misra_gries(
            (batch["digest"] for batch in batches), counters
        ).to_batches()

    partial_counts = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, count bigint"
    )
    merged_counts = partial_counts.groupBy("digest").agg(F.sum("count").alias("count"))
    top_counts = (
        merged_counts.orderBy(F.desc("count"), "digest").limit(counters + 1).toArrow()
    )
    return digests.sparkSession.createDataFrame(
        _prune_counters(top_counts, counters).combine_chunks(), partial_counts.schema
    )


def misra_gries(batches: Iterable[pa.Array], counters: int) -> pa.Table:
    """Summarize a stream of digests, holding at most ``counters`` digests plus one batch in memory."""
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [batch, pa.repeat(1, len(batch))], schema=_SUMMARY_SCHEMA
        )
        by_digest = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        summary = _prune_counters(
            by_digest.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            ),
            counters,
        )
    return summary


def _prune_counters(counts: pa.Table, counters: int) -> pa.Table:
    """Decrement all counts equally until at most ``counters`` remain positive, and drop the rest."""
    if len(counts) <= counters:
        return counts
    decremented = pc.subtract(
        counts["count"], counts["count"].sort("descending")[counters]
    )
    return pa.table([counts["digest"], decremented], schema=_SUMMARY_SCHEMA).filter(
        pc.greater(decremented, 0)
    )


def _text_digest(text: ColumnOrName) -> Column:
    return F.unhex(F.sha2(text_or_empty(text), 256))


def _build_digest_table(documents: DataFrame, text: ColumnOrName) -> DataFrame:
    """Return each ``digest`` with a ``row`` struct of ID and unique tiebreaker, materialized to keep it stable."""
    row_key = F.struct("doc_id", F.monotonically_increasing_id().alias("number"))
    return materialize(
        documents.select(_text_digest(text).alias("digest"), row_key.alias("row"))
    )
