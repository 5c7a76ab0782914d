"""Pack tokenized documents into training sequences with minimal padding."""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    apply_text_udf,
    owners,
)
from tillhouse.llm.columns import unique_column_name
from tillhouse.llm.subwords import broadcast_encoder

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
PIECES_PER_SHARD = 50_000
MAX_BROADCAST_PIECES = 1_000_000

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


def split_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the ids into pieces of at most ``capacity`` tokens.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only documents longer than ``capacity`` are split, and only the first piece can be partial.
    A null or empty text yields one piece containing just ``eos_id``. Duplicate rows each produce their own pieces.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def split_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        text_index = owners(piece_offsets)
        piece_index = np.arange(piece_offsets[-1])
        ends = (
            offsets[text_index + 1]
            - (piece_offsets[text_index + 1] - 1 - piece_index) * capacity
        )
        split_points = np.append(0, ends)
        fields = {
            "piece": (piece_index - piece_offsets[text_index]).astype(np.int32),
            "start": split_points[:-1] - offsets[text_index],
            "length": np.diff(split_points),
            "ids": to_binary_array(ids, split_points).cast(pa.binary()),
        }
        return pa.ListArray.from_arrays(
            piece_offsets, pa.record_batch(fields).to_struct_array()
        )

    return documents.select(
        "doc_id", apply_text_udf(split_texts, _PIECES_SCHEMA).alias("pieces")
    ).select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
    broadcast_pieces: int = MAX_BROADCAST_PIECES,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` using minimum bin slack packing on ``length``.

    Rows are hash-partitioned into shards of about ``shard_pieces``, so each shard reflects the overall length
    distribution, and shards are packed in parallel. Only row ids and lengths are shuffled for packing. The assignments
    are joined back to the rows, with a broadcast hint if there are at most ``broadcast_pieces``. Duplicate rows are
    placed separately, and pieces of equal length are placed in stored order. Raises ``ValueError`` if any length is
    not between 1 and ``capacity``.
    """
    row_id_col = unique_column_name(pieces, "slot")
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    n_pieces, n_valid = indexed_df.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}."
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        ids_by_length = defaultdict(list)
        shard = shard.sort_by([(row_id_col, "descending")])
        for row_id, length in zip(
            shard[row_id_col].to_pylist(), shard["length"].to_pylist(), strict=True
        ):
            ids_by_length[length].append(row_id)
        assignments = []
        for lengths in pack_min_slack_bins(
            {length: len(row_ids) for length, row_ids in ids_by_length.items()},
            capacity,
        ):
            sequence_id = ids_by_length[lengths[0]][-1]
            offset = 0
            for length in lengths:
                assignments.append((ids_by_length[length].pop(), sequence_id, offset))
                offset += length
        return pa.table(
            list(np.array(assignments, np.int64).T),
            [row_id_col, "sequence_id", "offset"],
        )

    shard_id = F.pmod(
        F.xxhash64(row_id_col), F.lit(max(1, math.ceil(n_pieces / shard_pieces)))
    ).alias("shard")
    shards = indexed_df.select(row_id_col, "length", shard_id).groupBy("shard")
    assignments_df = shards.applyInArrow(
        pack_shard, f"{row_id_col} bigint, sequence_id bigint, offset bigint"
    )
    return indexed_df.join(
        F.broadcast(assignments_df) if n_pieces <= broadcast_pieces else assignments_df,
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_min_slack_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin, given the number of pieces of each length.

    Each bin starts with the longest remaining piece, because long pieces are the hardest to place once the short
    ones run out. It is then filled with the combination of remaining pieces that leaves the least slack.
    """
    length_counts, lengths = dict(length_counts), sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        length_counts[longest] -= 1
        bin_lengths = [
            longest,
            *solve_subset_sum(lengths, length_counts, capacity - longest),
        ]
        length_counts[longest] += 1
        required_counts = {
            length: bin_lengths.count(length) for length in set(bin_lengths)
        }
        # Counts only decrease, so a combination stays optimal until its pieces run out.
        n_bins = min(
            length_counts[length] // count for length, count in required_counts.items()
        )
        yield from [bin_lengths] * n_bins
        for length, count in required_counts.items():
            length_counts[length] -= n_bins * count
            if not length_counts[length]:
                lengths.remove(length)


def solve_subset_sum(
    lengths: Sequence[int], length_counts: Mapping[int, int], max_sum: int
) -> list[int]:
    """Return the piece lengths with the largest sum not exceeding ``max_sum``, preferring longer pieces on ties.

    ``lengths`` must be sorted in ascending order. Bit ``s`` of the ``reachable`` bitset is set if some subset of the
    pieces seen so far sums to ``s``.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, max_sum)]):
        for _ in range(min(length_counts[length], max_sum // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    remaining = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(steps):
        if not (prev_reachable >> remaining) & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]
