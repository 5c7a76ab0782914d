"""Near-duplicate detection using 64-bit SimHash fingerprints and exact Hamming-distance matching."""

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.execution import literal_array, materialize
from tillhouse.functions import ColumnOrName
from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.columns import unique_column_name, text_or_empty
from tillhouse.operators.components import connected_components, union_find
from tillhouse.operators.joins import lookup_join, salted_join

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
CELL_SIZE = 4096
TILE_SIZE = 256

_FINGERPRINT_BITS = 64
_SHINGLES_PER_STEP = 50_000
_CELLS_PER_SLICE = 4


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text column as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is ASCII-lowercased and split on
    ASCII whitespace, and repeated shingles count once per occurrence. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return apply_text_udf(compute_fingerprints, "bigint", text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all null or blank texts
    share a group. ``component_id`` is the smallest ID in the connected component. Documents with a null ID are
    grouped like any other; ``component_id`` is null only if every ID in the group is null.
    """
    components_df = _assign_components(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        max_distance,
    )
    component_ids_df = components_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(
        components_df, component_ids_df, ["component"], ["doc_id"]
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each group from ``find_near_duplicate_groups``, preserving all columns.

    Null IDs sort last, ties are broken by a hash of the text, and identical rows are deduplicated.
    """
    key_col = unique_column_name(documents, "identity")
    keyed_df = documents.withColumn(
        key_col, F.concat_ws(":", "doc_id", F.xxhash64(text_or_empty()))
    )
    fingerprints_df = keyed_df.select(
        "doc_id", key_col, simhash("text", shingle_words).alias("fingerprint")
    )
    canonical_key = F.min_by(key_col, F.struct(F.isnull("doc_id"), "doc_id", key_col))
    canonical_df = (
        _assign_components(fingerprints_df, max_distance)
        .groupBy("component")
        .agg(canonical_key.alias(key_col))
    )
    # Use an inner join: a semi join would be pushed below dropDuplicates and shuffle the texts a second time.
    return (
        keyed_df.dropDuplicates([key_col])
        .join(canonical_df.select(key_col), key_col)
        .drop(key_col)
    )


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connectivity as all ``fingerprint`` pairs within ``max_distance`` bits.

    Fingerprints are hash-partitioned into cells of about ``cell_size`` rows and compared tile by tile within each
    cell. Partitioning is repeated for each mask from ``build_band_masks``, so every matching pair shares a cell.
    Skewed cells are split into slices, and each pair of slices is processed as a separate group. Each group emits
    a spanning forest rather than all matching pairs.
    """
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    n_cells = max(1, math.ceil(distinct_df.count() / cell_size))
    masks = literal_array(
        build_band_masks(max_distance, math.ceil(math.log2(n_cells))), "bigint"
    )
    cell_id = F.pmod(
        F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))), F.lit(n_cells)
    )
    partitioned_df = distinct_df.withColumn("mask", F.explode(masks)).withColumn(
        "cell", cell_id
    )

    slice_counts_df = partitioned_df.groupBy("mask", "cell").agg(
        F.ceil(F.count("*") / (_CELLS_PER_SLICE * cell_size)).alias("slices")
    )
    n_slices = F.coalesce("slices", F.lit(1))
    own_slice = F.col("own")
    other_slice = F.col("other")
    slice_pairs_df = (
        lookup_join(
            partitioned_df,
            materialize(slice_counts_df.filter("slices > 1")),
            ["mask", "cell"],
            "left",
        )
        .withColumn("own", F.pmod(F.xxhash64("mask", "fingerprint"), n_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .filter((own_slice != other_slice) | (n_slices == 1))
        .select(
            "mask",
            "cell",
            F.least(own_slice, other_slice).alias("low"),
            F.greatest(own_slice, other_slice).alias("high"),
            "fingerprint",
        )
    )

    def find_group_edges(group: pa.Table) -> pa.Table:
        edges = find_spanning_edges(
            group["fingerprint"].to_numpy().view(np.uint64), max_distance
        )
        return pa.table([endpoints.view(np.int64) for endpoints in edges], ["a", "b"])

    return slice_pairs_df.groupBy("mask", "cell", "low", "high").applyInArrow(
        find_group_edges, "a bigint, b bigint"
    )


def build_band_masks(max_distance: int, key_bits: int) -> list[int]:
    """Build signed bitmasks such that any two fingerprints within ``max_distance`` bits match under at least one.

    Each mask has at least ``key_bits`` bits set. When split into ``max_distance + k`` bands, such fingerprints differ
    in at most ``max_distance`` bands, so at least ``k`` bands must match (pigeonhole principle).
    """
    valid_band_counts = (
        k
        for k in range(1, _FINGERPRINT_BITS - max_distance + 1)
        if k * (_FINGERPRINT_BITS // (max_distance + k)) >= key_bits
    )
    bands_per_mask = next(valid_band_counts, 0) if key_bits else 0
    n_bands = max_distance + bands_per_mask
    bands = [
        sum(1 << bit for bit in range(band, _FINGERPRINT_BITS, n_bands))
        for band in range(n_bands)
    ]
    return (
        np.array(
            [
                sum(selected_bands)
                for selected_bands in combinations(bands, bands_per_mask)
            ],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def find_spanning_edges(
    fingerprints: np.ndarray, max_distance: int, tile_size: int = TILE_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest as two parallel arrays: each non-root fingerprint and the root of its component."""
    fingerprints = fingerprints[
        np.lexsort((fingerprints, np.bitwise_count(fingerprints)))
    ]
    roots = np.arange(len(fingerprints))
    for left, right in find_candidate_tile_pairs(
        np.bitwise_count(fingerprints), max_distance, tile_size
    ):
        distances = np.bitwise_count(
            fingerprints[left : left + tile_size, None]
            ^ fingerprints[right : right + tile_size]
        )
        if distances.min() <= max_distance:
            rows, columns = np.nonzero(distances <= max_distance)
            roots = union_find(roots, left + rows, right + columns)
    is_non_root = roots != np.arange(len(fingerprints))
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]


def find_candidate_tile_pairs(
    popcounts: np.ndarray, max_distance: int, tile_size: int
) -> list[tuple[int, int]]:
    """Return the start offsets of tile pairs that may contain a match, given ``popcounts`` in ascending order.

    The difference between two fingerprints' popcounts is a lower bound on their Hamming distance.
    """
    pairs = []
    for left in range(0, len(popcounts), tile_size):
        stop = np.searchsorted(
            popcounts,
            int(popcounts[left : left + tile_size][-1]) + max_distance,
            "right",
        )
        pairs += [(left, right) for right in range(left, stop, tile_size)]
    return pairs


def _assign_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    fingerprints_df = materialize(fingerprints_df)
    components_df = connected_components(
        build_hamming_edges(fingerprints_df, max_distance)
    ).toDF("fingerprint", "component")
    joined_df = salted_join(
        fingerprints_df, components_df, ["fingerprint"], ["doc_id"], "left"
    )
    return materialize(
        joined_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
