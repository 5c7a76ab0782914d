"""Test that sequence packing round-trips exactly, and check minimum bin slack against exhaustive search."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import to_sorted_tuples
from tillhouse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_min_slack_bins,
    pack_pieces,
)
from tillhouse.llm.queries import packed_pieces, read_corpus
from tillhouse.llm.subwords import SubwordEncoder

TOKENIZER = SubwordEncoder().tokenizer


def _encode_with_eos(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer_ids(file):
    rng = random.Random(0)
    encoder = SubwordEncoder(
        str(Path(os.environ["TOKENIZER_DIR"], file)), memo_words=3000
    )
    alphabet = [
        *"    \n\n\t\rab1.'séж中😀\x00\x1c\x7f\x85\xa0   　—",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(10):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(
            pa.array(
                [text.encode() for text in ["skipped", *texts]], pa.large_binary()
            )[1:]
        )
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_each_bin_contains_longest_remaining_piece_and_minimizes_slack():
    rng = random.Random(0)
    for _ in range(200):
        remaining = sorted(rng.choices(range(1, 31), k=rng.randint(1, 10)))
        for packed_bin in pack_min_slack_bins(Counter(remaining), 30):
            sums = (
                remaining[-1] + sum(subset)
                for size in range(len(remaining))
                for subset in combinations(remaining[:-1], size)
            )
            assert (packed_bin[0], sum(packed_bin)) == (
                remaining[-1],
                max(total for total in sums if total <= 30),
            )
            for length in packed_bin:
                remaining.remove(length)
        assert not remaining


def test_min_slack_uses_fewer_bins_than_best_fit_decreasing():
    assert list(pack_min_slack_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        [5, 3, 2],
        [4, 3, 3],
    ]


def test_sharded_packing_round_trips_edge_case_rows(odd):
    pieces = split_into_pieces(odd, capacity=64).selectExpr(
        "*", "'mine' AS slot", "'mine' AS shard", "'old' AS offset"
    )
    packed = pack_pieces(pieces, capacity=64, shard_pieces=300, broadcast_pieces=0)
    assert set(to_sorted_tuples(packed, "slot", "shard")) == {("mine", "mine")}
    actual, expected = Counter(), Counter()
    for sequence in assemble_sequences(packed).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 64
        actual.update(
            zip(
                sequence.doc_ids,
                map(tuple, np.split(ids, sequence.offsets[1:])),
                strict=True,
            )
        )
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = _encode_with_eos(text)
        expected.update(
            (doc_id, tuple(ids[max(end - 64, 0) : end]))
            for end in range(len(ids), 0, -64)
        )
    assert actual == expected


def test_sharded_packing_is_near_optimal(spark):
    lengths = spark.range(400_000).selectExpr(
        "bigint(1 + 2047 * pow(pmod(xxhash64(id), 1000) / 999, 3)) AS length"
    )
    stats_df = pack_pieces(lengths).selectExpr(
        "count(DISTINCT sequence_id)", "sum(length) / 2048"
    )
    n_sequences, lower_bound = stats_df.first()
    assert n_sequences <= 1.005 * lower_bound


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(6).toDF("length"), capacity=4)


def test_sample_document_packing_is_near_optimal(spark, larger_sample_dir):
    ids_by_doc = {
        row.doc_id: _encode_with_eos(row.text)
        for row in read_corpus(spark, larger_sample_dir, "documents").collect()
    }
    pieces = (
        packed_pieces(spark, larger_sample_dir)
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert (pieces.piece == pieces.groupby("doc_id").cumcount()).all()
    assert (
        pieces.start + pieces.length == pieces.groupby("doc_id").length.cumsum()
    ).all()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id], "<u4")[piece.start :][: piece.length]
        )
    by_offset = pieces.sort_values("offset")
    end_offsets = by_offset.groupby("sequence_id").length.cumsum()
    assert (by_offset.offset + by_offset.length == end_offsets).all()
    assert end_offsets.max() == 2048
    assert by_offset.sequence_id.nunique() <= 1.005 * pieces.length.sum() / 2048
