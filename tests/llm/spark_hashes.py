"""Python versions of Spark's ``xxhash64`` and ``hash``, for reproducing hash-based sampling and fingerprints."""

import struct
from collections.abc import Iterable

import xxhash

SEED = 42


def bigint(number: int) -> bytes:
    return struct.pack("<q", number)


def _to_signed(value: int, width: int) -> int:
    return value - (value >> width - 1 << width)


def xxhash64(values: Iterable[bytes]) -> int:
    """Compute Spark's ``xxhash64``, using each value's hash as the seed for the next."""
    state = SEED
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return _to_signed(state, 64)


def murmur3(values: Iterable[bytes]) -> int:
    """Compute Spark's ``hash`` (Murmur3). Each value's length must be a multiple of 4 bytes."""

    def rotate_left(word: int, bits: int) -> int:
        return (word << bits | word >> 32 - bits) % 2**32

    state = SEED
    for value in values:
        for (word,) in struct.iter_unpack("<I", value):
            state ^= rotate_left(word * 0xCC9E2D51 % 2**32, 15) * 0x1B873593 % 2**32
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
        state ^= len(value)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor % 2**32
    return _to_signed(state, 32)
