"""Non-vectorized, pure-Python reference implementation of the classifiers' word features."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce

UNSPACED_SCRIPT_RANGES = "ก-ฮぁ-ゖ一-鿿"


def _mix_hash(value: int) -> int:
    value = value * 0x9E3779B97F4A7C15 % 2**64
    return (value ^ value >> 32) * 0x9E3779B97F4A7C15 % 2**64


def _hash_characters(chars: str) -> int:
    hashes = [
        _mix_hash(position << 21 | ord(char)) for position, char in enumerate(chars)
    ]
    return sum(h ^ h >> 29 for h in hashes) % 2**64


def words(text: str) -> list[str]:
    return re.findall(
        rf"[{UNSPACED_SCRIPT_RANGES}]|(?:[^\W_{UNSPACED_SCRIPT_RANGES}]|[̀-ͯ])+",
        text.casefold(),
    )


def feature_counts(text: str) -> Counter:
    """Count the hashed features in ``text``: words, word prefixes, and character n-grams of unspaced scripts."""
    hashes = [_mix_hash(_hash_characters(word)) for word in words(text)]
    hashes += [
        _hash_characters(word[:length])
        for word in words(text)
        for length in (4, 5, 6, 7)
        if len(word) > length
    ]
    for length in (2, 3, 4):
        for ngram in re.findall(f"(?=([{UNSPACED_SCRIPT_RANGES}]{{{length}}}))", text):
            hashes.append(
                reduce(
                    lambda acc, char: _mix_hash(acc + _hash_characters(char)), ngram, 0
                )
            )
    return Counter(h >> 42 for h in hashes)


def feature_values(text: str, features: Sequence[int]) -> list[float]:
    counts = feature_counts(text)
    n_words = len(words(text))
    return [math.sqrt(counts[feature] / (n_words + 50)) for feature in features]
