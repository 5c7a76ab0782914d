"""Shared utilities for the text classifiers: word hashing, bounded training samples and an L-BFGS optimizer."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.batches import lengths_to_offsets, owners

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LBFGS_HISTORY_SIZE = 10
# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HALFWIDTH KATAKANA",
    "HIRAGANA",
    "KATAKANA",
    "KHMER",
    "LAO",
    "MYANMAR",
    "THAI",
    "TIBETAN",
)
_SEPARATOR, _LETTER, _UNSPACED = range(3)
_CODE_POINT_BITS = 21


class WordBatch:
    """A batch of texts tokenized into words: case-folded runs of Unicode letters, marks and digits.

    In unspaced scripts, each character is a word. Lengths are in characters, and word hashes cover every character.
    """

    def __init__(self, texts: pa.LargeBinaryArray):
        casefolded = [
            text.decode(errors="replace").casefold() + " " for text in texts.to_pylist()
        ]
        code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), np.int32)
        char_types = _classify_code_points(code_points)
        in_word = char_types != _SEPARATOR
        is_word_start = in_word & (
            (char_types != _LETTER) | (np.roll(char_types, 1) != _LETTER)
        )
        self._starts = np.flatnonzero(is_word_start)
        self._unspaced = np.flatnonzero(char_types[self._starts] == _UNSPACED)
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) for text in casefolded])
        )
        self.owners = owners(self.bounds)

        # Hash each character with its position in the word, so prefix sums give the hash of any word or stem.
        self._firsts = np.flatnonzero(is_word_start[in_word])
        self.lengths = np.diff(self._firsts, append=np.count_nonzero(in_word))
        positions = np.arange(self.lengths.sum()) - np.repeat(
            self._firsts, self.lengths
        )
        self._sums = np.zeros(len(positions) + 1, np.uint64)
        char_hashes = mix(
            (positions << _CODE_POINT_BITS | code_points[in_word]).view(np.uint64)
        )
        np.cumsum(char_hashes ^ char_hashes >> np.uint64(29), out=self._sums[1:])

    def hashes(self) -> np.ndarray:
        """Return the hash of each whole word."""
        return mix(self._sums[self._firsts + self.lengths] - self._sums[self._firsts])

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the hash of the first ``length`` characters for each word longer than that."""
        word_indices = np.flatnonzero(self.lengths > length)
        word_offsets = self._firsts[word_indices]
        return (
            self.owners[word_indices],
            self._sums[word_offsets + length] - self._sums[word_offsets],
        )

    def run_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each character n-gram of size ``length`` in unspaced scripts."""
        starts = self._starts[self._unspaced]
        ends = starts[length - 1 :]
        first_word_indices = self._unspaced[
            np.flatnonzero(ends - starts[: len(ends)] == length - 1)
        ]
        hashes = np.zeros(len(first_word_indices), np.uint64)
        for char_indices in (
            self._firsts[first_word_indices] + np.arange(length)[:, None]
        ):
            hashes = mix(
                hashes + self._sums[char_indices + 1] - self._sums[char_indices]
            )
        return self.owners[first_word_indices], hashes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as separator, letter or unspaced. Only those present in the input are looked up."""
    counts = np.bincount(code_points, minlength=1)
    lookup_table = np.full(len(counts), _SEPARATOR, np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LMN":
            name = unicodedata.name(chr(code_point), "")
            # Variation selectors are categorized as marks, but belong to the preceding emoji or symbol.
            if not name.startswith("VARIATION SELECTOR"):
                lookup_table[code_point] = (
                    _UNSPACED if name.startswith(_UNSPACED_SCRIPTS) else _LETTER
                )
    return lookup_table.take(code_points)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a multiply-xorshift hash to unsigned 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    return values


def sample_labels(
    labels: DataFrame, documents: DataFrame, max_examples: int
) -> DataFrame:
    """Return a materialized sample of at most ``max_examples`` rows of ``doc_id`` and ``grade``, chosen by ID hash.

    Labels with nulls or no matching document are dropped. If a document has several labels, the highest grade is used.
    """
    valid_labels = (
        labels.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    return materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x0: np.ndarray
) -> np.ndarray:
    """Return the minimizer of a smooth function using L-BFGS. ``objective`` returns the value and gradient.

    Iterates until the improvement is negligible, which is guaranteed to happen for a non-negative objective.
    """
    x, (loss, gradient), history = x0, objective(x0), []
    while True:
        direction = -_apply_inverse_hessian(gradient, history)
        step_size, slope = 1.0, gradient @ direction
        while (
            not (trial := objective(x + step_size * direction))[0]
            <= loss + 1e-4 * step_size * slope
        ):
            step_size /= 2
            if step_size < 1e-12:
                return x
        delta_x = step_size * direction
        delta_grad = trial[1] - gradient
        improvement = loss - trial[0]
        x, (loss, gradient) = x + delta_x, trial
        if improvement <= 1e-7 * abs(loss):
            return x
        if delta_x @ delta_grad > 0:
            history = [*history[1 - _LBFGS_HISTORY_SIZE :], (delta_x, delta_grad)]


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ vector / (delta_x @ delta_grad))
        vector = vector - alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    vector = vector * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        vector = (
            vector
            + (alphas.pop() - delta_grad @ vector / (delta_x @ delta_grad)) * delta_x
        )
    return vector
