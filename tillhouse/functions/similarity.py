"""String similarity measures based on Levenshtein distance."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import bind_once


def edit_similarity(left: Column, right: Column) -> Column:
    """Return 1 minus the edit distance divided by the longer length, or 0 if both strings are empty."""
    max_length = F.greatest(F.length(left), F.length(right))
    return F.when(
        max_length > 0, 1 - F.levenshtein(left, right) / max_length
    ).otherwise(0.0)


def _char_ngrams(text: Column, width: Column) -> Column:
    """Return the distinct character n-grams of length ``width`` in a string.

    A regex lookahead extracts them in one pass. ``substr`` would rescan from the start for each, in quadratic time.
    """
    pattern = F.concat(F.lit("(?s)(?=(.{"), width.cast("string"), F.lit("}))."))
    return F.array_distinct(F.regexp_extract_all(text, pattern, 1))


def partial_similarity(left: Column, right: Column) -> Column:
    """Score the best substring match of the shorter string in the longer one, as an integer from 0 to 100.

    The score uses the minimum edit distance between the shorter string and all equal-length substrings of the
    longer one, and is rounded half up. An empty string scores 0.
    """

    def score_best_match(shorter: Column, longer: Column) -> Column:
        width = F.length(shorter)
        min_distance = F.array_min(
            F.transform(
                _char_ngrams(longer, width), lambda ngram: F.levenshtein(shorter, ngram)
            )
        )
        percent = F.floor(((width - min_distance) * 200 + width) / (width * 2))
        return (
            F.when(width == 0, 0).when(longer.contains(shorter), 100).otherwise(percent)
        )

    score = F.when(
        F.length(left) <= F.length(right), score_best_match(left, right)
    ).otherwise(score_best_match(right, left))
    return score.cast("int")


def _max_edits_per_200_chars(min_score: int) -> int:
    """Return the maximum edits per 200 characters for which the rounded partial similarity reaches ``min_score``."""
    if not 0 < min_score <= 100:
        raise ValueError("The score to reach must be from 1 to 100.")
    return 201 - 2 * min_score


def blocking_substrings(text: Column, min_score: int) -> Column:
    """Split a non-empty string into segments to use as blocking keys for fuzzy matching.

    Any longer string with a partial similarity of at least ``min_score`` contains one of the segments: by the
    pigeonhole principle, *e* edits leave at least one of *e* + 1 segments unchanged.
    """

    def split_into_segments(characters: Column) -> Column:
        length = F.size(characters).cast("bigint")
        n_segments = F.floor(length * _max_edits_per_200_chars(min_score) / 200) + 1

        def get_segment(index: Column) -> Column:
            start, end = (
                F.floor(length * boundary / n_segments).cast("int")
                for boundary in (index, index + 1)
            )
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        return F.array_distinct(
            F.transform(F.sequence(F.lit(0), n_segments - 1), get_segment)
        )

    return bind_once(F.split(text, ""), split_into_segments)


def candidate_substrings(text: Column, min_score: int) -> Column:
    """Return all substrings of a non-empty string that could match a key from ``blocking_substrings``."""
    widths = F.sequence(
        F.lit(1), F.lit(math.ceil(200 / _max_edits_per_200_chars(min_score)))
    )
    return F.flatten(F.transform(widths, lambda width: _char_ngrams(text, width)))
