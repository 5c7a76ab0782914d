"""I-Match document fingerprints: hashes of a text's discriminative terms under several randomized lexicons.

Very common and very rare terms are excluded, so stop words, typos, word order and formatting don't affect a
fingerprint. Everything here runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions import ColumnOrName, bind_once
from tillhouse.llm.columns import to_hex64, text_or_empty
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers

IDF_BAND = (0.3, 0.9)
# Fraction of the lexicon sampled into each random subset. Dense subsets detect close duplicates; sparser
# subsets tolerate larger edits.
SUBSET_FRACTIONS = (0.75, 0.5, 0.33, *(0.2 * 0.83**step for step in range(28)))
MAX_BROADCAST_TERMS = 1_000_000

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Lexicon:
    """Terms that meet the minimum document frequency, materialized in ``ranked`` as ``term`` and ``rank``.

    Rank 1 is the most frequent term. The top ``n_common`` terms are too common to be discriminative. They are retained
    so they can be identified and filtered out before any shuffle.
    """

    ranked: DataFrame
    n_common: int

    def count(self) -> int:
        """Return the number of terms within the IDF band."""
        return self.ranked.count() - self.n_common


def build_lexicon(
    documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> Lexicon:
    """Build a lexicon of the terms whose inverse document frequency (IDF) falls within ``idf_band``.

    A term is a lowercased run of letters and digits, identified by its 64-bit hash, which also breaks frequency
    ties. For a term that appears in d of N documents, IDF is normalized to log(N / d) / log(N): 0 for a
    term in every document, 1 for a term in only one.
    """
    n_documents = documents.count()
    max_doc_freq, min_doc_freq = (n_documents ** (1 - idf) for idf in idf_band)
    doc_freqs = (
        documents.select(F.explode(_terms()).alias("word"))
        .groupBy(F.xxhash64("word").alias("term"))
        .count()
    )
    vocabulary = materialize(doc_freqs.filter(F.col("count") >= min_doc_freq))
    ranked = add_row_numbers(vocabulary, [F.desc("count"), "term"], "rank").select(
        "term", "rank"
    )
    return Lexicon(
        materialize(ranked), vocabulary.filter(F.col("count") > max_doc_freq).count()
    )


def fingerprint_texts(
    documents: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each text. Rows with identical keys and text are deduplicated.

    A fingerprint is an array: the hash of the text's sorted distinct terms in the full lexicon, followed by one hash
    per subset, or null if the subset contains none of them. A text with no lexicon terms, such as a null or empty
    one, uses the hash of its raw text as the first element, so it matches only its exact duplicates.
    Fingerprints are comparable only if they come from the same lexicon.

    The ``broadcast_terms`` most frequent terms are looked up with a broadcast join. Only rarer terms are shuffled
    to join with the rest of the lexicon, if any, so that join is small and free of hot keys.
    """
    text_hash = F.xxhash64(text_or_empty()).alias("_text_hash")
    words = documents.select(*keys, text_hash, _terms().alias("_words"))
    terms = words.select(
        *keys, "_text_hash", F.posexplode_outer("_words").alias("_place", "_word")
    )
    terms = terms.withColumn(
        "_term", F.when(F.col("_word").isNotNull(), F.xxhash64("_word"))
    ).drop("_word")
    term_ranks = lexicon.ranked.selectExpr("term AS _term", "rank AS _rank")
    rank = F.col("_rank")
    in_band = rank > lexicon.n_common
    is_frequent = rank <= broadcast_terms
    joined = terms.join(F.broadcast(term_ranks.filter(is_frequent)), "_term", "left")
    # Always keep each text's first row, so texts with no lexicon terms still get a fingerprint.
    filtered = joined.filter(in_band | (F.coalesce("_place", F.lit(0)) == 0))
    if lexicon.ranked.count() > broadcast_terms:
        unmatched = joined.filter(rank.isNull()).drop("_rank")
        filtered = filtered.unionByName(
            lookup_join(unmatched, term_ranks.filter(in_band & ~is_frequent), ["_term"])
        )
    term_sets = filtered.groupBy(*keys, "_text_hash").agg(
        F.sort_array(F.collect_set(F.when(in_band, rank))).alias("_terms")
    )

    full_hash = F.coalesce(_hash_terms(F.col("_terms")), F.col("_text_hash"))
    subset_hashes = [
        bind_once(_sample_terms(F.col("_terms"), seed, fraction), _hash_terms)
        for seed, fraction in enumerate(subset_fractions)
    ]
    return term_sets.select(
        *keys, F.array(full_hash, *subset_hashes).alias("fingerprint")
    )


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return fingerprint similarity from 0 to 1: the fraction of matching hashes, ignoring those null in both."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(F.coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as colon-separated hex hashes, with an empty field for each empty subset."""
    return F.array_join(
        F.transform(fingerprint, lambda part: F.when(part.isNotNull(), to_hex64(part))),
        ":",
        "",
    )


def _terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TERM_PATTERN), 0)
    )


def _sample_terms(terms: Column, seed: int, fraction: float) -> Column:
    hash_threshold = int(fraction * (2**32 - 1)) - 2**31
    return F.filter(terms, lambda term: F.hash(term, F.lit(seed)) <= hash_threshold)


def _hash_terms(terms: Column) -> Column:
    return F.when(F.size(terms) > 0, F.xxhash64(terms))
