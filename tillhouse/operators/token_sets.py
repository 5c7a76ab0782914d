"""Fuzzy-match labels by token set ratio, which tolerates differences in case, word order and extra words.

Three strings are built for each label and target: the shared tokens, the shared tokens plus the label's remaining
tokens, and the shared tokens plus the target's remaining tokens. The ``score`` is the highest pairwise similarity
among them. The similarity of the last two, the full-string similarity, is used to break ties.

Both the best-match search and the threshold similarity join use inverted indexes that omit the most frequent entries.
Score bounds account for the omitted candidates, so the results are identical to scoring all pairs.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import (
    with_column_evaluated_once,
    materialize,
    repartition_for_cpu,
    repartition_scan_if_needed,
)
from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import (
    CATALOGUE_PAGE_SIZE,
    Catalogue,
    lookup_join,
    salted_join,
)
from tillhouse.operators.ranking import add_row_numbers, top_n_per_group

# Words that occur in more targets than this are not indexed, which caps a label's join fan-out per word.
TARGETS_PER_WORD = 100
# Below this score, two matching strings are not guaranteed to share a character bigram.
MIN_SCORE_THRESHOLD = 68


def to_token_set(text: ColumnOrName) -> Column:
    """Split the lower-cased text into distinct alphanumeric tokens, sorted by code point."""
    return F.array_sort(
        F.array_distinct(
            F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
        )
    )


def match_by_token_set(
    labels: DataFrame,
    targets: DataFrame,
    name: str,
    ties: Sequence[str],
    page_size: int = CATALOGUE_PAGE_SIZE,
    targets_per_word: int = TARGETS_PER_WORD,
) -> DataFrame:
    """Join each row to the target whose ``name`` best matches its ``label``, and add the match ``score``.

    There is no minimum score. Ties are broken by highest full-string similarity, then by lowest ``ties`` values.
    Text with no tokens always scores 0. The added columns are null if the label is null or there are no targets.

    Targets that share a rare word with the label are found with an equi-join. Other targets may still be the best
    match through common words or character similarity, so they are scored if a length-based upper bound reaches the
    best score from the equi-join.
    """
    tokenized_labels = materialize(labels.withColumn("words", to_token_set("label")))
    queries = (
        tokenized_labels.select("words")
        .dropna()
        .distinct()
        .withColumn("label_no", F.monotonically_increasing_id())
    )
    queries = materialize(queries)
    tokenized_targets = targets.withColumn("target_words", to_token_set(name)).dropna(
        subset="target_words"
    )
    tokenized_targets = add_row_numbers(
        top_n_per_group(tokenized_targets, ["target_words"], ties, 1, "_first").drop(
            "_first"
        ),
        ties,
        "target_no",
    )

    index = _split_common_and_rare_words(
        tokenized_targets.select("target_no", "target_words"), targets_per_word
    )
    rare_word_matches = materialize(
        queries.join(_match_on_rare_words(queries, index), "label_no", "left")
    )
    candidates = rare_word_matches.select("words", "best").union(
        _best_by_spelling(
            repartition_scan_if_needed(rare_word_matches), index, page_size
        )
    )
    best_matches = candidates.groupBy("words").agg(F.min("best").alias("best"))
    best_matches = best_matches.selectExpr(
        "words", "best.target_no", "-best.shortfall AS score"
    )
    matched_targets = materialize(
        lookup_join(
            best_matches, tokenized_targets.drop("target_words"), ["target_no"]
        ).drop("target_no")
    )
    return salted_join(
        tokenized_labels, matched_targets, ["words"], ["label"], "left"
    ).drop("words")


def most_similar_by_words(
    labels: DataFrame, targets: DataFrame, name: str, ties: Sequence[str]
) -> DataFrame:
    """Return each distinct ``label`` with its best target's ``score`` and columns; empty if there are no targets."""
    matches = match_by_token_set(labels.select("label").distinct(), targets, name, ties)
    return matches.filter("score IS NOT NULL").select(
        "label", "score", *targets.columns
    )


def pairs_by_words(labels: DataFrame, targets: DataFrame, at_least: int) -> DataFrame:
    """Return all distinct ``label`` and ``target`` pairs with ``score >= at_least``. Text with no tokens never matches.

    A matching pair shares either most words of the shorter string or many character bigrams, neither of which depends
    on word order. Candidates are generated by prefix filtering (Xiao et al., WWW 2008): with tokens sorted from rarest
    to most frequent, both strings must have enough weight remaining at their first shared token. A string's most
    frequent tokens are therefore never used as join keys.
    """
    if not MIN_SCORE_THRESHOLD <= at_least <= 100:
        raise ValueError(
            f"The score to reach must be from {MIN_SCORE_THRESHOLD} to 100."
        )
    combined_df = labels.selectExpr("true AS is_label", "label AS text").union(
        targets.selectExpr("false", "target")
    )
    derived_cols = {
        "words": to_token_set("text"),
        "text_no": F.monotonically_increasing_id(),
    }
    texts = materialize(
        combined_df.dropna().distinct().withColumns(derived_cols)
    ).filter("size(words) > 0")
    pairs = _pairs_sharing_enough(_build_prefix_filter_tokens(texts), at_least)
    for side in ("label", "target"):
        side_texts = texts.selectExpr(
            f"text_no AS {side}_no", f"text AS {side}", f"words AS {side}_words"
        )
        pairs = lookup_join(pairs, side_texts, [f"{side}_no"])
    score, _ = _score_and_similarity(F.col("label_words"), F.col("target_words"))
    return (
        with_column_evaluated_once(pairs, "score", score)
        .filter(F.col("score") >= at_least)
        .select("label", "target", "score")
    )


def _split_common_and_rare_words(index: DataFrame, targets_per_word: int) -> DataFrame:
    """Split each target's words into ``common_words`` and ``rare_words`` by document frequency."""
    postings = index.select("target_no", F.explode("target_words").alias("word"))
    frequent_words = materialize(
        postings.groupBy("word").count().filter(F.col("count") > targets_per_word)
    )
    common_by_target = (
        lookup_join(postings, frequent_words, ["word"])
        .groupBy("target_no")
        .agg(F.collect_list("word").alias("listed"))
    )
    common_words = F.coalesce("listed", F.array())
    word_cols = {
        "common_words": common_words,
        "rare_words": F.array_except("target_words", common_words),
    }
    return materialize(
        index.join(common_by_target, "target_no", "left")
        .withColumns(word_cols)
        .drop("listed")
    )


def _match_on_rare_words(queries: DataFrame, index: DataFrame) -> DataFrame:
    """Find the ``best`` target sharing a rare word with each ``label_no``, omitting labels that have none."""
    postings = index.select("target_no", F.explode("rare_words").alias("word"))
    hits = salted_join(
        queries.select("label_no", F.explode("words").alias("word")),
        postings,
        ["word"],
        ["label_no"],
    )
    pairs = lookup_join(
        lookup_join(hits.drop("word").distinct(), queries, ["label_no"]),
        index,
        ["target_no"],
    )
    sort_key = _rank(
        *_score_and_similarity(F.col("words"), F.col("target_words")),
        F.col("target_no"),
    )
    return (
        pairs.select("label_no", sort_key.alias("rank"))
        .groupBy("label_no")
        .agg(F.min("rank").alias("best"))
    )


def _best_by_spelling(so_far: DataFrame, index: DataFrame, page_size: int) -> DataFrame:
    """Find each page's ``best`` target among those that share no rare word with ``words`` but could be the top match."""
    catalogue = Catalogue(
        index.withColumn("text", F.array_join("target_words", " ")).drop(
            "target_words"
        ),
        page_size,
    )
    best_score = F.coalesce(-F.col("best.shortfall"), F.lit(0))
    texts = with_column_evaluated_once(so_far, "text", F.array_join("words", " "))
    texts = with_column_evaluated_once(texts, "length", F.length("text"))

    def score_containment(target: Column) -> Column:
        return _containment_score(
            F.col("words"),
            target["common_words"],
            F.least("length", F.length(target["text"])),
        )

    def is_candidate(target: Column) -> Column:
        label_length = F.col("length")
        target_length = F.length(target["text"])
        # For two different strings of equal length, the longest common subsequence is at most length - 1.
        max_lcs_length = F.greatest(
            F.least(label_length, target_length)
            - (label_length == target_length).cast("int"),
            F.lit(0),
        )
        upper_bound = F.greatest(
            _similarity_percent(max_lcs_length, label_length + target_length),
            score_containment(target),
        )
        return (upper_bound >= best_score) & ~F.arrays_overlap(
            "words", target["rare_words"]
        )

    def build_sort_key(target: Column, common_length: Column) -> Column:
        similarity = _similarity_percent(
            common_length, F.col("length") + F.length(target["text"])
        )
        return _rank(
            F.greatest(similarity, score_containment(target)),
            similarity,
            target["target_no"],
        )

    pruned_pages = with_column_evaluated_once(
        catalogue.with_pages(texts), "page", F.filter("page", is_candidate)
    )
    candidate_pages = pruned_pages.filter("size(page) > 0")
    lcs_df = candidate_pages.withColumn(
        "common", _lcs_lengths(F.col("text"), F.col("page.text"))
    )
    return lcs_df.select(
        "words", F.array_min(F.zip_with("page", "common", build_sort_key)).alias("best")
    )


def _build_prefix_filter_tokens(texts: DataFrame) -> DataFrame:
    """Return each text's distinct words and character bigrams with their suffix weights.

    The suffix weight, ``ahead``, sums the weights from a token through the most frequent token of the same type. A
    word's weight is its length plus one for the space, and a bigram's is its occurrence count. For either token type,
    the weights sum to the ``length`` of the joined words plus one.
    """
    joined_text = F.array_join("words", " ")
    bigrams = F.regexp_extract_all(
        F.concat(F.lit(" "), joined_text, F.lit(" ")), F.lit("(?=(..))."), 1
    )
    text_cols = ["text_no", "is_label", "length"]
    token_keys = ["is_word", "piece"]
    tokens_by_type = F.stack(
        F.lit(2), F.lit(True), "words", F.lit(False), bigrams
    ).alias("is_word", "pieces")
    token_arrays = with_column_evaluated_once(
        texts, "length", F.length(joined_text)
    ).select(*text_cols, tokens_by_type)
    weight = F.sum(F.expr("if(is_word, length(piece) + 1, 1)")).alias("weight")
    token_weights = materialize(
        token_arrays.withColumn("piece", F.explode("pieces"))
        .groupBy(*text_cols, *token_keys)
        .agg(weight)
    )
    token_stats = salted_join(
        token_weights,
        materialize(token_weights.groupBy(*token_keys).count()),
        token_keys,
        ["text_no"],
    )
    frequency_window = Window.partitionBy("text_no", "is_word").orderBy(
        F.desc("count"), "piece"
    )
    return materialize(
        token_stats.select(
            *text_cols,
            *token_keys,
            F.sum("weight").over(frequency_window).alias("ahead"),
        )
    )


def _pairs_sharing_enough(tokens: DataFrame, at_least: int) -> DataFrame:
    """Return the candidate ``label_no`` and ``target_no`` pairs that pass the prefix filter for score ``at_least``."""
    # A similarity rounds to at least ``at_least`` when LCS length / total length >= ratio_numerator / 400.
    ratio_numerator = 2 * at_least - 1

    def min_overlap(length: Column) -> Column:
        return F.ceil(length.cast("bigint") * ratio_numerator / (400 - ratio_numerator))

    def can_reach_threshold(
        suffix_weight: Column, shorter_length: Column, longer_length: Column
    ) -> Column:
        # With padding at both ends, c common characters form c + 1 bigrams; each unmatched character breaks at most one.
        has_enough_bigrams = 400 * (suffix_weight - 1) >= (
            3 * ratio_numerator - 400
        ) * (shorter_length.cast("bigint") + longer_length)
        passes_bigram_filter = has_enough_bigrams & (
            shorter_length >= min_overlap(longer_length)
        )
        return F.when(
            F.col("is_word"), suffix_weight > min_overlap(shorter_length)
        ).otherwise(passes_bigram_filter)

    def build_join_side(
        side: str, short_is_label: Column, shorter_length: Column
    ) -> DataFrame:
        prefix_tokens = tokens.filter(
            can_reach_threshold(F.col("ahead"), shorter_length, F.col("length"))
        )
        side_struct = F.struct("text_no", "length", "ahead").alias(side)
        return prefix_tokens.select(
            short_is_label.alias("short_is_label"), "is_word", "piece", side_struct
        )

    min_match_length = F.when(F.col("is_word"), 1).otherwise(
        min_overlap(F.col("length"))
    )
    short_df = build_join_side("short", F.col("is_label"), F.col("length"))
    long_df = build_join_side("long", ~F.col("is_label"), min_match_length)
    token_matches = salted_join(
        long_df, short_df, ["short_is_label", "is_word", "piece"], ["long"]
    )
    shorter_length = F.col("short.length")
    longer_length = F.col("long.length")
    pairs = token_matches.filter(
        (shorter_length <= longer_length)
        & can_reach_threshold(
            F.least("short.ahead", "long.ahead"), shorter_length, longer_length
        )
    )
    pair_ids = pairs.selectExpr(
        "if(short_is_label, short, long).text_no AS label_no",
        "if(short_is_label, long, short).text_no AS target_no",
    )
    return repartition_for_cpu(pair_ids.distinct())


def _score_and_similarity(words: Column, other_words: Column) -> tuple[Column, Column]:
    text = F.array_join(words, " ")
    other_text = F.array_join(other_words, " ")
    similarity = _similarity_percent(
        _lcs_lengths(text, F.array(other_text))[0],
        F.length(text) + F.length(other_text),
    )
    return (
        F.greatest(
            similarity,
            _containment_score(
                words, other_words, F.least(F.length(text), F.length(other_text))
            ),
        ),
        similarity,
    )


def _containment_score(
    words: Column, other_words: Column, shorter_length: Column
) -> Column:
    """Score the shared words against the shorter string, of which they are a prefix; null if ``other_words`` is empty."""
    shared_length = F.length(F.array_join(F.array_intersect(words, other_words), " "))
    return F.when(
        F.size(other_words) > 0,
        _similarity_percent(shared_length, shared_length + shorter_length),
    )


def _rank(score: Column, similarity: Column, target_no: Column) -> Column:
    return F.struct(
        (-score).alias("shortfall"),
        (-similarity).alias("unlikeness"),
        target_no.alias("target_no"),
    )


def _similarity_percent(common_length: Column, total_length: Column) -> Column:
    """Return ``2 * common_length / total_length`` as a percentage, rounded half up. Two empty strings score 0."""
    denominator = F.greatest(total_length.cast("bigint"), F.lit(1))
    return F.floor(
        (common_length.cast("bigint") * 400 + denominator) / (denominator * 2)
    ).cast("int")


def _lcs_lengths(text: Column, others: Column) -> Column:
    """Return the LCS length of ``text`` with each string in ``others``, after moving shared words to the front."""

    def aligned_lcs_length(words: list[str], other_words: list[str]) -> int:
        shared_words = set(other_words).intersection(words)
        reordered = (
            sorted(side, key=shared_words.__contains__, reverse=True)
            for side in (words, other_words)
        )
        return lcs_length(
            *map(" ".join, reordered if shared_words else (words, other_words))
        )

    @F.arrow_udf("array<int>")
    def lcs_lengths_udf(texts: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        rows = (
            (query.as_py().split(), candidates.as_py())
            for query, candidates in zip(texts, candidate_lists, strict=True)
        )
        lengths = [
            [aligned_lcs_length(words, candidate.split()) for candidate in candidates]
            for words, candidates in rows
        ]
        return pa.array(lengths, pa.list_(pa.int32()))

    return lcs_lengths_udf(text, others)


def lcs_length(left: str, right: str) -> int:
    """Return the longest common subsequence (LCS) length, bit-parallel over the shorter string (Hyyrö, 2004)."""
    shorter, longer = (left, right) if len(left) <= len(right) else (right, left)
    char_masks: dict[str, int] = {}
    for position, character in enumerate(shorter):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(shorter)) - 1
    for char_mask in filter(None, map(char_masks.get, longer)):
        matched = unmatched & char_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(shorter) - unmatched.bit_count()
