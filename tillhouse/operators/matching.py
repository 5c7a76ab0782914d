"""Fuzzy matching of labels. Only distinct labels are compared; callers join the result back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import (
    with_column_evaluated_once,
    materialize,
    repartition_for_cpu,
)
from tillhouse.functions.similarity import (
    edit_similarity,
    partial_similarity,
    candidate_substrings,
    blocking_substrings,
)
from tillhouse.functions.text import normalize_label
from tillhouse.operators.joins import Catalogue, lookup_join

# Substrings shared by more texts than this, such as part of a root's name, are salted across several join keys.
TEXTS_PER_KEY = 1_000


def most_similar(
    labels: DataFrame, targets: DataFrame, name: str, ties: Sequence[str]
) -> DataFrame:
    """Match each distinct ``label`` to the target with the most similar ``name``, with no minimum ``score``.

    Case and punctuation are ignored. Ties are broken by the ``ties`` columns in ascending order. The result
    has ``label``, ``score`` and the target's columns; it is empty if there are no targets.
    """
    catalogue = Catalogue(targets.withColumn("_folded", normalize_label(name)))

    def sort_key(target: Column) -> Column:
        negated_score = -edit_similarity(F.col("folded"), target["_folded"])
        return F.struct(
            negated_score.alias("shortfall"),
            *(target[column] for column in ties),
            target.alias("target"),
        )

    distinct_labels = (
        labels.select("label")
        .dropna()
        .distinct()
        .withColumn("folded", normalize_label("label"))
    )
    best_matches = catalogue.best(distinct_labels, sort_key).filter("best IS NOT NULL")
    return best_matches.selectExpr(
        "label", "0 - best.shortfall AS score", "best.target.*"
    ).drop("_folded")


def similar_pairs(labels: DataFrame, targets: DataFrame, at_least: int) -> DataFrame:
    """Return all distinct ``label`` and ``target`` pairs whose partial similarity ``score`` is ``at_least`` or more.

    Candidates come from an equi-join on the shorter text's blocking substrings, which has no false negatives. The
    substrings carry only their text's ID and length; the texts are joined back after the ID pairs are deduplicated.
    """
    combined = labels.selectExpr("true AS is_label", "label AS text").union(
        targets.selectExpr("false", "target")
    )
    texts = combined.dropna().distinct().withColumn("folded", normalize_label("text"))
    texts = materialize(
        texts.withColumn("text_no", F.monotonically_increasing_id())
    ).filter("folded != ''")
    pairs = _find_candidate_pairs(texts, at_least)
    for side in ("label", "target"):
        text_lookup = texts.selectExpr(
            f"text_no AS {side}_no", f"text AS {side}", f"folded AS {side}_folded"
        )
        pairs = lookup_join(pairs, text_lookup, [f"{side}_no"])
    scored = with_column_evaluated_once(
        pairs,
        "score",
        partial_similarity(F.col("label_folded"), F.col("target_folded")),
    )
    return scored.filter(F.col("score") >= at_least).select("label", "target", "score")


def _find_candidate_pairs(texts: DataFrame, at_least: int) -> DataFrame:
    """Return ``label_no`` and ``target_no`` pairs whose longer text contains a blocking substring of the shorter."""

    def explode_substrings(
        side: str, short_is_label: Column, substrings: Column
    ) -> DataFrame:
        text_metadata = F.struct("text_no", F.length("folded").alias("length")).alias(
            side
        )
        projected = texts.select(
            short_is_label.alias("short_is_label"), text_metadata, "folded"
        )
        return projected.withColumn("piece", F.explode(substrings)).drop("folded")

    keys = ["short_is_label", "piece"]
    short = explode_substrings(
        "short", F.col("is_label"), blocking_substrings(F.col("folded"), at_least)
    )
    long = materialize(
        explode_substrings(
            "long", ~F.col("is_label"), candidate_substrings(F.col("folded"), at_least)
        )
    )
    salt_counts = materialize(
        long.groupBy(*keys)
        .agg(F.ceil(F.count("*") / TEXTS_PER_KEY).alias("n"))
        .filter("n > 1")
    )
    short = lookup_join(short, salt_counts, keys, "left").withColumn(
        "salt", F.expr("explode(sequence(0, nvl(n, 1) - 1))")
    )
    long = lookup_join(long, salt_counts, keys, "left").withColumn(
        "salt", F.expr("pmod(xxhash64(long), nvl(n, 1))")
    )
    # Force a sort-merge join: size estimates after an explode are unreliable, so neither side is safe to broadcast.
    candidates = short.join(long.hint("merge"), [*keys, "salt"]).filter(
        "short.length <= long.length"
    )
    pairs = candidates.selectExpr(
        "if(short_is_label, short, long).text_no AS label_no",
        "if(short_is_label, long, short).text_no AS target_no",
    )
    return repartition_for_cpu(pairs.distinct())
