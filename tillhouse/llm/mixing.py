"""Mix the sources of a corpus to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import literal_array, materialize
from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.chance import DEFAULT_SEED, Seed, uniform
from tillhouse.llm.columns import unique_column_name, word_count
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ranking import add_row_numbers

Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_RATE = 2.0


def mix_sources(
    documents: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget_ratio: float = BUDGET_RATIO,
    max_rate: float = MAX_RATE,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Resample documents to match the target weight of each ``source``; see ``plan_mix`` and ``sample_copies``."""
    return sample_copies(
        documents,
        plan_mix(documents, word_count(), weights, budget_ratio, max_rate),
        seed=seed,
    )


def plan_mix(
    documents: DataFrame,
    size: ColumnOrName,
    weights: Weights = DEFAULT_WEIGHTS,
    budget_ratio: float = BUDGET_RATIO,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``weight``, ``target`` size and sampling ``rate``.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a list assigned round-robin in code point
    order. Null is treated as a source and sorts last. A budget of ``budget_ratio`` times the corpus size is allocated
    by weight. Each target is capped at ``max_rate`` times its source size, and the excess is redistributed until no
    source exceeds its cap. A null ``size`` counts as 0, and a source of size 0 has rate 0.
    """
    sizes_df = documents.groupBy("source").agg(
        F.sum(F.coalesce(as_column(size), F.lit(0))).alias("source_size")
    )
    sources = _with_source_weights(materialize(sizes_df), weights)
    size_cap = F.col("source_size") * float(max_rate)
    target = F.least(
        size_cap,
        F.col("weight") * _solve_size_per_weight(sources, size_cap, budget_ratio),
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0)),
        F.lit(float(max_rate)),
    )
    return materialize(
        sources.select(
            "source",
            "source_size",
            "weight",
            target.alias("target"),
            rate.alias("rate"),
        )
    )


def join_mix_plan(
    documents: DataFrame,
    plan: DataFrame,
    output_col: str,
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Join each document to the plan row for its source, added as the struct column ``output_col``.

    The plan is materialized, so Spark broadcasts it if its size statistics are small enough. Otherwise, salting on the
    ``identity`` columns spreads the documents of a skewed source across tasks.
    """
    join_key = unique_column_name(documents, "source_key")
    keyed_plan = plan.select(
        F.struct("source").alias(join_key), F.struct("*").alias(output_col)
    )
    return salted_join(
        documents.drop(output_col).withColumn(join_key, F.struct("source")),
        keyed_plan,
        [join_key],
        identity,
    ).drop(join_key)


def sample_copies(
    documents: DataFrame,
    plan: DataFrame,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Emit floor(rate) copies of each document, plus one more with probability equal to the rate's fractional part.

    Sampling uses a hash of ``seed`` and the ``identity`` columns, so it is deterministic and duplicate rows get the
    same number of copies. The schema is unchanged.
    """
    plan_col = unique_column_name(documents, "planned")
    copy_col = unique_column_name(documents, "copy")
    rate = F.col(plan_col)["rate"]
    n_copies = F.floor(rate) + (
        uniform(f"{seed}:mix", *identity) < rate - F.floor(rate)
    ).cast("int")
    exploded = F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    return (
        join_mix_plan(documents, plan, plan_col, identity)
        .withColumn(copy_col, exploded)
        .drop(plan_col, copy_col)
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [{"name": name, "weight": weight} for name, weight in weights.items()]
        entries_array = literal_array(entries, "struct<name: string, weight: double>")
        matched_entry = F.get(
            F.filter(
                entries_array, lambda entry: entry["name"].eqNullSafe(F.col("source"))
            ),
            0,
        )
        return sources.withColumn(
            "weight", F.coalesce(matched_entry["weight"], F.lit(0.0))
        )
    numbered_df = add_row_numbers(
        sources, [F.asc_nulls_last("source")], "position", start=0
    )
    weight_index = (F.col("position") % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", F.get(literal_array(weights, "double"), weight_index)
    )


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, budget_ratio: float
) -> float:
    """Return the size per unit of weight after redistributing the excess of capped sources (water-filling).

    Each iteration runs one small aggregation.
    """
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = size_cap <= F.col("weight") * size_per_weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget_ratio
            - F.sum(F.when(is_capped, size_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
