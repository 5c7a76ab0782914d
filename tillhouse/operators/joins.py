"""Joins that stay balanced when the join keys are skewed."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from tillhouse.execution import (
    collect_if_small,
    with_column_evaluated_once,
    literal_array,
    materialize,
    get_parallelism,
)
from tillhouse.functions import quoted

CATALOGUE_PAGE_SIZE = 2_000
MIN_ROWS_PER_SALT = 1_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a large DataFrame with a lookup table, keeping the plan eligible for skew join optimisation.

    Spark broadcasts the lookup if its measured size is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A lookup that was just grouped by the same keys breaks that condition.
    Null-safe equality restores it, because it is partitioned differently from any grouping.
    Null keys never match, so inner and semi joins filter them out before the shuffle.
    """
    if how in ("inner", "left_semi"):
        df = df.filter(
            F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(
        lookup.dropna(subset=list(keys)).withColumnsRenamed(aliases), conditions, how
    ).drop(*aliases.values())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the same result as ``lookup_join``, salting hot keys with a hash of the ``salt_by`` columns.

    AQE detects skew by compressed size, so it misses hot keys whose rows are nearly identical. This uses row counts
    instead, at the cost of an extra scan of the keys in ``df``. With n shuffle partitions, only the n most frequent
    keys can exceed one partition's share, so n counts are collected and the lookup gains at most n keys.
    If ``df`` is expensive to compute, pass its source table as ``counted`` to count the keys there.
    """
    # Equal numbers only have the same hash if they have the same type.
    numeric_types = {
        field.name: field.dataType
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    key_hash = F.xxhash64(
        *(
            F.col(key).try_cast(numeric_types[key]) if key in numeric_types else key
            for key in keys
        )
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (counted or df).groupBy(key_hash.alias("key")).count()
    top_keys = key_counts.orderBy(F.desc("count"), "key").take(n_partitions)
    rows_per_salt = max(
        sum(count for _, count in top_keys) / n_partitions, MIN_ROWS_PER_SALT
    )
    hot_keys = {
        key: math.ceil(count / rows_per_salt)
        for key, count in top_keys
        if count > rows_per_salt
    }
    if not hot_keys:
        return lookup_join(df, lookup, keys, how)

    salt_col = "salt"
    while any(salt_col in column.lower() for column in df.columns + lookup.columns):
        salt_col += "_"
    # Use a map literal: a join would inflate the lookup's size estimate and stop a small one from being broadcast.
    salt_counts = F.map_from_arrays(
        literal_array(hot_keys, "bigint"), literal_array(hot_keys.values(), "bigint")
    )
    n_salts = F.when(key_hash.isin(*hot_keys), salt_counts[key_hash]).otherwise(1)
    salted_df = df.withColumn(
        salt_col, F.pmod(F.xxhash64(F.lit(0), *map(quoted, salt_by)), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return lookup_join(salted_df, replicated_lookup, [*keys, salt_col], how).drop(
        salt_col
    )


class Catalogue:
    """Candidate entries for score-based best-match lookups, which cannot be expressed as an equi-join.

    A catalogue of up to ``page_size`` entries is inlined in the query plan as a literal. A larger one is split into
    pages of about that size, each task compares a page with a slice of the rows, and the per-page best matches are
    reduced to one. Both strategies are exact, and neither emits a row per comparison.
    """

    def __init__(self, entries: DataFrame, page_size: int = CATALOGUE_PAGE_SIZE):
        self._page_size = page_size
        self._entries = entries
        self._constant = None
        json_rows = collect_if_small(
            entries.select(F.to_json(F.struct("*"))), page_size
        )
        if json_rows is not None:
            json_array = "[" + ",".join(row[0] for row in json_rows) + "]"
            self._constant = F.from_json(F.lit(json_array), ArrayType(entries.schema))

    def with_pages(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per page, with that page's entries in the array column ``page``."""
        if self._constant is not None:
            return df.withColumn("page", self._constant)
        entries = materialize(self._entries)
        n_pages = math.ceil(entries.count() / self._page_size)
        n_slices = get_parallelism(df.sparkSession)
        pages = (
            entries.groupBy(_hash_bucket(entries, n_pages).alias("_page_no"))
            .agg(F.collect_list(F.struct(*entries.columns)).alias("page"))
            .withColumn("_slice_no", _explode_range(n_slices))
        )
        sliced = df.withColumn("_slice_no", _hash_bucket(df, n_slices)).withColumn(
            "_page_no", _explode_range(n_pages)
        )
        join_keys = ["_page_no", "_slice_no"]
        return (
            sliced.repartition(n_slices, *join_keys)
            .join(pages.hint("merge"), join_keys)
            .drop(*join_keys)
        )

    def best(
        self,
        df: DataFrame,
        rank: Callable[[Column], Column],
        prefilter: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        """Add the column ``best`` to the distinct rows ``df``: the minimum ``rank(entry)``, or null with no entries.

        ``rank`` returns a struct of sort keys followed by any fields the caller needs from the best match.
        ``prefilter`` optionally prunes entries that cannot be the best match from each page before ranking.
        """
        page = prefilter(F.col("page")) if prefilter else F.col("page")
        best_per_page = self.with_pages(df).select(
            *df.columns, F.array_min(F.transform(page, rank)).alias("best")
        )
        if self._constant is not None:
            return with_column_evaluated_once(best_per_page, "best", F.col("best"))
        return best_per_page.groupBy(*df.columns).agg(F.min("best").alias("best"))


def _hash_bucket(df: DataFrame, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*df.columns), F.lit(n_buckets)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
