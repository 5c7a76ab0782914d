"""Sparse one-hot encoding of categorical columns, stored as the indices of the active indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.execution import (
    collect_if_small,
    with_column_evaluated_once,
    literal_array,
    create_local_df,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.operators.reshaping import melt

# Up to this many indicators are inlined as map literals; above that, the lookup uses a join.
MAX_INLINE_INDICATORS = 1_000


def nullify_baselines(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Replace each attribute's minimum with null, making it the baseline category, which has no indicator."""
    baselines = df.agg(*(F.min(name) for name in attributes)).first()
    return df.withColumns(
        {
            name: F.nullif(name, F.lit(value))
            for name, value in zip(attributes, baselines, strict=True)
        }
    )


def decode_first_indicator(attribute: str, default: object) -> Column:
    """Aggregate a group to the value of its first active indicator, or ``default``. Expects nullified baselines."""
    return F.coalesce(F.min(attribute), F.lit(default))


class IndicatorEncoder:
    """A one-hot encoder with one indicator per distinct non-null value of the given categorical columns in ``df``.

    Indicators are indexed from 0, ordered by attribute and then by value: numbers numerically, strings by code point.
    ``table`` lists their ``index``, ``attribute`` and ``value``; ``count`` is the number of indicators.
    """

    def __init__(
        self,
        df: DataFrame,
        attributes: Sequence[str],
        inline_limit: int = MAX_INLINE_INDICATORS,
    ):
        self.attributes = list(attributes)
        numeric_cols = [
            name
            for name in attributes
            if isinstance(df.schema[name].dataType, NumericType)
        ]
        sort_keys = [
            F.array_position(literal_array(attributes, "string"), F.col("attribute")),
            F.when(
                F.col("attribute").isin(numeric_cols), F.col("value").try_cast("double")
            ),
            "value",
        ]
        categories = melt(df, [], attributes).distinct()
        self._inline = collect_if_small(categories.orderBy(*sort_keys), inline_limit)
        if self._inline is None:
            indexed = add_row_numbers(categories, sort_keys, "index", start=0)
            self.table = indexed.selectExpr("int(index) AS index", "attribute", "value")
            self.count = self.table.count()
        else:
            rows = [(index, *pair) for index, pair in enumerate(self._inline)]
            self.table = create_local_df(
                df.sparkSession, rows, "index int, attribute string, value string"
            )
            self.count = len(rows)

    def features(self) -> DataFrame:
        """Return each indicator's ``index`` and ``feature`` name, such as ``occupation_7``."""
        return self.table.select(
            "index", F.concat_ws("_", "attribute", "value").alias("feature")
        )

    def names(self) -> list[str]:
        """Return the feature names in index order, for use as the columns of a wide table."""
        rows = (
            self.table.orderBy("index").collect()
            if self._inline is None
            else self._inline
        )
        return [f"{row.attribute}_{row.value}" for row in rows]

    def encode(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the array column ``output_col`` with each attribute's active indicator index, or -1 if it has none."""
        index_cols = [f"_index{position}" for position in range(len(self.attributes))]
        if self._inline is None:
            for index_col, attribute in zip(index_cols, self.attributes, strict=True):
                categories = self.table.filter(F.col("attribute") == attribute)
                lookup = categories.selectExpr(
                    "value AS _value", f"index AS {index_col}"
                )
                keyed = df.withColumn("_value", F.col(attribute).cast("string"))
                df = lookup_join(keyed, lookup, ["_value"], "left").drop("_value")
            indices = [F.coalesce(index_col, F.lit(-1)) for index_col in index_cols]
        else:
            indices = [self._inline_index(attribute) for attribute in self.attributes]
        return df.withColumn(output_col, F.array(*indices).cast("array<int>")).drop(
            *index_cols
        )

    def _inline_index(self, attribute: str) -> Column:
        index_map = {
            row.value: index
            for index, row in enumerate(self._inline)
            if row.attribute == attribute
        }
        lookup = F.map_from_arrays(
            literal_array(index_map.keys(), "string"),
            literal_array(index_map.values(), "int"),
        )
        return F.coalesce(lookup[F.col(attribute).cast("string")], F.lit(-1))


def indicator_sums(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Count the rows (``n_rows``) with each indicator active, per group and ``feature``. Zero counts are omitted."""
    counts = melt(df, keys, attributes).groupBy(*keys, "attribute", "value").count()
    return counts.select(
        *keys,
        F.concat_ws("_", "attribute", "value").alias("feature"),
        F.col("count").alias("n_rows"),
    )


def indicator_matrix(
    sums: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Pivot indicator sums to one row per group and one column per feature.

    Spark column names are case-insensitive, so a feature that differs from an earlier one only by case gets a
    ``#`` suffix.
    """
    entries = F.collect_list(
        F.when(F.col("feature").isNotNull(), F.struct("feature", "n_rows"))
    )
    grouped = sums.groupBy(*keys).agg(F.map_from_entries(entries).alias("_sums"))
    dense_sums = F.transform(
        literal_array(features, "string"),
        lambda name: F.coalesce(F.col("_sums")[name], F.lit(0)),
    )
    output_cols = list(keys)
    used_names = {key.lower() for key in keys}
    for feature in features:
        while feature.lower() in used_names:
            feature += "#"
        used_names.add(feature.lower())
        output_cols.append(feature)
    sum_exprs = (f"_sums[{position}]" for position in range(len(features)))
    return (
        with_column_evaluated_once(grouped, "_sums", dense_sums)
        .selectExpr(*keys, *sum_exprs)
        .toDF(*output_cols)
    )
