"""Top up a checkpoint to target customer and product counts with records sampled from the trained models."""

import datetime as dt
import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.execution import (
    run_concurrently,
    create_local_df,
    materialize,
    new_output_path,
    repartition_for_cpu,
    union_all,
)
from tillhouse.functions.chance import DEFAULT_SEED
from tillhouse.operators.densities import Densities
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.operators.segmentation import SegmentDistributions
from tillhouse.plans.catalog.code_match import load_code_matches
from tillhouse.plans.catalog.price_table import (
    fit_category_densities,
    harmonize_archive,
)
from tillhouse.plans.catalog.taxonomy import load_taxonomy_and_products
from tillhouse.plans.runs.checkpoints import (
    summarize_restored_records,
    restore_checkpoint,
    select_latest_record_lines,
    unpack_latest_checkpoint,
)
from tillhouse.plans.segments.models import (
    learn_invoice_segments,
    learn_shopper_segments,
)
from tillhouse.plans.segments.populations import (
    draw_online_customers,
    draw_shoppers,
    sample_stocked_products,
)
from tillhouse.plans.segments.preferences import redistribute_preferences
from tillhouse.sources.checkpoints import (
    FIRST_IDS,
    RECORD_SCHEMAS,
    Checkpoint,
    CheckpointFolders,
)
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table

log = logging.getLogger(__name__)

MIN_CUSTOMERS = 100
MIN_PRODUCTS_PER_CATEGORY = 5
# Number of quantiles each record stores for its segment's density, regardless of how many rows it was fitted to.
DENSITY_POINTS = 64
# Per customer type: the category preference field, and the numeric attribute whose density is stored.
CUSTOMER_FIELDS = {
    "Cust1": ("product_category", "purchase"),
    "Cust2": ("product_line", "unit_price"),
}
RECORDS_SCHEMA = (
    "agent_type string, unique_id bigint, is_new boolean, segment_id int, budget double, stock int, n_preferences int,"
    " n_purchases int, category string, unit_price double"
)


class IdRange(NamedTuple):
    """An agent type's record count, number of unused IDs within its range, and next free ID (max + 1)."""

    n_records: int
    n_unused_ids: int
    next_free_id: int


@dataclass(frozen=True)
class PopulationModels:
    """The ``segments`` per customer type, their leaf category ``preferences``, and the ``assortment`` densities."""

    segments: dict[str, SegmentDistributions]
    preferences: DataFrame
    assortment: Densities

    @classmethod
    def learn(cls, spark: SparkSession, data_dir: str) -> "PopulationModels":
        """Train all models on the source datasets. Preferences are derived from the same segments used for sampling."""

        def prepare_catalog() -> tuple[Densities, DataFrame]:
            taxonomy, products = load_taxonomy_and_products(spark, data_dir)
            densities = fit_category_densities(
                harmonize_archive(spark, data_dir, taxonomy, products)
            )
            return densities, load_code_matches(spark, data_dir, products)

        training_tasks = [
            partial(train, spark, data_dir)
            for train in (learn_shopper_segments, learn_invoice_segments)
        ]
        *stores, (assortment, code_matches) = run_concurrently(
            spark, [*training_tasks, prepare_catalog]
        )
        shopper_model, online_model = map(SegmentDistributions.load, stores)
        code_labels = code_matches.selectExpr(
            "string(product_category) AS value", "matched_category AS label"
        )
        labelled_by_type = {
            "Cust1": (
                shopper_model,
                shopper_model.values.filter("attribute = 'product_category'").join(
                    code_labels, "value"
                ),
            ),
            "Cust2": (
                online_model,
                online_model.values.filter(
                    "attribute = 'product_line'"
                ).withColumnRenamed("value", "label"),
            ),
        }
        counts = union_all(
            model.shares.join(values, "segment_id", "left").withColumn(
                "cust_type", F.lit(cust_type)
            )
            for cust_type, (model, values) in labelled_by_type.items()
        )
        counts = counts.groupBy("cust_type", "segment_id", "label").agg(
            F.sum("n_rows").alias("count")
        )
        preferences = redistribute_preferences(
            counts,
            ["cust_type", "segment_id"],
            assortment.specs.select("category_path"),
        )
        return cls(
            {"Cust1": shopper_model, "Cust2": online_model},
            materialize(preferences),
            assortment,
        )

    def n_categories(self) -> int:
        return self.assortment.specs.select("category_path").distinct().count()

    def customers(self, cust_type: str, count: int, seed: int) -> DataFrame:
        """Sample new customers of one type with a 1-based ``row_no`` and their segment's probability maps and density."""
        model, (preference_field, amount_field) = (
            self.segments[cust_type],
            CUSTOMER_FIELDS[cust_type],
        )
        leaf_preferences = self.preferences.filter(
            F.col("cust_type") == cust_type
        ).withColumnRenamed("leaf", "value")
        probabilities = union_all(
            [leaf_preferences.withColumn("attribute", F.lit("leaf")), model.values]
        )
        fields = {"leaf": preference_field} | {
            name: name for name in ("quantity", "date") if name in model.categorical
        }
        probability_maps = probabilities.groupBy("segment_id").agg(
            *(_probability_map(name).alias(field) for name, field in fields.items())
        )
        quantiles = model.densities.quantiles(DENSITY_POINTS).filter(
            F.col("attribute") == amount_field
        )
        density = quantiles.selectExpr(
            "segment_id",
            f"array(quantiles) AS {amount_field}_data",
            f"scale AS {amount_field}_bw",
        )
        sampled_df = (draw_shoppers if cust_type == "Cust1" else draw_online_customers)(
            model, count, seed
        )
        segment_profiles = materialize(
            probability_maps.join(density, "segment_id", "left")
        )
        return lookup_join(
            sampled_df.drop(*fields.values()), segment_profiles, ["segment_id"], "left"
        )

    def products(self, per_category: int, seed: int) -> DataFrame:
        """Sample new products with a 1-based ``row_no``, replenishment parameters and initial stock."""
        sampled_df = sample_stocked_products(
            self.assortment, per_category, seed
        ).withColumn("daily_sales", F.lit(0.0))
        column_mapping = {
            "category_path": "product_category",
            "planned_eoq": "EOQ",
            "start_stock": "stock",
        }
        return add_row_numbers(
            sampled_df, ["category_path", "product_no"], "row_no"
        ).withColumnsRenamed(column_mapping)


def top_up_checkpoint(
    folders: CheckpointFolders,
    models: PopulationModels,
    counter_store: TableStore,
    customers_per_type: int | None = None,
    products_per_category: int | None = None,
    seed: int = DEFAULT_SEED,
) -> dict[str, IdRange]:
    """Write a new checkpoint with the latest checkpoint's records, if any, plus enough new ones to reach the targets.

    By default each customer type grows to the current total customer count, and the product count doubles. New IDs
    start after the maximum ID of their type. Gaps are never filled, only reported in the ``id_ranges`` table of
    ``counter_store``, along with the next free IDs. No checkpoint is written if there is nothing to add.

    Returns the ID ranges from before the top-up.
    """
    spark = folders.spark
    previous = folders.newest() if folders.root.names("run_ts=.+") else None
    lines = (
        folders.read(previous)
        if previous
        else create_local_df(spark, [], "line_id bigint, line_text string")
    )
    existing_df = select_latest_record_lines(lines).filter("problem IS NULL")
    existing_ranges = _get_id_ranges(existing_df)
    if gaps := {
        agent_type: id_range.n_unused_ids
        for agent_type, id_range in existing_ranges.items()
        if id_range.n_unused_ids
    }:
        log.warning("The restored id ranges have gaps, which stay: %s", gaps)

    n_categories = models.n_categories()
    shortfalls = _compute_shortfalls(
        existing_ranges, n_categories, customers_per_type, products_per_category
    )
    shortfalls |= {
        agent_type: 0
        for agent_type, model in models.segments.items()
        if not model.population()
    }

    def generate_lines(agent_type: str) -> DataFrame:
        count = shortfalls[agent_type]
        if agent_type == "Product":
            sampled_df = models.products(count // n_categories, seed)
        else:
            sampled_df = models.customers(agent_type, count, seed)
        new_lines = materialize(
            _to_json_lines(
                agent_type, sampled_df, existing_ranges[agent_type].next_free_id
            )
        )
        if new_lines.count() != count:
            raise RuntimeError(
                f"{count} records of type {agent_type} were missing, but {new_lines.count()} were drawn."
            )
        return new_lines

    if new_line_dfs := run_concurrently(
        spark,
        [
            partial(generate_lines, agent_type)
            for agent_type, count in shortfalls.items()
            if count
        ],
    ):
        checkpoint = _next_checkpoint(previous)
        existing_lines = existing_df.select(F.to_json("record").alias("line"))
        # Gzipped files are assigned to read tasks by size, and new records compress far better than existing ones.
        # Repartition to mix them evenly and avoid skew on read.
        folders.write(
            checkpoint,
            repartition_for_cpu(union_all([existing_lines, *new_line_dfs])),
            checkpoint.resume_date,
        )
    report_rows = [
        (
            agent_type,
            *id_range[:2],
            shortfalls[agent_type],
            id_range.next_free_id + shortfalls[agent_type],
        )
        for agent_type, id_range in existing_ranges.items()
    ]
    report_schema = "agent_type string, n_restored bigint, n_unused_ids bigint, n_added bigint, next_free_id bigint"
    counter_store.replace(
        "id_ranges", create_local_df(spark, report_rows, report_schema)
    )
    counter_store.publish()
    return existing_ranges


def _get_id_ranges(lines: DataFrame) -> dict[str, IdRange]:
    records_by_type = lines.filter("history_part = 0").groupBy("agent_type")
    id_stats = records_by_type.agg(
        F.count("*"), F.min("unique_id"), F.max("unique_id")
    ).collect()
    ranges = {
        agent_type: IdRange(count, max_id - min_id + 1 - count, max_id + 1)
        for agent_type, count, min_id, max_id in id_stats
    }
    return {
        agent_type: ranges.get(agent_type, IdRange(0, 0, first_id))
        for agent_type, first_id in FIRST_IDS.items()
    }


def _compute_shortfalls(
    id_ranges: dict[str, IdRange],
    n_categories: int,
    customers_per_type: int | None,
    products_per_category: int | None,
) -> dict[str, int]:
    """Return the number of records to add per agent type.

    Products are added evenly across categories, and only if the shortfall exceeds one per category.
    """
    if customers_per_type is None:
        customers_per_type = max(
            sum(id_ranges[cust_type].n_records for cust_type in CUSTOMER_FIELDS),
            MIN_CUSTOMERS,
        )
    n_products = id_ranges["Product"].n_records
    if products_per_category is None:
        products_per_category = max(
            math.ceil(2 * n_products / max(n_categories, 1)), MIN_PRODUCTS_PER_CATEGORY
        )
    product_shortfall = n_categories * products_per_category - n_products
    customer_shortfalls = {
        cust_type: max(customers_per_type - id_ranges[cust_type].n_records, 0)
        for cust_type in CUSTOMER_FIELDS
    }
    return customer_shortfalls | {
        "Product": (
            product_shortfall - product_shortfall % n_categories
            if product_shortfall > n_categories
            else 0
        )
    }


def _probability_map(attribute: str) -> Column:
    """Aggregate one attribute's values into a map of value to probability, normalized to sum to 1."""
    entry = F.when(F.col("attribute") == attribute, F.struct("value", "probability"))
    unnormalized_map = F.map_from_entries(F.array_sort(F.collect_list(entry)))
    return F.transform_values(
        unnormalized_map,
        lambda _, probability: probability / F.sum(entry["probability"]),
    )


def _to_json_lines(agent_type: str, sampled_df: DataFrame, first_id: int) -> DataFrame:
    """Serialize sampled rows as JSON lines. Missing collection fields (histories and orders) default to empty."""
    fields = [
        (
            F.col(name)
            if name in sampled_df.columns
            else F.expr(f"{sql_type.partition('<')[0]}()")
        )
        .cast(sql_type)
        .alias(name)
        for name, sql_type in RECORD_SCHEMAS[agent_type].items()
    ]
    key_fields = F.lit(agent_type).alias("type"), (
        F.col("row_no") - 1 + first_id
    ).alias("unique_id")
    return sampled_df.select(F.to_json(F.struct(*key_fields, *fields)).alias("line"))


def _next_checkpoint(previous: Checkpoint | None) -> Checkpoint:
    """Return the next checkpoint. The resume date does not advance, so a later ``run_ts`` is needed to make it the latest."""
    if previous is None:
        return Checkpoint(f"{dt.date.today():%Y%m%d}", "0", dt.date.today())
    run_ts = f"{dt.date.fromisoformat(previous.run_ts) + dt.timedelta(days=1):%Y%m%d}"
    return Checkpoint(run_ts, previous.run_id, previous.resume_date)


def population_top_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customers_per_type: int | None = None,
    products_per_category: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Top up the latest checkpoint in ``output_dir`` and return a summary row for every record.

    If ``output_dir`` has no checkpoints yet, start from the latest archived one.
    """
    output_dir = output_dir or new_output_path(spark, "runs")
    folders = CheckpointFolders(spark, f"{output_dir}/checkpoints")
    if (
        not folders.root.names()
        and not read_table(spark, data_dir, "checkpoint_lines").isEmpty()
    ):
        unpack_latest_checkpoint(spark, data_dir, folders.root.path)
    models = PopulationModels.learn(spark, data_dir)
    counter_store = TableStore(spark, f"{output_dir}/counters")
    previous_ranges = top_up_checkpoint(
        folders, models, counter_store, customers_per_type, products_per_category, seed
    )
    if not folders.root.names():
        return create_local_df(spark, [], RECORDS_SCHEMA)

    checkpoint_store = restore_checkpoint(spark, folders.root.path)
    products = checkpoint_store["product"].selectExpr(
        "'Product' AS agent_type",
        "unique_id",
        "product_category AS category",
        "unit_price",
    )
    first_new_id = F.coalesce(
        *(
            F.when(F.col("agent_type") == agent_type, id_range.next_free_id)
            for agent_type, id_range in previous_ranges.items()
        )
    )
    records = summarize_restored_records(checkpoint_store).join(
        products, ["agent_type", "unique_id"], "left"
    )
    flagged_df = records.withColumn("is_new", F.col("unique_id") >= first_new_id)
    return flagged_df.select(*StructType.fromDDL(RECORDS_SCHEMA).names)
