"""Allocate limited stock to a day's requests, where a product may be listed under several labels.

Requests may be served in any order, so the order is chosen to let each product's queue be processed independently.
The first wave serves first choices. In each later wave, pending requests sample uniformly from their label's in-stock
products. A request whose product sells out before its turn is retried in the next wave, so each served request has
sampled uniformly from what was in stock at its turn. No task has to hold all of a label's products or requests.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize, union_all
from tillhouse.functions.chance import Seed, uniform
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.sampling import sample_weighted

# Probability that a customer abandons the purchase instead of accepting a substitute.
ABANDON_PROBABILITY = 0.2
# A purchase that exceeds the budget by more than this amount is reduced to one unit.
BUDGET_TOLERANCE = 5.0


def serve_requests(
    requests: DataFrame, label_products: DataFrame, products: DataFrame, seed: Seed
) -> DataFrame:
    """Return the outcome of each request that finds a product in stock; ``wave``, then ``position``, gives the order.

    ``requests`` has a unique ``request_no``, plus ``label``, ``first_choice``, ``wanted_quantity`` and ``budget``.
    ``label_products`` maps labels to ``product_id``, and ``products`` has ``unit_price`` and ``stock``. Wave 0 contains
    the first choices. ``product_id``, ``unit_price`` and ``quantity`` are null for abandoned purchases.
    """
    initial_stock = products.select("product_id", "unit_price", "stock").filter(
        "stock > 0"
    )
    # Cap the queues: every buyer takes at least one unit and few abandon, so stock would run out before the rest.
    max_queue_length = min(
        2 * (initial_stock.agg(F.max("stock")).first()[0] or 0) + 64, 2**31 - 1
    )
    pending_df = requests.select(
        "request_no", "label", "first_choice", "wanted_quantity", "budget"
    )
    pending_df = materialize(
        pending_df.withColumn(
            "position", F.xxhash64(F.lit(f"{seed}:turn"), "request_no")
        )
    )
    choices = pending_df.withColumns(
        {"product_id": F.col("first_choice"), "leaves": F.lit(False)}
    )
    waves, remaining_stock = [], initial_stock
    while True:
        waves.append(
            _serve_queues(choices, remaining_stock, max_queue_length).withColumn(
                "wave", F.lit(len(waves))
            )
        )
        units_sold = (
            union_all(waves).groupBy("product_id").agg(F.sum("quantity").alias("sold"))
        )
        remaining_stock = initial_stock.join(
            units_sold, "product_id", "left"
        ).withColumn("stock", F.expr("stock - coalesce(sold, 0)"))
        remaining_stock = remaining_stock.filter("stock > 0").drop("sold")
        available_df = label_products.join(remaining_stock, "product_id", "semi")
        unserved_df = pending_df.join(waves[-1], "request_no", "anti")
        pending_df = materialize(
            lookup_join(
                unserved_df,
                available_df.select("label").distinct(),
                ["label"],
                "left_semi",
            )
        )
        if pending_df.isEmpty():
            return union_all(waves)
        options = available_df.withColumn("weight", F.lit(1))
        wave_seed = f"{seed}:wave{len(waves)}"
        choices = sample_weighted(
            pending_df, options, ["label"], "product_id", ["request_no"], wave_seed
        )
        choices = choices.withColumn(
            "leaves", uniform(f"{seed}:leaves", "request_no") < ABANDON_PROBABILITY
        )


def _serve_queues(
    choices: DataFrame, products: DataFrame, max_queue_length: int
) -> DataFrame:
    """Process each product's queue in order, returning the requests reached while it is still in stock."""
    order_by = ["position", "request_no"]
    queues = top_n_per_group(choices, ["product_id"], order_by, max_queue_length).join(
        products, "product_id"
    )
    sorted_queues = queues.repartition("product_id").sortWithinPartitions(
        "product_id", *order_by
    )
    schema = "request_no bigint, position bigint, product_id bigint, unit_price double, quantity bigint"
    served_df = sorted_queues.mapInArrow(_allocate_stock, schema)
    purchase_cols = {
        name: F.when(F.col("quantity") > 0, F.col(name))
        for name in ("product_id", "unit_price", "quantity")
    }
    return materialize(served_df.withColumns(purchase_cols))


def _allocate_stock(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Allocate each product's stock to its requests in queue order. Abandoned purchases get quantity 0."""
    current_product_id = remaining = None
    for batch in batches:
        inputs = batch.select(
            ["product_id", "unit_price", "stock", "wanted_quantity", "budget", "leaves"]
        )
        quantities = []
        for product_id, price, stock, requested, budget, abandoned in zip(
            *inputs.to_pydict().values(), strict=True
        ):
            if product_id != current_product_id:
                current_product_id, remaining = product_id, stock
            allocated = (
                0
                if abandoned
                else (
                    1
                    if min(requested, remaining) * price > budget + BUDGET_TOLERANCE
                    else min(requested, remaining)
                )
            )
            quantities.append(allocated if remaining > 0 else None)
            remaining = max(remaining - allocated, 0)
        output_batch = batch.select(
            ["request_no", "position", "product_id", "unit_price"]
        )
        yield output_batch.append_column(
            "quantity", pa.array(quantities, pa.int64())
        ).drop_null()
