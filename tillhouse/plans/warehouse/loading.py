"""Load runs into the five warehouse tables.

``cust1``, ``cust2`` and ``products`` hold the latest attributes, ``customers_lookup`` assigns every customer a
stable surrogate key, and ``transactions`` is append-only. Invalid rows are quarantined, with a reason, in
``rejected_products`` and ``rejected_transactions``. CSV rows with a value of the wrong type are quarantined in
``mistyped_rows``. Each load is published atomically.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, create_local_df, union_all
from tillhouse.functions.dates import purchase_date
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.operators.versions import (
    AffectedRowFilter,
    earliest,
    highest_key,
    get_new_records,
    upsert,
)
from tillhouse.plans.runs.export import unpack_latest_day
from tillhouse.plans.runs.views import (
    CUSTOMER_KEY,
    split_backfill_and_latest,
    list_deliveries,
    select_deliveries,
)
from tillhouse.sources.run_folders import RunFolders
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import (
    CUSTOMER_TYPES,
    RUN_KEYS,
    Runs,
    read_runs,
    run_schema,
)

WAREHOUSE_KEYS = {
    "cust1": "unique_id",
    "cust2": "unique_id",
    "products": "product_id",
    "customers_lookup": "customer_id",
    "transactions": "transaction_id",
}
PRODUCT_ATTRIBUTES = [
    "category",
    "unit_price",
    "stock",
    "lead_days",
    "ordering_cost",
    "holding_cost_per_unit",
    "eoq",
]
REQUIRED_PRODUCT_COLUMNS = ["category", "unit_price"]


def _get_batch_rows(store: TableStore, batch: Runs, file: str) -> DataFrame | None:
    """Return the batch's rows for ``file``.

    If the batch lacks the file, return None so that an existing table is skipped, or an empty DataFrame so that
    the first load creates the table.
    """
    if file in batch or file in store:
        return batch.get(file)
    return create_local_df(store.spark, [], run_schema(file))


def merge_customers(store: TableStore, batch: Runs) -> None:
    """Upsert the batch's customers into ``cust1`` and ``cust2``."""
    updates = {
        file: df
        for file in CUSTOMER_TYPES
        if (df := _get_batch_rows(store, batch, file)) is not None
    }
    store.replace_all(
        {
            file: upsert(store.get(file), df, ["unique_id"])
            for file, df in updates.items()
        }
    )


def merge_products(store: TableStore, batch: Runs) -> None:
    """Upsert the batch's products. Rows with a null category or price are quarantined instead."""
    df = _get_batch_rows(store, batch, "products")
    if df is None:
        return
    reason = F.coalesce(
        *(
            F.when(F.col(name).isNull(), f"missing_{name}")
            for name in REQUIRED_PRODUCT_COLUMNS
        )
    )
    valid_df = df.filter(reason.isNull()).select(
        "product_id", *PRODUCT_ATTRIBUTES, "run_id", "run_at"
    )
    invalid_df = df.withColumn("reason", reason).filter("reason IS NOT NULL")
    rejected = get_new_records(
        store.get("rejected_products"), invalid_df, ["product_id", "run_at"]
    )
    merged = upsert(store.get("products"), valid_df, ["product_id"])
    run_concurrently(
        store.spark,
        [
            partial(store.replace, "products", merged),
            partial(store.append, "rejected_products", rejected),
        ],
    )


def with_customer_key(lookup: DataFrame) -> DataFrame:
    """Add ``cust_type`` and ``unique_id``, the join key used by transactions, to the customer lookup."""
    return lookup.selectExpr(
        "*",
        "if(cust1_id IS NULL, 'Cust2', 'Cust1') AS cust_type",
        "coalesce(cust1_id, cust2_id) AS unique_id",
    )


def upsert_customer_lookup(
    lookup: DataFrame | None,
    cust1: DataFrame,
    cust2: DataFrame,
    changed_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the lookup updated from the current customer tables. ``changed_keys``, if given, limits the update.

    Existing customers keep their ``customer_id`` and get their current segment and run. New customers get
    sequential ids after the current maximum, in order of first appearance.
    """
    customers = union_all(
        df.selectExpr(
            f"'{cust_type}' AS cust_type",
            "unique_id",
            "segment_id",
            "run_id",
            "created_at",
        )
        for cust_type, df in zip(CUSTOMER_TYPES.values(), (cust1, cust2), strict=True)
    )
    order_by = ["created_at", *CUSTOMER_KEY]
    if lookup is None:
        numbered = add_row_numbers(customers, order_by, "customer_id")
    else:
        affected = AffectedRowFilter(changed_keys or customers, CUSTOMER_KEY)
        (customers, _), (existing, unchanged) = affected.split(
            customers
        ), affected.split(with_customer_key(lookup))
        joined = customers.join(
            existing.select(*CUSTOMER_KEY, "customer_id"), CUSTOMER_KEY, "left"
        )
        next_id = highest_key(lookup, "customer_id") + 1
        new_customers = add_row_numbers(
            joined.filter("customer_id IS NULL"), order_by, "customer_id", next_id
        )
        numbered = union_all(
            [unchanged, joined.filter("customer_id IS NOT NULL"), new_customers]
        )
    return numbered.selectExpr(
        "customer_id",
        "if(cust_type = 'Cust1', unique_id, NULL) AS cust1_id",
        "if(cust_type = 'Cust2', unique_id, NULL) AS cust2_id",
        "segment_id",
        "run_id",
        "created_at",
    )


def register_customers(store: TableStore, batch: Runs) -> None:
    """Upsert the batch's customers and update ``customers_lookup`` to match."""
    merge_customers(store, batch)
    changed_keys = union_all(
        batch.get(file, store[file].limit(0)).selectExpr(
            f"'{cust_type}' AS cust_type", "unique_id"
        )
        for file, cust_type in CUSTOMER_TYPES.items()
    )
    lookup = upsert_customer_lookup(
        store.get("customers_lookup"), store["cust1"], store["cust2"], changed_keys
    )
    store.replace("customers_lookup", lookup)


def validate_transactions(
    df: DataFrame, lookup: DataFrame, products: DataFrame, in_run_order: bool
) -> DataFrame:
    """Deduplicate transactions per run, add ``customer_id``, parse the date and set any rejection ``reason``.

    With ``in_run_order``, a row may only reference customers and products from its own or an earlier run. Loading
    many runs in one batch then gives the same result as loading them one by one.
    """
    customers = with_customer_key(lookup).selectExpr(
        *CUSTOMER_KEY, "customer_id", "created_at AS customer_since"
    )
    known_products = products.selectExpr("product_id", "created_at AS product_since")
    enriched_df = earliest(df, ["transaction_id", "run_at"])
    for dim_df, join_keys in (
        (customers, CUSTOMER_KEY),
        (known_products, ["product_id"]),
    ):
        enriched_df = salted_join(
            enriched_df, dim_df, join_keys, ["transaction_id"], "left", counted=df
        )

    def is_missing(since: str) -> Column:
        return (
            F.col(since).isNull() | (F.col(since) > F.col("run_at"))
            if in_run_order
            else F.col(since).isNull()
        )

    parsed_df = enriched_df.withColumns(
        {
            "raw_date": F.col("date_purchased"),
            "date_purchased": purchase_date("date_purchased"),
        }
    )
    reason = (
        F.when(is_missing("customer_since"), "unknown_customer")
        .when(
            F.col("product_id").isNotNull() & is_missing("product_since"),
            "unknown_product",
        )
        .when(F.expr("raw_date IS NOT NULL AND date_purchased IS NULL"), "invalid_date")
    )
    return parsed_df.select(
        "transaction_id",
        F.when(~is_missing("customer_since"), F.col("customer_id")).alias(
            "customer_id"
        ),
        *CUSTOMER_KEY,
        "product_id",
        "unit_price",
        "quantity",
        "date_purchased",
        "category",
        "run_id",
        F.col("run_at").alias("created_at"),
        "raw_date",
        reason.alias("reason"),
    )


def append_transactions(
    store: TableStore, batch: Runs, in_run_order: bool, revisited: bool
) -> int:
    """Append the first valid row of each new transaction id. Return the maximum stored id, or 0 without rows.

    Set ``revisited`` when the batch reloads earlier runs, so that their rejected rows are not quarantined twice.
    """
    df = _get_batch_rows(store, batch, "transactions")
    if df is None:
        return 0
    validated_df = validate_transactions(
        df, store["customers_lookup"], store["products"], in_run_order
    )
    # Deduplicate valid rows by transaction id, and rejected rows by transaction id and run.
    rejected_at = F.expr("if(reason IS NULL, NULL, created_at)")
    existing_df = store.matching("transactions", "transaction_id", df)
    if existing_df is not None:
        existing_df = union_all(
            [existing_df, store["rejected_transactions"].filter(F.lit(revisited))]
        )
        existing_df = existing_df.withColumn("rejected_at", rejected_at)
    keyed_df = validated_df.withColumn("rejected_at", rejected_at)
    new_df = get_new_records(
        existing_df, keyed_df, ["transaction_id", "rejected_at"], "created_at"
    ).drop("rejected_at")
    store.write_screened(
        "transactions",
        new_df,
        "reason",
        append_by="transaction_id",
        evidence=["raw_date"],
    )
    return highest_key(
        store.highest_per_part("transactions", "transaction_id"), "transaction_id"
    )


def _load(
    store: TableStore,
    batch: Runs,
    in_run_order: bool,
    revisited: bool = False,
    **notes: object,
) -> None:
    run_concurrently(
        store.spark,
        [
            partial(register_customers, store, batch),
            partial(merge_products, store, batch),
        ],
    )
    max_id = append_transactions(store, batch, in_run_order, revisited)
    store.publish(
        max_transaction_id=max(max_id, store.notes.get("max_transaction_id", 0)),
        **notes,
    )


def _filter_by_run_ids(batch: Runs, run_ids: set[str | None]) -> Runs:
    """Add a ``run_id`` filter for predicate pushdown. Every row of the batch must already have one of ``run_ids``.

    Parquet can skip row groups and pages by ``run_id``, but Spark does not push down filters on ``run_at``, a
    timestamp without time zone. An id that is null or was invalid UTF-8 would match nothing, so in that case the
    batch is returned unfiltered.
    """
    if any(
        run_id is None or "\N{REPLACEMENT CHARACTER}" in run_id for run_id in run_ids
    ):
        return batch
    return {
        file: df.filter(F.col("run_id").isin(sorted(run_ids)))
        for file, df in batch.items()
    }


def load_new_runs(store: TableStore, runs: Runs) -> list[str]:
    """Load the run files that are new or whose row count has changed, and return their run timestamps."""
    loaded = set(store.notes.get("loaded_files", []))
    deliveries = list_deliveries(runs)
    available = {
        f"{delivery.run_at} {delivery.file} {delivery.n_rows}": delivery
        for delivery in deliveries
    }
    pending = [delivery for name, delivery in available.items() if name not in loaded]
    run_times = {delivery.run_at for delivery in pending}
    if pending or "transactions" not in store:
        loaded_run_files = {name.rpartition(" ")[0] for name in loaded}
        revisited = any(
            f"{delivery.run_at} {delivery.file}" in loaded_run_files
            for delivery in pending
        )
        notes = {"loaded_files": sorted(loaded | set(available))}
        run_ids = {
            delivery.run_id for delivery in deliveries if delivery.run_at in run_times
        }
        batch = _filter_by_run_ids(select_deliveries(runs, pending), run_ids)
        _load(store, batch, in_run_order=True, revisited=revisited, **notes)
    return sorted(run_times)


def _get_loadable_rows(df: DataFrame, file: str) -> DataFrame:
    """Return rows without type errors. A null id fails the load; a null ``run_at`` defaults to the folder's date."""
    key = RUN_KEYS[file]
    required_columns = {
        key: F.coalesce(
            key, F.raise_error(F.lit(f"A row of the {file} file has no {key}."))
        ),
        "run_at": F.expr("coalesce(run_at, run_day::timestamp_ntz)"),
    }
    return (
        df.filter(F.size("mistyped") == 0)
        .withColumns(required_columns)
        .drop("run_day", "mistyped")
    )


def _get_mistyped_rows(df: DataFrame, file: str) -> DataFrame:
    row_json = F.to_json(F.struct(*run_schema(file).names)).alias("readable")
    return df.filter(F.size("mistyped") > 0).select(
        F.lit(file).alias("file"), "mistyped", row_json
    )


def load_newest_folder(
    spark: SparkSession, runs_dir: str, warehouse_dir: str | None = None
) -> TableStore:
    """Overwrite the warehouse with the latest run folder, recording its date in the ``folder_day`` note."""
    folders = RunFolders(spark, runs_dir)
    store = TableStore(spark, warehouse_dir)
    latest = folders.days()[-1:]
    if store.version and not latest:
        raise FileNotFoundError(
            f"{runs_dir} has no run folder; the warehouse is left as it is."
        )
    store.start_over()
    files = {
        file: folders.read(file, run_schema(file), latest, mistyped="mistyped")
        for file in RUN_KEYS
    }
    store.replace(
        "mistyped_rows",
        union_all(_get_mistyped_rows(df, file) for file, df in files.items()),
    )
    batch = {file: _get_loadable_rows(df, file) for file, df in files.items()}
    _load(
        store,
        batch,
        in_run_order=False,
        folder_day=str(dt.date.fromisoformat(latest[0])) if latest else None,
    )
    return store


def verify_tables(
    store: TableStore, names: Sequence[str] = tuple(WAREHOUSE_KEYS)
) -> DataFrame:
    """Return each table's row count, rejected row count and maximum natural key. Raise if a table is missing."""
    missing = [name for name in names if name not in store]
    if missing:
        raise LookupError(f"The warehouse at {store.root} lacks {', '.join(missing)}.")
    dfs = [
        create_local_df(
            store.spark,
            [(name, None) for name in names],
            "table_name string, id bigint",
        )
    ]
    for name in names:
        natural_key = RUN_KEYS.get(name, "bigint(NULL)")
        dfs.append(
            store[name].selectExpr(
                f"'{name}' AS table_name", f"{natural_key} AS id", "true AS stored"
            )
        )
        if f"rejected_{name}" in store:
            dfs.append(
                store[f"rejected_{name}"].selectExpr(
                    f"'{name}' AS table_name", "false AS stored"
                )
            )
    return (
        union_all(dfs)
        .groupBy("table_name")
        .agg(
            F.expr("count_if(stored) AS row_count"),
            F.expr("count_if(NOT stored) AS rejected_count"),
            F.expr(
                "if(table_name = 'customers_lookup', NULL, coalesce(max(id), 0)) AS max_id"
            ),
        )
    )


def warehouse_load_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest day's runs, load that folder into a fresh warehouse, and verify its five tables."""
    warehouse = load_newest_folder(
        spark, unpack_latest_day(spark, data_dir), output_dir
    )
    return verify_tables(TableStore(spark, warehouse.root))


def warehouse_load_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a persistent warehouse, load the latest run incrementally, and return the stored transactions."""
    store = TableStore(spark, output_dir)
    for batch in split_backfill_and_latest(read_runs(spark, data_dir)):
        load_new_runs(store, batch)
    return store["transactions"].drop("created_at")


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the customer files of all runs into the two stored tables, and return their union."""
    store = TableStore(spark, output_dir)
    for batch in split_backfill_and_latest(read_runs(spark, data_dir, *CUSTOMER_TYPES)):
        merge_customers(store, batch)
        store.publish()
    customers = union_all(
        store[file].withColumn("source_system", F.lit(file)) for file in CUSTOMER_TYPES
    )
    leading = ["source_system", "unique_id", "segment_id", "gender"]
    trailing = ["run_id", "created_at", "updated_at"]
    return customers.select(
        *leading,
        *(name for name in customers.columns if name not in leading + trailing),
        *trailing,
    )


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the product files of all runs into the stored product table, and return it."""
    store = TableStore(spark, output_dir)
    for batch in split_backfill_and_latest(read_runs(spark, data_dir, "products")):
        merge_products(store, batch)
        store.publish()
    return store["products"]
