"""Save and restore checkpoints of customers and products, and export their purchase histories."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.execution import (
    run_concurrently,
    create_local_df,
    materialize,
    new_output_path,
    new_scratch_path,
    repartition_scan_if_needed,
    union_all,
)
from tillhouse.functions.dates import purchase_date
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.operators.versions import get_latest_records
from tillhouse.plans.runs.export import export_runs, get_run_folders
from tillhouse.plans.runs.views import (
    CUSTOMER_KEY,
    get_current_customers,
    get_current_products,
    list_deliveries,
    purchases,
)
from tillhouse.sources.checkpoints import (
    FIRST_TRANSACTION_ID,
    METADATA_FILE,
    RECORD_SCHEMAS,
    Checkpoint,
    CheckpointFolders,
    choose_checkpoint,
    parse_and_validate_lines,
    extract_typed_fields,
    extract_typed_histories,
    extract_typed_records,
)
from tillhouse.sources.csv_files import project_to_schema
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import Runs, read_runs, read_table, run_schema

log = logging.getLogger(__name__)

# Longer histories are split across multiple lines so that no task builds an unbounded record.
PURCHASES_PER_LINE = 20_000
# Maps product file columns to their field names in a checkpoint's product record.
PRODUCT_FIELDS = {
    "product_id": "unique_id",
    "category": "product_category",
    "eoq": "EOQ",
}

_RECORD_KEY = ["agent_type", "unique_id"]
_PURCHASE_FIELDS = ["product_id", "unit_price", "quantity", "date_purchased"]


def save_checkpoint(
    runs: Runs, folders: CheckpointFolders, purchases_per_line: int = PURCHASES_PER_LINE
) -> Checkpoint | None:
    """Save all customers, their purchase histories and all products under the latest run's id and date.

    Returns ``None`` if there is no run to save.
    """
    raw_dates = runs["transactions"].select("date_purchased").distinct()
    date_range = raw_dates.select(purchase_date("date_purchased").alias("day")).agg(
        F.min("day"), F.max("day")
    )
    deliveries, (first_day, last_day) = run_concurrently(
        folders.spark, [lambda: list_deliveries(runs), date_range.first]
    )
    if not deliveries:
        return None
    latest_delivery = deliveries[-1]
    run_day = dt.date.fromisoformat(latest_delivery.folder_day)
    checkpoint = Checkpoint(
        latest_delivery.folder_day, latest_delivery.run_id, last_day or run_day
    )

    category_key = [*CUSTOMER_KEY, "category"]
    purchases_df = purchases(runs["transactions"]).dropna(subset=category_key)
    purchases_df = materialize(
        purchases_df.select("transaction_id", *category_key, *_PURCHASE_FIELDS)
    )
    customers = get_current_customers(runs).drop("run_id", "run_at")
    products = (
        get_current_products(runs["products"])
        .drop("run_id", "run_at")
        .withColumnsRenamed(PRODUCT_FIELDS)
    )
    lines = build_record_lines(
        customers,
        purchases_df,
        "transaction_id",
        products,
        checkpoint,
        purchases_per_line,
    )
    folders.write(checkpoint, lines, first_day or run_day)
    return checkpoint


def build_record_lines(
    customers: DataFrame,
    purchases_df: DataFrame,
    order_col: str,
    products: DataFrame,
    checkpoint: Checkpoint,
    purchases_per_line: int = PURCHASES_PER_LINE,
) -> DataFrame:
    """Serialize customers and products as JSON lines, nesting ``purchases_df`` as the customers' histories.

    Each category's purchases are sorted by ``order_col``, within and across lines. A row with a null ``order_col``
    adds its category without adding a purchase.
    """
    n_parts = F.ceil(F.count("*") / purchases_per_line).alias("n_parts")
    long_histories = materialize(
        purchases_df.groupBy(*CUSTOMER_KEY).agg(n_parts).filter("n_parts > 1")
    )
    line_key = [*CUSTOMER_KEY, "history_part"]
    with_parts = _assign_history_parts(
        purchases_df, long_histories, order_col, purchases_per_line
    )
    history_key = [name for name in line_key if name in with_parts.columns]
    histories = _nest_purchase_history(with_parts, history_key, order_col)
    with_part_counts = lookup_join(
        customers, long_histories, CUSTOMER_KEY, "left"
    ).fillna({"n_parts": 1})
    customer_lines = with_part_counts.withColumn(
        "history_part", F.expr("explode(sequence(0, n_parts - 1))")
    )
    customer_lines = customer_lines.withColumn(
        "write_id", F.lit(f"{checkpoint.run_ts}/{checkpoint.run_id}")
    )
    customer_lines = customer_lines.select(
        *line_key, *customer_lines.drop(*line_key).columns
    )
    if "pending_restock_orders" in products.columns:
        order_pair_sql = (
            "array(replace(string(o.due_at), ' ', 'T')::variant, o.quantity::variant)"
        )
        order_pairs = F.expr(
            f"transform(pending_restock_orders, o -> {order_pair_sql})"
        )
        products = products.withColumn("pending_restock_orders", order_pairs)
    record_dfs = [
        customer_lines.join(histories, history_key, "left").withColumnRenamed(
            "cust_type", "type"
        ),
        products.select(F.lit("Product").alias("type"), "*"),
    ]
    return union_all(
        df.select(F.to_json(F.struct("*")).alias("line")) for df in record_dfs
    )


def _assign_history_parts(
    purchases_df: DataFrame,
    long_histories: DataFrame,
    order_col: str,
    purchases_per_line: int,
) -> DataFrame:
    """Add a ``history_part`` column if any history needs multiple lines.

    Only the long histories are sorted, each across multiple tasks. If there are none, the column is omitted: Spark
    doesn't recognize a partitioning with a constant key, and would reshuffle the histories for every aggregation
    and join.
    """
    if long_histories.isEmpty():
        return purchases_df
    base_df = purchases_df.withColumn("history_part", F.lit(0).cast("bigint"))
    sort_cols = ["category", order_col]
    with_part_counts = salted_join(
        base_df, long_histories, CUSTOMER_KEY, sort_cols, "left"
    )
    numbered = add_row_numbers(
        with_part_counts.filter("n_parts IS NOT NULL"),
        [*CUSTOMER_KEY, *sort_cols],
        "_number",
    )
    start_offsets = materialize(
        numbered.groupBy(*CUSTOMER_KEY).agg(F.min("_number").alias("_start"))
    )
    part_index = F.expr(f"(_number - _start) DIV {purchases_per_line}")
    split_df = salted_join(
        numbered, start_offsets, CUSTOMER_KEY, ["_number"]
    ).withColumn("history_part", part_index)
    return (
        with_part_counts.filter("n_parts IS NULL")
        .select(*base_df.columns)
        .union(split_df.select(*base_df.columns))
    )


def _nest_purchase_history(
    purchases_df: DataFrame, line_key: list[str], order_col: str
) -> DataFrame:
    """Build each line's ``purchase_history``, a map from category to ``[product, price, quantity, date]`` entries.

    Spark arrays can't mix types, so each purchase is an array of variants.
    """
    fields = (F.col(name).cast("variant") for name in _PURCHASE_FIELDS)
    entry = F.when(
        F.col(order_col).isNotNull(),
        F.struct(order_col, F.to_json(F.array(*fields)).alias("text")),
    )
    entries_json = F.concat(
        F.lit("["),
        F.array_join(F.sort_array(F.collect_list(entry))["text"], ","),
        F.lit("]"),
    )
    category_entries = (
        purchases_df.repartition(*line_key)
        .groupBy(*line_key, "category")
        .agg(entries_json.alias("entries"))
    )
    by_category = F.expr(
        "map_from_entries(sort_array(collect_list(struct(category, entries))))"
    )
    history = F.transform_values(by_category, lambda _, text: F.parse_json(text))
    return category_entries.groupBy(*line_key).agg(history.alias("purchase_history"))


def checkpoint_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a checkpoint of all runs, read it back, and summarize each record's purchase history."""
    folders = CheckpointFolders(
        spark, output_dir or new_output_path(spark, "checkpoints")
    )
    checkpoint = save_checkpoint(read_runs(spark, data_dir), folders)
    lines = (
        folders.read(checkpoint)
        if checkpoint
        else create_local_df(spark, [], "line_text string")
    )
    records = extract_typed_fields(
        parse_and_validate_lines(lines), "segment_id", "stock", "purchase_history"
    )
    per_category = records.selectExpr(
        "*", "explode_outer(purchase_history) AS (category, entries)"
    )
    value_sql = "aggregate(entries, 0D, (so_far, p) -> so_far + coalesce(p.unit_price * p.quantity, 0))"
    return per_category.groupBy("agent_type", "unique_id", "segment_id", "stock").agg(
        F.count_distinct("category").alias("n_categories"),
        F.expr("coalesce(sum(array_size(entries)), 0) AS n_purchases"),
        F.expr(f"coalesce(sum({value_sql}), 0) AS history_value"),
    )


def select_latest_record_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of each record's latest write, plus all invalid lines with their raw text.

    Raises ``ValueError`` if that write is missing one of its parts, which would silently truncate the history.
    """
    parsed = parse_and_validate_lines(repartition_scan_if_needed(lines)).withColumns(
        {
            "bad_line_id": F.expr("if(problem IS NULL, NULL, line_id)"),
            "line_text": F.expr("if(problem IS NULL, NULL, line_text)"),
        }
    )
    line_key = [*_RECORD_KEY, "write_id", "history_part", "bad_line_id"]
    record_lines = parsed.select(
        *line_key, "n_parts", "line_id", "record", "problem", "line_text"
    )
    # Wrap the variant in an array, or Parquet would shred it into hundreds of columns that every reader must reassemble.
    wrapped = get_latest_records(record_lines, line_key, "line_id").withColumn(
        "record", F.array("record")
    )
    record_lines = materialize(wrapped).withColumn("record", F.get("record", 0))
    valid_lines = record_lines.filter("problem IS NULL")
    if valid_lines.filter(
        "write_id IS NOT NULL OR n_parts != 1 OR history_part != 0"
    ).isEmpty():
        return record_lines

    latest_write = F.max_by(F.struct("write_id", "n_parts"), "line_id").alias("last")
    latest_lines = lookup_join(
        valid_lines,
        materialize(valid_lines.groupBy(*_RECORD_KEY).agg(latest_write)),
        _RECORD_KEY,
    )
    latest_lines = latest_lines.filter(
        "write_id <=> last.write_id AND history_part BETWEEN 0 AND last.n_parts - 1"
    )
    incomplete = (
        latest_lines.groupBy(*_RECORD_KEY, "last.n_parts")
        .count()
        .filter("count < n_parts")
        .first()
    )
    if incomplete:
        raise ValueError(
            f"{incomplete.agent_type} {incomplete.unique_id} has only {incomplete['count']} of its {incomplete.n_parts} lines."
        )
    return latest_lines.drop("last").unionByName(
        record_lines.filter("problem IS NOT NULL")
    )


def restore_checkpoint(
    spark: SparkSession, checkpoints_dir: str, output_dir: str | None = None
) -> TableStore:
    """Restore typed records from the latest completed checkpoint.

    Publishes ``cust1``, ``cust2`` and ``product`` with one row per record; ``purchase_histories``, in which a very
    long history spans multiple rows; and the quarantine table ``invalid_lines``. The ``run_id`` and ``resume_date``
    entries in the store's ``notes`` record where to resume.
    """
    folders = CheckpointFolders(spark, checkpoints_dir)
    checkpoint = folders.newest()
    lines = select_latest_record_lines(folders.read(checkpoint))
    store = TableStore(spark, output_dir)
    tables = {
        record_type.lower(): extract_typed_records(lines, record_type)
        for record_type in RECORD_SCHEMAS
    }
    invalid_lines = lines.filter("problem IS NOT NULL").select("problem", "line_text")
    store.replace_all(
        tables
        | {
            "purchase_histories": extract_typed_histories(lines),
            "invalid_lines": invalid_lines,
        }
    )
    store.publish(
        run_id=checkpoint.run_id, resume_date=checkpoint.resume_date.isoformat()
    )
    log.info(
        "Restored run %s; work continues from %s.",
        checkpoint.run_id,
        checkpoint.resume_date,
    )
    return store


def unpack_latest_checkpoint(
    spark: SparkSession, data_dir: str, checkpoints_dir: str | None = None
) -> str:
    """Extract only the latest archived checkpoint to files and return their root path."""
    folders = CheckpointFolders(
        spark, checkpoints_dir or new_scratch_path(spark, "checkpoints")
    )
    archive = read_table(spark, data_dir, "checkpoint_lines")
    checkpoint, _ = get_latest_archived_checkpoint(archive)
    is_checkpoint_file = F.col("file_name").isin(METADATA_FILE, checkpoint.file_name)
    folders.unpack(
        archive.filter((F.col("run_ts") == checkpoint.run_ts) & is_checkpoint_file)
    )
    return folders.root.path


def checkpoint_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack and restore the latest archived checkpoint, and summarize each record."""
    return summarize_restored_records(
        restore_checkpoint(spark, unpack_latest_checkpoint(spark, data_dir), output_dir)
    )


def summarize_restored_records(store: TableStore) -> DataFrame:
    """Return one row per restored record with its main attributes and collection sizes."""

    def summarize_customers(
        cust_type: str, preferences_col: str, density_col: str
    ) -> DataFrame:
        return store[cust_type.lower()].selectExpr(
            f"'{cust_type}' AS agent_type",
            "unique_id",
            "segment_id",
            "budget",
            f"size({preferences_col}) AS n_preferences",
            f"size(array_compact(flatten(array_compact({density_col})))) AS n_density_points",
        )

    record_stats = union_all(
        [
            summarize_customers("Cust1", "product_category", "purchase_data"),
            summarize_customers("Cust2", "product_line", "unit_price_data"),
            store["purchase_histories"].selectExpr(
                "cust_type AS agent_type",
                "unique_id",
                "size(flatten(map_values(purchase_history))) AS n_purchases",
            ),
            store["product"].selectExpr(
                "'Product' AS agent_type",
                "unique_id",
                "stock",
                "size(pending_restock_orders) AS n_pending",
            ),
        ]
    )

    def aggregate_count(agg_func: str, name: str) -> Column:
        return F.expr(f"int(coalesce({agg_func}({name}), 0)) AS {name}")

    return record_stats.groupBy(*_RECORD_KEY).agg(
        F.lit(store.notes["run_id"]).alias("run_id"),
        F.lit(store.notes["resume_date"]).cast("date").alias("resume_date"),
        *(F.max(name).alias(name) for name in ("segment_id", "budget", "stock")),
        aggregate_count("max", "n_preferences"),
        aggregate_count("sum", "n_purchases"),
        aggregate_count("max", "n_pending"),
        aggregate_count("max", "n_density_points"),
    )


def get_latest_archived_checkpoint(
    archived_lines: DataFrame,
) -> tuple[Checkpoint, DataFrame]:
    """Return the latest checkpoint in a table of archived lines, along with its lines."""
    run_ts = archived_lines.agg(F.max("run_ts")).first()[0]
    if run_ts is None:
        raise FileNotFoundError("The archive holds no checkpoint.")
    folder_lines = archived_lines.filter(F.col("run_ts") == run_ts)
    checkpoint = choose_checkpoint(
        folder_lines.filter(F.col("file_name") == METADATA_FILE), run_ts
    )
    lines = folder_lines.filter(F.col("file_name") == checkpoint.file_name)
    if lines.isEmpty():
        raise FileNotFoundError(
            f"Checkpoint folder {run_ts} lacks {checkpoint.file_name}."
        )
    return checkpoint, lines


def explode_histories(histories: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode histories to one row per purchase, with ``entry_no`` as its position within the customer's category.

    With ``keep_empty``, a category without purchases yields one row with null purchase fields.
    """
    category_key = [*CUSTOMER_KEY, "category"]
    explode_func = "posexplode_outer" if keep_empty else "posexplode"
    category_entries = histories.selectExpr(
        *CUSTOMER_KEY,
        "history_part",
        "explode(purchase_history) AS (category, entries)",
    )
    # When a category spans multiple lines, offset its positions by the number of entries on the preceding lines.
    preceding_lines = (
        Window.partitionBy(*category_key)
        .orderBy("history_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = category_entries.select(
        *category_key,
        "history_part",
        F.sum(F.size("entries")).over(preceding_lines).alias("before"),
    )
    return (
        category_entries.join(
            offsets.filter("before > 0"), [*category_key, "history_part"], "left"
        )
        .selectExpr(
            *category_key, "before", f"{explode_func}(entries) AS (position, entry)"
        )
        .selectExpr(
            *category_key,
            "int(coalesce(before, 0) + position + 1) AS entry_no",
            "entry.*",
        )
    )


def assign_transaction_ids(
    entries: DataFrame,
    checkpoint: Checkpoint,
    counters: TableStore,
    min_id: int = FIRST_TRANSACTION_ID,
) -> DataFrame:
    """Assign each history entry a ``transaction_id``, reserving the id range before any row is written."""
    next_free_id = max(counters.notes.get("next_transaction_id", 0), min_id)
    first_ids = counters.notes.get("first_ids", {})
    first_id = first_ids.setdefault(
        f"{checkpoint.run_ts}/{checkpoint.run_id}", next_free_id
    )
    numbered = add_row_numbers(
        entries, [*CUSTOMER_KEY, "category", "entry_no"], "transaction_id", first_id
    )
    counters.publish(
        first_ids=first_ids,
        next_transaction_id=max(next_free_id, first_id + numbered.count()),
    )
    return numbered


def to_run_files(
    transactions: DataFrame,
    cust1: DataFrame,
    cust2: DataFrame,
    products: DataFrame,
    run_id: str,
    run_at: Column,
) -> Runs:
    """Project typed records and numbered history entries onto the schemas of the four run files."""
    products = products.withColumnsRenamed(
        {field: column for column, field in PRODUCT_FIELDS.items()}
    )
    tables = {
        "transactions": transactions,
        "cust1": cust1,
        "cust2": cust2,
        "products": products,
    }
    run_metadata = {"run_id": F.lit(run_id), "run_at": run_at}
    return {
        table: project_to_schema(df.withColumns(run_metadata), run_schema(table))
        for table, df in tables.items()
    }


def export_checkpoint(
    checkpoint: Checkpoint, lines: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write a checkpoint as the four run files, and return its purchases with their new transaction ids.

    The store at ``<output_dir>/counters`` tracks the ``next_transaction_id`` and each checkpoint's first id,
    so a later checkpoint gets new ids and a repeated export reuses the same ones.
    """
    spark = lines.sparkSession
    output_dir = output_dir or new_output_path(spark, "runs")
    records = select_latest_record_lines(lines)
    entries = explode_histories(extract_typed_histories(records))
    transactions = assign_transaction_ids(
        entries, checkpoint, TableStore(spark, f"{output_dir}/counters")
    )

    run_at = F.coalesce(
        purchase_date(F.lit(checkpoint.run_ts)), F.lit(checkpoint.resume_date)
    )
    record_dfs = (
        extract_typed_records(records, record_type) for record_type in RECORD_SCHEMAS
    )
    export_runs(
        to_run_files(transactions, *record_dfs, checkpoint.run_id, run_at),
        get_run_folders(spark, output_dir),
    )
    parsed_date = F.when(
        F.length("date_purchased") == len("YYYYMMDD"), purchase_date("date_purchased")
    )
    exported = transactions.withColumns(
        {"date_purchased": parsed_date, "run_id": F.lit(checkpoint.run_id)}
    )
    return exported.select("transaction_id", *entries.columns, "run_id")


def checkpoint_history_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the purchase histories of the latest archived checkpoint into transactions with new ids."""
    return export_checkpoint(
        *get_latest_archived_checkpoint(
            read_table(spark, data_dir, "checkpoint_lines")
        ),
        output_dir,
    )
