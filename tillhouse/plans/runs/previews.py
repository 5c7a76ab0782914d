"""Preview transactions and format their dates for display."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import literal_array
from tillhouse.functions.dates import date_key, display_date, folder_day, purchase_date
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.versions import earliest
from tillhouse.sources.tables import read_table

PREVIEW_ROWS = 10


def run_file_preview(
    spark: SparkSession, data_dir: str, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` transactions by id of each run folder, as stored in that folder.

    Only each folder's cutoff id is collected to the driver. The cutoffs filter the scan, so full rows are shuffled
    only for the previewed transactions.
    """
    transactions = read_table(spark, data_dir, "run_transactions")
    dated_df = transactions.withColumn("run_day", F.to_date("run_at"))
    key = ["run_day", "transaction_id"]
    epoch_day = F.unix_date("run_day")
    id_col = F.col("transaction_id")
    preview_ids = top_n_per_group(
        dated_df.select(*key).distinct(), ["run_day"], [id_col], num_rows
    )
    cutoff_ids = dict(preview_ids.groupBy(epoch_day).agg(F.max(id_col)).collect())
    cutoff_by_day = F.map_from_arrays(
        literal_array(cutoff_ids, "int"), literal_array(cutoff_ids.values(), "bigint")
    )
    filtered_df = dated_df.filter(
        (id_col <= max(cutoff_ids.values(), default=0))
        & (id_col <= cutoff_by_day[epoch_day])
    )
    preview_df = top_n_per_group(
        earliest(filtered_df, key), ["run_day"], [id_col], num_rows, "line_no"
    )
    return preview_df.select(
        folder_day("run_day").alias("run_time"), "line_no", *transactions.columns
    ).drop("run_at")


def purchase_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction's date string into a date, a date key and a display string; null if unparseable."""
    transactions = read_table(spark, data_dir, "run_transactions").select(
        "transaction_id", "date_purchased", "run_at"
    )
    deduplicated_df = earliest(transactions, ["transaction_id"]).selectExpr(
        "transaction_id", "date_purchased AS raw_date"
    )
    return deduplicated_df.withColumn(
        "purchase_date", purchase_date("raw_date")
    ).withColumns(
        {
            "date_key": date_key("purchase_date"),
            "display_date": display_date("purchase_date"),
        }
    )
