"""Data quality checks for saved checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import with_column_evaluated_once, repartition_scan_if_needed
from tillhouse.sources.checkpoints import (
    FIRST_IDS,
    METADATA_FILE,
    parse_and_validate_lines,
)
from tillhouse.sources.tables import read_table

PREFERENCE_MAPS = {
    "Cust1": ["product_category"],
    "Cust2": ["product_line", "quantity", "date"],
}
PROBABILITY_TOLERANCE = 1e-9


def dq_checkpoint_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the distinct id count matches a contiguous id range for each checkpoint and record type."""
    lines = read_table(spark, data_dir, "checkpoint_lines").filter(
        F.col("file_name") != METADATA_FILE
    )
    first_id = F.coalesce(
        *(
            F.when(F.col("agent_type") == agent_type, start_id)
            for agent_type, start_id in FIRST_IDS.items()
        )
    )
    records = (
        parse_and_validate_lines(repartition_scan_if_needed(lines))
        .filter("problem IS NULL")
        .withColumn("lower_id", first_id.cast("bigint"))
    )
    ranges = records.groupBy("run_ts", "file_name", "agent_type", "lower_id").agg(
        F.expr("max(unique_id) AS upper_id"),
        F.expr("greatest(max(unique_id) - lower_id + 1, 0) AS expected_count"),
        F.expr(
            "count(DISTINCT if(unique_id >= lower_id, unique_id, NULL)) AS found_count"
        ),
    )
    return ranges.withColumn("matches", F.expr("expected_count = found_count"))


def dq_probability_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved preference maps whose probabilities don't sum to one, including missing and empty maps."""
    records = parse_and_validate_lines(
        repartition_scan_if_needed(read_table(spark, data_dir, "checkpoint_lines"))
    ).filter("problem IS NULL")

    def build_when_clause(agent_type: str) -> str:
        map_args = (
            f"'{name}', try_variant_get(record, '$.{name}', 'map<string,variant>')"
            for name in PREFERENCE_MAPS[agent_type]
        )
        return f"WHEN '{agent_type}' THEN map({', '.join(map_args)})"

    maps = records.selectExpr(
        "line_id",
        f"explode(CASE agent_type {' '.join(map(build_when_clause, PREFERENCE_MAPS))} END) AS (map_name, entries)",
        "agent_type",
        "unique_id",
    )
    # Accept only JSON numbers; a plain cast would also coerce true and "0.5".
    numeric_value_sql = "if(schema_of_variant(entry) IN ('STRING', 'BOOLEAN'), NULL, try_cast(entry AS double))"
    probabilities = maps.withColumn(
        "entries", F.expr("coalesce(map_values(entries), array())")
    )
    total = F.expr(
        f"aggregate(entries, 0D, (so_far, entry) -> so_far + coalesce({numeric_value_sql}, 0))"
    )
    sums = with_column_evaluated_once(
        probabilities.withColumn("n_keys", F.size("entries")), "total", total
    )
    return sums.drop("entries").filter(
        F.abs(F.col("total") - 1) > PROBABILITY_TOLERANCE
    )
