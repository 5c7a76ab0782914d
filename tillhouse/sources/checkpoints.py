"""Read and write checkpoints of all customer and product state, stored as gzipped JSON Lines::

    <root>/run_ts=YYYYMMDD/agent_<run id>.jsonl.gz    one record per line
    <root>/run_ts=YYYYMMDD/metadata.json              one line per completed checkpoint

Each path may be a single file or a directory of files, which are read in name order. A record with a very long
purchase history is split across ``n_parts`` lines, which share a ``write_id`` and differ in ``history_part``.
"""

import datetime as dt
import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType, VariantVal

from tillhouse.execution import with_column_evaluated_once, get_parallelism
from tillhouse.sources.files import Location, write_partitions_to_paths

METADATA_FILE = "metadata.json"
# Starting IDs for each record type and for transactions.
FIRST_IDS = {"Cust1": 0, "Cust2": 5_000, "Product": 10_000}
FIRST_TRANSACTION_ID = 100_000

PROBABILITIES_TYPE = "map<string,double>"
DENSITY_POINTS_TYPE = "array<array<double>>"
HISTORY_TYPE = "map<string,array<struct<product_id:bigint,unit_price:double,quantity:int,date_purchased:string>>>"
OPEN_ORDERS_TYPE = "array<struct<due_at:timestamp_ntz,quantity:bigint>>"

RECORD_SCHEMAS = {
    "Cust1": {
        "segment_id": "int",
        "age": "int",
        "gender": "string",
        "city_category": "string",
        "stay_in_current_city_years": "string",
        "marital_status": "string",
        "visit_prob": "double",
        "budget": "double",
        "product_category": PROBABILITIES_TYPE,
        "purchase_data": DENSITY_POINTS_TYPE,
        "purchase_bw": "double",
        "purchase_history": HISTORY_TYPE,
    },
    "Cust2": {
        "segment_id": "int",
        "branch": "string",
        "city": "string",
        "customer_type": "string",
        "gender": "string",
        "payment_method": "string",
        "budget": "double",
        "product_line": PROBABILITIES_TYPE,
        "quantity": PROBABILITIES_TYPE,
        "date": PROBABILITIES_TYPE,
        "unit_price_data": DENSITY_POINTS_TYPE,
        "unit_price_bw": "double",
        "purchase_history": HISTORY_TYPE,
    },
    "Product": {
        "product_category": "string",
        "unit_price": "double",
        "annual_demand": "double",
        "lead_days": "int",
        "ordering_cost": "double",
        "holding_cost_per_unit": "double",
        "EOQ": "double",
        "stock": "int",
        "pending_restock_orders": OPEN_ORDERS_TYPE,
        "daily_sales": "double",
        "total_sales": "map<string,double>",
    },
}


@dataclass(frozen=True)
class Checkpoint:
    """Identifies a checkpoint by its partition date, run ID and the date to resume from."""

    run_ts: str
    run_id: str
    resume_date: dt.date

    @property
    def file_name(self) -> str:
        return f"agent_{quote(self.run_id, safe='')}.jsonl.gz"


def _with_parsed_record(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a variant column ``record``, which is null unless the line is exactly one JSON value."""
    # The parser ignores anything after the first value, so wrap the line in an array followed by a random sentinel.
    # The sentinel only ends up at index 1 if the line contains exactly one value.
    sentinel = uuid.uuid4().hex
    wrapped_json = F.concat(F.lit("["), "line_text", F.lit(f',"{sentinel}"]'))
    parsed_df = with_column_evaluated_once(
        lines_df, "_values", F.try_parse_json(wrapped_json)
    )
    unparsed = F.when(F.col("_values").isNull(), wrapped_json)
    parsed_df = parsed_df.withColumn(
        "_values",
        F.coalesce(
            "_values", F.arrow_udf(_parse_json_fallback, VariantType())(unparsed)
        ),
    )
    record = F.expr(
        f"if(try_variant_get(_values, '$[1]', 'string') = '{sentinel}', try_variant_get(_values, '$[0]'), NULL)"
    )
    return with_column_evaluated_once(parsed_df, "record", record).drop("_values")


def _parse_json_fallback(texts: pa.Array) -> pa.Array:
    """Parse JSON in Python, which accepts valid input that Spark rejects: duplicate keys, very long keys or strings."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    def parse(text: str) -> dict | None:
        try:
            json.loads(text, parse_constant=reject_constant)
            return vars(VariantVal.parseJson(text))
        except (ValueError, OverflowError, RecursionError):
            return None

    return pa.array(
        [text and parse(text) for text in texts.to_pylist()],
        to_arrow_type(VariantType()),
    )


def _field_sql(name: str, sql_type: str) -> str:
    """Build the SQL that extracts one field of ``record``. Missing collections become empty, invalid values null.

    Scalars are cast via string, so that 2.5 or true becomes null in an integer field instead of being coerced.
    """

    def extract_as(raw_type: str) -> str:
        return f"try_variant_get(record, '$.{name}', '{raw_type}')"

    if sql_type == HISTORY_TYPE:
        purchase_sql = _array_to_struct_sql(
            product_id="bigint",
            unit_price="double",
            quantity="int",
            date_purchased="string",
        )
        entries_sql = f"(category, entries) -> coalesce(transform(entries, {purchase_sql}), array())"
        return f"coalesce(transform_values({extract_as('map<string,array<array<string>>>')}, {entries_sql}), map())"
    if sql_type == OPEN_ORDERS_TYPE:
        order_sql = _array_to_struct_sql(due_at="timestamp_ntz", quantity="bigint")
        return f"coalesce(transform({extract_as('array<array<string>>')}, {order_sql}), array())"
    base_type = sql_type.partition("<")[0]
    if base_type in ("map", "array"):
        return f"coalesce({extract_as(sql_type)}, {base_type}())"
    return f"try_cast({extract_as('string')} AS {sql_type})"


def _array_to_struct_sql(**fields: str) -> str:
    """Build a SQL lambda that converts a mixed-type JSON array to a struct."""
    field_exprs = [
        f"try_cast(get(entry, {i}) AS {sql_type}) AS {name}"
        for i, (name, sql_type) in enumerate(fields.items())
    ]
    return f"entry -> struct({', '.join(field_exprs)})"


def parse_and_validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``record``, ``agent_type``, ``unique_id``, the multi-part record columns and ``problem`` to each line.

    A valid line is a complete JSON object with a known ``type`` and an integer ``unique_id``.
    """
    id_columns = {
        "agent_type": F.expr("try_variant_get(record, '$.type', 'string')"),
        "unique_id": F.expr(
            "if(schema_of_variant(try_variant_get(record, '$.unique_id')) = 'BIGINT',"
            " try_variant_get(record, '$.unique_id', 'bigint'), NULL)"
        ),
        "history_part": F.expr(
            "coalesce(try_variant_get(record, '$.history_part', 'int'), 0)"
        ),
        "n_parts": F.expr("coalesce(try_variant_get(record, '$.n_parts', 'int'), 1)"),
        "write_id": F.expr("try_variant_get(record, '$.write_id', 'string')"),
    }
    validation_error = (
        F.when(F.col("record").isNull(), "not_json")
        .when(
            F.col("agent_type").isNull() | ~F.col("agent_type").isin(*RECORD_SCHEMAS),
            "unknown_type",
        )
        .when(F.col("unique_id").isNull(), "no_integer_id")
    )
    return (
        _with_parsed_record(lines_df)
        .withColumns(id_columns)
        .withColumn("problem", validation_error)
    )


def _extract_fields(parsed_df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    field_exprs = [
        f"{_field_sql(name, sql_type)} AS `{name}`"
        for name, sql_type in field_types.items()
    ]
    return parsed_df.where("problem IS NULL").selectExpr(
        "agent_type", "unique_id", "history_part", *field_exprs
    )


def extract_typed_records(parsed_df: DataFrame, agent_type: str) -> DataFrame:
    """Return one row per record of ``agent_type``, with all columns in its schema except ``purchase_history``."""
    records_df = parsed_df.where(
        (F.col("agent_type") == agent_type) & (F.col("history_part") == 0)
    )
    return _extract_fields(records_df, RECORD_SCHEMAS[agent_type]).drop(
        "agent_type", "history_part", "purchase_history"
    )


def extract_typed_histories(parsed_df: DataFrame) -> DataFrame:
    """Return ``purchase_history`` as a nested map for each ``cust_type``, ``unique_id`` and ``history_part``."""
    histories_df = extract_typed_fields(
        parsed_df.where("agent_type != 'Product'"), "purchase_history"
    )
    return histories_df.withColumnRenamed("agent_type", "cust_type")


def extract_typed_fields(parsed_df: DataFrame, *field_names: str) -> DataFrame:
    """Extract fields from the valid lines of all record types. Each field must have the same meaning across types."""
    field_types = {
        name: sql_type
        for schema in RECORD_SCHEMAS.values()
        for name, sql_type in schema.items()
    }
    return _extract_fields(parsed_df, {name: field_types[name] for name in field_names})


def choose_checkpoint(metadata_lines_df: DataFrame, run_ts: str) -> Checkpoint:
    """Return the partition's completed checkpoint with the latest finish date, breaking ties by earliest line."""
    entries_df = _with_parsed_record(metadata_lines_df).selectExpr(
        "line_id",
        "try_variant_get(record, '$.run_id', 'string') AS run_id",
        "try_to_date(try_variant_get(record, '$.finished_sim_date', 'string'), 'yyyyMMdd') AS finished",
    )
    latest = entries_df.dropna().orderBy(F.desc("finished"), "line_id").first()
    if latest is None:
        raise FileNotFoundError(f"Checkpoint folder {run_ts} has no readable metadata.")
    return Checkpoint(run_ts, latest.run_id, latest.finished)


class CheckpointFolders:
    """Reads and writes the checkpoints under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def newest(self) -> Checkpoint:
        """Return the checkpoint to resume from. Record files without a metadata line are incomplete and ignored."""
        partitions = self.root.names(r"run_ts=.+")
        if not partitions:
            raise FileNotFoundError(f"There is no checkpoint under {self.root.path}.")
        run_ts = partitions[-1].partition("=")[2]
        return choose_checkpoint(self._lines(run_ts, METADATA_FILE), run_ts)

    def read(self, checkpoint: Checkpoint) -> DataFrame:
        """Read the checkpoint as ``line_text``, with a ``line_id`` that sorts in read order."""
        return self._lines(checkpoint.run_ts, checkpoint.file_name)

    def write(
        self, checkpoint: Checkpoint, lines_df: DataFrame, start_date: dt.date
    ) -> None:
        """Write a column of JSON lines, then commit the checkpoint by writing its metadata line.

        The write is idempotent: records or metadata from an earlier attempt are left unchanged. If any line fails
        validation when read back, nothing is stored and a ``ValueError`` is raised.
        """
        partition_dir = self.root / f"run_ts={checkpoint.run_ts}"
        records_path = partition_dir / checkpoint.file_name
        if not records_path.exists():
            with partition_dir.temporary("_staging") as staging_dir:
                lines_df.write.text(staging_dir.path, compression="gzip")
                staged_df = parse_and_validate_lines(
                    self.spark.read.text(staging_dir.path, lineSep="\n").toDF(
                        "line_text"
                    )
                )
                if invalid_count := staged_df.where("problem IS NOT NULL").count():
                    raise ValueError(
                        f"{invalid_count} lines of {records_path.path} would not read back."
                    )
                staging_dir.move_to(records_path)
        metadata_path = (
            partition_dir
            / METADATA_FILE
            / f"run-{quote(checkpoint.run_id, safe='')}.json"
        )
        if not metadata_path.exists():
            metadata = {
                "start_sim_date": _format_compact_date(start_date),
                "finished_sim_date": _format_compact_date(checkpoint.resume_date),
                "actual_date": str(dt.datetime.now()),
                "run_id": checkpoint.run_id,
                "date_simulated": (checkpoint.resume_date - start_date).days,
            }
            metadata_path.create(json.dumps(metadata) + "\n")
        if not (records_path.names() and metadata_path.exists()):
            raise FileNotFoundError(
                f"{partition_dir.path} lacks its records or its metadata."
            )

    def unpack(self, archived_lines_df: DataFrame) -> None:
        """Restore the original checkpoint files from a table of archived lines, preserving line order."""
        lines_df = archived_lines_df.selectExpr(
            "run_ts || '/' || file_name AS place", "line_id", "line_text"
        )
        sorted_df = lines_df.repartitionByRange(
            get_parallelism(self.spark), "line_id"
        ).sortWithinPartitions("place", "line_id")
        writer = (
            sorted_df.drop("line_id").write.format("text").option("compression", "gzip")
        )
        write_partitions_to_paths(
            writer, self.root, "place", lambda subpath: self.root / f"run_ts={subpath}"
        )

    def _lines(self, run_ts: str, file_name: str) -> DataFrame:
        source = self.root / f"run_ts={run_ts}/{file_name}"
        if not source.exists():
            raise FileNotFoundError(source.path)
        name_col = F.col("_metadata.file_name")
        line_id = F.struct(
            F.length(name_col),
            name_col,
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        return (
            self.spark.read.text(source.path, lineSep="\n")
            .select(line_id, "value")
            .toDF("line_id", "line_text")
        )


def _format_compact_date(day: dt.date) -> str:
    return day.isoformat().replace("-", "")
