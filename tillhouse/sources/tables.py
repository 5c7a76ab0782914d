"""Explicit schemas and readers for the input tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_RUN_METADATA_COLUMNS = {"run_id": TEXT, "run_at": TIMESTAMP}

SCHEMAS = {
    "run_transactions": columns(
        transaction_id=BIGINT,
        unique_id=BIGINT,
        product_id=BIGINT,
        unit_price=DOUBLE,
        quantity=INT,
        date_purchased=TEXT,
        category=TEXT,
        cust_type=TEXT,
        **_RUN_METADATA_COLUMNS,
    ),
    "run_cust1": columns(
        unique_id=BIGINT,
        segment_id=INT,
        age=INT,
        gender=TEXT,
        city_category=TEXT,
        stay_in_current_city_years=TEXT,
        marital_status=TEXT,
        visit_prob=DOUBLE,
        **_RUN_METADATA_COLUMNS,
    ),
    "run_cust2": columns(
        unique_id=BIGINT,
        segment_id=INT,
        branch=TEXT,
        city=TEXT,
        customer_type=TEXT,
        gender=TEXT,
        payment_method=TEXT,
        **_RUN_METADATA_COLUMNS,
    ),
    "run_products": columns(
        product_id=BIGINT,
        category=TEXT,
        unit_price=DOUBLE,
        lead_days=INT,
        ordering_cost=DOUBLE,
        eoq=DOUBLE,
        stock=INT,
        holding_cost_per_unit=DOUBLE,
        **_RUN_METADATA_COLUMNS,
    ),
    "checkpoint_lines": columns(
        line_id=BIGINT, run_ts=TEXT, file_name=TEXT, line_text=TEXT
    ),
    "shopper_purchases": columns(
        row_id=BIGINT,
        user_id=BIGINT,
        product_id=TEXT,
        gender=TEXT,
        age=TEXT,
        occupation=INT,
        city_category=TEXT,
        stay_in_current_city_years=TEXT,
        marital_status=INT,
        product_category=INT,
        purchase=DOUBLE,
    ),
    "commerce_invoices": columns(
        invoice_id=TEXT,
        branch=TEXT,
        city=TEXT,
        customer_type=TEXT,
        gender=TEXT,
        product_line=TEXT,
        unit_price=DOUBLE,
        quantity=TEXT,
        total=DOUBLE,
        payment_method=TEXT,
        rating=DOUBLE,
        dtme=TEXT,
        time_of_day=TEXT,
        day_name=TEXT,
    ),
    "catalog_listings": columns(
        sku=BIGINT,
        categories=TEXT,
        category_name=TEXT,
        discount=TEXT,
        final_price=DOUBLE,
        rating_stars=TEXT,
        description=TEXT,
    ),
    "store_products": columns(
        product_id=BIGINT, product_name=TEXT, supplier_name=TEXT, product_cost=DOUBLE
    ),
    "store_transactions": columns(
        sales_id=BIGINT,
        product_id=BIGINT,
        sale_date=DATE,
        unit_price=DOUBLE,
        quantity=INT,
    ),
    "category_nodes": columns(
        node_id=BIGINT, parent_node_id=BIGINT, sibling_order=INT, cat_name=TEXT
    ),
    "category_keywords": columns(
        keyword_rank=BIGINT, main_category=TEXT, sub_category=TEXT, keyword=TEXT
    ),
    "embeddings": columns(vec_id=BIGINT, embedding=ArrayType(FloatType())),
}

# Key column for each of the four files in a run.
RUN_KEYS = {
    "transactions": "transaction_id",
    "cust1": "unique_id",
    "cust2": "unique_id",
    "products": "product_id",
}
# Maps each customer file to its ``cust_type`` value in transactions.
CUSTOMER_TYPES = {"cust1": "Cust1", "cust2": "Cust2"}

# DataFrames for one or more runs, keyed by file name.
Runs = dict[str, DataFrame]


def run_schema(file_name: str) -> StructType:
    """Return the schema for one of the four run files."""
    return SCHEMAS[f"run_{file_name}"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_runs(spark: SparkSession, data_dir: str, *file_names: str) -> Runs:
    """Read the named files for all archived runs, defaulting to all four files."""
    return {
        file_name: read_table(spark, data_dir, f"run_{file_name}")
        for file_name in file_names or RUN_KEYS
    }
