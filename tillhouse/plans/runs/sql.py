"""DuckDB reference queries that compute the expected run, metrics and checkpoint job outputs from the input tables."""


def purchase_day_sql(date_expr: str) -> str:
    """Return a SQL expression that parses a purchase date string to a date, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({date_expr}, '\d{{8}}(\.0)?|\d{{4}}-\d{{2}}-\d{{2}}') AND {date_expr} NOT LIKE '0000%'
        THEN try_strptime(left(replace({date_expr}, '-', ''), 8), '%Y%m%d')::DATE END"""


def latest_per_key_sql(table: str, key: str) -> str:
    """Return a subquery that deduplicates ``table`` by ``key``, keeping the row with the latest ``run_at``."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY run_at DESC) = 1)"


RAW_TRANSACTIONS = f"""(
    SELECT *, {purchase_day_sql("date_purchased")} AS day, unit_price * quantity AS amount FROM run_transactions
)"""

PURCHASES = f"(SELECT * FROM {RAW_TRANSACTIONS} QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_at) = 1)"

CUSTOMER_SNAPSHOTS = """(
    SELECT 'Cust1' AS cust_type, * FROM run_cust1 UNION ALL BY NAME SELECT 'Cust2' AS cust_type, * FROM run_cust2
)"""

CUSTOMERS = latest_per_key_sql(CUSTOMER_SNAPSHOTS, "cust_type, unique_id")

PRODUCTS = latest_per_key_sql("run_products", "product_id")

RAW_IDS = """(
    SELECT 'transactions' AS file, transaction_id AS id, run_id, run_at FROM run_transactions
    UNION ALL SELECT 'cust1', unique_id, run_id, run_at FROM run_cust1
    UNION ALL SELECT 'cust2', unique_id, run_id, run_at FROM run_cust2
    UNION ALL SELECT 'products', product_id, run_id, run_at FROM run_products
)"""

RUN_FOLDER_EXPORT = f"""
WITH offered AS (
    SELECT *, strftime(run_at, '%Y%m%d') AS run_time,
        min(run_at) OVER (PARTITION BY file, run_at::DATE) AS file_start,
        min(run_at) OVER (PARTITION BY file, run_at::DATE, id) AS id_start
    FROM {RAW_IDS}
)
SELECT run_time, file AS table_name, count(*) AS offered_rows, count(DISTINCT id) AS stored_rows,
    count(DISTINCT id) FILTER (id_start > file_start) AS appended_rows,
    first(run_id ORDER BY run_at DESC, run_id DESC) AS last_run_id
FROM offered GROUP BY run_time, file
"""

FOLDER_ROW_COUNTS = f"""
SELECT run_time, table_name, (dense_rank() OVER (ORDER BY run_time DESC))::INT AS folder_rank, row_count
FROM (SELECT strftime(run_at, '%Y%m%d') AS run_time, file AS table_name, count(*) AS row_count
FROM {RAW_IDS} GROUP BY ALL)
"""

RUN_FILE_PREVIEW = """
WITH stored AS (
    SELECT strftime(run_at, '%Y%m%d') AS run_time, * FROM run_transactions
    QUALIFY row_number() OVER (PARTITION BY run_at::DATE, transaction_id ORDER BY run_at) = 1
)
SELECT run_time, (row_number() OVER (PARTITION BY run_time ORDER BY transaction_id))::INT AS line_no,
    * EXCLUDE (run_time, run_at)
FROM stored QUALIFY line_no <= 10
"""

PURCHASE_DATE_NORMALIZE = f"""
SELECT transaction_id, date_purchased AS raw_date, day AS purchase_date,
    strftime(day, '%Y%m%d')::INT AS date_key, strftime(day, '%m/%d/%y') AS display_date
FROM {PURCHASES}
"""

ENTITY_COUNTS = """
SELECT (SELECT count(DISTINCT unique_id) FROM run_cust1) AS total_cust1,
    (SELECT count(DISTINCT unique_id) FROM run_cust2) AS total_cust2,
    (SELECT count(DISTINCT product_id) FROM run_products) AS total_products
"""

DAILY_METRICS_REPORT = f"""
WITH bought AS (SELECT day, cust_type, unique_id, coalesce(amount, 0) AS value FROM {PURCHASES} WHERE day IS NOT NULL),
buyers AS (SELECT day, cust_type, unique_id, sum(value) AS sales, avg(value) AS mean FROM bought GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM bought),
days AS (
    SELECT day, coalesce(sum(sales), 0) AS daily_sales,
        coalesce(sum(sales) FILTER (cust_type = 'Cust1'), 0) AS cust1_sales,
        coalesce(sum(sales) FILTER (cust_type = 'Cust2'), 0) AS cust2_sales,
        sum(mean) FILTER (cust_type = 'Cust1' AND unique_id IS NOT NULL) AS means1,
        sum(mean) FILTER (cust_type = 'Cust2' AND unique_id IS NOT NULL) AS means2
    FROM calendar LEFT JOIN buyers USING (day) GROUP BY day
)
SELECT day, (row_number() OVER (ORDER BY day))::INT AS step, daily_sales,
    sum(daily_sales) OVER (ORDER BY day) AS cumulative_sales, cust1_sales, cust2_sales,
    coalesce(means1 / nullif(total_cust1 + total_cust2 + total_products, 0), 0) AS avg_purchases_cust1,
    coalesce(means2 / nullif(total_cust1 + total_cust2 + total_products, 0), 0) AS avg_purchases_cust2,
    total_cust1, total_cust2, total_products
FROM days, ({ENTITY_COUNTS})
"""

METRICS_FEED_READ = f"""
WITH dated AS (SELECT * FROM {PURCHASES} WHERE day IS NOT NULL)
SELECT (row_number() OVER (ORDER BY day))::INT AS step, day,
    coalesce(avg(amount) FILTER (cust_type = 'Cust1'), 0) AS cust1_avg_purchase,
    coalesce(avg(amount) FILTER (cust_type = 'Cust2'), 0) AS cust2_avg_purchase,
    trunc(round(coalesce(sum(amount), 0), 2))::BIGINT AS total_daily_purchases,
    (count(*) OVER ())::INT AS total_steps, max(day) OVER () AS latest_date
FROM dated WHERE run_at::DATE = (SELECT max(run_at)::DATE FROM run_transactions) GROUP BY day
"""

RUN_SUMMARY = f"""
WITH listed AS (
    SELECT run_at, count(DISTINCT id) FILTER (file = 'cust1') AS total_cust1,
        count(DISTINCT id) FILTER (file = 'cust2') AS total_cust2,
        count(DISTINCT id) FILTER (file = 'products') AS total_products
    FROM {RAW_IDS} GROUP BY run_at
),
sold AS (
    SELECT run_at, count(DISTINCT day) AS n_days, sum(amount) FILTER (cust_type = 'Cust1') AS cust1_sales,
        sum(amount) FILTER (cust_type = 'Cust2') AS cust2_sales, sum(quantity) AS units_sold
    FROM (SELECT DISTINCT * FROM {RAW_TRANSACTIONS}) GROUP BY run_at
),
empty AS (SELECT run_at, count(DISTINCT product_id) AS n FROM run_products WHERE stock = 0 GROUP BY run_at)
SELECT run_at, coalesce(n_days, 0) AS n_days, coalesce(cust1_sales, 0) AS cust1_sales,
    coalesce(cust2_sales, 0) AS cust2_sales, coalesce(units_sold, 0)::BIGINT AS units_sold,
    total_cust1, total_cust2, total_products, coalesce(n, 0) AS stockout_count,
    coalesce(n, 0) / nullif(total_products, 0) AS stockout_rate
FROM listed LEFT JOIN sold USING (run_at) LEFT JOIN empty USING (run_at)
"""

CHECKPOINT_SAVE = f"""
SELECT cust_type AS agent_type, unique_id, segment_id, NULL::INT AS stock, count(DISTINCT category) AS n_categories,
    count(category) AS n_purchases, coalesce(sum(amount) FILTER (category IS NOT NULL), 0) AS history_value
FROM {CUSTOMERS} LEFT JOIN {PURCHASES} USING (cust_type, unique_id) GROUP BY cust_type, unique_id, segment_id
UNION ALL
SELECT 'Product', product_id, NULL, stock, 0, 0, 0 FROM {PRODUCTS}
"""

JSON_LINES = "(SELECT *, if(json_valid(line_text), line_text, 'null')::JSON AS record FROM checkpoint_lines)"

VALID_RECORDS = f"""(
    SELECT *, record ->> 'type' AS agent_type, try_cast(record ->> 'unique_id' AS BIGINT) AS unique_id
    FROM {JSON_LINES}
    WHERE (record ->> 'type') IN ('Cust1', 'Cust2', 'Product')
        AND json_type(record, 'unique_id') IN ('BIGINT', 'UBIGINT')
)"""

LATEST_RECORDS = f"""(
    WITH chosen AS (
        SELECT run_ts, record ->> 'run_id' AS run_id, try_strptime(record ->> 'finished_sim_date',
            '%Y%m%d')::DATE AS resume_date
        FROM {JSON_LINES}
        WHERE file_name = 'metadata.json' AND run_ts = (SELECT max(run_ts) FROM checkpoint_lines)
            AND run_id IS NOT NULL AND resume_date IS NOT NULL
        ORDER BY resume_date DESC, line_id LIMIT 1
    )
    SELECT * FROM {VALID_RECORDS} JOIN chosen USING (run_ts)
    WHERE file_name = 'agent_' || run_id || '.jsonl.gz'
    QUALIFY row_number() OVER (PARTITION BY agent_type, unique_id ORDER BY line_id DESC) = 1
)"""

CHECKPOINT_RESTORE = f"""
SELECT agent_type, unique_id, run_id, resume_date, try_cast(record ->> 'segment_id' AS INT) AS segment_id,
    try_cast(record ->> 'budget' AS DOUBLE) AS budget, try_cast(record ->> 'stock' AS INT) AS stock,
    CASE agent_type WHEN 'Cust1' THEN len(json_extract(record, '$.product_category.*'))
        WHEN 'Cust2' THEN len(json_extract(record, '$.product_line.*')) ELSE 0 END::INT AS n_preferences,
    len(json_extract(record, '$.purchase_history.*[*]'))::INT AS n_purchases,
    len(json_extract(record, '$.pending_restock_orders[*]'))::INT AS n_pending,
    (len(json_extract(record, '$.purchase_data[*][*]')) + len(json_extract(record, '$.unit_price_data[*][*]')))::INT
        AS n_density_points
FROM {LATEST_RECORDS}
"""

HISTORY_ENTRIES = rf"""
WITH lists AS (
    SELECT agent_type, unique_id, run_id, unnest(json_keys(record, '$.purchase_history')) AS category,
        unnest(json_extract(record, '$.purchase_history.*')) AS entries
    FROM {LATEST_RECORDS} WHERE agent_type != 'Product'
),
entries AS (
    SELECT *, unnest(json_extract(entries, '$[*]')) AS entry,
        generate_subscripts(json_extract(entries, '$[*]'), 1)::INT AS entry_no
    FROM lists
)
SELECT agent_type AS cust_type, unique_id, category, entry_no,
    try_cast(regexp_extract(entry ->> 0, '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS product_id,
    try_cast(entry ->> 1 AS DOUBLE) AS unit_price,
    try_cast(regexp_extract(entry ->> 2, '^(-?\d+)(\.0+)?$', 1) AS INT) AS quantity,
    if(length(entry ->> 3) = 8, {purchase_day_sql("(entry ->> 3)")}, NULL) AS date_purchased, run_id
FROM entries
"""

CHECKPOINT_HISTORY_EXPORT = f"""
SELECT 99999 + row_number() OVER (ORDER BY cust_type, unique_id, category, entry_no) AS transaction_id, *
FROM ({HISTORY_ENTRIES})
"""
