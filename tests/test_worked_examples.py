"""Test jobs against hand-computed results on small synthetic tables with ties, nulls and redelivered rows."""

import datetime as dt
import math

import pytest

from tests.odd_tables import write_tables
from tests.support import to_sorted_tuples
from tillhouse.cli import find_jobs

JOBS = find_jobs()
FIRST = dt.datetime(2024, 2, 1, 8)
SECOND = dt.datetime(2024, 2, 2, 8)
RUN_A, RUN_B = ("a", FIRST), ("b", SECOND)
JAN_1, JAN_2, JAN_3, JAN_4 = (dt.date(2024, 1, day) for day in (1, 2, 3, 4))

TABLES = {
    "run_transactions": [
        (1, 1, 10, 2.0, 3, "20240101", "kites", "Cust1", *RUN_A),
        (1, 1, 10, 2.0, 3, "20240101", "kites", "Cust1", *RUN_A),
        (1, 1, 10, 99.0, 1, "20240102", "kites", "Cust1", *RUN_B),
        (2, 1, 11, 4.0, 1, "2024-01-04", "tops", "Cust1", *RUN_A),
        (3, 2, 11, 10.0, 1, "20240101.0", "tops", "Cust1", *RUN_A),
        (4, 1, 10, 8.0, 1, "20240103", "kites", "Cust2", *RUN_A),
        (5, 1, 10, None, 2, "20240230", None, "Cust2", *RUN_A),
        (6, 7, 12, 1.0, 1, "20240103", "kites", "Cust1", *RUN_A),
    ],
    "run_cust1": [
        {
            "unique_id": unique_id,
            "segment_id": segment_id,
            "run_id": run[0],
            "run_at": run[1],
        }
        for unique_id, segment_id, run in [
            (1, 9, RUN_A),
            (1, 0, RUN_B),
            (2, 1, RUN_A),
            (3, 1, RUN_A),
        ]
    ],
    "run_cust2": [
        {"unique_id": unique_id, "segment_id": 2, "run_id": "a", "run_at": FIRST}
        for unique_id in (1, 2, 2)
    ],
    "run_products": [
        {
            "product_id": product_id,
            "stock": stock,
            "eoq": eoq,
            "lead_days": 3,
            "run_id": "a",
            "run_at": FIRST,
        }
        for product_id, stock, eoq in [(10, 0, 3.5), (11, 5, 40.0), (13, None, None)]
    ],
    "shopper_purchases": [
        (1, 1, "p", "F", "18-25", 4, "A", "1", 0, 1, 1000.0),
        (2, 1, "p", "F", "55+", 7, "A", "1", 0, 1, None),
        (3, 2, "p", "M", "0-17", 0, "B", "1", 1, 2, 3000.0),
        (4, 3, "p", "M", "55+", 4, "B", "1", 1, 2, 3000.0),
        (5, None, "p", "M", "55+", 4, "B", "1", 1, 1, 1000.0),
    ],
    "category_nodes": [(1, None, 1, "Toys"), (2, 1, 1, "Kites"), (3, 1, 2, "Mites")],
    "category_keywords": [(1, "Toys", "Kites", "kite"), (2, "Garden", "Hoses", "hose")],
    "store_products": [(1, "Kite - Red", None, 1.0), (2, "Hose", None, 1.0)],
    "store_transactions": [(1, 1, None, 5.0, 1), (2, 2, None, 10.0, 5)],
    "catalog_listings": [
        {"sku": 1, "categories": literal}
        for literal in ("['bites']", "['bites']", "[]", None)
    ],
    "commerce_invoices": [
        {"invoice_id": "i", "product_line": "TOYS!"},
        {"invoice_id": "j"},
    ],
    "checkpoint_lines": [
        (line_id, "20250101", "agent_1.jsonl.gz", text)
        for line_id, text in enumerate(
            [
                '{"type":"Cust1","unique_id":0,"product_category":{"a":0.5,"b":0.5}}',
                '{"type":"Cust1","unique_id":0,"product_category":{"a":0.25,"b":"0.75"}}',
                '{"type":"Cust1","unique_id":2,"product_category":null}',
                '{"type":"Cust1","unique_id":1,"product_category":{"a"',
                '{"type":"Product","unique_id":7,"unique_id":10000}',
            ]
        )
    ],
}
# USD value of 1,000 units of the shopper purchase currency.
USD_PER_THOUSAND = 11.672908

# Expected rows for each job. Only the leading columns are compared.
EXPECTED = {
    "kpi_clv": [("Cust1", 1, 10, 2, 3), ("Cust1", 2, 10, 1, 0), ("Cust2", 1, 8, 2, 0)],
    "kpi_avg_cat_orders": [(None, 0, 1, 0), ("kites", 14, 2, 7), ("tops", 14, 2, 7)],
    "kpi_purchase_frequency": [(JAN_1, 2), (JAN_3, 1), (JAN_4, 1)],
    "kpi_segment_value": [(0, 10, 2, 1), (1, 10, 1, 1), (2, 8, 2, 3)],
    "top_products_by_sales": [(10, 1, 14), (11, 2, 14), (13, 3, 0)],
    "top_cust1_by_spend": [(1, 1, 10), (2, 2, 10), (3, 3, 0)],
    "top_cust2_by_spend": [(1, 1, 8), (2, 2, 0)],
    "run_summary": [
        (FIRST, 3, 21, 8, 9, 3, 2, 3, 1, 1 / 3),
        (SECOND, 1, 99, 0, 1, 1, 0, 0, 0, None),
    ],
    "shopper_profiles": [
        (1, 2, math.log(3), USD_PER_THOUSAND, "Female", "Single", 4, "18-25", 18, 25),
        (2, 1, math.log(2), 3 * USD_PER_THOUSAND, "Male", "Married", 21, "0-17", 0, 17),
        (3, 1, math.log(2), 3 * USD_PER_THOUSAND, "Male", "Married", 4, "55+", 55, 80),
    ],
    "occupation_mean_spend": [
        (4, 2, 2 * USD_PER_THOUSAND, 2),
        (21, 1, 3 * USD_PER_THOUSAND, 1),
    ],
    "category_code_match": [(1, -1, "Toys", -1, 0, 0), (2, 1, "Garden", 1, 0, 0)],
    "fuzzy_label_match": [
        ("TOYS!", "Toys", "1", "Toys", 1),
        ("bites", "Kites", "1-1", "Toys > Kites", 0.8),
    ],
    "stockout_days": [
        (JAN_1, 2, 1, 0.5, 0, 0.375),
        (JAN_2, 2, 1, 0.5, 0, 0.375),
        (JAN_3, 2, 1, 0.5, 1, 0.375),
        (JAN_4, 2, 0, 0, 0, 0.375),
    ],
    "stockout_metrics_feed": [
        (JAN_1, 1, 2, 0, 16, 3, 2, 3, 1, 1 / 3, JAN_4),
        (JAN_2, 2, 0, 0, 0, 3, 2, 3, 1, 1 / 3, JAN_4),
        (JAN_3, 3, 1 / 8, 1, 9, 3, 2, 3, 1, 1 / 3, JAN_4),
        (JAN_4, 4, 1 / 2, 0, 4, 3, 2, 3, 0, 0, JAN_4),
    ],
    "dq_probability_sums": [
        (1, "product_category", "Cust1", 0, 2, 0.25),
        (2, "product_category", "Cust1", 2, 0, 0),
    ],
    "dq_checkpoint_id_ranges": [
        ("20250101", "agent_1.jsonl.gz", "Cust1", 0, 2, 3, 2, False),
        ("20250101", "agent_1.jsonl.gz", "Product", 10_000, 10_000, 1, 1, True),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, worked_dir, job):
    actual_rows = [
        row[: len(EXPECTED[job][0])]
        for row in to_sorted_tuples(JOBS[job](spark, worked_dir))
    ]
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in actual_rows
    ]
    assert approx_rows == EXPECTED[job]
