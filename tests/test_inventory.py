"""Tests for order planning, the inventory ledger and product selection against hand-computed cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_tables
from tests.support import to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.operators.replenishment import build_daily_ledger, replay_demand
from tillhouse.plans.inventory.choice import choose_products
from tillhouse.plans.inventory.ordering import plan_orders, restock_signals

DAYS = [dt.date(2024, 1, day) for day in range(1, 9)]


def test_economic_order_quantity_with_default_costs(spark):
    schema = "unit_price double, lead_days int, ordering_cost double, holding_cost_per_unit double, avg_quantity double"
    plan = plan_orders(
        create_local_df(spark, [(-1.0, None, None, None, 10.0)], schema)
    ).first()
    assert tuple(plan) == (
        1.0,
        7,
        20.0,
        0.1,
        10.0,
        520.0,
        pytest.approx(456.07, abs=0.01),
        100,
    )


def test_reorder_triggers_strictly_below_half_the_order_quantity(spark, tmp_path):
    product = {
        "eoq": 456.0,
        "lead_days": 0,
        "run_id": "r",
        "run_at": dt.datetime(2024, 1, 1, 23),
    }
    data_dir = write_tables(
        tmp_path,
        {
            "run_products": [
                product | {"product_id": stock, "stock": stock} for stock in (227, 228)
            ]
        },
    )
    assert to_sorted_tuples(restock_signals(spark, data_dir)) == [
        (227, 227, 456.0, 456, DAYS[0], DAYS[1])
    ]


def test_order_is_received_after_sales_on_its_due_date(spark):
    demand_df = create_local_df(
        spark,
        [(1, day, 8) for day in DAYS[:3]],
        "product_id bigint, day date, demand bigint",
    )
    schema = "product_id bigint, start_stock int, reorder_below double, order_size bigint, lead_days int"
    ledger_df = build_daily_ledger(
        replay_demand(
            demand_df, create_local_df(spark, [(1, 10, 30.0, 60, 2)], schema)
        ),
        F.lit(DAYS[3]),
    )
    assert to_sorted_tuples(ledger_df.drop("product_id")) == [
        (DAYS[0], 8, 8, 0, 60, 0, 2),
        (DAYS[1], 8, 2, 6, 0, 0, 0),
        (DAYS[2], 8, 0, 8, 0, 60, 60),
        (DAYS[3], 0, 0, 0, 0, 0, 60),
    ]


def test_chooses_products_by_price_then_by_stock(spark):
    products = [
        (1, "A > Kites", 5.0, 1),
        (2, "A > Kites", 3.0, 1),
        (3, "B > kites", 3.0, 1),
        (4, "A > Tops", 1.0, 0),
        (5, "A > Tops", 9.0, 2),
        (6, "Yo-yos", 1.0, None),
    ]
    requests = [
        (1, "kites", 4.0),
        (2, " KITES", 2.0),
        (3, "tops", 2.0),
        (4, "yo-yos", 5.0),
        (5, "dolls", 5.0),
    ]
    choices_df = choose_products(
        create_local_df(
            spark, requests, "id int, category string, preferred_price double"
        ),
        create_local_df(
            spark,
            products,
            "product_id bigint, category string, unit_price double, stock int",
        ),
    )
    assert to_sorted_tuples(choices_df, "id", "outcome", "chosen.product_id") == [
        (1, "first", 3),
        (2, "first", 1),
        (3, "second", 5),
        (4, "none", None),
        (5, "none", None),
    ]
