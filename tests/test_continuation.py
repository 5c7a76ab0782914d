"""Tests for sampling requests from a checkpoint and for continued runs, replayed per visit. All data is synthetic."""

import datetime as dt
import json
import math
from collections import Counter

import numpy as np

from tests.odd_tables import write_tables
from tests.support import is_plausible_count, ks_distance, normal_cdf, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.operators.serving import serve_requests
from tillhouse.plans.runs.checkpoints import explode_histories, restore_checkpoint
from tillhouse.plans.runs.continuation import continue_run
from tillhouse.plans.runs.export import get_run_folders
from tillhouse.plans.runs.metrics import read_stockout_feed
from tillhouse.plans.runs.requests import next_day_requests
from tillhouse.sources.tables import run_schema

STORE_CUSTOMER = {
    "type": "Cust1",
    "visit_prob": 0.499,
    "product_category": {"kites": 3, "toys": 1, "hoses": 0, "rakes": -1},
    "purchase_data": [[10, 30]],
    "purchase_bw": 0.5,
    "purchase_history": {"kites": [[1, 2.5, 1, "20240101"]], "tops": []},
}
ONLINE_CUSTOMER = {
    "type": "Cust2",
    "product_line": {"toys": 0.5, "lamps": 0.5},
    "quantity": {"2": 0.5, "0": 0.3, "two": 0.2},
    "date": {f"{day:02d}": 0.1 for day in range(1, 11)},
    "unit_price_data": [[4]],
    "unit_price_bw": 1,
}


def _write_checkpoint_table(
    data_dir, records: list[dict], finished_date: str = "20240306"
) -> str:
    lines = [("metadata.json", {"run_id": 1, "finished_sim_date": finished_date})]
    lines += [("agent_1.jsonl.gz", record) for record in records]
    rows = [
        (line_id, "20250101", name, json.dumps(line))
        for line_id, (name, line) in enumerate(lines)
    ]
    return write_tables(data_dir, {"checkpoint_lines": rows})


def _make_customers(n_per_type: int) -> list[dict]:
    return [
        template | {"unique_id": i}
        for template in (STORE_CUSTOMER, ONLINE_CUSTOMER)
        for i in range(n_per_type)
    ]


def test_requests_follow_customer_preferences_densities_and_history(spark, tmp_path):
    history = {
        category: [[1, 3.5, 2, "20240101"], [1, None, 2, "20240101"]]
        for category in "abcde"
    }
    edge_case_customers = [
        {"type": "Cust1", "unique_id": -1},
        ONLINE_CUSTOMER
        | {
            "unique_id": -2,
            "purchase_history": history,
            "date": ONLINE_CUSTOMER["date"] | {"31": 1},
        },
    ]
    requests_df = next_day_requests(
        spark,
        _write_checkpoint_table(tmp_path, _make_customers(1000) + edge_case_customers),
    )
    day = dt.date(2024, 3, 7)
    no_data_df = requests_df.where("unique_id = -1").drop("wanted_quantity")
    assert to_sorted_tuples(no_data_df) == [
        ("Cust1", -1, day, 0, False, None, None, None)
    ]
    assert to_sorted_tuples(
        requests_df.where("unique_id = -2"), "visit_chance", "budget"
    ) == [(0.3, 7)]

    sampled_pdf = requests_df.where("unique_id >= 0").toPandas()
    store_pdf = sampled_pdf[sampled_pdf.cust_type == "Cust1"]
    online_pdf = sampled_pdf[sampled_pdf.cust_type == "Cust2"]
    assert (
        online_pdf[["visit_chance", "wanted_quantity", "budget", "preferred_price"]]
        .eq([0.8, 2, 8, 4])
        .all(axis=None)
    )
    assert is_plausible_count(store_pdf.visits.sum(), 1000 * 50 / 101)
    assert set(store_pdf.category) == {"kites", "toys"}
    assert is_plausible_count((store_pdf.category == "toys").sum(), 250)
    assert all(
        is_plausible_count((store_pdf.wanted_quantity == quantity).sum(), 1000 / 9)
        for quantity in range(1, 10)
    )
    assert np.allclose(
        store_pdf.preferred_price * store_pdf.wanted_quantity, store_pdf.budget
    )
    quantiles = normal_cdf(
        (store_pdf.budget.to_numpy()[:, None] - [10, 30]) / (0.5 * math.sqrt(200))
    ).mean(axis=1)
    assert ks_distance(quantiles) < 0.06


def test_serve_requests_never_oversells_or_rejects_while_in_stock(spark):
    products_df = spark.range(40).selectExpr(
        "id AS product_id", "1D AS unit_price", "if(id < 20, 2, 1000) AS stock"
    )
    candidates = [("scarce", product_id) for product_id in range(20)] + [
        ("ample", product_id) for product_id in range(15, 40)
    ]
    requests_df = spark.range(3000).selectExpr(
        "id AS request_no",
        "if(id < 500, 'scarce', 'ample') AS label",
        "15L AS first_choice",
        "1 AS wanted_quantity",
        "9D AS budget",
    )
    candidates_df = create_local_df(
        spark, candidates, "label string, product_id bigint"
    )
    served_pdf = serve_requests(
        requests_df, candidates_df, products_df, seed=1
    ).toPandas()
    units_sold = served_pdf.groupby("product_id").quantity.sum()
    ample_pdf = served_pdf[served_pdf.request_no >= 500]
    assert served_pdf.request_no.is_unique
    assert (len(ample_pdf), (served_pdf.wave == 0).sum()) == (2500, 2)
    assert is_plausible_count(ample_pdf.product_id.isna().sum(), 500)
    assert units_sold.loc[:19].tolist() == [2] * 20
    assert all(is_plausible_count(count, 100) for count in units_sold.loc[20:])


def test_continued_runs_match_sequential_replay_and_write_outputs(spark, tmp_path):
    products = {
        1: ("Toys > Kites", 3, 9),
        2: ("Toys > Kites", 2, 20),
        3: ("Toys > Tops", 9, 70),
        4: ("Toys", 1, None),
    }
    records = [
        {
            "type": "Product",
            "unique_id": product_id,
            "product_category": path,
            "unit_price": price,
            "stock": stock,
        }
        | {
            "EOQ": 60.5,
            "lead_days": 2,
            "pending_restock_orders": [["2024-03-07T00:00:00", 5]] * (product_id == 1),
        }
        for product_id, (path, price, stock) in products.items()
    ]
    data_dir = _write_checkpoint_table(tmp_path, _make_customers(60) + records)
    output_dir = f"{tmp_path}/out"
    runs = [
        continue_run(spark, data_dir, output_dir, days=2)
        .orderBy("day", "turn")
        .collect()
        for _ in range(2)
    ]
    visits = runs[0] + runs[1]
    candidates = {"kites": [1, 2], "toys": [1, 2, 3], "lamps": []}

    stock = {1: 9, 2: 20, 3: 70}
    pending_orders = {1: (7, 5)}
    stockouts = []
    for day in range(7, 11):
        for visit in (visit for visit in visits if visit.day == dt.date(2024, 3, day)):
            first_choice = 2 if visit.preferred_price >= 2 else 1
            in_stock = [
                product_id
                for product_id in candidates[visit.category]
                if stock[product_id] > 0
            ]
            assert visit.outcome in (
                ["first"]
                if first_choice in in_stock
                else ["left", "second"] if in_stock else ["none"]
            )
            assert visit.product_id in {
                "first": [first_choice],
                "second": in_stock,
            }.get(visit.outcome, [None])
            if visit.product_id:
                quantity = min(visit.wanted_quantity, stock[visit.product_id])
                assert visit.unit_price == products[visit.product_id][1]
                assert visit.quantity == (
                    1 if quantity * visit.unit_price > visit.budget + 5 else quantity
                )
                stock[visit.product_id] -= visit.quantity
        for product_id in stock:
            if product_id not in pending_orders and stock[product_id] < 30.25:
                pending_orders[product_id] = (day + 2, 60)
            if product_id in pending_orders and pending_orders[product_id][0] <= day:
                stock[product_id] += pending_orders.pop(product_id)[1]
        stockouts.append((dt.date(2024, 3, day), Counter(stock.values())[0]))
    assert {visit.outcome for visit in visits} == {"first", "second", "left", "none"}

    restored = restore_checkpoint(spark, f"{output_dir}/checkpoints")
    n_purchases = sum(bool(v.quantity) for v in visits)
    assert restored.notes["resume_date"] == "2024-03-10"
    assert dict(
        to_sorted_tuples(restored["product"], "unique_id", "stock")
    ) == stock | {4: None}
    restored_orders = to_sorted_tuples(
        restored["product"].selectExpr("unique_id", "inline(pending_restock_orders)")
    )
    assert {
        product_id: (due_at.day, quantity)
        for product_id, due_at, quantity in restored_orders
    } == pending_orders
    assert (
        restored["cust1"].first().product_category == STORE_CUSTOMER["product_category"]
    )
    assert (
        explode_histories(restored["purchase_histories"], keep_empty=True).count()
        == 2 * 60 + n_purchases
    )
    run_folders = get_run_folders(spark, output_dir)
    transaction_ids = to_sorted_tuples(
        run_folders.read(
            "transactions", run_schema("transactions"), run_folders.days()
        ),
        "transaction_id",
    )
    assert transaction_ids == [(100_060 + i,) for i in range(n_purchases)]
    stockout_feed = to_sorted_tuples(
        read_stockout_feed(spark, run_folders.root.path), "day", "stockout_count"
    )
    assert stockout_feed == stockouts[2:]
