"""Small edge-case tables for tests. All values are synthetic, including the malformed dates, literals and JSON."""

import datetime as dt
import json
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.tables import SCHEMAS

RUNS = [
    ("90", dt.datetime(2024, 3, 10, 2, 30, 0, 1)),
    ("a/b *", dt.datetime(2024, 4, 20, 0, 0, 0)),
    ("7", dt.datetime(2024, 4, 20, 23, 59, 59, 999_999)),
    ("", dt.datetime(2024, 5, 2, 6, 0, 0, 250_000)),
    ("a label of more than twenty characters", dt.datetime(2024, 5, 2, 18, 0, 0)),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    'say "hi"',
    "a,b;c",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "null",
    "é😀",
    "ｚ",
]
VALID_DATES = [
    "20240405",
    "20240405.0",
    "2024-04-05",
    "20240229",
    "20240411",
    "2024-04-12",
    "20240418.0",
    "20240430",
]
INVALID_DATES = [
    None,
    "",
    "20230229",
    "2024-4-5",
    " 20240405",
    "20240405\n",
    "00000101",
    "2024-04-05.0",
    "٢٠٢٤٠٤٠٥",
]
CATEGORY_PATHS = [
    "Toys > Kites",
    "Toys > Games > Puzzles",
    " toys >  KITES ",
    "Toys & More > Spares",
    "Garden > Spares",
    "Garden > Crème",
    "Garden",
    "Garden >",
    "Garden > " + "very long " * 12,
    None,
]
CATEGORY_LABELS = [
    "kites",
    " Kites",
    "puzzles",
    "spares",
    "CRÈME",
    "garden",
    "puzzels",
    "toys",
    "??",
    "x" * 101,
]
CATEGORY_TREE = [
    (1, None, 20, "Toys"),
    (2, None, 10, "Garden"),
    (3, None, 20, "Toys & More"),
    (4, 1, 5, "Kites"),
    (5, 1, 5, "Games"),
    (6, 5, 1, "Puzzles"),
    (7, 2, 1, "Spares"),
    (8, 3, 1, "Spares"),
    (9, 2, -4, "Crème"),
    (10, 2, 9, 'Pots, "big"'),
    (11, 12, 1, "In a cycle"),
    (12, 11, 1, "Also in it"),
    (13, 99, 1, "Orphan"),
    *((20 + i, 4, i, f"Kite {i}") for i in range(11)),
]
KEYWORDS = [
    (5, "Spares", "Bolts", "bolt"),
    (2, "Crème", "Fresh", "crème fraîche"),
    (9, "Kites", "Line", "ginger"),
    (3, "Puzzles", "Roots", "ginger"),
    (7, "Off Tree", "Bags", "bag"),
    (8, "Kites", "Pies", "pot pie"),
    (11, "Spares", "Fish", "mackerel"),
]
PRODUCT_NAMES = [
    "Bolt - M8",
    "  GINGER, root (1 kg) ",
    "Bolt cutter - big",
    "Big bolt",
    "Mackrel - smoked",
    "Smoked makcerel fillet",
    "Creme fraiche",
    "Pot Pie - beef",
    "pot",
    "-leading",
    "Cabbage",
    "Bolt cupboard",
    "Teacup",
    "Glove 12 - x",
    "Towel",
    "ging",
    "*",
    "抹茶",
    "snake_case bolt",
    "zz " * 80 + "mackerl",
    *EDGE_CASE_TEXTS,
]


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Sequence | Mapping]]
) -> str:
    """Write every input table as Parquet. Rows are tuples or dicts of a column subset; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(schema.names, row, strict=True))
            )
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        **_generate_run_tables(rng),
        **_generate_datasets(rng),
        "checkpoint_lines": _generate_checkpoint_lines(rng),
    }
    tables |= {
        "category_nodes": list(CATEGORY_TREE),
        "category_keywords": list(KEYWORDS),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _choose_with_edge_cases(
    rng: random.Random, typical_values: Sequence, edge_cases: Sequence = (None,)
):
    return rng.choice(typical_values if rng.random() < 0.85 else edge_cases)


def _random_amount(rng: random.Random) -> float | None:
    return _choose_with_edge_cases(
        rng, [round(rng.uniform(1, 90), 2), 5.0], [None, 0.0, -3.5]
    )


def _generate_run_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_segment_id() -> int | None:
        return _choose_with_edge_cases(rng, [0, 1], [None, 7, 8])

    def make_transaction() -> tuple:
        customer_id = _choose_with_edge_cases(rng, range(22))
        product_id = _choose_with_edge_cases(rng, [1, 1, 1, *range(16)])
        quantity = _choose_with_edge_cases(rng, range(1, 40), [None, 0, -2])
        cust_type = _choose_with_edge_cases(
            rng, ["Cust1", "Cust2"], [None, "cust1", "Cust2 "]
        )
        return (
            customer_id,
            product_id,
            _random_amount(rng),
            quantity,
            _choose_with_edge_cases(rng, VALID_DATES, INVALID_DATES),
            _choose_with_edge_cases(rng, CATEGORY_LABELS, EDGE_CASE_TEXTS),
            cust_type,
        )

    def make_store_customer() -> tuple:
        text_fields = [
            _choose_with_edge_cases(rng, values, [*EDGE_CASE_TEXTS, "y" * 21])
            for values in ("FM", "ABC", "012", "01")
        ]
        return (
            random_segment_id(),
            _choose_with_edge_cases(rng, range(18, 70), [None, -1, 999]),
            *text_fields,
            _choose_with_edge_cases(rng, [rng.random()]),
        )

    def make_online_customer() -> tuple:
        return random_segment_id(), *(
            _choose_with_edge_cases(
                rng, ["North", "north"], [*EDGE_CASE_TEXTS, "y" * 51]
            )
            for _ in range(5)
        )

    def make_product() -> tuple:
        lead_days = _choose_with_edge_cases(rng, range(1, 9), [None, 0, -3, 400])
        eoq = _choose_with_edge_cases(rng, [60.0, 7.9, 250.5], [None, 0.0, 0.4, -8.0])
        stock = _choose_with_edge_cases(rng, [0, 3, 30, 200], [None, -4])
        return (
            rng.choice(CATEGORY_PATHS),
            _random_amount(rng),
            lead_days,
            _random_amount(rng),
            eoq,
            stock,
            _random_amount(rng),
        )

    table_specs = {
        "transactions": (make_transaction, 400, 130),
        "cust1": (make_store_customer, 20, 11),
        "cust2": (make_online_customer, 20, 9),
        "products": (make_product, 14, 8),
    }
    tables = {}
    for name, (make_row, n_ids, rows_per_run) in table_specs.items():
        runs = RUNS[:-1] if name == "cust2" else RUNS
        rows = [
            (key, *make_row(), *run)
            for run in runs
            for key in rng.sample(range(n_ids), rows_per_run)
        ]
        tables[f"run_{name}"] = rows + rng.choices(rows, k=len(rows) // 5)
    return tables


def _generate_datasets(rng: random.Random) -> dict[str, list[tuple]]:
    def make_shopper_purchase(row_id: int) -> tuple:
        gender = _choose_with_edge_cases(rng, "FM", [None, "m", "M ", "M.`"])
        age = _choose_with_edge_cases(
            rng, ["0-17", "18-25", "55+"], [None, "n/a", "1-2-3"]
        )
        city_fields = _choose_with_edge_cases(
            rng, "ABC", EDGE_CASE_TEXTS
        ), _choose_with_edge_cases(rng, ["1", "4+"])
        amount = _choose_with_edge_cases(
            rng, [float(rng.randrange(100, 9000))], [None, 0.0, -9000.0, 5e6]
        )
        return (
            row_id,
            _choose_with_edge_cases(rng, range(40)),
            "P1",
            gender,
            age,
            _choose_with_edge_cases(rng, [2, 9, 10]),
            *city_fields,
            _choose_with_edge_cases(rng, [0, 1]),
            _choose_with_edge_cases(rng, [1, 2, 3, 11]),
            amount,
        )

    def make_invoice(invoice_number: int) -> tuple:
        customer_fields = [
            _choose_with_edge_cases(rng, ["North", "north", "Süd"], EDGE_CASE_TEXTS)
            for _ in range(5)
        ]
        quantity = _choose_with_edge_cases(
            rng, ["1", "3", "3.0", "-2"], [None, "two", "1e3", ".5", "3\n", " 3"]
        )
        timestamp = _choose_with_edge_cases(
            rng,
            [f"2024-03-{rng.randint(1, 12):02} 10:00:00"],
            [None, "2024-02-30 1", "2024-03-05", "soon", " x", ""],
        )
        product_line = _choose_with_edge_cases(rng, CATEGORY_LABELS, EDGE_CASE_TEXTS)
        return (
            f"I{invoice_number}",
            *customer_fields[:4],
            product_line,
            _random_amount(rng),
            quantity,
            _random_amount(rng),
            customer_fields[4],
            _choose_with_edge_cases(rng, [4.0, 7.5, 9.0]),
            timestamp,
            "Noon",
            _choose_with_edge_cases(rng, ["Monday"]),
        )

    def make_listing() -> tuple:
        categories = _choose_with_edge_cases(
            rng,
            [
                '["Kites","All"]',
                "['Puzles', 'All']",
                '["Kid\'s crème"]',
                "[' spares ']",
                '["Garden"]',
            ],
            [
                None,
                "[]",
                '[""]',
                '["Kites"',
                '["Kites", "Al',
                "Kites",
                '{"a": "b"}',
                "['Kite 3']",
                "['Kite 7']",
                '["a"] b',
            ],
        )
        rating_counts = _choose_with_edge_cases(
            rng,
            ['{"five_stars":3,"one_star":1}', "{'four_stars': 2, 'unrated': 2}"],
            [
                None,
                "{}",
                '{"five_stars":0}',
                '{"five_stars":3,"one',
                '{"five_stars":3',
                "[1]",
                "__import__('os')",
            ],
        )
        discount = _choose_with_edge_cases(
            rng, ["$1.50", "€2"], [None, "0", "15", "$", "$1.", "$-1", "$1 off"]
        )
        return (
            rng.randrange(60),
            categories,
            rng.choice(EDGE_CASE_TEXTS),
            discount,
            _random_amount(rng),
            rating_counts,
            rng.choice(EDGE_CASE_TEXTS),
        )

    def make_sale(sales_id: int) -> tuple:
        product_id = _choose_with_edge_cases(rng, range(len(PRODUCT_NAMES) + 2))
        return (
            sales_id,
            product_id,
            _choose_with_edge_cases(rng, [dt.date(2024, 1, 5)]),
            _random_amount(rng),
            _choose_with_edge_cases(rng, range(1, 30), [None, 0, -2, 90]),
        )

    invoices = [make_invoice(invoice_number) for invoice_number in range(150)]
    return {
        "shopper_purchases": [make_shopper_purchase(row_id) for row_id in range(300)],
        "commerce_invoices": invoices + rng.choices(invoices, k=30),
        "catalog_listings": [make_listing() for _ in range(120)],
        "store_products": [
            (key, name, "Supplier", _random_amount(rng))
            for key, name in enumerate(PRODUCT_NAMES)
        ],
        "store_transactions": [make_sale(sales_id) for sales_id in range(300)],
    }


def _generate_checkpoint_lines(rng: random.Random) -> list[tuple]:
    def random_preferences() -> object:
        return _choose_with_edge_cases(
            rng,
            [{"a": 0.25, "b": 0.75}],
            [None, {}, [1], {"a": 0.5}, {"a": "1", "b": True, "c": None}],
        )

    def make_agent_line() -> str:
        agent_type = _choose_with_edge_cases(
            rng, ["Cust1", "Cust2", "Product"], ["cust1", None, "Courier"]
        )
        first_id = {"Cust2": 5000, "Product": 10000}.get(agent_type, 0)
        fields = {
            "type": agent_type,
            "unique_id": _choose_with_edge_cases(
                rng, range(first_id - 1, first_id + 9), [None, "3", 2.5, True]
            ),
        }
        entries = [[10001, 2.5, 3, "20240105"]] * 2 + [
            [None, "dear", 1.5, "20240230"],
            [7],
            None,
        ]
        history = _choose_with_edge_cases(
            rng,
            [{"kites": entries[:2], 'é "x".y': entries, "": []}],
            [None, {}, {"kites": None}],
        )
        customer_fields = {
            "segment_id": _choose_with_edge_cases(rng, [1, 2]),
            "budget": _random_amount(rng),
            "purchase_history": history,
        }
        if agent_type == "Cust1":
            fields |= customer_fields | {
                "product_category": random_preferences(),
                "purchase_data": _choose_with_edge_cases(rng, [[[1.5, 2], [3]]]),
            }
        elif agent_type == "Cust2":
            fields |= (
                customer_fields
                | {
                    name: random_preferences()
                    for name in ("product_line", "quantity", "date")
                }
                | {"unit_price_data": [[1.0]]}
            )
        else:
            fields |= {
                "stock": _choose_with_edge_cases(rng, [0, 9]),
                "pending_restock_orders": _choose_with_edge_cases(
                    rng, [[], [["2024-03-07T00:00:00", 50]]]
                ),
            }
        line = json.dumps(fields)
        return _choose_with_edge_cases(
            rng,
            [line],
            [line[:-1], line[:25], line + " x", line + line, f"[{line}]", "", "null"],
        )

    def make_metadata_line(run_id: int, finished_date: str) -> str:
        return json.dumps({"finished_sim_date": finished_date, "run_id": run_id})

    latest_metadata = [
        make_metadata_line(2, "20240301"),
        make_metadata_line(3, "20240401"),
        make_metadata_line(2, "20240401"),
        make_metadata_line(4, "20240901")[:-1],
    ]
    files = [
        ("20250101", "metadata.json", [make_metadata_line(1, "20241231")]),
        ("20250102", "metadata.json", latest_metadata),
    ]
    for run_ts, run_id in [
        ("20250101", 1),
        ("20250102", 2),
        ("20250102", 3),
        ("20250102", 4),
    ]:
        files.append(
            (run_ts, f"agent_{run_id}.jsonl.gz", [make_agent_line() for _ in range(70)])
        )
    lines = [
        (run_ts, name, text)
        for run_ts, name, file_lines in files
        for text in file_lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
