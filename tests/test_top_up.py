"""A checkpoint top-up preserves all existing records and samples exactly the missing ones from the models."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import is_plausible_count, to_sorted_tuples
from tillhouse.execution import get_parallelism
from tillhouse.plans.runs.checkpoints import (
    restore_checkpoint,
    unpack_latest_checkpoint,
)
from tillhouse.plans.runs.top_up import (
    DENSITY_POINTS,
    PopulationModels,
    population_top_up,
    top_up_checkpoint,
)
from tillhouse.sources.checkpoints import CheckpointFolders
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="module")
def models(spark, sample_dir):
    return PopulationModels.learn(spark, sample_dir)


def test_top_up_preserves_existing_records_and_assigns_ids_after_max(
    spark, odd_dir, models, tmp_path, monkeypatch
):
    monkeypatch.setattr(PopulationModels, "learn", lambda *_: models)
    original = restore_checkpoint(spark, unpack_latest_checkpoint(spark, odd_dir))
    records = population_top_up(spark, odd_dir, str(tmp_path)).toPandas()
    updated = restore_checkpoint(spark, f"{tmp_path}/checkpoints")
    for table in ("cust1", "cust2", "product", "purchase_histories"):
        updated_rows = updated[table].collect()
        assert all(row in updated_rows for row in original[table].collect())

    ids = {
        agent_type: [row.unique_id for row in original[agent_type.lower()].collect()]
        for agent_type in ("Cust1", "Cust2", "Product")
    }
    n_paths = models.n_categories()
    n_products = len(ids["Product"])
    new_per_path = (
        n_paths * max(5, math.ceil(2 * n_products / n_paths)) - n_products
    ) // n_paths
    n_missing = {
        agent_type: max(len(ids["Cust1"] + ids["Cust2"]), 100) - len(ids[agent_type])
        for agent_type in ids
    }
    n_missing["Product"], new_records, expected_ranges = (
        new_per_path * n_paths,
        records[records.is_new],
        [],
    )
    for agent_type, used_ids in ids.items():
        next_id = max(used_ids) + 1
        assert sorted(
            new_records.unique_id[new_records.agent_type == agent_type]
        ) == list(range(next_id, next_id + n_missing[agent_type]))
        expected_ranges.append(
            (
                agent_type,
                len(used_ids),
                next_id - min(used_ids) - len(used_ids),
                n_missing[agent_type],
                next_id + n_missing[agent_type],
            )
        )
    assert (
        to_sorted_tuples(TableStore(spark, f"{tmp_path}/counters")["id_ranges"])
        == expected_ranges
    )
    assert (
        set(new_records.category.value_counts()) == {new_per_path}
        and not new_records.n_purchases.any()
    )
    assert set(new_records.n_preferences[new_records.agent_type != "Product"]) == {
        models.preferences.select("leaf").distinct().count()
    }


def test_top_up_from_scratch_matches_models_and_is_idempotent(spark, models, tmp_path):
    folders = CheckpointFolders(spark, f"{tmp_path}/checkpoints")
    for _ in range(2):
        top_up_checkpoint(
            folders, models, TableStore(spark, f"{tmp_path}/counters"), 1500, 3
        )
    assert len(folders.root.names()) == 1
    restored = restore_checkpoint(spark, folders.root.path)
    for cust_type, first_id, preferences_col, density_col in [
        ("Cust1", 0, "product_category", "purchase_data"),
        ("Cust2", 5000, "product_line", "unit_price_data"),
    ]:
        customers = restored[cust_type.lower()].collect()
        assert sorted(customer.unique_id for customer in customers) == list(
            range(first_id, first_id + 1500)
        )
        segment_sizes = Counter(customer.segment_id for customer in customers)
        for segment_id, share in to_sorted_tuples(
            models.segments[cust_type].shares, "segment_id", "segment_share"
        ):
            assert is_plausible_count(segment_sizes[segment_id], 1500 * share)
        segment_preferences = models.preferences.where(
            (F.col("cust_type") == cust_type)
            & (F.col("segment_id") == customers[0].segment_id)
        )
        assert customers[0][preferences_col] == pytest.approx(
            dict(to_sorted_tuples(segment_preferences, "leaf", "probability"))
        )
        assert {len(customer[density_col][0]) for customer in customers} == {
            DENSITY_POINTS
        }
    assert all(
        sum(customer[column].values()) == pytest.approx(1)
        for customer in customers
        for column in ("quantity", "date")
    )
    complete_products = (
        restored["product"]
        .dropna()
        .where("size(pending_restock_orders) = 0 AND unique_id >= 10000")
    )
    assert complete_products.count() == 3 * models.n_categories()


def test_existing_and_new_records_are_distributed_evenly_across_files(
    spark, sample_dir, models, tmp_path
):
    folders = CheckpointFolders(
        spark, unpack_latest_checkpoint(spark, sample_dir, f"{tmp_path}/checkpoints")
    )
    top_up_checkpoint(
        folders, models, TableStore(spark, f"{tmp_path}/counters"), 0, 100
    )
    rows_per_file = [
        count
        for _, count in folders.read(folders.newest())
        .groupBy("line_id.file_name")
        .count()
        .collect()
    ]
    assert len(rows_per_file) == get_parallelism(spark) and max(
        rows_per_file
    ) < 1.5 * min(rows_per_file)


def test_top_up_adds_no_records_without_models(spark, empty_dir):
    assert not population_top_up(spark, empty_dir).count()
