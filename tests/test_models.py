"""Tests for k-means models and boosted trees against NumPy references computed on the same rows."""

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import write_tables
from tests.support import run_sql, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.functions.money import USD_RATE
from tillhouse.operators.importance import Boosting, feature_importance
from tillhouse.plans.catalog.sql import CATEGORY_PRICES
from tillhouse.plans.exploration.importance import (
    invoice_total_importance,
    purchase_feature_importance,
)
from tillhouse.plans.segments.models import (
    invoice_segment_model,
    train_segment_model,
    shopper_segment_model,
)
from tillhouse.plans.segments.preferences import (
    redistribute_preferences,
    segment_preference_model,
)
from tillhouse.plans.shoppers.invoices import CALENDAR_ATTRIBUTES, INVOICE_ATTRIBUTES
from tillhouse.plans.shoppers.purchases import SHOPPER_ATTRIBUTES
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table


def _read_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet", dtype_backend="numpy_nullable")


def _one_hot_encode(pdf: pd.DataFrame, drop_first: bool) -> pd.DataFrame:
    return pd.get_dummies(
        pdf[SHOPPER_ATTRIBUTES],
        columns=SHOPPER_ATTRIBUTES,
        drop_first=drop_first,
        dtype=float,
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def _check_clusters(points: np.ndarray, labels: np.ndarray, k: int) -> float:
    """Assert that no cluster is empty and nearly all points are closest to their own centroid, and return the cost."""
    assert set(labels) == set(range(k))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    distances = _squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(k)])
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    return assigned_distances.sum()


def _optimal_1d_kmeans_cost(values: np.ndarray, k: int) -> float:
    """Return the minimum k-means cost of splitting values into k intervals, using dynamic programming."""
    sorted_values = np.sort(values)
    sums, squares = (
        np.concatenate([[0], np.cumsum(sorted_values**power)]) for power in (1, 2)
    )
    sizes = np.arange(len(sums)) - np.arange(len(sums))[:, None]
    costs = np.where(
        sizes > 0,
        squares - squares[:, None] - (sums - sums[:, None]) ** 2 / np.maximum(sizes, 1),
        np.inf,
    )
    min_costs = costs[0]
    for _ in range(k - 1):
        min_costs = (min_costs[:, None] + costs).min(axis=0)
    return min_costs[-1]


def test_shopper_segments_are_near_optimal_and_persisted(spark, data_dir, tmp_path):
    pdf = _read_table(data_dir, "shopper_purchases").merge(
        shopper_segment_model(spark, data_dir, str(tmp_path)).toPandas()
    )
    amounts_usd = (
        (pdf.purchase * USD_RATE).fillna(pdf.purchase.mean() * USD_RATE).to_numpy(float)
    )
    cost = _check_clusters(
        np.column_stack([_one_hot_encode(pdf, False), amounts_usd]),
        pdf.segment_id.to_numpy(),
        5,
    )
    assert cost <= 1.5 * _optimal_1d_kmeans_cost(amounts_usd, 5)
    assert np.allclose(
        pdf.segment_share,
        pdf.groupby("segment_id").row_id.transform("size").astype(float) / len(pdf),
    )

    store = TableStore(spark, str(tmp_path))
    for row in store["value_probabilities"].where("attribute = 'gender'").collect():
        members = pdf[pdf.segment_id == row.segment_id]
        assert row.probability == pytest.approx(
            (members.gender == row.value).sum() / len(members)
        )
    modelled_segments = (
        pdf.groupby("segment_id")
        .filter(lambda group: len(group) > 2)
        .groupby("segment_id")
    )
    assert (
        dict(to_sorted_tuples(store["segment_shares"], "segment_id", "segment_rows"))
        == modelled_segments.size().to_dict()
    )
    counts = modelled_segments.purchase.count()
    assert (
        dict(to_sorted_tuples(store["density_specs"], "segment_id", "n_values"))
        == counts[counts > 0].to_dict()
    )
    assert (store["centres"].count(), store["column_classes"].count()) == (5, 11)


def test_invoice_segments_are_valid_clusters_and_reconcile_with_source(
    spark, data_dir, tmp_path
):
    invoices = _read_table(data_dir, "commerce_invoices")
    model = invoice_segment_model(spark, data_dir, str(tmp_path)).toPandas()
    members = TableStore(spark, str(tmp_path))["members"].toPandas()
    indicators = pd.get_dummies(
        members[[*INVOICE_ATTRIBUTES, "quantity", *CALENDAR_ATTRIBUTES]], dtype=float
    )
    numeric_features = members[["unit_price", "rating"]]
    _check_clusters(
        np.hstack([indicators, numeric_features.fillna(numeric_features.mean())]),
        members.segment_id.to_numpy(),
        5,
    )
    segments = model.drop_duplicates("segment_id")
    assert segments.segment_share.sum() == pytest.approx(1)
    assert segments.segment_share @ segments.mean_unit_price == pytest.approx(
        invoices.unit_price.mean()
    )
    counts = (
        (model.probability * model.segment_rows)
        .groupby([model.attribute, model.value])
        .sum()
        .round()
    )
    assert counts["quantity"].to_dict() == invoices.quantity.value_counts().to_dict()
    assert (
        counts["month"].to_dict()
        == invoices.dtme.str.extract(r"^\d{4}-(\d\d)-\d\d")[0].value_counts().to_dict()
    )


def test_features_are_inferred_from_column_classes_by_default(spark, sample_dir):
    store = TableStore(spark)
    train_segment_model(
        read_table(spark, sample_dir, "commerce_invoices").select(
            "invoice_id", "branch", "total", "dtme"
        ),
        store,
    )
    assert store.notes == {
        "categorical": ["branch", "date", "month", "year"],
        "numeric": ["total"],
    }


def test_redistributes_main_category_preferences_and_keeps_leaf_preferences(spark):
    counts_df = create_local_df(
        spark,
        [(1, "TOYS", 6), (1, "hoses", 4)],
        "segment int, label string, count bigint",
    )
    paths_df = create_local_df(
        spark,
        [("Toys > Kites",), ("Toys > Tops",), ("Yard > Hoses",), ("Yard > Rakes",)],
        "path string",
    )
    actual = dict(
        to_sorted_tuples(
            redistribute_preferences(counts_df, ["segment"], paths_df),
            "leaf",
            "probability",
        )
    )
    assert actual == pytest.approx(
        {
            "kites": 0.3 / 1.01,
            "tops": 0.3 / 1.01,
            "hoses": 0.4 / 1.01,
            "rakes": 0.01 / 1.01,
        }
    )


def test_every_segment_has_positive_probability_for_every_priced_leaf(spark, data_dir):
    model = segment_preference_model(spark, data_dir).toPandas()
    paths = run_sql(CATEGORY_PRICES, data_dir)["category_path"].to_pylist()
    assert set(model.source) == {"shopper", "invoice"}
    for _, segment in model.groupby(["source", "segment_id"]):
        assert sorted(segment.leaf) == sorted(
            {path.split(">")[-1].strip().lower() for path in paths}
        )
        assert segment.probability.min() > 0
        assert segment.probability.sum() == pytest.approx(1)


def test_importance_is_assigned_to_the_predictive_feature(spark):
    df = spark.range(3000).selectExpr(
        "id % 3 AS cause", "id % 7 AS bystander", "id % 3 * 10 + id % 11 / 11 AS target"
    )
    result = feature_importance(df, ["cause", "bystander"], "target", seed=1).toPandas()
    assert result[result.feature.str.startswith("cause")].importance.sum() > 0.99
    assert result.model_rmse[0] == pytest.approx(np.std(np.arange(11) / 11), rel=0.01)
    constant_target_df = feature_importance(
        df.selectExpr("cause", "0.1D AS target"), ["cause"], "target", seed=1
    )
    assert (
        to_sorted_tuples(
            constant_target_df, "importance", "baseline_rmse", "model_rmse"
        )
        == [(0, 0, 0)] * 3
    )


def test_boosting_warns_when_max_trees_is_reached_before_convergence(spark):
    df = spark.range(300).selectExpr("id % 10 AS cause", "double(id % 10) AS target")
    with pytest.warns(RuntimeWarning, match="still gaining after 2 trees"):
        feature_importance(
            df, ["cause"], "target", seed=1, boosting=Boosting(max_trees=2, max_depth=1)
        )


def test_purchase_importances_cover_every_indicator_and_beat_baseline(
    spark, data_dir, tmp_path
):
    purchases = _read_table(data_dir, "shopper_purchases")
    result = purchase_feature_importance(spark, data_dir, str(tmp_path)).toPandas()
    assert sorted(result.feature) == sorted(_one_hot_encode(purchases, True))
    assert result.importance.sum() == pytest.approx(1)
    assert result.sort_values("list_rank").importance.is_monotonic_decreasing
    assert (
        result.model_rmse[0]
        < result.baseline_rmse[0]
        == pytest.approx((purchases.purchase * USD_RATE).std(ddof=0))
    )
    assert TableStore(spark, str(tmp_path))["top_features"].count() == 10


def test_invoice_importance_deduplicates_invoices(spark, odd_dir):
    totals = (
        _read_table(odd_dir, "commerce_invoices").drop_duplicates("invoice_id").total
    )
    assert invoice_total_importance(
        spark, odd_dir
    ).first().baseline_rmse == pytest.approx(totals.std(ddof=0))


def test_known_predictor_of_invoice_totals_ranks_first(spark, tmp_path):
    invoices = [
        {
            "invoice_id": str(n),
            "branch": "ABC"[n % 3],
            "gender": "FM"[n % 2],
            "total": 50.0 * (n % 3 == 2) + n % 7,
        }
        for n in range(210)
    ]
    result_df = invoice_total_importance(
        spark, write_tables(tmp_path, {"commerce_invoices": invoices})
    )
    assert to_sorted_tuples(
        result_df.where("list_rank = 1"), "feature", "importance"
    ) == [("branch_C", pytest.approx(1))]


def test_boosting_continues_while_trees_reduce_error(spark):
    bit_exprs = {
        f"bit{position}": f"nullif(shiftright(id, {position}) % 2, 0)"
        for position in range(10)
    }
    df = (
        spark.range(1024)
        .selectExpr(*bit_exprs.values(), "double(bit_count(id))")
        .toDF(*bit_exprs, "target")
        .coalesce(1)
    )
    result = feature_importance(
        df, list(bit_exprs), "target", 1, Boosting(max_depth=1, learning_rate=1)
    ).toPandas()
    assert result.importance.tolist() == pytest.approx([0.1] * 10)
    assert result.model_rmse[0] == pytest.approx(0, abs=1e-6)
