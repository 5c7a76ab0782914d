"""Samples and synthetic rows match their source distributions and are deterministic."""

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import RUNS, generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_table,
    is_plausible_count,
    ks_distance,
    normal_cdf,
    run_sql,
    to_sorted_tuples,
)
from tillhouse.execution import create_local_df
from tillhouse.functions.money import USD_RATE
from tillhouse.operators.densities import Densities, compute_density_curves
from tillhouse.operators.sampling import sample_weighted, sample_at_most
from tillhouse.plans.reports.sql import ORDERS
from tillhouse.plans.runs.sql import CUSTOMERS, PURCHASES
from tillhouse.plans.segments import fidelity, populations, synthesis
from tillhouse.plans.segments.customers import segment_order_value_density
from tillhouse.plans.segments.sql import BUDGET_HISTORIES, EXACT_ORDER_VALUE_DENSITY
from tillhouse.sources.store import TableStore


def _kde_cdf(samples: pd.Series, values: pd.Series) -> np.ndarray:
    if values.nunique() == 1:
        return (samples >= values.iloc[0]).to_numpy(float)
    bandwidth = len(values) ** -0.2 * values.std()
    return normal_cdf(
        (samples.to_numpy()[:, None] - values.to_numpy(float)) / bandwidth
    ).mean(axis=1)


def _assert_matches_distribution(sampled: pd.Series, observed: pd.Series) -> None:
    assert set(sampled.dropna()) <= set(observed.dropna())
    for value, share in observed.value_counts(normalize=True).items():
        assert is_plausible_count((sampled == value).sum(), share * len(sampled))


def test_capped_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(
    spark,
):
    df = spark.range(200_000)
    sample = to_sorted_tuples(sample_at_most(df, 5000, ["id"], seed=1))
    assert len(set(sample)) == 5000
    assert all(
        is_plausible_count(count, 500)
        for count in np.bincount(np.ravel(sample) // 20_000)
    )
    assert sample == to_sorted_tuples(
        sample_at_most(df.repartition(13), 5000, ["id"], seed=1)
    )
    assert sample != to_sorted_tuples(sample_at_most(df, 5000, ["id"], seed=2))


def test_sampling_keeps_all_rows_of_small_table_and_caps_large_table(
    spark, odd_dir, larger_sample_dir
):
    assert_same_table(
        synthesis.sample_rows_capped(spark, odd_dir),
        run_sql("FROM shopper_purchases", odd_dir),
    )
    assert (
        synthesis.sample_rows_capped(spark, larger_sample_dir)
        .select("row_id")
        .distinct()
        .count()
        == 10_000
    )


def test_weighted_sampling_handles_large_group_with_skewed_weights(spark):
    options = spark.range(30_001).selectExpr(
        "1 AS kind", "id AS choice", "if(id = 0, 10000, id % 3 DIV 2 * 2) AS weight"
    )
    requests = spark.range(60_000).selectExpr("id", "1 AS kind")
    sampled = sample_weighted(requests, options, ["kind"], "choice", ["id"], seed=1)
    choices = sampled.toPandas().set_index("id", verify_integrity=True).choice
    assert len(choices) == 60_000
    assert is_plausible_count((choices == 0).sum(), 20_000)
    assert (choices[choices > 0] % 3 == 2).all()
    assert ks_distance(choices[choices > 0] / 30_000) < 0.01
    assert_same_table(
        sampled,
        sample_weighted(
            requests.repartition(5),
            options.repartition(3),
            ["kind"],
            "choice",
            ["id"],
            seed=1,
        ),
    )


def test_fit_uses_kde_for_five_values_and_normal_for_fewer(spark):
    values = (
        [("five", 0.1)] * 5
        + [("four", value) for value in (1.0, 1.0, 3.0, 3.0)]
        + [("none", None)]
    )
    specs = Densities.fit(
        create_local_df(spark, values, "name string, value double"),
        ["name"],
        default_mean=1.0,
    ).specs
    assert to_sorted_tuples(specs) == [
        ("five", 5, "kde", None, None, 0.0, 0.1, 0.0),
        ("four", 4, "normal", 2.0, 1.0, None, 2.0, pytest.approx((4 / 3) ** 0.5)),
        ("none", 0, "normal", 1.0, 0.01, None, None, None),
    ]


def test_density_curves_stay_accurate_when_outlier_widens_grid(spark):
    values = np.append(np.random.default_rng(1).lognormal(3, 1, 20_000), 50_000)
    curve = compute_density_curves(
        create_local_df(
            spark, [(1, value) for value in values], "kind int, value double"
        ),
        ["kind"],
    ).toPandas()
    bandwidth = len(values) ** -0.2 * values.std(ddof=1)
    exact = (
        np.exp(-(((curve.x.to_numpy()[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        )
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    assert np.abs(curve.density - exact).max() <= 0.002 * exact.max()


def test_order_value_density_error_is_within_one_percent_of_exact_peak(spark, data_dir):
    actual = segment_order_value_density(spark, data_dir).toArrow()
    exact = run_sql(EXACT_ORDER_VALUE_DENSITY, data_dir)
    assert_same_table(actual.drop_columns("density"), exact.drop_columns("density"))
    merged = actual.to_pandas().merge(
        exact.to_pandas(), on=["cust_type", "segment_id", "grid_index"]
    )
    peaks = merged.groupby(["cust_type", "segment_id"]).density_y.transform("max")
    assert ((merged.density_x - merged.density_y).abs() <= 0.01 * peaks).all()


def test_budgets_have_uniform_quantiles_under_per_customer_kde(
    spark, larger_sample_dir, odd_dir
):
    for input_dir in (larger_sample_dir, odd_dir):
        actual = synthesis.customer_budget_density(spark, input_dir).toArrow()
        expected = run_sql(BUDGET_HISTORIES, input_dir)
        assert_same_table(
            actual.drop_columns("budget"), expected.drop_columns("history")
        )
        histories = expected.to_pandas()[["cust_type", "unique_id", "history"]]
        customers = (
            actual.to_pandas()
            .merge(histories)
            .query("bandwidth > 0")
            .explode("history")
        )
        z_scores = (
            (customers.budget - customers.history) / customers.bandwidth
        ).astype(float)
        quantiles = (
            pd.Series(normal_cdf(z_scores), z_scores.index).groupby(level=0).mean()
        )
        assert z_scores.abs().groupby(level=0).min().max() < 7
        assert ks_distance(quantiles) < 2 / np.sqrt(len(quantiles))


def test_category_choices_match_segment_purchase_distribution(
    spark, larger_sample_dir, odd_dir
):
    segment_key = ["cust_type", "segment_id"]
    for input_dir in (larger_sample_dir, odd_dir):
        sampled = synthesis.sample_category_choices(spark, input_dir).toPandas()
        orders = run_sql(
            f"FROM {ORDERS} WHERE category IS NOT NULL AND segment_id IS NOT NULL",
            input_dir,
        ).to_pandas()
        customers = (
            run_sql(f"FROM {CUSTOMERS}", input_dir)
            .to_pandas()
            .merge(orders[segment_key].drop_duplicates())
        )
        assert sorted(zip(sampled.cust_type, sampled.unique_id, strict=True)) == sorted(
            zip(customers.cust_type, customers.unique_id, strict=True)
        )
        for key, members in sampled.groupby(segment_key):
            _assert_matches_distribution(
                members.category, orders.groupby(segment_key).get_group(key).category
            )


def test_synthetic_products_match_category_price_distribution(spark, data_dir):
    products = synthesis.synthesize_products(spark, data_dir).toPandas()
    purchases = run_sql(
        f"FROM {PURCHASES} WHERE category IS NOT NULL", data_dir
    ).to_pandas()
    assert set(products.category) == set(purchases.category)
    assert (products[["unit_price", "avg_quantity"]] >= 1).all().all()
    for category, sampled in products.groupby("category"):
        prices = purchases[purchases.category == category].unit_price.dropna()
        assert sorted(sampled.product_no) == list(range(1, 1001))
        if len(prices) >= 5:
            quantiles = _kde_cdf(sampled.unit_price, prices)
        else:
            mean, stddev = (
                (prices.mean(), max(prices.std(ddof=0), 0.01))
                if len(prices)
                else (1, 0.01)
            )
            quantiles = normal_cdf((sampled.unit_price - mean) / stddev)
        assert (
            np.abs(quantiles - sampled.unit_price.rank(method="max", pct=True)).max()
            < 0.09
        )


def test_synthetic_customers_match_segment_distributions(spark, data_dir):
    synthetic = synthesis.synthesize_customers(spark, data_dir).toPandas()
    customers = run_sql(
        f"FROM {CUSTOMERS} WHERE cust_type = 'Cust1'", data_dir
    ).to_pandas()
    eligible = customers.groupby("segment_id").filter(lambda members: len(members) > 2)
    assert sorted(synthetic.row_no) == list(range(1, 1001))
    _assert_matches_distribution(synthetic.segment_id, eligible.segment_id)
    for segment_id, sampled in synthetic.groupby("segment_id"):
        members = eligible[eligible.segment_id == segment_id]
        _assert_matches_distribution(sampled.gender, members.gender)
        _assert_matches_distribution(sampled.city_category, members.city_category)
        assert ks_distance(_kde_cdf(sampled.age, members.age.dropna())) < 2 / np.sqrt(
            len(sampled)
        )


def test_attribute_that_is_all_null_in_segment_stays_null(spark, tmp_path):
    rows = [
        {
            "unique_id": key,
            "segment_id": 1,
            "age": None if key else 30,
            "run_id": "r",
            "run_at": RUNS[0][1],
        }
        for key in range(3)
    ]
    synthetic = synthesis.synthesize_customers(
        spark, write_tables(tmp_path, {"run_cust1": rows})
    )
    assert to_sorted_tuples(
        synthetic.select("gender", "age", "visit_prob").distinct()
    ) == [(None, 30.0, None)]


def test_shoppers_sampled_from_stored_model_match_real_distribution(spark, sample_dir):
    synthetic = populations.synthesize_shoppers(spark, sample_dir).toPandas()
    real = pd.read_parquet(f"{sample_dir}/shopper_purchases.parquet")
    _assert_matches_distribution(synthetic.age_band, real.age)
    assert set(synthetic[synthetic.age_band == "18-25"].age) == set(range(18, 25))
    assert synthetic.visit_prob.mean() == pytest.approx(0.1, abs=0.005)
    fidelity_report = populations.synthetic_shopper_fidelity(
        spark, sample_dir
    ).toPandas()
    assert "segment_id" in set(fidelity_report.attribute)
    assert fidelity_report.total_variation.max() < 0.1


def test_synthetic_assortment_has_valid_inventory_parameters(spark, odd_dir):
    products = populations.synthesize_stocked_assortment(spark, odd_dir).toPandas()
    assert products.groupby("category_path").size().nunique() == 1
    assert len(products) >= len(pd.read_parquet(f"{odd_dir}/store_products.parquet"))
    assert np.allclose(
        products.planned_eoq**2,
        104
        * products.avg_quantity
        * products.ordering_cost
        / products.holding_cost_per_unit,
    )
    assert products.lead_days.min() >= 1


@pytest.mark.parametrize(
    "job",
    [
        synthesis.synthesize_products,
        synthesis.synthesize_customers,
        populations.synthesize_shoppers,
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, odd_dir, tmp_path, configure, job
):
    expected = job(spark, odd_dir).toArrow()
    reordered_dir = write_tables(
        tmp_path,
        {name: rows[::-1] for name, rows in generate_edge_case_tables().items()},
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_table(job(spark, reordered_dir), expected)


def _parse_decimals(texts: pd.Series) -> pd.Series:
    return texts.str.extract(r"^(-?[0-9]+(?:\.[0-9]+)?)\Z")[0].astype(float)


def test_online_customers_match_segment_invoice_distributions(
    spark, data_dir, tmp_path
):
    synthetic = populations.synthesize_online_customers(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    members = TableStore(spark, str(tmp_path))["members"].toPandas()
    assert sorted(synthetic.row_no) == list(
        range(1, max(members.invoice_id.nunique(), 1000) + 1)
    )
    assert np.allclose(
        synthetic.budget, synthetic.unit_price * synthetic.quantity, equal_nan=True
    )
    _assert_matches_distribution(
        synthetic.segment_id,
        members.groupby("segment_id").filter(lambda group: len(group) > 2).segment_id,
    )
    for segment_id, sampled in synthetic.groupby("segment_id"):
        source = members[members.segment_id == segment_id]
        for column in ("branch", "city", "customer_type", "gender", "payment_method"):
            _assert_matches_distribution(sampled[column], source[column])
        _assert_matches_distribution(sampled.quantity, _parse_decimals(source.quantity))
        if source.unit_price.nunique() > 1:
            assert ks_distance(
                _kde_cdf(sampled.unit_price, source.unit_price.dropna())
            ) < 3 / np.sqrt(len(sampled))


def test_amount_distances_match_empirical_cdf_reference(
    spark, data_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    invoices = pd.read_parquet(f"{data_dir}/commerce_invoices.parquet")
    invoices = invoices.assign(quantity=_parse_decimals(invoices.quantity)).eval(
        "amount = unit_price * quantity"
    )
    shoppers = pd.read_parquet(f"{data_dir}/shopper_purchases.parquet").eval(
        f"amount = purchase * {USD_RATE}"
    )
    purchases = run_sql(f"FROM {PURCHASES}", data_dir).to_pandas()
    rows = fidelity.synthetic_amount_fidelity(spark, data_dir, str(tmp_path)).collect()
    histogram_totals = (
        TableStore(spark, str(tmp_path))["histograms"]
        .groupBy("source_system", "measure")
        .sum("real", "synthetic")
    )
    assert (len(rows), to_sorted_tuples(histogram_totals)) == (
        4,
        sorted(row[:4] for row in rows),
    )
    for system, measure, *metrics in rows:
        real = (shoppers if system == "cust1" else invoices)[measure]
        samples = [
            np.sort(sample.dropna())
            for sample in (
                real,
                purchases[purchases.cust_type == system.title()][measure],
            )
        ]
        grid = np.unique(np.concatenate(samples))
        cdf_diffs = np.abs(
            np.subtract(
                *(
                    np.searchsorted(sample, grid, "right") / len(sample)
                    for sample in samples
                )
            )
        )
        moments = [
            stat_fn(sample) for stat_fn in (len, np.mean, np.std) for sample in samples
        ]
        assert metrics == pytest.approx(
            [*moments, cdf_diffs.max(), cdf_diffs[:-1] @ np.diff(grid)]
        )


def test_empty_samples_have_zero_counts_and_null_distances(spark, empty_dir):
    rows = to_sorted_tuples(fidelity.synthetic_amount_fidelity(spark, empty_dir))
    assert [row[2:] for row in rows] == [(0, 0, *[None] * 6)] * 4
