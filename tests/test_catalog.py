"""Tests for keyword categorization, source harmonization and the price table."""

import csv

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_tables
from tests.support import assert_same_table, ks_distance, run_sql, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.plans.catalog import price_table, sql
from tillhouse.sources.store import TableStore


def test_harmonized_rows_and_derived_tables_match_reference(spark, data_dir, tmp_path):
    harmonized = price_table.harmonize_sources(spark, data_dir).toArrow()
    assert_same_table(
        harmonized.drop_columns("drawn_quantity"),
        run_sql(sql.HARMONIZED_ROWS, data_dir),
    )
    harmonized_pdf = harmonized.to_pandas()
    sampled_quantities = harmonized_pdf.drawn_quantity.dropna()
    assert (
        harmonized_pdf.drawn_quantity.notna() == (harmonized_pdf.source == "listing")
    ).all()
    assert sampled_quantities.between(1, 99).all()
    assert (
        ks_distance(sampled_quantities.to_numpy() / 99)
        < 2 / len(sampled_quantities) ** 0.5
    )
    quantities_by_category = harmonized_pdf.quantity.fillna(
        harmonized_pdf.drawn_quantity
    ).groupby(harmonized_pdf.category_path)

    prices_df = price_table.price_table_build(spark, data_dir)
    expected_prices = run_sql(sql.CATEGORY_PRICES, data_dir)
    assert_same_table(prices_df.select(*expected_prices.column_names), expected_prices)
    for row in prices_df.where("quantity_count > 1").collect():
        quantities = quantities_by_category.get_group(row.category_path)
        assert (row.avg_quantity, row.std_quantity) == pytest.approx(
            (quantities.mean(), quantities.std())
        )

    specs_df = price_table.category_distribution_specs(spark, data_dir, str(tmp_path))
    expected_distributions = run_sql(sql.PRICE_DISTRIBUTIONS, data_dir)
    assert_same_table(
        specs_df.select(*expected_distributions.column_names), expected_distributions
    )
    for row in specs_df.where("quantity_dist_type = 'kde'").collect():
        quantities = quantities_by_category.get_group(row.category_path)
        assert row.quantity_bandwidth == pytest.approx(
            quantities.count() ** -0.2 * quantities.std()
        )
    densities = price_table.load_category_densities(TableStore(spark, str(tmp_path)))
    samples_df = densities.sample(
        densities.specs.select(*densities.keys), densities.keys, seed=1
    )
    assert samples_df.dropna().count() == 2 * specs_df.count()


def test_singletons_are_imputed_from_top_level_category(spark):
    schema = (
        "category_path string, avg_unit_price double, std_price double, avg_quantity double, std_quantity double,"
        " quantity_count bigint"
    )
    stats_df = create_local_df(
        spark,
        [
            ("Toys > Kites", 10.0, 2.0, 4.0, 1.0, 8),
            ("Toys > Puzzles", 20.0, 0.0, 6.0, 3.0, 3),
            ("Toys > Tops", 60.0, None, 50.0, None, 1),
            ("Toys & More > Yo-yos", 7.0, None, 9.0, None, 1),
        ],
        schema,
    )
    assert to_sorted_tuples(
        price_table.impute_singletons(stats_df).where("imputed")
    ) == [
        ("Toys & More > Yo-yos", 7.0, None, 1.0, None, 1, True),
        ("Toys > Tops", 30.0, 5.0, 4.0, 2.0, 1, True),
    ]
    like_for_like_df = price_table.impute_singletons(stats_df, like_for_like=True)
    assert to_sorted_tuples(
        like_for_like_df.where(F.col("category_path") == "Toys > Tops")
    ) == [("Toys > Tops", 30.0, 1.0, 20.0, 2.0, 1, True)]


@pytest.mark.parametrize(
    ("sales_header", "expected"),
    [
        (["UnitPrice", "Quantity", "ProductCategory"], (4.0, 3)),
        (["UnitPrice", "Pieces", "ProductCategory"], (2.0, 2)),
    ],
)
def test_price_table_discovers_sales_columns_or_skips_the_source(
    spark, tmp_path, sales_header, expected
):
    files = {
        "taxonomy": [["cat_id", "path"], ["1", "Toys"], ["1-1", "Toys > Kites"]],
        "mapping": [["raw_category_label", "cat_id"], ["Toys", "1"], ["Kites", "1-1"]],
        "listings": [["sku", "top_category", "final_price"], [1, "kite", 1.0]],
        "invoices": [
            ["invoice_id", "product_line", "unit_price", "quantity"],
            ["a", "KITES!", 3.0, 2],
        ],
        "sales": [sales_header, [8.0, 5, "Kites"], [100.0, 5, "kites"]],
    }
    for name, (header, *rows) in files.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [["", *header], *([index, *row] for index, row in enumerate(rows))]
            )
    prices_df = price_table.build_price_table(spark, str(tmp_path), f"{tmp_path}/out")
    assert to_sorted_tuples(
        prices_df, "category_path", "avg_unit_price", "quantity_count"
    ) == [("Toys > Kites", *expected)]
    assert (
        TableStore(spark, f"{tmp_path}/out/distributions")["density_specs"].count() == 2
    )


def test_duplicate_listings_sample_quantities_independently(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"catalog_listings": [{"sku": 1, "final_price": 2.5}] * 2000}
    )
    sampled_quantities = (
        price_table.harmonize_sources(spark, data_dir).toPandas().drawn_quantity
    )
    assert len(sampled_quantities) == 2000
    assert ks_distance((sampled_quantities.to_numpy() - 0.5) / 99) < 0.05
