"""Tests for the retailer's sales models, evaluated on holdout data."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, fetch_one_row, collect_sorted
from tests.support.tables import BASE_TIME, write_tables
from tillbook.models.forecasts import forecast_revenue
from tillbook.queries import models
from tillbook.queries.shared_sql import SALES_CTE
from tillbook.sources.tables import read_table
from tillbook.storage.scratch import materialize


def test_revenue_forecast_beats_category_mean_baseline(spark, medium_dir):
    sql = f"""
    WITH {SALES_CTE}, months AS (
        SELECT category, year, month, round(sum(revenue), 2) AS revenue
        FROM valued WHERE category IS NOT NULL GROUP BY ALL
    ), known AS (
        SELECT category, sum(revenue) / 36 AS mean FROM months WHERE year BETWEEN 2022 AND 2024
        GROUP BY 1 HAVING count(*) >= 12
    )
    SELECT count(forecast) = 12 * (SELECT count(*) FROM known) AND count(*) = count(mean) AS complete,
           max(abs(actual - coalesce(revenue, 0))) < 1e-6 AS true_actuals,
           sum(abs(forecast - actual)) <= 0.9 * sum(abs(mean - actual)) AS better
    FROM found LEFT JOIN known USING (category) LEFT JOIN months USING (category, year, month)
    """
    result = fetch_one_row(
        sql, medium_dir, found=models.category_revenue_forecast(spark, medium_dir)
    )
    assert result == {"complete": True, "true_actuals": True, "better": True}


def test_holdout_year_does_not_leak_into_revenue_forecast(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, "sale_transactions")
    with_holdout, without_holdout = (
        {
            (row.category, row.month): row.forecast
            for row in forecast_revenue(df, 2025).collect()
        }
        for df in (sales_df, sales_df.filter(F.col("sale_date") < "2025"))
    )
    assert with_holdout and with_holdout == pytest.approx(without_holdout)


def test_classifier_meets_accuracy_threshold_on_holdout_products(spark, medium_dir):
    result_df = materialize(models.product_category_classifier(spark, medium_dir))
    sql = """
    SELECT product, first(category ORDER BY sales DESC, category) FILTER (category <> '') AS label,
           CASE WHEN label IS NULL THEN 'unlabelled' WHEN length(product) % 5 = 0 THEN 'test' ELSE 'train' END AS role
    FROM (SELECT product, category, count(*) AS sales FROM sale_transactions WHERE product IS NOT NULL GROUP BY ALL)
    GROUP BY product
    """
    assert_matches_sql(result_df.drop("predicted"), sql, medium_dir)
    assert (
        result_df.filter("role = 'test'")
        .selectExpr("avg(int(predicted <=> label))")
        .first()[0]
        >= 0.7
    )


def test_classifier_fits_on_training_set_only_and_always_predicts(spark, tmp_path):
    labels = {"Red Kite": "Toys", "Blue Kite": "Toys", "Tea Pot": "Home"}
    labels |= {"Green Kite": "Held back", "Big Pot": "", "7": None}
    sales = [
        (1, product, label, 1, 1.0, None, BASE_TIME)
        for product, label in labels.items()
    ]
    result_df = models.product_category_classifier(
        spark, write_tables(tmp_path, {"sale_transactions": sales})
    )
    predicted = collect_sorted(
        result_df.filter("role != 'train'"), "product", "predicted"
    )
    assert predicted == [("7", "Toys"), ("Big Pot", "Home"), ("Green Kite", "Toys")]


def test_quantity_model_predicts_every_holdout_sale_and_beats_mean_baseline(
    spark, medium_dir
):
    sql = f"""
    WITH {SALES_CTE}
    SELECT bool_and((isfinite(predicted_quantity) AND predicted_quantity > 0 AND quantity > 0) IS TRUE) AS complete,
           avg(abs(predicted_quantity - quantity))
               <= 0.85 * avg(abs((SELECT avg(quantity) FROM purchases WHERE year < 2025) - quantity)) AS better
    FROM (SELECT * FROM purchases WHERE year >= 2025) FULL JOIN found USING (product, sale_day, unit_price)
    """
    result = fetch_one_row(
        sql, medium_dir, found=models.sale_quantity_model(spark, medium_dir)
    )
    assert result == {"complete": True, "better": True}


def test_holdout_quantities_do_not_leak_into_predictions(spark, tmp_path):
    def predict_quantities(holdout_quantity: int) -> list[float]:
        sales = [
            (1, "Kite", "Toys", day, 1.0 + day % 2, f"2024-01-0{day}", BASE_TIME)
            for day in range(1, 9)
        ]
        sales += [
            (1, product, "Toys", holdout_quantity, 1.0, "2025-01-01", BASE_TIME)
            for product in ("Kite", "Unseen")
        ]
        data_dir = write_tables(
            tmp_path / str(holdout_quantity), {"sale_transactions": sales}
        )
        result_df = models.sale_quantity_model(spark, data_dir)
        return [
            predicted
            for _, predicted in collect_sorted(
                result_df, "product", "predicted_quantity"
            )
        ]

    with_low_holdout = predict_quantities(1)
    with_high_holdout = predict_quantities(900)
    assert len(with_low_holdout) == 2 and with_low_holdout == pytest.approx(
        with_high_holdout
    )
