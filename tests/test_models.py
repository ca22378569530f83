"""Tests that validate the ML models against NumPy reference results and on holdout data."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from cupel.catalog import sql
from cupel.models.forecast import gold_revenue_forecast
from cupel.models.payment_failure import payment_failure_model, score
from cupel.models.segments import assign_segments, customer_segments
from cupel.schemas import ORDER_STATUSES
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    at,
    connect_duckdb,
    epoch,
    create_df,
    order,
    collect_rows,
    write_dataset,
)


def test_forecast_matches_least_squares_fit(spark, tmp_path):
    rng = random.Random(6)
    sales = [
        (rng.choice(ORDER_STATUSES[:2]), rng.randrange(-3, 63), rng.uniform(-50, 500))
        for _ in range(150)
    ]
    invalid_sales = [
        ("PENDING", 5, NAN),
        ("PENDING", 6, INF),
        ("PENDING", 7, None),
        ("pending", 8, 1e9),
    ]
    stored_orders = [
        order(f"o{i}", amount, status, day=day - 60)
        for i, (status, day, amount) in enumerate(sales + invalid_sales)
    ]
    days = np.arange(74)
    design_matrix = np.column_stack([np.eye(7)[days % 7], days])
    expected = []
    for status in ORDER_STATUSES:
        daily_revenue = [
            sum(sale[2] for sale in sales if sale[:2] == (status, day))
            for day in days[:60]
        ]
        fitted = (
            design_matrix
            @ np.linalg.lstsq(design_matrix[:60], daily_revenue, rcond=None)[0]
        )
        rmse = math.sqrt(np.mean((fitted[:60] - daily_revenue) ** 2))
        for day_offset, revenue in enumerate(fitted[60:].tolist()):
            expected.append(
                (status, date(2024, 3, 1) + timedelta(day_offset), revenue, rmse)
            )
    data_dir = write_dataset(tmp_path, stored_orders=stored_orders)
    assert_rows_equal(gold_revenue_forecast(spark, data_dir), expected)


def log_loss(predictions) -> float:
    return -np.mean(
        [math.log(prob if failed else 1 - prob) for failed, prob in predictions]
    )


def test_payment_model_outperforms_base_rate_on_holdout_data(spark, data_root, reports):
    data_dir = str(data_root / "sf0.1")
    with connect_duckdb(data_dir) as connection:
        examples = connection.sql(
            f"SELECT payment_id, status = 'FAILED', ingested_at < '2024-04-15' "
            f"FROM ({sql('latest_payments')}) WHERE status IN ('SUCCESS', 'FAILED')"
        ).fetchall()
    predictions = collect_rows(payment_failure_model(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in predictions], [row[:2] for row in examples if not row[2]]
    )

    base_rate = np.mean([failed for _, failed, is_train in examples if is_train])
    loss = log_loss(row[1:] for row in predictions)
    assert loss < 0.95 * log_loss((failed, base_rate) for _, failed, _ in predictions)
    (model_report,) = reports("payment_model")
    assert model_report["log_loss"] == pytest.approx(loss)

    edge_cases = [
        (None, None, None),
        ("unseen", 2**63 - 1, NAN),
        ("", -1, -INF),
        ("PAYPAL", 0, 0.0),
    ]
    edge_cases_df = create_df(
        spark, edge_cases, "method string, processed_at bigint, amount double"
    )
    probs = [
        row[-1]
        for row in collect_rows(
            score(PipelineModel.load(model_report["saved_to"]), edge_cases_df)
        )
    ]
    assert len(probs) == 4 and all(0 < prob < 1 for prob in probs)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def make_payments(day: int, method: str, status: str, count: int) -> list[tuple]:
        timestamps = epoch(at(days=day)), at(days=day)
        return [
            (f"{method}{day}-{i}", None, method, status, *timestamps)
            for i in range(count)
        ]

    train_rows = make_payments(0, "BITCOIN", "FAILED", 50) + make_payments(
        0, "PAYPAL", "SUCCESS", 50
    )
    flipped_holdout_rows = make_payments(45, "BITCOIN", "SUCCESS", 500) + make_payments(
        45, "PAYPAL", "FAILED", 500
    )
    data_dir = write_dataset(
        tmp_path, payment_records=train_rows + flipped_holdout_rows
    )
    predictions = collect_rows(payment_failure_model(spark, data_dir))
    assert len(predictions) == 1_000
    assert all(prob < 0.2 if failed else prob > 0.8 for _, failed, prob in predictions)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_clusters_are_compact_and_saved_model_reproduces_segments(
    spark, data_sets, reports, data
):
    segments_df = customer_segments(spark, data_sets[data])
    assert_matches_sql(
        segments_df.drop("segment"), sql("buying_habits"), data_sets[data]
    )

    rows = collect_rows(segments_df)
    _, counts, amounts, recencies, labels = map(np.array, zip(*rows))
    features = np.column_stack([np.log(counts), np.log(amounts), recencies])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), labels].sum() <= (features**2).sum() / 2
    )
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95

    saved_model = PipelineModel.load(reports("segment_model")[0]["saved_to"])
    assert_rows_equal(assign_segments(saved_model, segments_df.drop("segment")), rows)


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_customers_with_identical_features_share_one_segment(
    spark, tmp_path, customers
):
    stored_orders = [
        order(f"o{i}", status="COMPLETED", customer=f"c{i}") for i in range(customers)
    ]
    segments_df = customer_segments(
        spark, write_dataset(tmp_path, stored_orders=stored_orders)
    )
    assert_rows_equal(segments_df, [(f"c{i}", 1, 10.0, 0, 0) for i in range(customers)])


def test_failure_probability_is_one_half_without_training_data(spark, tmp_path):
    payment = ("p", "o", "PAYPAL", "FAILED", 0, at(days=50))
    predictions_df = payment_failure_model(
        spark, write_dataset(tmp_path, payment_records=[payment])
    )
    assert_rows_equal(predictions_df, [("p", True, 0.5)])
