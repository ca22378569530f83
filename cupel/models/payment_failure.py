"""Predict the probability of payment failure from payment method, hour of day and order amount."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    ln,
    log2,
    when,
)

from cupel.functions.times import SECONDS_PER_HOUR, is_valid_epoch, timestamp_literal
from cupel.functions.values import finite, integer_divide
from cupel.logs import log_event
from cupel.operators.latest import latest
from cupel.operators.skew import find_hot_keys, salted_left_join
from cupel.schemas import INGESTED_AT, PAYMENT_STATUSES
from cupel.sources.datasets import load, create_small_dataframe
from cupel.sources.scratch import materialize, scratch_folder

TRAINING_CUTOFF = datetime(2024, 4, 15)
FEATURES = ("method", "hour", "amount_band")
BANDS_PER_DOUBLING = 3
# L2 regularisation strength, in examples: a category with about this few examples has little effect.
SHRINKAGE = 2.0
MIN_PROBABILITY = 1e-6


def payment_examples(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return payments whose latest status is terminal, with the order amount and a `failed` label."""
    settled = latest(payments, "payment_id").filter(
        col("status").isin(*PAYMENT_STATUSES)
    )
    amounts = latest(orders, "order_id", "amount")
    joined = salted_left_join(
        settled, amounts, "order_id", find_hot_keys(payments, "order_id"), "payment_id"
    )
    failed = (col("status") == "FAILED").alias("failed")
    return joined.select(
        "payment_id", "method", "processed_at", "amount", INGESTED_AT, failed
    )


def _with_features(payments: DataFrame) -> DataFrame:
    """Add features, all categorical to allow non-linear effects. Invalid values become null."""
    processed_at = col("processed_at")
    hour = when(
        is_valid_epoch(processed_at),
        integer_divide(processed_at, SECONDS_PER_HOUR) % 24,
    )
    band = floor(log2(finite("amount")) * BANDS_PER_DOUBLING)
    return payments.withColumns(
        {"hour": hour.cast("string"), "amount_band": band.cast("string")}
    )


def train(examples: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression and save it. Feature hashing lets it score unseen categories.

    Identical examples are pre-aggregated into weighted rows, so the solver iterates over a few
    thousand rows regardless of the number of payments. A prior of one featureless example per class
    keeps the fit well defined when a class is missing from the training data.
    """
    prior = create_small_dataframe(
        examples.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    label = col("failed").cast("double").alias("label")
    counts = _with_features(examples).groupBy(*FEATURES, label).count()
    counts = materialize(
        counts.unionByName(prior, allowMissingColumns=True), "payment-cells"
    )
    (total_weight,) = counts.agg(F.sum("count")).collect()[0]

    hasher = FeatureHasher(
        inputCols=[*FEATURES], outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=SHRINKAGE / total_weight,
        standardization=False,
        tol=1e-4,
    )
    PipelineModel([hasher, regression.fit(hasher.transform(counts))]).save(path)
    # Reload, as a newly fitted model references its session, which cannot always be serialised into tasks.
    return PipelineModel.load(path)


def score(model: PipelineModel, payments: DataFrame) -> DataFrame:
    """Add `failure_probability` to rows with a `method`, `processed_at` and `amount`."""
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    scored = model.transform(_with_features(payments))
    return scored.select(*payments.columns, clipped.alias("failure_probability"))


def log_loss() -> Column:
    probability = col("failure_probability")
    return -avg(ln(when(col("failed"), probability).otherwise(1 - probability)))


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure model on payments ingested before the training cutoff, and score the later ones."""
    payments = load(spark, data_dir, "payment_records")
    examples = payment_examples(payments, load(spark, data_dir, "order_records"))
    examples = materialize(examples, "payment-examples")
    is_training = col(INGESTED_AT) < timestamp_literal(TRAINING_CUTOFF)

    path = scratch_folder(spark, "payment-model")
    scored = score(
        train(examples.filter(is_training), path), examples.filter(~is_training)
    )
    row_count, loss = scored.agg(count("*"), log_loss()).collect()[0]
    log_event("payment_model", saved_to=path, scored_rows=row_count, log_loss=loss)
    return scored.select("payment_id", "failed", "failure_probability")
