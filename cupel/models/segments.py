"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit, ln, to_date

from cupel.functions.values import finite
from cupel.logs import log_event
from cupel.schemas import INGESTED_AT
from cupel.sources.datasets import load
from cupel.sources.scratch import materialize, scratch_folder

NUM_SEGMENTS = 5
# k-means can converge to a poor local optimum. Try up to MAX_STARTS seeds, stopping once the
# within-cluster fraction of the total variance is at most MAX_UNEXPLAINED.
MAX_STARTS = 8
MAX_UNEXPLAINED = 0.5


def buying_habits(orders: DataFrame) -> DataFrame:
    """Compute each customer's RFM metrics: the count, mean amount and recency of completed purchases.

    Recency is measured in days, relative to the latest purchase across all customers.
    """
    purchases = orders.filter(
        col("customer_id").isNotNull()
        & (col("status") == "COMPLETED")
        & (finite("amount") > 0)
    )
    as_of_date = purchases.agg(F.max(to_date(INGESTED_AT))).scalar()
    rfm = purchases.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        avg("amount").alias("mean_amount"),
        F.max(to_date(INGESTED_AT)).alias("last_day"),
    )
    recency = datediff(as_of_date, "last_day").cast("bigint")
    return rfm.withColumn("recency_days", recency).drop("last_day")


def _with_log_features(rfm: DataFrame) -> DataFrame:
    return rfm.withColumns({"frequency": ln("order_count"), "size": ln("mean_amount")})


def fit_segments(rfm: DataFrame, num_segments: int = NUM_SEGMENTS) -> PipelineModel:
    """Fit k-means to customers' standardised log order count, log mean amount and recency."""
    assembler = VectorAssembler(
        inputCols=["frequency", "size", "recency_days"], outputCol="raw"
    )
    vectors = assembler.transform(_with_log_features(rfm))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled = scaler.transform(vectors)

    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=num_segments, maxIter=100, tol=0.01, solver="row")
    models = []
    for seed in range(MAX_STARTS):
        models.append(model := kmeans.setSeed(seed).fit(scaled))
        total_sum_of_squares = (
            sum(model.summary.clusterSizes) - 1
        ) * scaler.std.numNonzeros()
        if model.summary.trainingCost <= MAX_UNEXPLAINED * total_sum_of_squares:
            break
    return PipelineModel(
        [assembler, scaler, min(models, key=lambda model: model.summary.trainingCost)]
    )


def assign_segments(model: PipelineModel, rfm: DataFrame) -> DataFrame:
    segment = col("prediction").alias("segment")
    return model.transform(_with_log_features(rfm)).select(*rfm.columns, segment)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments, and save the model for scoring new customers."""
    rfm = materialize(
        buying_habits(load(spark, data_dir, "stored_orders")), "buying-habits"
    )
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    model = fit_segments(rfm)
    path = scratch_folder(spark, "segment-model")
    model.save(path)
    log_event("segment_model", saved_to=path)
    return assign_segments(model, rfm)
