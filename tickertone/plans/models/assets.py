"""Asset similarity: behavioural clustering and nearest-neighbour peers."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    regr_slope,
    size,
    stddev_pop,
    stddev_samp,
    struct,
    unix_date,
)

from tickertone.functions.stats import has_multiple_values
from tickertone.operators.daily import with_lagged_sentiment
from tickertone.operators.neighbours import find_nearest_neighbours
from tickertone.plans.inputs import read_daily_returns, read_returns_and_sentiment
from tickertone.session import run_concurrently
from tickertone.sources.scratch import materialise

_FEATURE_COLUMNS = ("volatility", "sentiment_slope")


def compute_asset_features(
    returns: DataFrame, sentiment: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute each asset's volatility and regression slope of returns on prior-day sentiment."""
    return (
        with_lagged_sentiment(returns, sentiment, days_before=1)
        .dropna(subset=["daily_return", "sentiment_index"])
        .groupBy("coin_id")
        .agg(
            stddev_samp("daily_return").alias("volatility"),
            regr_slope("daily_return", "sentiment_index").alias("sentiment_slope"),
            ((F.count("*") >= min_days) & has_multiple_values("sentiment_index")).alias(
                "measurable"
            ),
        )
        .filter("measurable")
        .drop("measurable")
    )


def with_cluster(
    features: DataFrame, num_clusters: int = 4, num_runs: int = 6
) -> DataFrame:
    """Add ``cluster`` from the lowest-cost of ``num_runs`` k-means fits on standardised features."""
    features = materialise(features)
    stddevs = features.agg(*[stddev_pop(column) for column in _FEATURE_COLUMNS]).first()
    if not any(stddevs):
        return features.withColumn("cluster", lit(0))
    # Distances are translation-invariant, so the features need scaling but not centring.
    scaled_columns = {
        f"scaled_{column}": col(column) / stddev
        for column, stddev in zip(_FEATURE_COLUMNS, stddevs, strict=True)
        if stddev
    }
    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="features")
    vectors = assembler.transform(features.withColumns(scaled_columns))
    fit_tasks = [
        partial(
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster", tol=0.01).fit,
            vectors,
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(features.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select(*features.columns, "cluster")


def find_return_peers(
    returns: DataFrame, count: int = 5, min_returns: int = 20
) -> DataFrame:
    """Find each asset's ``count`` nearest neighbours by daily returns.

    Assets with fewer than ``min_returns`` non-zero returns are excluded.
    """
    series = collect_list(struct(unix_date("calc_date").alias("day"), "daily_return"))
    vectors = (
        returns.filter(col("daily_return") != 0)
        .groupBy(col("coin_id").alias("id"))
        .agg(series["day"].alias("dimensions"), series["daily_return"].alias("values"))
        .filter(size("values") >= min_returns)
    )
    return find_nearest_neighbours(vectors, count).toDF(
        "coin_id", "place", "peer_id", "similarity"
    )


def asset_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into four clusters by volatility and sensitivity to news sentiment."""
    return with_cluster(
        compute_asset_features(*read_returns_and_sentiment(spark, data_dir))
    )


def approx_asset_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five peers per asset with similar daily returns, without an all-pairs comparison."""
    return find_return_peers(read_daily_returns(spark, data_dir))
