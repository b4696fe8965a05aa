"""Validate the Gold table before it is used in charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, lower, when

from tickertone.operators.joins import null_safe_join
from tickertone.plans.layers.gold import build_lake_from_flat_feeds
from tickertone.sources.lake import Gold
from tickertone.sources.locations import Location
from tickertone.sources.scratch import overwrite_table


def gold_issues(gold: DataFrame) -> DataFrame:
    """Return one row per Gold row and failed data quality check."""
    coin_ids = gold.select(
        col("coin_id").alias("lower_id"), lit(True).alias("known")
    ).distinct()
    joined = null_safe_join(
        gold.withColumn("lower_id", lower("coin_id")), coin_ids, ["lower_id"]
    )
    checks = {
        "no_date": col("calc_date").isNull(),
        "no_price": col("price_usd").isNull(),
        "price_not_positive": col("price_usd") <= 0,
        "no_volume": col("peak_volume").isNull(),
        "no_news": col("calc_date").isNotNull() & (col("news_count") == 0),
        "case_variant": col("known") & (col("coin_id") != col("lower_id")),
    }
    issues = array(*[when(condition, issue) for issue, condition in checks.items()])
    check_results = joined.select(
        "calc_date", "coin_id", explode(issues).alias("issue")
    )
    return check_results.filter(col("issue").isNotNull())


def check_gold(spark: SparkSession, gold_path: str, report_path: str) -> DataFrame:
    """Validate the stored Gold schema, then write and return the data quality report."""
    gold = Gold(spark, gold_path).read()
    _validate_columns(spark, gold_path, dict(gold.dtypes))
    return overwrite_table(gold_issues(gold), report_path)


def _validate_columns(
    spark: SparkSession, gold_path: str, expected: dict[str, str]
) -> None:
    location = Location(spark, gold_path)
    if not (location.holds("*.parquet") or location.holds("*=*/*.parquet")):
        return
    actual = dict(spark.read.parquet(gold_path).dtypes)
    # Partition discovery cannot infer the date type when every partition value is null.
    if actual.get(Gold.partition) == "void":
        actual[Gold.partition] = expected[Gold.partition]
    if actual != expected:
        raise ValueError(
            f"Gold at {gold_path} has the columns {actual} instead of {expected}"
        )


def gold_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Gold rows that would make a chart misleading, such as a sentiment of 0 with no news.

    Builds Gold from the flat feeds and returns the report that ``check_gold`` writes.
    """
    lake = build_lake_from_flat_feeds(spark, data_dir)
    return check_gold(spark, lake.gold, lake.gold_issues)
