"""Asset mentions in headlines and the resulting co-mention graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
)

from tickertone.operators.memberships import cache_group_members, solve_symmetric
from tickertone.operators.mentions import mentioned_assets, with_mentions
from tickertone.plans.inputs import read_titles
from tickertone.sources.scratch import materialise
from tickertone.sources.tables import read_table, read_tables


def compute_comention_centrality(
    headlines: DataFrame,
    assets: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-5,
) -> DataFrame:
    """Compute each asset's degree and PageRank, weighting edges by co-mentioning title count.

    The relative error of each centrality is at most twice ``tolerance``.
    """
    indexed_assets = materialise(
        assets.withColumn("member", monotonically_increasing_id())
    )
    groups = materialise(_count_comention_sets(headlines, indexed_assets))
    with cache_group_members(
        groups.withColumn("others", size("members") - 1)
    ) as members:
        degrees = materialise(_compute_degrees(members))
        scaled_ranks = _compute_scaled_pagerank(members, damping, tolerance)
    # Isolated assets receive only the uniform teleportation term.
    ranked = indexed_assets.join(degrees, "member", "left").join(
        scaled_ranks, "member", "left"
    )
    ranked = ranked.fillna({"partner_count": 0, "visits": 1.0})
    centrality = col("visits") / ranked.select(F.sum("visits")).scalar()
    return ranked.select("coin_id", "partner_count", centrality.alias("centrality"))


def _count_comention_sets(headlines: DataFrame, indexed_assets: DataFrame) -> DataFrame:
    """Count the ``titles`` for each distinct set of two or more co-mentioned assets."""
    titles = headlines.select("title").distinct()
    return (
        mentioned_assets(titles, indexed_assets.withColumn("coin_id", col("member")))
        .groupBy("title")
        .agg(sort_array(collect_list("coin_id")).alias("members"))
        .filter(size("members") > 1)
        .groupBy("members")
        .agg(count("*").alias("titles"))
        .withColumn("group_id", monotonically_increasing_id())
    )


def _compute_degrees(members: DataFrame) -> DataFrame:
    """Count each member's neighbours, excluding itself, by unioning its sets as 64-bit masks."""
    masks = members.groupBy("group_id", shiftright("member", 6).alias("mask_no")).agg(
        bit_or(expr("shiftleft(1L, int(member % 64))")).alias("mask")
    )
    return (
        members.join(masks, "group_id")
        .groupBy("member", "mask_no")
        .agg(bit_count(bit_or("mask")).alias("reached"))
        .groupBy("member")
        .agg((F.sum("reached") - 1).alias("partner_count"))
    )


def _compute_scaled_pagerank(
    members: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute PageRank with the teleportation term scaled to 1: ``visits = 1 + damping * inflow``.

    The linear system is symmetric in terms of flow per unit of edge weight, ``visits / strength``.
    A title contributes to each of its assets their total flow minus that asset's own. The maximum
    residual bounds the relative error of every asset's ``visits``.
    """
    strength = F.sum(col("titles") * col("others")).cast("double")
    equations = members.groupBy("member").agg(
        strength.alias("diagonal"),
        (strength + damping * F.sum("titles")).alias("own_weight"),
        lit(1.0).alias("target"),
    )
    flows = solve_symmetric(
        members.withColumn("weight", -damping * col("titles")),
        equations,
        is_solved=F.max(F.abs("residual")) <= tolerance,
    )
    return flows.select("member", (col("solution") * col("diagonal")).alias("visits"))


def asset_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each headline to the ``assets`` it mentions by name or ticker symbol."""
    assets = read_table(spark, data_dir, "assets")
    return with_mentions(read_titles(spark, data_dir), assets).drop("title")


def asset_comention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by PageRank over the headline co-mention graph.

    An asset has high centrality if it is frequently co-mentioned with many others.
    """
    return compute_comention_centrality(
        *read_tables(spark, data_dir, "headlines", "assets")
    )
