"""Data quality checks on price API responses: field profiling and missing assets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    array_sort,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    schema_of_variant,
    size,
    when,
)

from tickertone.functions.documents import variant_to_number, infer_json_type
from tickertone.functions.times import to_local_date
from tickertone.operators.joins import null_safe_join
from tickertone.operators.sizing import repartition_if_small
from tickertone.operators.snapshots import (
    ALL_FIELDS_SCHEMA,
    explode_asset_entries,
    build_entry_schema,
    parse_response_entries,
)
from tickertone.sources.scratch import materialise
from tickertone.sources.tables import read_table


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return the inferred type and the null and missing counts of each field, per asset."""
    deduplicated = responses.select("snapshot_id", "fetched_at", "body").dropDuplicates(
        ["snapshot_id"]
    )
    # Append a null sentinel field to each entry; its count gives the total entries per asset.
    field_list = array_append(map_entries("entry"), lit(None))
    fields = (
        explode_asset_entries(deduplicated, ALL_FIELDS_SCHEMA)
        .select(
            "coin_id", "fetched_at", inline(field_list).alias("field_name", "value")
        )
        .groupBy(
            "coin_id", "field_name", schema_of_variant("value").alias("variant_type")
        )
        .agg(
            count("*").alias("entries"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("kind", infer_json_type("variant_type"))
    )
    observed_types = array_sort(collect_set("kind"))
    inferred_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    null_entries = when(col("kind").isNull(), col("entries")).otherwise(0)
    profile = materialise(
        fields.groupBy("coin_id", "field_name").agg(
            inferred_type.alias("inferred_type"),
            F.sum("entries").alias("present_count"),
            F.sum(null_entries).alias("null_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    is_total = col("field_name").isNull()
    totals = profile.filter(is_total).select(
        "coin_id", col("present_count").alias("entry_count")
    )
    return null_safe_join(profile.filter(~is_total), totals, ["coin_id"]).select(
        "coin_id",
        "field_name",
        "inferred_type",
        "present_count",
        "null_count",
        (col("entry_count") - col("present_count")).alias("missing_count"),
        "first_seen",
        "last_seen",
    )


def count_request_outcomes(responses: DataFrame) -> DataFrame:
    """Count failed, absent, unpriced and priced outcomes per day and requested asset."""
    deduplicated = responses.drop("vs_currencies").dropDuplicates(["snapshot_id"])
    requested_ids = array_distinct(array_compact("requested_ids"))
    priced_entries = map_filter(
        "answers", lambda _, entry: variant_to_number(entry["usd"]).isNotNull()
    )
    returned_ids = map_keys("answers")
    priced_ids = map_keys(priced_entries)
    succeeded = array_size(returned_ids) > 0
    ids_by_outcome = {
        "failed": when(succeeded, None).otherwise(requested_ids),
        "absent": when(succeeded, array_except(requested_ids, returned_ids)),
        "unpriced": array_intersect(
            requested_ids, array_except(returned_ids, priced_ids)
        ),
        "priced": array_intersect(requested_ids, priced_ids),
    }
    outcomes = map_from_arrays(
        lit(list(ids_by_outcome)), array(*ids_by_outcome.values())
    )
    requests = (
        repartition_if_small(deduplicated)
        .withColumn("answers", parse_response_entries(build_entry_schema("usd")))
        .select("fetched_at", explode_outer(outcomes).alias("outcome", "ids"))
        .withColumn("coin_id", explode("ids"))
    )
    return requests.groupBy(
        to_local_date("fetched_at").alias("ingest_date"), "coin_id"
    ).agg(
        count("*").alias("request_count"),
        *[
            count_if(col("outcome") == name).alias(f"{name}_count")
            for name in ids_by_outcome
        ],
    )


def snapshot_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each asset's raw entries to detect schema drift."""
    return profile_fields(read_table(spark, data_dir, "price_snapshots"))


def snapshot_absent_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price request outcomes per day and asset.

    Silver has no row for a missing price, so only this report distinguishes a delisting from a
    failed request.
    """
    return count_request_outcomes(read_table(spark, data_dir, "price_snapshots"))
