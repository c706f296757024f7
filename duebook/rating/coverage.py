"""Row loss and fan-out in the mart's two joins, computed from key counts without the full joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from duebook.functions.money import null_to_zero
from duebook.operators.salting import lookup


def check_join_keys(
    payments: DataFrame, customers: DataFrame, agency: DataFrame
) -> DataFrame:
    """Count null, duplicate and unmatched values in each of the mart's four join key columns."""
    id_profile = _profile_key_pair(
        {
            "payment_master.customerid": payments.select("customerid"),
            "customer_master.customer_id": customers.select("customer_id"),
        }
    )
    name_profile = _profile_key_pair(
        {
            "customer_master.customer_name": customers.select("customer_name"),
            "agency_rating.customer_name": agency.select("customer_name"),
        }
    )
    return id_profile.unionByName(name_profile)


def explain_coverage(
    payments: DataFrame, customers: DataFrame, agency: DataFrame
) -> DataFrame:
    """Report each payer's mart row count, join outcome and total amount paid."""
    grades_per_name = agency.groupBy("customer_name").agg(count("*").alias("grades"))
    rows_per_customer = (
        lookup(
            customers.select("customer_id", "customer_name"),
            grades_per_name,
            "customer_name",
        )
        .groupBy(col("customer_id").alias("customerid"))
        .agg(count("*").alias("customer_rows"), F.sum("grades").alias("mart_rows"))
    )
    outcome = (
        when(col("customerid").isNull(), "no_id")
        .when(col("customer_rows") == 0, "no_customer")
        .when(col("mart_rows") == 0, "unrated")
        .when(col("mart_rows") == 1, "single")
        .otherwise("multiplied")
    )
    return (
        payments.groupBy("customerid")
        .agg(
            count("*").alias("payments"),
            F.sum("transaction_amount_in_usd").alias("amount_usd"),
        )
        .join(rows_per_customer, "customerid", "left")
        .fillna(0, ["customer_rows", "mart_rows"])
        .withColumn("outcome", outcome)
    )


def _profile_key_pair(key_dfs: dict[str, DataFrame]) -> DataFrame:
    """Profile two single-column DataFrames of join keys, returning one row per join side."""
    (left_name, left_df), (right_name, right_df) = key_dfs.items()
    key_values = (
        left_df.toDF("value")
        .withColumn("is_left", lit(True))
        .unionByName(right_df.toDF("value").withColumn("is_left", lit(False)))
    )
    key_counts = key_values.groupBy("value").agg(
        count_if(col("is_left")).alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )
    profiles = array(
        _profile_join_key(left_name, col("left_rows"), col("right_rows")),
        _profile_join_key(right_name, col("right_rows"), col("left_rows")),
    )
    return key_counts.agg(profiles.alias("profiles")).select(inline("profiles"))


def _profile_join_key(
    key_name: str, row_count: Column, other_side_count: Column
) -> Column:
    is_not_null = col("value").isNotNull()
    return struct(
        lit(key_name).alias("join_column"),
        null_to_zero(F.sum(row_count)).alias("total_rows"),
        null_to_zero(F.sum(when(~is_not_null, row_count))).alias("null_rows"),
        count_if(is_not_null & (row_count > 0)).alias("distinct_values"),
        count_if(is_not_null & (row_count > 1)).alias("repeated_values"),
        null_to_zero(F.max(when(is_not_null, row_count))).alias("most_rows"),
        null_to_zero(
            F.sum(when(is_not_null & (other_side_count == 0), row_count))
        ).alias("unmatched_rows"),
    )
