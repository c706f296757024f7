"""Ratings and lateness broken down by geography and by agency grade."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    last,
    lit,
    row_number,
    struct,
    when,
)

from duebook.functions.dates import period_start
from duebook.functions.money import money_total, safe_divide
from duebook.functions.scoring import (
    BUCKETS,
    delay_days,
    is_late,
    payment_counts,
    summed_payment_counts,
)
from duebook.operators.salting import (
    join_many_to_many,
    lookup,
    collect_most_frequent_keys,
)
from duebook.rating.mart import LOCATION_COLUMNS
from duebook.rating.scores import rate_payers
from duebook.sources.scratch import materialize

_TIMELINES_PER_TASK = 100


def roll_up_by_geography(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers by bucket per country, sub-region, region and overall.

    A customer with rows in two countries counts in both, but only once at any higher level they
    share. A plain rollup would double-count it.
    """
    null_location = lit(None).cast("string")
    geo_levels = [
        struct(
            lit(level).alias("geo_level"),
            *LOCATION_COLUMNS[:depth],
            *(null_location.alias(col_name) for col_name in LOCATION_COLUMNS[depth:]),
        )
        for depth, level in enumerate(("all", *LOCATION_COLUMNS))
    ]
    customer_locations = customers.select(
        col("customer_id").alias("customerid"), *LOCATION_COLUMNS
    ).distinct()
    return (
        customer_locations.join(rate_payers(payments), "customerid")
        .select("customerid", "sys_rating", "rating_bucket", inline(array(*geo_levels)))
        .distinct()
        .groupBy("geo_level", *LOCATION_COLUMNS)
        .agg(*_build_bucket_aggregates())
    )


def compare_with_agency(
    payments: DataFrame, customers: DataFrame, agency: DataFrame
) -> DataFrame:
    """Count customers by agency grade and bucket; a customer counts once per grade."""
    grades = agency.select(
        "customer_name", col("rating").alias("global_rating")
    ).distinct()
    return (
        lookup(
            customers.select("customer_id", "customer_name"),
            grades,
            "customer_name",
            "inner",
        )
        .select("global_rating", col("customer_id").alias("customerid"))
        .distinct()
        .join(rate_payers(payments), "customerid")
        .groupBy("global_rating")
        .agg(*_build_bucket_aggregates())
    )


def rank_worst_payers(
    payments: DataFrame, customers: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` customers in each country, ranked by total amount paid late."""
    late_totals = (
        payments.filter(is_late())
        .groupBy("customerid")
        .agg(
            count("*").alias("late_payments"),
            money_total("transaction_amount_in_usd").alias("late_amount_usd"),
        )
    )
    customer_countries = customers.select(
        col("customer_id").alias("customerid"), "country"
    ).dropna()
    # Each task keeps only its local top N rows per country before the shuffle.
    rank_window = Window.partitionBy("country").orderBy(
        desc("late_amount_usd"), "customerid"
    )
    return (
        customer_countries.distinct()
        .join(late_totals, "customerid")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("country", "rank_no", "customerid", "late_payments", "late_amount_usd")
    )


def compute_lateness_by_grade(
    payments: DataFrame, customers: DataFrame, agency: DataFrame
) -> DataFrame:
    """Compute lateness per quarter and agency grade, using the grade as of each payment date.

    Payments and grades are both pre-aggregated to one row per day before the union, so a
    timeline's size is bounded by the date range, however many payments or customers it covers.
    """
    customer_names = customers.select(
        col("customer_id").alias("customerid"), "customer_name"
    )
    customer_timelines, timeline_names = _build_grade_timelines(
        customer_names.dropna().distinct()
    )
    daily_payments = (
        payments.dropna(subset="payment_date")
        .select("customerid", col("payment_date").alias("day"), "inv_age", "term_days")
        .transform(lookup, customer_timelines, "customerid")
        .groupBy("timeline", "day")
        .agg(
            *payment_counts(),
            F.sum(delay_days()).alias("delay_sum"),
            count(delay_days()).alias("delays"),
        )
    )
    daily_grades = get_daily_timeline_grades(timeline_names, agency).groupBy(
        "timeline", "day"
    )
    daily_grades = daily_grades.agg(F.max("rating").alias("rating"))
    as_of_window = Window.partitionBy("timeline").orderBy("day")
    return (
        daily_payments.unionByName(daily_grades, allowMissingColumns=True)
        .withColumn("grade", last("rating", ignorenulls=True).over(as_of_window))
        .dropna(subset="payments")
        .groupBy(period_start(col("day"), "quarter").alias("quarter_start"), "grade")
        .agg(
            *summed_payment_counts(),
            safe_divide(F.sum("delay_sum"), F.sum("delays")).alias("mean_delay"),
        )
    )


def get_daily_timeline_grades(
    timeline_names: DataFrame, agency: DataFrame
) -> DataFrame:
    """Return the maximum agency grade per timeline, customer name and rating date."""
    daily_grades = (
        agency.dropna(subset=["customer_name", "rating", "rated_on"])
        .groupBy("customer_name", col("rated_on").alias("day"))
        .agg(F.max("rating").alias("rating"))
    )
    # Each timeline fans out to all of a name's rating dates, so even a few hundred cause skew.
    hot_names = collect_most_frequent_keys(
        timeline_names.groupBy("customer_name").count(), _TIMELINES_PER_TASK
    )
    return join_many_to_many(
        timeline_names, daily_grades, "customer_name", hot_names, hot_right=[]
    )


def _build_grade_timelines(customer_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the customer-to-timeline and timeline-to-name mappings for grade lookups.

    Customers with a single name share that name's timeline, which avoids duplicating a common
    name's grades for every customer. A customer with several names gets its own timeline.
    """
    has_one_name = count("*") == 1
    timeline_key = struct(
        when(has_one_name, F.min("customer_name")).alias("of_name"),
        when(~has_one_name, col("customerid")).alias("of_customer"),
    )
    customer_timelines = materialize(
        customer_names.groupBy("customerid").agg(timeline_key.alias("timeline"))
    )
    timeline_names = customer_names.join(customer_timelines, "customerid").select(
        "timeline", "customer_name"
    )
    return customer_timelines, materialize(timeline_names.distinct())


def _build_bucket_aggregates() -> list[Column]:
    return [
        count("*").alias("customers"),
        *(
            count_if(col("rating_bucket") == bucket).alias(bucket.lower())
            for bucket in BUCKETS
        ),
        safe_divide(F.sum("sys_rating"), count("*")).alias("mean_rating"),
    ]
