"""Scalability tests for query plan efficiency and skew handling."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lead,
    lit,
    md5,
    reverse,
    spark_partition_id,
    substring,
    when,
)

from duebook.ledger import queries as ledger
from duebook.ledger.invoices import (
    get_invoice_histories,
    get_latest_invoices,
    invoice_history_window,
)
from duebook.monitoring.queries import stage_schema_drift
from duebook.operators import fuzzy
from duebook.operators.ordered import count_preceding, with_running
from duebook.operators.salting import find_hot_keys, lookup
from duebook.operators.slices import SliceBoundaries
from duebook.operators.spread import (
    DEFAULT_SMALL_GROUP_ROWS,
    SMALL_GROUP_ROWS_CONF,
    ensure_parallelism,
)
from duebook.rating import trends
from duebook.rating.breakdowns import get_daily_timeline_grades
from duebook.rating.mart import LOCATION_COLUMNS, Dimensions, mart_rows
from duebook.rating.scores import rate_payers
from duebook.sources.scratch import materialize, materialize_and_count
from duebook.sources.stage import Stage
from duebook.sources.tables import create_df_from_rows, read_table, read_tables
from duebook.streaming.audits import match_runs_to_requests
from tests.builders import build_arrow_table, settings, make_staged_file
from tests.compare import collect_sorted_rows
from tests.plans import (
    NO_BROADCAST_OR_SKEW_JOIN_CONF,
    get_physical_plan,
    count_shuffled_rows,
    get_scanned_columns,
    count_shuffles,
)

ROWS = 90_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, NO_BROADCAST_OR_SKEW_JOIN_CONF):
        yield


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame: key 0 has a third of the rows, every other key has three rows."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % (ROWS // 3))
    return spark.range(ROWS, numPartitions=8).withColumn("key", key)


def get_max_partition_row_count(df):
    return max(collect_sorted_rows(df.groupBy(spark_partition_id()).count(), "count"))[
        0
    ]


def test_mart_scans_three_payment_columns_once_and_aggregates_before_shuffle(
    spark, sample
):
    payments, *dimension_dfs = read_tables(
        spark, sample, "payment_master", "customer_master", "agency_rating"
    )
    with settings(spark, {SMALL_GROUP_ROWS_CONF: str(DEFAULT_SMALL_GROUP_ROWS)}):
        mart = mart_rows(rate_payers(payments), *dimension_dfs)
    payment_scans = [
        columns for columns in get_scanned_columns(mart) if "customerid" in columns
    ]
    assert payment_scans == [{"customerid", "inv_age", "term_days"}]
    assert "partial_count" in get_physical_plan(
        mart
    ) and "Broadcast" not in get_physical_plan(mart)


def test_ledger_reports_prune_unused_columns(spark, sample):
    [columns] = get_scanned_columns(ledger.due_date_extensions(spark, sample))
    assert len(columns) == 7 and "description" not in columns


def test_older_invoice_versions_are_dropped_before_shuffle(spark, sample):
    plan = get_physical_plan(
        get_latest_invoices(read_table(spark, sample, "raw_invoices"))
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_invoice_history_window_needs_one_shuffle(spark, sample):
    with settings(spark, {SMALL_GROUP_ROWS_CONF: str(DEFAULT_SMALL_GROUP_ROWS)}):
        histories = get_invoice_histories(read_table(spark, sample, "raw_invoices"))
    assert (
        count_shuffles(histories.select(lead("state").over(invoice_history_window())))
        == 1
    )


def test_sampling_detects_only_the_hot_key(spark, hot):
    with settings(spark, {SMALL_GROUP_ROWS_CONF: "1000"}):
        assert [row["key"] for row in find_hot_keys(hot, "key")] == [0]


@pytest.mark.parametrize("shape", ["copies", "in one partition"])
def test_salted_lookup_distributes_hot_key_across_partitions(spark, hot, shape):
    hot = hot.drop("id") if shape == "copies" else materialize(hot.coalesce(1))
    key_counts = hot.groupBy("key").agg(count("*").alias("rows"))
    with settings(spark, {SMALL_GROUP_ROWS_CONF: "1000"}):
        unsalted_df = hot.join(key_counts, "key")
        salted_df = lookup(hot, key_counts, "key", "inner")
    assert collect_sorted_rows(unsalted_df) == collect_sorted_rows(salted_df)
    assert (
        get_max_partition_row_count(salted_df)
        < ROWS / 4
        < ROWS / 3
        < get_max_partition_row_count(unsalted_df)
    )


def test_mart_distributes_join_fanout_on_duplicate_customer_name(spark):
    base_df = spark.range(600, numPartitions=8).withColumn(
        "customer_name", lit("Counter Sale")
    )
    customers = base_df.withColumns(
        dict.fromkeys(["customer_id", *LOCATION_COLUMNS], col("id"))
    )
    payments = base_df.withColumns(
        dict.fromkeys(["customerid", "inv_age", "term_days"], col("id"))
    )
    mart = mart_rows(
        rate_payers(payments), customers, base_df.withColumn("rating", lit("A"))
    )
    assert mart.count() == 600**2
    assert get_max_partition_row_count(mart) < 600**2 / 3


def test_daily_grades_distribute_join_fanout_on_duplicate_customer_name(spark):
    customers = materialize(
        spark.range(300).withColumn("customer_name", lit("Counter Sale"))
    )
    rated_on = date_from_unix_date(col("id").cast("int"))
    agency_ratings = customers.withColumns({"rating": lit("A"), "rated_on": rated_on})
    daily_grades = get_daily_timeline_grades(
        customers.withColumnRenamed("id", "timeline"), agency_ratings
    )
    assert (
        get_max_partition_row_count(daily_grades) < 300**2 / 3
        and daily_grades.count() == 300**2
    )


def test_runs_with_same_end_time_are_distributed_across_partitions(spark):
    timestamp = lit("2024-01-01").cast("timestamp_ntz")
    job_name = lit("job")
    runs = spark.range(900).select("id", job_name, lit("success"), timestamp)
    runs = runs.toDF("run_id", "job_name", "state", "end_date")
    requests = (
        spark.range(2)
        .select("id", job_name, timestamp)
        .toDF("request_id", "dag_id", "requested_at")
    )
    matches = match_runs_to_requests(materialize(runs), materialize(requests))
    assert get_max_partition_row_count(matches) < 1800 / 3 and matches.count() == 1800


def test_fuzzy_match_does_not_shuffle_unmatched_names_once_per_character(spark):
    # Use MD5 hashes as synthetic names. One in twenty is looked up without its first character.
    names = spark.range(400).withColumn("name", md5(col("id").cast("string")))
    search_text = when(col("id") % 20 == 0, substring("name", 2, 31)).otherwise(
        reverse("name")
    )
    search_df = materialize(names.select(search_text.alias("text")))
    reference_df = materialize(names.select("name", "name").toDF("text", "label"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        result_df = fuzzy._match_one_edit(search_df, reference_df)
        matches = [
            (text, label) for text, label in collect_sorted_rows(result_df) if label
        ]
    assert len(matches) == 20 and all(label[1:] == text for text, label in matches)
    assert 0 < count_shuffled_rows(result_df) < 400 * 32
    broadcast_joins = [
        line
        for line in get_physical_plan(result_df).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert not any("[outside" in line or "[key" in line for line in broadcast_joins)


def test_refreshing_one_payer_does_not_shuffle_other_payers(spark, sample):
    payments, *dimension_dfs = read_tables(
        spark, sample, "payment_master", "customer_master", "agency_rating"
    )
    with settings(spark, {SMALL_GROUP_ROWS_CONF: str(DEFAULT_SMALL_GROUP_ROWS)}):
        dimensions = Dimensions(*dimension_dfs)
        ratings = materialize(rate_payers(payments))
    mart = materialize(dimensions.mart_rows(ratings))
    payer_filter = col("customerid") == mart.first().customerid
    refreshed_mart = dimensions.refreshed(mart, ratings.filter(payer_filter))
    assert collect_sorted_rows(refreshed_mart) == collect_sorted_rows(mart)
    assert 0 < count_shuffled_rows(refreshed_mart) < 20 < mart.count()


def test_only_hot_group_is_split_into_balanced_slices(hot):
    sliced_df = SliceBoundaries(*materialize_and_count(hot), ["key"], ["id"]).all_rows(
        "slice"
    )
    slice_sizes = collect_sorted_rows(
        sliced_df.dropna().groupBy("key", "slice").count()
    )
    assert {key for key, _, _ in slice_sizes} == {0}
    assert sum(size for _, _, size in slice_sizes) == ROWS / 3
    assert max(size for _, _, size in slice_sizes) < ROWS / 12


def test_duplicate_rows_are_numbered_across_partitions(spark):
    duplicates_df = spark.range(ROWS).select(lit(1).alias("key"), lit(1).alias("place"))
    numbered_df = with_running(
        duplicates_df, ["key"], ["place"], position=count_preceding()
    )
    assert collect_sorted_rows(numbered_df, "position") == [
        (position,) for position in range(ROWS)
    ]
    assert get_max_partition_row_count(numbered_df) < ROWS / 3


def test_running_aggregates_use_plain_window_without_skew(spark, hot):
    with settings(spark, {SMALL_GROUP_ROWS_CONF: str(DEFAULT_SMALL_GROUP_ROWS)}):
        numbered_df = with_running(
            hot.filter("key > 0"), ["key"], ["id"], position=count_preceding()
        )
    assert count_shuffles(numbered_df) == 1 and "Join" not in get_physical_plan(
        numbered_df
    )


def test_reading_new_files_does_not_shuffle_lines(spark, stage):
    stage.upload("old.json", "1", modified="2024-01-01 00:00:00")
    stage.upload("new.json", "2", modified="2024-01-08 00:00:00")
    new_files = create_df_from_rows(
        spark, {"source_file": "string"}, [{"source_file": "new.json"}]
    )
    lines = Stage(spark, stage.path).lines_of(new_files)
    downstream_plan, reader_node, _ = get_physical_plan(lines).partition("MapInArrow")
    assert (
        reader_node
        and "Exchange" not in downstream_plan
        and "Join" not in get_physical_plan(lines)
    )
    assert collect_sorted_rows(lines, "line") == [("2",)]


def test_schema_drift_does_not_shuffle_lines_of_evenly_partitioned_files(
    spark, tmp_path
):
    num_cores = spark.sparkContext.defaultParallelism
    modified_at = datetime(2024, 1, 1)
    for split in range(num_cores):
        # The malformed line and the incomplete files are synthetic test data.
        files = [
            make_staged_file(
                f"ar_details_{split}.json", *[{"a": 1}] * 100, "", "{broken"
            ),
            make_staged_file("ar_details_repeated.json", {"b": None}),
            make_staged_file("ar_details_undated.json", {"c": "x"}, modified=None),
            make_staged_file("ar_details_empty.json"),
            make_staged_file(None, {"a": 1}),
            {"file_path": "ar_details_null.json"},
        ]
        pq.write_to_dataset(
            build_arrow_table("stage_files", files), tmp_path / "stage_files.parquet"
        )
    drift_df = stage_schema_drift(spark, str(tmp_path))
    assert collect_sorted_rows(drift_df) == [
        (
            "AR_DATA",
            "a",
            "number",
            100 * num_cores,
            num_cores,
            modified_at,
            modified_at,
        ),
        ("AR_DATA", "b", "null", num_cores, 1, modified_at, modified_at),
        ("AR_DATA", "c", "string", num_cores, 1, None, None),
    ]
    assert 0 < count_shuffled_rows(drift_df) < 10 * num_cores


def test_ensure_parallelism_repartitions_skewed_input(spark):
    num_cores = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(ROWS, numPartitions=1)
    skewed_df = spark.range(ROWS * num_cores, numPartitions=num_cores).filter(
        col("id") < ROWS
    )
    for df in (single_partition_df, skewed_df):
        repartitioned_df = ensure_parallelism(df)
        assert (
            get_max_partition_row_count(repartitioned_df) <= 2 * ROWS / num_cores
            and repartitioned_df.count() == ROWS
        )
    assert ensure_parallelism(skewed_df.filter("id < 0")).isEmpty()


def test_delay_trends_add_partitions_to_keep_partition_size_bounded(spark, monkeypatch):
    payments = spark.range(ROWS, numPartitions=1).selectExpr(
        "id DIV 3 AS customerid",
        "date_add(date '2020-01-01', int(id % 3) * 500) AS payment_date",
        "int(id % 3) AS inv_age",
        "30 AS term_days",
    )
    max_partition_sizes = []

    def spy_with_running(counts_df, *args, **kwargs):
        max_partition_sizes.append(get_max_partition_row_count(counts_df))
        return with_running(counts_df, *args, **kwargs)

    monkeypatch.setattr(trends, "with_running", spy_with_running)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        SMALL_GROUP_ROWS_CONF: str(DEFAULT_SMALL_GROUP_ROWS),
    }
    with settings(spark, single_partition_conf):
        grouped_trends = trends.compute_delay_trends(payments).groupBy(
            "payments", "pairs", "slower", "faster"
        )
        assert collect_sorted_rows(grouped_trends.count()) == [(3, 3, 3, 0, ROWS // 3)]
    assert max(max_partition_sizes) < 550_000
