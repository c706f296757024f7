"""The rating mart: each customer's score and bucket, joined to its location and agency rating."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from duebook.operators.salting import find_hot_keys, join_many_to_many, lookup
from duebook.operators.spread import broadcast_if_small
from duebook.rating.scores import rate_payers
from duebook.session import run_concurrently
from duebook.sources.scratch import materialize_and_count
from duebook.sources.warehouse import SnapshotTable, Warehouse

LOCATION_COLUMNS = ("region", "sub_region", "country")


def join_ratings_to_customers(
    ratings: DataFrame, customers: DataFrame, hot_ids: list[Row] | None = None
) -> DataFrame:
    """Inner-join payer ratings to customer rows on customer ID."""
    customer_details = customers.select(
        col("customer_id").alias("customerid"), "customer_name", *LOCATION_COLUMNS
    )
    scores = ratings.select("customerid", "sys_rating", "rating_bucket")
    return lookup(customer_details, scores, "customerid", "inner", hot_ids)


class Dimensions:
    """The customer and agency rating dimensions, sampled once to detect hot IDs and names."""

    def __init__(self, customers: DataFrame, agency: DataFrame) -> None:
        self._customers = customers.withColumn("customerid", col("customer_id"))
        self._grades = agency.select(
            "customer_name", col("rating").alias("global_rating")
        )
        join_keys = [
            (self._customers, "customerid"),
            (self._customers, "customer_name"),
            (self._grades, "customer_name"),
        ]
        self._common_ids, *self._common_names = run_concurrently(
            customers.sparkSession,
            lambda df_and_key: find_hot_keys(*df_and_key),
            join_keys,
        )

    def mart_rows(self, ratings: DataFrame) -> DataFrame:
        """Build the mart rows for all rated payers."""
        rated_customers = join_ratings_to_customers(
            ratings, self._customers, self._common_ids
        )
        return self._graded(rated_customers, self._grades)

    def refreshed(self, mart: DataFrame, ratings: DataFrame) -> DataFrame:
        """Replace the mart rows of the payers in ``ratings``; small updates shuffle no other rows."""
        payer_ids = broadcast_if_small(ratings.select("customerid"), ratings.count())
        customers = self._customers.join(payer_ids, "customerid", "left_semi")
        rated_customers, row_count = materialize_and_count(
            join_ratings_to_customers(ratings, customers, self._common_ids)
        )
        customer_names = broadcast_if_small(
            rated_customers.select("customer_name").distinct(), row_count
        )
        updated_rows = self._graded(
            rated_customers,
            self._grades.join(customer_names, "customer_name", "left_semi"),
        )
        return mart.join(payer_ids, "customerid", "left_anti").unionByName(updated_rows)

    def _graded(self, rated_customers: DataFrame, grades: DataFrame) -> DataFrame:
        return join_many_to_many(
            rated_customers, grades, "customer_name", *self._common_names
        ).select(
            "customerid",
            "customer_name",
            *LOCATION_COLUMNS,
            "sys_rating",
            "global_rating",
            "rating_bucket"
        )


def mart_rows(ratings: DataFrame, customers: DataFrame, agency: DataFrame) -> DataFrame:
    """Join rated customers to agency ratings on exact customer name.

    Names are not trimmed or case-folded. Customers with no agency rating are dropped and duplicate
    names fan out; :mod:`duebook.rating.coverage` measures the impact. Both dimensions grow with
    the business, so Spark is left to broadcast them only while they are small.
    """
    return Dimensions(customers, agency).mart_rows(ratings)


def get_mart_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the snapshot table that stores the mart."""
    return warehouse.snapshot("rating_master")


def rebuild_mart(
    warehouse: Warehouse,
    payments: DataFrame,
    customers: DataFrame,
    agency: DataFrame,
    view: str | None = None,
) -> DataFrame:
    """Fully rebuild the stored mart and return it. A failure leaves the previous version intact.

    If ``view`` is given, that catalog view is pointed at the new mart once the write completes.
    """
    table = get_mart_table(warehouse)
    mart = table.replace(mart_rows(rate_payers(payments), customers, agency))
    if view:
        table.expose_as(view)
    return mart
