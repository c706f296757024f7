"""Customer dimension with validity periods, as a Type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from duebook.operators.latest import deduplicate_by_key
from duebook.operators.ordered import (
    count_preceding,
    min_following,
    previous_row,
    with_running,
)

TRACKED_FIELDS = ("customer_name", "region", "sub_region", "country")


def build_customer_versions(records_df: DataFrame) -> DataFrame:
    """Create a new version for each record that changes a customer's name or location.

    A version is valid until the next one starts. Timestamp ties are broken by the greatest tracked
    values, so the result doesn't depend on arrival order.
    """
    key_cols = ["customer_id", "when_modified"]
    valid_df = records_df.select(*key_cols, *TRACKED_FIELDS).dropna(subset=key_cols)
    deduped_df = deduplicate_by_key(valid_df, key_cols, TRACKED_FIELDS)
    changes_df = (
        with_running(
            deduped_df,
            ["customer_id"],
            ["when_modified"],
            before=previous_row(*TRACKED_FIELDS),
        )
        .filter(~col("before").eqNullSafe(struct(*TRACKED_FIELDS)))
        .drop("before")
    )
    return with_running(
        changes_df,
        ["customer_id"],
        ["when_modified"],
        earlier_versions=count_preceding(),
        valid_to=min_following("when_modified"),
    ).select(
        "customer_id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        *TRACKED_FIELDS,
        col("when_modified").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
