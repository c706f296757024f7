"""As-of join: match each row to the nearest event in time with the same key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from duebook.operators.ordered import max_preceding, min_following, with_running


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before the row's timestamp.

    With ``forward``, use the earliest event at or after that timestamp instead. Ties are broken
    by the remaining event columns, in order: a backward join takes the maximum and a forward join
    the minimum. Rows with no matching event, a null key or a null timestamp get nulls.

    Both sides are unioned into one timeline and scanned once, which avoids a range join.
    """
    payload_cols = [name for name in events.columns if name not in (key, event_time)]
    timeline = df.withColumns({"_time": col(row_time), "_side": lit(0)}).unionByName(
        events.dropna(subset=[key, event_time]).select(
            key,
            col(event_time).alias("_time"),
            lit(1 if forward else -1).alias("_side"),
            struct(event_time, *payload_cols).alias("_event"),
        ),
        allowMissingColumns=True,
    )
    nearest_event = min_following("_event") if forward else max_preceding("_event")
    return (
        with_running(timeline, [key], ["_time", "_side"], _nearest=nearest_event)
        .filter(col("_side") == 0)
        .withColumn("_nearest", when(col("_time").isNotNull(), col("_nearest")))
        .select(*df.columns, "_nearest.*")
    )
