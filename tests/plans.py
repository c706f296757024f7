"""Helpers for inspecting Spark physical plans."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame

from tests.builders import settings

# Disable automatic broadcast joins and AQE skew join handling, so Spark does not mitigate hot keys.
NO_BROADCAST_OR_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if the DataFrame has been collected."""
    with (
        settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}),
        redirect_stdout(StringIO()) as output,
    ):
        df.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange \w+", get_physical_plan(df)))


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when the DataFrame was collected."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    row_count = 0
    while stack:
        node = stack.pop()
        node = node.plan() if node.nodeName().endswith("QueryStage") else node
        if node.nodeName() == "Exchange":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        stack += map(node.children().apply, range(node.children().size()))
    return row_count


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns read by each file scan."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]
