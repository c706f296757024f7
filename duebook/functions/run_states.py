"""Job run states and their audit log messages."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, when

SUCCESS = "success"
FAILED = "failed"

# Values for the audit log's message column.
SUCCESS_MESSAGE = "DAG succeeded"
FAILURE_MESSAGE = "DAG failed"
OTHER_STATE_MESSAGE = "DAG is in %s state"
NO_STATE = "None"


def status_message(state: Column) -> Column:
    """Map a run state to its audit log message."""
    return (
        when(state == SUCCESS, SUCCESS_MESSAGE)
        .when(state == FAILED, FAILURE_MESSAGE)
        .otherwise(format_string(OTHER_STATE_MESSAGE, coalesce(state, lit(NO_STATE))))
    )
