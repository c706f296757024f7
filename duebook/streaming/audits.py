"""Stream-stream join of finished job runs and audit requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.dates import seconds_between, utc_epoch
from duebook.plans.audit import filter_requests_with_job_id
from duebook.session import default_settings
from duebook.sources.warehouse import AppendTable, Warehouse
from duebook.streaming.runner import BatchSink

# A request matches a run if it is made within this many seconds of the run's end.
TOLERANCE_SECONDS = 120
# Number of salt values per job and time bucket. Checkpointed state depends on this value.
NUM_SALT_BUCKETS = 16
# Each partition has three state stores, and RocksDB would preallocate 4 MB of disk for each.
_DISABLE_FALLOCATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}

RUN_AUDITS_SCHEMA = {
    "run_id": "bigint",
    "request_id": "bigint",
    "job_name": "string",
    "state": "string",
    "end_date": "timestamp_ntz",
    "requested_at": "timestamp_ntz",
}


def start_audit_matching(
    warehouse: Warehouse,
    runs: DataFrame,
    requests: DataFrame,
    *,
    every: str | None = None
) -> StreamingQuery:
    """Append each finished run on arrival, and each match as soon as both sides have arrived.

    A stream-stream outer join only emits an unmatched run once the watermark passes it, and would
    drop later requests. Here either side may be arbitrarily late; :func:`read_run_audits` derives
    the unmatched runs at read time.
    """
    finished_runs = runs.dropna(subset="end_date").select(
        "run_id", "job_name", "state", "end_date"
    )
    events = match_runs_to_requests(finished_runs, requests).unionByName(
        finished_runs, allowMissingColumns=True
    )
    table = _open_audit_events_table(warehouse)
    sink = BatchSink(warehouse, "run_audits", table.append, table.last_load)
    with default_settings(warehouse.spark, _DISABLE_FALLOCATE_CONF):
        return sink.start_stateful(events, "append", every)


def match_runs_to_requests(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Join runs to requests for the same job made within ``TOLERANCE_SECONDS`` of the run's end.

    The join key includes a time bucket, which spreads a busy job's rows over many keys and limits
    each run to nearby requests. Runs are salted to handle skew within a bucket. A stream-stream
    join keeps every input row in state, so a request is only replicated for the salt values used
    by runs in its bucket, regardless of which side arrives first.
    """
    join_keys = ["job_name", "slot"]
    salted_runs = runs.withColumns(
        {
            "slot": _to_time_bucket(_to_epoch_seconds(col("end_date"))),
            "salt": pmod(F.hash("run_id"), NUM_SALT_BUCKETS),
        }
    )
    salts_in_use = salted_runs.select(*join_keys, "salt").distinct()
    request_time = _to_epoch_seconds(col("requested_at"))
    time_buckets = sequence(
        _to_time_bucket(request_time - TOLERANCE_SECONDS),
        _to_time_bucket(request_time + TOLERANCE_SECONDS),
    )
    bucketed_requests = filter_requests_with_job_id(requests).select(
        "request_id",
        "requested_at",
        col("dag_id").alias("job_name"),
        explode(time_buckets).alias("slot"),
    )
    gap_seconds = F.abs(seconds_between(col("end_date"), col("requested_at")))
    return (
        salted_runs.join(
            bucketed_requests.join(salts_in_use, join_keys), [*join_keys, "salt"]
        )
        .filter(gap_seconds <= TOLERANCE_SECONDS)
        .select(*RUN_AUDITS_SCHEMA)
    )


def read_run_audits(warehouse: Warehouse) -> DataFrame:
    """Read all matches so far, plus a row with null request columns for each unmatched run."""
    events = _open_audit_events_table(warehouse).read()
    matches = events.dropna(subset="request_id")
    runs = events.filter(col("request_id").isNull())
    audited_run_ids = matches.select("run_id").distinct()
    return matches.unionByName(runs.join(audited_run_ids, "run_id", "left_anti"))


def _open_audit_events_table(warehouse: Warehouse) -> AppendTable:
    return warehouse.log("run_audit_events", RUN_AUDITS_SCHEMA)


def _to_epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(utc_epoch(), timestamp)


def _to_time_bucket(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / (2 * TOLERANCE_SECONDS)).cast("bigint")
