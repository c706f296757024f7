"""Approximate aggregates from mergeable sketches whose size is independent of the payment count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    log,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from duebook.functions.dates import period_start
from duebook.functions.scoring import delay_days, is_late

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Up to 2^15 HyperLogLog registers per sketch, for a standard error of 0.6%.
SKETCH_BITS = 15
PERIODS = ("month", "quarter", "year")

_NUM_REGISTERS = 1 << SKETCH_BITS
_MAX_RANK = 47
_SKETCH_COLUMNS = ("payers", "late_payers")


def estimate_delay_percentiles(payments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per payment month and term."""
    quantiles = percentile_approx(
        delay_days(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        payments.dropna(subset=["payment_date", "inv_age", "term_days"])
        .groupBy(
            period_start(col("payment_date"), "month").alias("month_start"), "term_days"
        )
        .agg(count("*").alias("payments"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def build_monthly_payer_sketches(payments: DataFrame) -> DataFrame:
    """Return each month's payment count and HyperLogLog sketches of its payers and late payers.

    A sketch stores the maximum ``rank`` of each non-empty ``register``. Spark's built-in sketches
    depend on input order, so duplicate or reshuffled rows would change their estimates.
    """
    customer_hash = xxhash64("customerid")
    rank_bits = shiftrightunsigned(customer_hash, SKETCH_BITS).bitwiseOR(
        1 << (_MAX_RANK - 1)
    )
    rank = bit_count(rank_bits.bitwiseXOR(rank_bits - 1)).cast("tinyint")

    def collect_registers(name: str) -> Column:
        entry = when(col(name).isNotNull(), struct("register", col(name).alias("rank")))
        return sort_array(collect_list(entry)).alias(name)

    return (
        payments.dropna(subset=["customerid", "payment_date"])
        .groupBy(
            period_start(col("payment_date"), "month").alias("month_start"),
            pmod(customer_hash, _NUM_REGISTERS).cast("smallint").alias("register"),
        )
        .agg(
            count("*").alias("payments"),
            F.max(rank).alias("payers"),
            F.max(when(is_late(), rank)).alias("late_payers"),
        )
        .groupBy("month_start")
        .agg(
            F.sum("payments").alias("payments"),
            *map(collect_registers, _SKETCH_COLUMNS),
        )
    )


def estimate_active_payers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers per month, quarter and year by merging the monthly sketches."""
    period_structs = [
        struct(
            lit(period_type).alias("period_type"),
            period_start(col("month_start"), period_type).alias("period_start"),
        )
        for period_type in PERIODS
    ]
    period_keys = ["period_type", "period_start"]
    exploded = sketches.select("*", inline(array(*period_structs)))
    estimates = (
        exploded.unpivot(period_keys, list(_SKETCH_COLUMNS), "sketch", "registers")
        .select(*period_keys, "sketch", inline("registers"))
        .groupBy(*period_keys, "sketch", "register")
        .agg(F.max("rank").alias("rank"))
        .groupBy(*period_keys)
        .agg(*(_estimate_cardinality(name).alias(name) for name in _SKETCH_COLUMNS))
    )
    return (
        exploded.groupBy(*period_keys)
        .agg(F.sum("payments").alias("payments"))
        .join(estimates, period_keys)
    )


def _estimate_cardinality(sketch_name: str) -> Column:
    """Use linear counting for small cardinalities and the HyperLogLog harmonic mean otherwise."""
    rank = when(col("sketch") == sketch_name, col("rank"))
    num_empty = _NUM_REGISTERS - count(rank)
    # Sum as integers so that the result doesn't depend on row order.
    weight_sum = (
        zeroifnull(F.sum(F.pow(lit(2), _MAX_RANK - rank).cast("bigint")))
        / 2.0**_MAX_RANK
    )
    raw_estimate = 0.7213 * _NUM_REGISTERS**2 / (num_empty + weight_sum)
    linear_estimate = _NUM_REGISTERS * log(try_divide(lit(_NUM_REGISTERS), num_empty))
    return F.round(
        coalesce(when(raw_estimate < 3 * _NUM_REGISTERS, linear_estimate), raw_estimate)
    ).cast("bigint")
