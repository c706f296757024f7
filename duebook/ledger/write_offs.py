"""Estimate write-off probabilities with a Markov chain over the aging bands."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    lead,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from duebook.functions.money import money_total, null_to_zero
from duebook.ledger.aging import CLOSED, DATED_BANDS, aging_band
from duebook.ledger.currency import get_outstanding_invoices_in_usd
from duebook.ledger.invoices import (
    WRITTEN_OFF,
    get_invoice_histories,
    is_owed,
    invoice_history_window,
)

LOST = "lost"
STATES = (*DATED_BANDS, CLOSED, LOST)
ENTITY_COLUMN = "created_at_entity_id"


def risk_band() -> Column:
    """Return an extract row's state, aged by original due date so extensions cannot mask risk."""
    return (
        when(col("state") == WRITTEN_OFF, LOST)
        .when(~is_owed(), CLOSED)
        .otherwise(aging_band(null_to_zero(datediff("as_of_date", "due_date"))))
    )


def estimate_outcome_probabilities(ledger_df: DataFrame, months: int) -> DataFrame:
    """Estimate the probabilities of being lost or closed after ``months``, per entity and band.

    The ledger is first aggregated to transition counts, leaving a 7x7 matrix per entity.
    """
    bands = col("bands")
    transition_matrix = array(
        *(
            coalesce(bands[state]["shares"], _one_hot_state(lit(state)))
            for state in STATES
        )
    )
    probabilities = aggregate(
        array_repeat(lit(0), months),
        _one_hot_state(col("band")),
        lambda acc, _: _apply_transition_matrix(acc, col("transitions")),
    )
    return (
        _count_transitions(ledger_df)
        .groupBy(ENTITY_COLUMN)
        .agg(map_from_entries(collect_list(struct("band", "observed"))).alias("bands"))
        .withColumn("transitions", transition_matrix)
        .select(ENTITY_COLUMN, "transitions", explode(bands).alias("band", "observed"))
        .withColumn("chances", probabilities)
        .select(
            ENTITY_COLUMN,
            "band",
            "observed.moves",
            col("chances")[STATES.index(LOST)].alias("p_lost"),
            col("chances")[STATES.index(CLOSED)].alias("p_closed"),
        )
    )


def compute_provisions(
    ledger_df: DataFrame, rates_df: DataFrame, months: int
) -> DataFrame:
    """Weight the latest extract's outstanding USD balances by their band's write-off probability.

    A band with no observed transitions for the entity gets a null probability and provision.
    """
    outstanding_df = (
        get_outstanding_invoices_in_usd(ledger_df, rates_df)
        .groupBy(ENTITY_COLUMN, risk_band().alias("band"))
        .agg(
            count("*").alias("invoices"),
            count_if(col("due_usd").isNull()).alias("unconverted"),
            money_total("due_usd").alias("open_usd"),
        )
    )
    probabilities_df = estimate_outcome_probabilities(ledger_df, months).select(
        col(ENTITY_COLUMN).alias("of_entity"), col("band").alias("of_band"), "p_lost"
    )
    join_condition = col(ENTITY_COLUMN).eqNullSafe(col("of_entity")) & (
        col("band") == col("of_band")
    )
    loss_probability = when(col("band") == LOST, 1.0).otherwise(col("p_lost"))
    return (
        outstanding_df.join(probabilities_df, join_condition, "left")
        .select(*outstanding_df.columns, loss_probability.alias("p_lost"))
        .withColumn("provision_usd", col("open_usd") * col("p_lost"))
    )


def _count_transitions(ledger_df: DataFrame) -> DataFrame:
    """Count outgoing transitions per entity and band, with the fraction going to each state."""
    transition_count = count("*")
    shares = array(
        *(count_if(col("next_band") == state) / transition_count for state in STATES)
    )
    return (
        get_invoice_histories(ledger_df)
        .withColumn("band", risk_band())
        .withColumn("next_band", lead("band").over(invoice_history_window()))
        .filter(col("band").isin(*DATED_BANDS) & col("next_band").isNotNull())
        .groupBy(ENTITY_COLUMN, "band")
        .agg(
            struct(transition_count.alias("moves"), shares.alias("shares")).alias(
                "observed"
            )
        )
    )


def _one_hot_state(state: Column) -> Column:
    return transform(lit(list(STATES)), lambda x: (x == state).cast("double"))


def _apply_transition_matrix(probabilities: Column, matrix: Column) -> Column:
    def next_probability(_: Column, state_index: Column) -> Column:
        return reduce(
            add, (probabilities[i] * matrix[i][state_index] for i in range(len(STATES)))
        )

    return transform(probabilities, next_probability)
