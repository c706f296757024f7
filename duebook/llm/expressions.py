"""Array column expressions that run in near-linear time on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    A plain expression would be re-evaluated at every reference, and once per element inside a
    lambda function.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array, using a Hillis-Steele (doubling) scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(
            sums, lambda total, i: total + zeroifnull(get(sums, i - offset))
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array)).cast("int"))
        return aggregate(steps, array, add_shifted)

    return let(numbers, scan)
