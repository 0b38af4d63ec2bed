"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def collect_in_order(value: Column, sort_key: Column) -> Column:
    """Aggregate a group's non-null values into an array, sorted ascending by ``sort_key``."""
    entry = F.when(
        value.isNotNull(), F.struct(sort_key.alias("order"), value.alias("value"))
    )
    return F.sort_array(F.collect_list(entry))["value"]


def take_until_null(values: Column) -> Column:
    """Return the elements before the first null, dropping any non-null elements after it."""
    first_null_pos = F.array_position(
        F.transform(values, lambda value: value.isNull()), True
    )
    return F.when(first_null_pos == 0, values).otherwise(
        F.slice(values, 1, first_null_pos.cast("int") - 1)
    )


def smallest_missing_index(indices: Column) -> Column:
    """Return the smallest non-negative integer that is not in ``indices``."""
    return F.array_min(F.array_except(F.sequence(F.lit(0), F.size(indices)), indices))
