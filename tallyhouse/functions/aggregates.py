"""Helper for applying the same aggregation to multiple columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column


def aggregate_columns(
    agg_func: Callable[..., Column], column_names: Iterable[str], *args: Column | str
) -> list[Column]:
    """Apply ``agg_func`` to each column, aliasing the result to the original column name."""
    return [agg_func(name, *args).alias(name) for name in column_names]
