"""Prevent name collisions between a caller's grouping columns and an operator's intermediate columns."""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from statlens.functions.columns import column, names


def grouped(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a ``(df, ..., by)`` operator to group by internal aliases and restore the original names in its result.

    Otherwise a grouping column named ``total`` or ``score`` would be overwritten by an intermediate column of that name.
    """
    signature = inspect.signature(operator)

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        bound = signature.bind(*args, **kwargs)
        alias_to_name = {
            f"_by_{index}": name
            for index, name in enumerate(names(bound.arguments.get("by")))
        }
        if not alias_to_name:
            return operator(*args, **kwargs)
        aliased_cols = {alias: column(name) for alias, name in alias_to_name.items()}
        bound.arguments.update(
            df=bound.arguments["df"].withColumns(aliased_cols), by=list(alias_to_name)
        )
        result = operator(*bound.args, **bound.kwargs)
        return result.toDF(*[alias_to_name.get(name, name) for name in result.columns])

    return wrapper
