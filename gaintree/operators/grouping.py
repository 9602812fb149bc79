"""Avoid name collisions between the caller's grouping columns and an operator's internal columns."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame

from gaintree.functions.values import column

_Arguments = ParamSpec("_Arguments")


class _WorkingNames(tuple):
    """Marker type for grouping columns that an outer operator has already aliased."""


def any_group_names(
    operator: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate an operator on ``df`` so that it accepts ``by`` columns with arbitrary names.

    The operator runs on copies of those columns under safe aliases, and the original names are
    restored in its result. Raises ValueError if a ``by`` name collides with an output column.
    """
    signature = inspect.signature(operator)

    @wraps(operator)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        bound = signature.bind(*args, **kwargs)
        df = bound.arguments["df"]
        by = bound.arguments.get("by")
        if not by or isinstance(by, _WorkingNames):
            return operator(*args, **kwargs)
        prefix = "by_"
        while any(name.lower().startswith(prefix) for name in df.columns):
            prefix += "_"
        alias_to_name = {f"{prefix}{index}": name for index, name in enumerate(by)}
        aliased_df = df.withColumns(
            {alias: column(name) for alias, name in alias_to_name.items()}
        )
        bound.arguments.update(df=aliased_df, by=_WorkingNames(alias_to_name))
        result = operator(*bound.args, **bound.kwargs)
        if collisions := set(map(str.lower, by)) & set(map(str.lower, result.columns)):
            raise ValueError(
                f"the result has its own {sorted(collisions)}; group by another name"
            )
        return result.withColumnsRenamed(alias_to_name)

    return wrapper
