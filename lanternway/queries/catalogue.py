"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanternway.queries import (
    accidents,
    areas,
    market_risk,
    markets,
    marts,
    serving,
    studies,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            accidents,
            marts,
            markets,
            market_risk,
            areas,
            serving,
            weather,
            studies,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
