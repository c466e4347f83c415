"""Pedestrian accident rates at each market during and outside its opening hours."""

from pyspark.sql import DataFrame

from lanternway.functions import clock
from lanternway.functions.sql import with_sql_columns, to_named_columns, struct_of
from lanternway.operators.merge import pick_last, deduplicate_by_key
from lanternway.operators.reuse import materialize
from lanternway.plans.facts import Facts
from lanternway.plans.markets import (
    CENTRE_COLUMNS,
    LAST_RESPONSE_ORDER,
    MARKET_KEY,
    build_market_sites,
)
from lanternway.plans.pedestrians import get_pedestrian_accidents
from lanternway.plans.proximity import join_within_viewport


def compute_open_hours_risk(facts: Facts, listings: DataFrame) -> DataFrame:
    """Compute open and closed accident counts and their rate ratio, using each market's latest hours."""
    markets = materialize(
        build_market_sites(listings).join(
            _build_weekly_schedules(listings), list(MARKET_KEY)
        )
    )
    second_of_week = (
        f"weekday(accident_at) * {clock.SECONDS_PER_DAY}"
        " + hour(accident_at) * 3600 + minute(accident_at) * 60 + second(accident_at)"
    )
    accidents = with_sql_columns(get_pedestrian_accidents(facts), moment=second_of_week)
    is_open = "exists(spans, span -> span.start <= moment AND moment < span.stop)"
    counts = (
        with_sql_columns(
            join_within_viewport(accidents, markets, "spans"), is_open=is_open
        )
        .groupBy(*MARKET_KEY)
        .agg(
            *to_named_columns(
                while_open="count_if(is_open)", while_closed="count_if(NOT is_open)"
            )
        )
    )
    open_rate = "try_divide(while_open, open_seconds)"
    closed_rate = f"try_divide(while_closed, {clock.SECONDS_PER_WEEK} - open_seconds)"
    return markets.join(counts, list(MARKET_KEY), "left").selectExpr(
        *MARKET_KEY,
        "market_name",
        "open_seconds",
        "coalesce(while_open, 0) AS open_accidents",
        "coalesce(while_closed, 0) AS closed_accidents",
        f"try_divide({open_rate}, {closed_rate}) AS rate_ratio",
    )


def _build_weekly_schedules(listings: DataFrame) -> DataFrame:
    """Return each market's latest hours as half-open second-of-week `spans`, and their union's length."""
    latest = deduplicate_by_key(
        listings, CENTRE_COLUMNS, pick_last(["segments"], by=LAST_RESPONSE_ORDER)
    )
    day_start = f"(s.weekday_no - 1) * {clock.SECONDS_PER_DAY}"
    exclusive_end = (
        f"least({clock.second_of_day('s.closing_time')} + 1, {clock.SECONDS_PER_DAY})"
    )
    span = struct_of(
        start=f"{day_start} + {clock.second_of_day('s.opening_time')}",
        stop=f"{day_start} + {exclusive_end}",
    )
    spans = (
        f"sort_array(filter(transform(segments, s -> {span}), s -> s.start < s.stop))"
    )
    merge_step = struct_of(
        total="so_far.total + greatest(s.stop - greatest(s.start, so_far.reached), 0)",
        reached="greatest(so_far.reached, s.stop)",
    )
    open_seconds = f"aggregate(spans, {struct_of(total='0', reached='0')}, (so_far, s) -> {merge_step}).total"
    schedules = latest.selectExpr(
        "latitude AS market_lat", "longitude AS market_lon", f"{spans} AS spans"
    )
    return with_sql_columns(schedules, open_seconds=open_seconds)
