"""Monthly accident forecast: each region's linear trend scaled by national seasonality."""

from pyspark.sql import DataFrame

from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.plans.facts import Facts


def forecast_monthly_accidents(
    facts: Facts, first_year: int = 2021, last_year: int = 2025, months_ahead: int = 6
) -> DataFrame:
    """Return forecast and actual accidents per region for the months after the training period.

    Each region's annual total is extrapolated from a least-squares fit of its training years. It is
    allocated to months by national seasonality, since a small region's own is mostly noise.
    """
    if first_year > last_year or not 1 <= months_ahead <= 12:
        raise ValueError(
            "a forecast needs a training year and reaches 1 to 12 months ahead"
        )
    accidents_df = facts.accidents(
        "region", "accident_year", "accident_month", "in_country"
    )
    monthly_counts_df = (
        accidents_df.filter(
            f"in_country AND accident_year BETWEEN {first_year} AND {last_year + 1}"
        )
        .groupBy("region", "accident_year", "accident_month")
        .count()
    )
    # For a fixed range of years, the prediction is a weighted sum to which missing years add 0.
    years = range(first_year, last_year + 1)
    mean_year = sum(years) / len(years)
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)
    trend_factor = (
        (last_year + 1 - mean_year) / sum_of_squares if sum_of_squares else 0.0
    )
    weight_sql = (
        f"({1 / len(years)}D + {trend_factor}D * (accident_year - {mean_year}D))"
    )

    def build_month_total_sql(year_condition: str) -> str:
        return f"sum(IF(accident_month = month_ahead AND accident_year {year_condition}, count, 0))"

    region_totals_df = (
        with_sql_columns(
            monthly_counts_df, month_ahead=f"explode(sequence(1, {months_ahead}))"
        )
        .groupBy("region", "month_ahead")
        .agg(
            *to_named_columns(
                trained=f"sum(IF(accident_year <= {last_year}, count, 0))",
                next_year=f"sum(IF(accident_year <= {last_year}, count * {weight_sql}, 0))",
                in_season=build_month_total_sql(f"<= {last_year}"),
                actual_accidents=build_month_total_sql(f"= {last_year + 1}"),
                last_year_accidents=build_month_total_sql(f"= {last_year}"),
            )
        )
    )
    national_window = "OVER (PARTITION BY month_ahead)"
    seasonal_share_sql = (
        f"sum(in_season) {national_window} / sum(trained) {national_window}"
    )
    return region_totals_df.filter("trained > 0").selectExpr(
        "region",
        "month_ahead AS accident_month",
        "actual_accidents",
        "last_year_accidents",
        f"round(greatest(next_year, 0) * {seasonal_share_sql}, 4) AS forecast_accidents",
    )
