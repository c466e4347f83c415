"""The pedestrian danger index (PDI) and the severity and risk categories used in reports."""

from lanternway.functions.sql import case_when

DEATH_WEIGHT = 10
INJURY_WEIGHT = 2
MARKET_HOURS_WEIGHT = 1.5


def severity(deaths: str = "death_count", injuries: str = "injury_count") -> str:
    return f"({DEATH_WEIGHT} * {deaths} + {INJURY_WEIGHT} * {injuries})"


def hour_weight(hour: str) -> str:
    """Return the time-of-day weight, which is higher from 17:00 to 00:59 when markets are busy."""
    return f"IF({hour} BETWEEN 1 AND 16, 1D, {MARKET_HOURS_WEIGHT}D)"


def pdi_score(
    hour: str, deaths: str = "death_count", injuries: str = "injury_count"
) -> str:
    return f"({severity(deaths, injuries)} * {hour_weight(hour)})"


def marker_category(deaths: str = "death_count", injuries: str = "injury_count") -> str:
    """Return an accident's map marker category: fatal, injury or damage."""
    return case_when({"fatal": f"{deaths} > 0", "injury": f"{injuries} > 0"}, "damage")


def risk_level(relative_excess: str) -> str:
    """Classify an area's risk by its relative excess over a benchmark, where 0.1 is 10% above."""
    conditions = {
        "無資料": f"{relative_excess} IS NULL",
        "極危險": f"{relative_excess} > 0.3D",
        "危險": f"{relative_excess} > 0.15D",
        "注意": f"{relative_excess} > 0.05D",
        "基準水準": f"{relative_excess} >= -0.05D",
    }
    return case_when(conditions, otherwise="安全")
