"""Category mappings that stay comparable across label changes in the accident files."""

from lanternway.functions.sql import case_when, recode
from lanternway.functions.text import contains_any

PERSON_VEHICLE_TYPE = "人與車"

# Map legacy labels to the canonical labels used in reports.
TYPE_GROUPS = {
    "人與汽(機)車": PERSON_VEHICLE_TYPE,
    "人與汽機車": PERSON_VEHICLE_TYPE,
    "汽(機)車本身": "車輛本身",
}
VEHICLE_GROUPS = {
    "小客車": "小客車(含客、貨兩用)",
    "小貨車": "小貨車(含客、貨兩用)",
}
CAUSE_GROUPS = {
    "行人(或乘客)": "非駕駛者(行人或乘客)",
    "非駕駛者": "非駕駛者(行人或乘客)",
    "駕駛人": "駕駛者",
    "無(車輛駕駛者因素)": "駕駛者",
}

# Keywords that indicate rain, darkness and a wet road in police reports.
RAIN_KEYWORDS = ("雨",)
DARK_KEYWORDS = ("暗", "夜", "未開啟", "無照明")
WET_KEYWORDS = ("濕", "積水")


def type_group(accident_type: str = "accident_type_major") -> str:
    return recode(accident_type, TYPE_GROUPS)


def vehicle_group(vehicle: str = "vehicle_type_major") -> str:
    return recode(vehicle, VEHICLE_GROUPS)


def cause_group(cause: str = "cause_analysis_major_individual") -> str:
    return recode(cause, CAUSE_GROUPS)


def is_rainy(weather: str = "weather_condition") -> str:
    return contains_any(weather, RAIN_KEYWORDS)


def is_dark(light: str = "light_condition") -> str:
    return contains_any(light, DARK_KEYWORDS)


def is_wet(surface: str = "road_surface_condition") -> str:
    return contains_any(surface, WET_KEYWORDS)


def age_band(age: str = "age") -> str:
    """Return the published age band. Ages from 20 round to the nearest ten: 25 is '30 - 39歲'."""
    band_start = f"(({age} + 5) DIV 10 * 10)"
    return (
        f"CASE WHEN {age} BETWEEN 1 AND 17 THEN '< 18歲'"
        f" WHEN {age} BETWEEN 18 AND 19 THEN '18 & 19歲'"
        f" WHEN {age} BETWEEN 20 AND 89 THEN concat({band_start}, ' - ', {band_start} + 9, '歲')"
        " ELSE '未知' END"
    )


def age_cluster(age: str = "age") -> str:
    """Classify an age as minor, working age, senior or unknown."""
    conditions = {
        "未成年": f"{age} < 18",
        "青壯年者": f"{age} < 65",
        "銀髮族": f"{age} < 90",
    }
    return case_when(conditions, otherwise="未知")
