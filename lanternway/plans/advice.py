"""A five-point safety report per market, in Traditional Chinese Markdown.

The advice is rule-based, so it is deterministic and every sentence can be traced to a metric in
the same row.
"""

from pyspark.sql import DataFrame

from lanternway.functions.sql import with_sql_columns, case_when, literal
from lanternway.functions.text import contains_any

# Maps each countermeasure to the top-cause keywords that trigger it. The first match applies.
CAUSE_ADVICE = {
    "在散場時段加強酒測攔檢": ("酒",),
    "增設就近的行人穿越道，並以護欄引導人流": ("橫越", "未依規定行走", "逗留"),
    "設置行人專用時相與倒數號誌，並加強闖紅燈執法": ("號誌", "紅燈"),
    "讓行人綠燈提早開啟、縮小轉角半徑，並取締不停讓": ("讓",),
    "將周邊速限降至 30 公里，並設置減速平台": ("車速", "超速", "跟車", "距離"),
    "在入口前加繪警示標線，提醒用路人專心看路": ("分心", "手機", "注意", "精神"),
    "把卸貨與臨停區移出人流動線": ("倒車", "起步"),
    "以實體設施分隔車道，減少車流交織": ("車道", "逆向"),
    "行人多半沒有過失，應優先設置實體人行道並管制車輛": ("無過失", "未發現"),
}
DEFAULT_CAUSE_ADVICE = "安排現場會勘，找出人車衝突點"

# Maps each countermeasure to the SQL condition that triggers it. All matches apply.
CONDITION_ADVICE = {
    "補強穿越道照明": "dark_pct >= 50",
    "增設雨遮與高反光標線": "rain_pct >= 25",
    "改用防滑鋪面並改善排水": "wet_pct >= 25",
}
DEFAULT_CONDITION_ADVICE = "環境因素不突出，維持例行養護"

HOUR_ADVICE = {
    "與逛街人潮重疊，建議營業時段改為徒步區": "peak_hour >= 17 OR peak_hour = 0",
    "深夜車少速快，建議加強測速與路口警示": "peak_hour <= 5",
    "與通勤通學重疊，建議派員導護": "peak_hour <= 9",
}
DEFAULT_HOUR_ADVICE = "與日間進貨重疊，建議限定卸貨時段"

PRIORITY_RULES = {
    "high": "deaths > 0",
    "medium": "pedestrian_rows >= 10 OR mean_pdi >= 4",
}
SLOGANS = {
    "這裡曾有人喪生，請停車讓行人先走": "priority = 'high'",
    "人多車慢，平安逛夜市": "priority = 'medium'",
}
DEFAULT_SLOGAN = "保持禮讓，守住好紀錄"

_REPORT_TEMPLATE = "\n\n".join(
    [
        "### %s 行人安全報告",
        "行人涉入 %d 人次，死亡 %d 人、受傷 %d 人，平均危險指數 %.2f。",
        "- **肇因與預防**：首要肇因為「%s」。%s。",
        "- **環境風險**：雨天 %.1f%%、昏暗 %.1f%%、路濕 %.1f%%。%s。",
        "- **時段特徵**：尖峰在 %d 時，%s。",
        "- **熱點改善**：%s[%s](geo:%s)共 %d 人次，應優先改善。",
        "- **安全標語**：%s。",
    ]
)
_NO_ACCIDENTS_REPORT_TEMPLATE = "\n\n".join(
    [
        "### %s 行人安全報告",
        "周邊沒有行人事故紀錄。",
        "- **肇因與預防**：沒有可歸納的肇因，請定期巡查人車交會處。",
        "- **環境風險**：沒有事故可供評估，維持照明與排水的例行養護。",
        "- **時段特徵**：沒有事故尖峰，營業時段仍應留意人潮。",
        "- **熱點改善**：沒有需要優先改善的地點。",
        f"- **安全標語**：{DEFAULT_SLOGAN}。",
    ]
)


def build_market_advice(markets: DataFrame) -> DataFrame:
    """Add `priority` and `report` columns to the market summary from `diagnosis`."""
    cause_rules = {
        advice: contains_any("top_cause", keywords)
        for advice, keywords in CAUSE_ADVICE.items()
    }
    condition_exprs = ", ".join(
        f"IF({condition}, {literal(advice)}, NULL)"
        for advice, condition in CONDITION_ADVICE.items()
    )
    countermeasures = f"concat_ws('；', {condition_exprs})"
    hotspot_coords = "concat_ws(',', risky_lat, risky_lon)"
    format_args = [
        "market_name, pedestrian_rows, deaths, injuries, mean_pdi, coalesce(top_cause, '未知')",
        case_when(cause_rules, DEFAULT_CAUSE_ADVICE),
        "rain_pct, dark_pct, wet_pct",
        f"coalesce(nullif({countermeasures}, ''), {literal(DEFAULT_CONDITION_ADVICE)})",
        "peak_hour",
        case_when(HOUR_ADVICE, DEFAULT_HOUR_ADVICE),
        f"IF(has_fatal, '死亡事故地點', '事故最多的地點'), {hotspot_coords}, {hotspot_coords}, risky_rows",
        case_when(SLOGANS, DEFAULT_SLOGAN),
    ]
    report = f"format_string({literal(_REPORT_TEMPLATE)}, {', '.join(format_args)})"
    no_accidents_report = (
        f"format_string({literal(_NO_ACCIDENTS_REPORT_TEMPLATE)}, market_name)"
    )
    return with_sql_columns(
        with_sql_columns(markets, priority=case_when(PRIORITY_RULES, "low")),
        report=f"IF(pedestrian_rows > 0, {report}, {no_accidents_report})",
    )
