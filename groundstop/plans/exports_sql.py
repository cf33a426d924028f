"""DuckDB SQL for the export column statistics, computed from the tables instead of CSV files."""

from groundstop.plans.disruption_sql import DISRUPTION
from groundstop.plans.flights_sql import FILTERED_FLIGHTS
from groundstop.plans.scoring_sql import SAVED_MODEL_PREDICTIONS

_HEADERS = {
    "flights": "FL_DATE OP_UNIQUE_CARRIER ORIGIN CRS_DEP_TIME ARR_DELAY CANCELLED DIVERTED",
    "disruption": "airport_code timestamp avg_arr_delay percent_cancelled percent_diverted "
    "Disruption_Index",
    "predictions": "timestamp airport_code Raw_Prediction Final_Score_0_100",
}
_STRING_COLUMNS = (
    "FL_DATE",
    "OP_UNIQUE_CARRIER",
    "ORIGIN",
    "airport_code",
    "timestamp",
)


def _column_stats_sql(export: str, position: int, column: str) -> str:
    value = f"nullif({column.replace('timestamp', 'hour_ts')}::VARCHAR, '')"
    text, number = (
        (value, "NULL") if column in _STRING_COLUMNS else ("NULL::VARCHAR", column)
    )
    return f"""
SELECT '{export}' AS export_name, '{column}' AS column_name, {position} AS column_pos,
       count(*) AS n_rows, count(*) - count({value}) AS n_empty, min({text}) AS min_text,
       max({text}) AS max_text, sum(abs({number}::DOUBLE)) AS abs_sum
FROM exported_{export}
"""


EXPORT_STATS = f"""
WITH exported_flights AS MATERIALIZED ({FILTERED_FLIGHTS}),
exported_disruption AS MATERIALIZED ({DISRUPTION}),
exported_predictions AS MATERIALIZED ({SAVED_MODEL_PREDICTIONS})
""" + "UNION ALL".join(
    _column_stats_sql(export, position, column)
    for export, header in _HEADERS.items()
    for position, column in enumerate(header.split(), 1)
)
