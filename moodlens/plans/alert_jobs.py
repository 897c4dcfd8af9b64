"""Jobs over the alert store (``alert_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..operators.store import path_exists
from ..session import table_path
from ..sources.tables import ALERT_LOG_TABLE_SCHEMA
from . import inputs


def read_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert store; a missing store reads as an empty table."""
    if not path_exists(spark, table_path(data_dir, "alert_log")):
        return spark.createDataFrame([], ALERT_LOG_TABLE_SCHEMA)
    return inputs.alert_log(spark, data_dir)


def stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stored_alerts(read_alert_log(spark, data_dir))


ALERT_ROWS_SQL = """
SELECT alert_id, "timestamp", CAST(total_count AS BIGINT) AS total_count,
       CAST(negative_count AS BIGINT) AS negative_count, CAST(positive_count AS BIGINT) AS positive_count,
       CAST(neutral_count AS BIGINT) AS neutral_count, CAST(negative_pct AS DOUBLE) AS negative_pct,
       CAST(positive_pct AS DOUBLE) AS positive_pct, negative_alert, positive_alert
FROM alert_log
"""

STORED_ALERTS_SQL = f"SELECT * FROM ({ALERT_ROWS_SQL}) WHERE negative_alert OR positive_alert"


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_alerts(read_alert_log(spark, data_dir))


RECENT_ALERTS_SQL = f"""
WITH a AS ({ALERT_ROWS_SQL})
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, alert_id DESC) AS INTEGER) AS rank, *
FROM a
WHERE "timestamp" >= (SELECT max("timestamp") FROM a) - INTERVAL 30 MINUTE AND (negative_alert OR positive_alert)
QUALIFY rank <= 100
"""


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_history(read_alert_log(spark, data_dir))


ALERT_HISTORY_SQL = f"""
WITH r AS ({RECENT_ALERTS_SQL})
SELECT rank, strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time,
       CASE WHEN negative_alert THEN 'Négatif' ELSE 'Positif' END AS alert_type,
       CAST(round_even(negative_pct, 1) AS VARCHAR) || '%' AS negative_share,
       CAST(round_even(positive_pct, 1) AS VARCHAR) || '%' AS positive_share,
       total_count
FROM r WHERE rank <= 10
"""
