"""Jobs on the cost of spoiled cargo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.operators import losses
from coldtrace.plans.marts import SPOILAGE_RESULTS_SQL
from coldtrace.sources.tables import read_table

VERDICTS_BY_CARGO_LIMIT_SQL = f"""
WITH v AS (SELECT s.*, lower(r.cargo_type) AS cargo_type, CASE WHEN lower(r.cargo_type) = 'frozen' THEN -15.0 WHEN lower(r.cargo_type) = 'ambient' THEN NULL ELSE 8.0 END::DOUBLE AS temp_limit
           FROM ({SPOILAGE_RESULTS_SQL}) s LEFT JOIN trucks r ON s.device_id = r.device_id)
SELECT device_id, cargo_type, temp_limit, max_temp, total_shocks,
       CASE WHEN max_temp > temp_limit OR total_shocks > 0 THEN 'SPOILED' ELSE 'SAFE' END AS status,
       CASE WHEN max_temp > temp_limit OR total_shocks > 0 THEN 50000.0 ELSE 0.0 END::DOUBLE AS financial_loss, status AS worker_status
FROM v"""

DAILY_LOSS_REPORT_SQL = r"""
WITH r AS (SELECT device_id, try_cast(regexp_replace(ingested_at, 'Z$', '') AS TIMESTAMP)::DATE AS day,
                  coalesce(temp_c > 8 AND lower(temp_c::VARCHAR) NOT LIKE '%nan', false) OR coalesce(contains(lower(ml_shock_prediction), 'true'), false) AS hit FROM telemetry
           WHERE device_id IS NOT NULL AND regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')),
f AS (SELECT device_id, min(day) AS spoiled_on FROM r WHERE hit GROUP BY ALL),
k AS (SELECT r.*, spoiled_on, cargo_type, region FROM r LEFT JOIN f ON r.device_id = f.device_id LEFT JOIN trucks t ON r.device_id = t.device_id WHERE day IS NOT NULL),
g AS (SELECT *, 'fleet' AS "grouping", NULL::VARCHAR AS group_value FROM k UNION ALL SELECT *, 'cargo_type', cargo_type FROM k UNION ALL SELECT *, 'region', region FROM k)
SELECT day, "grouping", group_value, count(DISTINCT device_id) AS trucks, count(*) AS readings, count(*) FILTER (WHERE hit) AS triggers,
       count(DISTINCT device_id) FILTER (WHERE day = spoiled_on) AS newly_spoiled, 50000.0::DOUBLE * count(DISTINCT device_id) FILTER (WHERE day = spoiled_on) AS financial_loss
FROM g GROUP BY ALL"""


def verdicts_by_cargo_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each truck judged by its own cargo's temperature limit; one limit for all condemns ambient cargo and overlooks thawed frozen cargo."""
    return losses.verdicts_by_cargo_limit(read_table(spark, tables_dir, "telemetry"), read_table(spark, tables_dir, "trucks"))


def daily_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who reported, what went wrong and what it cost, day by day: for the fleet, per cargo type and per region."""
    return losses.daily_losses(read_table(spark, tables_dir, "telemetry"), read_table(spark, tables_dir, "trucks"))
