"""Monthly reports as catalog table-valued functions for SQL-only clients."""

from pyspark.sql import SparkSession

from shiftbook.functions.clock import HOUR, STORED_TIME_PATTERN
from shiftbook.functions.hours import REGULAR_SHIFT
from shiftbook.sources.namespace import sql_text

_PARAMETERS = "report_month INT, report_year INT"


def _epoch_seconds_sql(prefix: str) -> str:
    """Build SQL for a shift's start or stop timestamp in whole seconds, null if unparseable."""
    time_sql = f"CASE WHEN {prefix}_time RLIKE {sql_text(STORED_TIME_PATTERN)} THEN left({prefix}_time, 8) END"
    return f"CAST({prefix}_date AS TIMESTAMP_NTZ) + CAST({time_sql} AS INTERVAL HOUR TO SECOND)"


def _microhours_sql(seconds: str) -> str:
    return f"{seconds} div {HOUR} * 1000000 + {seconds} % {HOUR} * 1000000 div {HOUR}"


def _hours_sql(microhours: str) -> str:
    return f"CAST(CAST({microhours} AS DECIMAL(19, 0)) * 0.000001 AS DECIMAL(19, 6))"


def _build_report_queries(database: str) -> dict[str, str]:
    """Build the report SQL, filtering only on the partition column so each call scans one month."""
    shifts_sql = f"""(
        SELECT employee_id, CAST(({_epoch_seconds_sql("stop")}) - ({_epoch_seconds_sql("start")}) AS BIGINT) AS seconds
        FROM {database}.worktimes
        WHERE month(month_start) = report_month AND year(month_start) = report_year
    )"""

    def build_ranked_query(metric_name: str, microhours: str) -> str:
        totals_sql = f"SELECT employee_id, {_hours_sql(microhours)} AS total FROM {shifts_sql} GROUP BY 1"
        return f"""
            SELECT employee_id AS ID, full_name AS Osoba, total AS {metric_name}
            FROM {database}.employees JOIN ({totals_sql}) USING (employee_id)
            ORDER BY {metric_name} DESC, ID
        """

    overtime_sql = _microhours_sql(f"greatest(seconds - {REGULAR_SHIFT}, 0)")
    return {
        "absent_employees_report": f"""
            SELECT employee_id AS ID, full_name AS Osoba
            FROM {database}.employees ANTI JOIN {shifts_sql} USING (employee_id)
        """,
        "work_hours_report": build_ranked_query(
            "Godziny", _microhours_sql("sum(seconds)")
        ),
        "overtime_report": build_ranked_query("Nadgodziny", f"sum({overtime_sql})"),
    }


def create_report_functions(spark: SparkSession, database: str) -> None:
    """Create the three report functions in a database that contains the clean tables.

    Any session sharing the catalog can ``USE`` the database and run
    ``FROM overtime_report(1, 2023)``. The current session can call the functions from any database.
    Each call reads the current table data.
    """
    for name, query in _build_report_queries(database).items():
        definition = f"({_PARAMETERS}) RETURNS TABLE RETURN {query}"
        spark.sql(f"CREATE OR REPLACE FUNCTION {database}.{name}{definition}")
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
