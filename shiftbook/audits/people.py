"""Audits that cluster employee ids by name similarity or matching clock-in and clock-out times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from shiftbook.functions.names import normalise_name
from shiftbook.operators.components import connected_components, assign_groups
from shiftbook.operators.similarity import one_edit_links, shared_item_links
from shiftbook.shifts import is_manual_entry
from shiftbook.sources.scratch import materialize

MIN_CO_OCCURRENCES = 5


def find_likely_duplicates(employees: DataFrame) -> DataFrame:
    """Group employees transitively by names within edit distance 1, ignoring case and whitespace.

    Identical names are deduplicated to one node first, so common names cost no more than rare ones.
    """
    normalised = employees.withColumn("text", normalise_name(col("full_name"))).filter(
        col("text") != ""
    )
    name_nodes = materialize(
        normalised.groupBy("text").agg(F.min("employee_id").alias("node"))
    )
    components = name_nodes.join(
        connected_components(one_edit_links(name_nodes)), "node", "left"
    ).select("text", coalesce("component", "node").alias("component"))
    return assign_groups(
        normalised.join(materialize(components), "text").drop("text"), "employee_id"
    )


def find_co_clocking_groups(
    shifts: DataFrame, min_co_occurrences: int = MIN_CO_OCCURRENCES
) -> DataFrame:
    """Transitively group employees who repeatedly clock in and out at identical times.

    Shifts that start on a whole minute are excluded as manual entries, which are not evidence of
    co-clocking.
    """
    clock_events = shifts.filter(~is_manual_entry()).select(
        col("employee_id").alias("member"), struct("start", "stop").alias("item")
    )
    links = shared_item_links(clock_events, min_co_occurrences)
    components = connected_components(links.edges).withColumnRenamed("node", "member")
    members = links.partners.join(components, "member").withColumnRenamed(
        "member", "employee_id"
    )
    return assign_groups(materialize(members), "employee_id")
