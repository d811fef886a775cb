"""Build the validation error log and parse existing messages into rule and record IDs."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    printf,
    regexp_extract_all,
    split,
    struct,
    when,
)

from shiftbook import schemas
from shiftbook.deliveries.feeds import WORKTIME_FEED, to_staging_format
from shiftbook.operators.frames import (
    evaluate_once,
    union_with_label,
    estimate_partitions,
)
from shiftbook.operators.ordered import add_row_numbers
from shiftbook.sources.scratch import materialize
from shiftbook.validation.rules import (
    EMPLOYEE,
    RULES,
    WORKTIME,
    accepted,
    check_employees,
    check_worktimes,
    is_accepted,
)

RECORD_KEY = ["entity", "record_id"]

_NUMBER_PATTERN = "-?[0-9]+"
_BYTES_PER_RANGE = 16 << 20


def records(employees: DataFrame, worktimes: DataFrame, *columns: str) -> DataFrame:
    """Union employees and shifts into ``entity``, ``record_id`` and the given shared columns."""
    return union_with_label(
        "entity",
        {
            EMPLOYEE: employees.select(col("employee_id").alias("record_id"), *columns),
            WORKTIME: worktimes.select(col("id").alias("record_id"), *columns),
        },
    )


def get_records_with_names(employees: DataFrame, worktimes: DataFrame) -> DataFrame:
    """Return :func:`records` with all columns; shifts get their employee's ``full_name``, if any."""
    shift_records = worktimes.join(employees, "employee_id", "left")
    employee_records = employees.withColumns(
        {"entity": lit(EMPLOYEE), "record_id": col("employee_id")}
    )
    shift_records = shift_records.withColumns(
        {"entity": lit(WORKTIME), "record_id": col("id")}
    )
    return employee_records.unionByName(shift_records, allowMissingColumns=True)


def get_logged_rules(log: DataFrame) -> DataFrame:
    """Return one row per logged record, with the ``rules`` it violated."""
    codes = (when(bool_or(col("rule_id") == rule.code), rule.code) for rule in RULES)
    return log.groupBy(*RECORD_KEY).agg(concat_ws(",", *codes).alias("rules"))


def violations(checked: DataFrame) -> DataFrame:
    """Explode checked rows into one row per violated rule, identified by ``rule_id``."""
    rejected = checked.filter(~is_accepted())
    return rejected.withColumn("rule_id", explode(split("rules", ","))).drop("rules")


def with_messages(violations_df: DataFrame, id_column: str) -> DataFrame:
    """Add a ``message`` to each violation, taking the record ID from ``id_column``."""
    templates = create_map(
        *(lit(text) for rule in RULES for text in (rule.code, rule.message))
    )
    return violations_df.withColumn(
        "message", printf(templates[col("rule_id")], id_column, "employee_id")
    )


def build_error_log(
    employees: DataFrame, worktimes: DataFrame, first_id: int = 1
) -> DataFrame:
    """Build the log from checked rows, with consecutive IDs ordered by entity, record and rule.

    Sorting scans the rejected rows twice, so materialize the checked shifts first.
    """
    entries = violations(records(employees, worktimes, "employee_id", "rules"))
    num_partitions = estimate_partitions(entries, _BYTES_PER_RANGE)
    # Codes sort in rule order within a record, because R1 never occurs with another rule.
    numbered = add_row_numbers(
        entries, [*RECORD_KEY, "rule_id"], "id", first_id, num_partitions
    )
    return with_messages(numbered, "record_id").select(*schemas.ERROR_LOG.names)


def find_stored_violations(
    stored_employees: DataFrame, stored_worktimes: DataFrame
) -> DataFrame:
    """Revalidate the clean tables, including manual edits, and return what a reload would log."""
    employees = check_employees(stored_employees)
    worktimes = check_worktimes(
        to_staging_format(stored_worktimes, WORKTIME_FEED), accepted(employees)
    )
    entries = violations(records(employees, worktimes, "employee_id", "rules"))
    return with_messages(entries, "record_id").drop("employee_id")


def parse_messages(log: DataFrame) -> DataFrame:
    """Parse each message into ``rule_id``, ``entity``, ``record_id`` and ``named_employee_id``.

    All four are null unless the entire message matches a rule's template.
    """
    message = col("message")
    matches = [
        when(
            message.rlike(rf"\A{_template_to_regex(rule.code, rule.message)}\z"),
            struct(lit(rule.code).alias("rule_id"), lit(rule.entity).alias("entity")),
        )
        for rule in RULES
    ]
    parsed = evaluate_once(
        log,
        rule=coalesce(*matches),
        numbers=regexp_extract_all(message, lit(_NUMBER_PATTERN), 0).try_cast(
            "array<bigint>"
        ),
    )
    is_recognised = col("rule").isNotNull() & forall("numbers", isnotnull)
    fields = {
        "rule_id": col("rule.rule_id"),
        "entity": col("rule.entity"),
        "record_id": get("numbers", 0),
        "named_employee_id": get("numbers", 1),
    }
    return parsed.select(
        "id",
        *(when(is_recognised, value).alias(name) for name, value in fields.items()),
    )


def triage_error_log(log: DataFrame, stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each log entry by its record's current status: ``loaded``, ``staged`` or ``open``.

    ``stored`` and ``staged`` are outputs of :func:`records`. They are filtered to the records
    referenced in the log before aggregation.
    """
    parsed = materialize(parse_messages(log))
    record_statuses = (
        union_with_label("status", {"loaded": stored, "staged": staged})
        .join(parsed.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi")
        .groupBy(*RECORD_KEY)
        .agg(F.min("status").alias("status"))
    )
    default_status = when(col("rule_id").isNull(), "unrecognised").otherwise("open")
    return parsed.join(materialize(record_statuses), RECORD_KEY, "left").select(
        "id",
        "rule_id",
        "record_id",
        "named_employee_id",
        coalesce("status", default_status).alias("status"),
    )


def _template_to_regex(code: str, template: str) -> str:
    employee_id_pattern = (
        f"(?:{_NUMBER_PATTERN}|null)" if code == "R1" else _NUMBER_PATTERN
    )
    return (
        re.escape(template)
        .replace("%d", _NUMBER_PATTERN, 1)
        .replace("%d", employee_id_pattern)
    )
