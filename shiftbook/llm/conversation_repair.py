"""Detect structural defects in conversations and repair them with minimum-cost edits.

A turn has at most one defect, the first that applies: *blank* if it contains only ASCII whitespace,
*duplicate* if an earlier turn has the same role and text, or *truncated* if it does not end in
``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted. To make the roles alternate,
:mod:`shiftbook.llm.edit_lattice` then chooses which turns to keep, relabel, delete or insert.

Texts are shuffled once, and the search uses only a two-character code per turn. No row holds more
than ``turns_per_part`` turns: a longer conversation is sorted, validated and repaired in parts
across tasks, and only its codes are aggregated for the search. Both paths give the same results.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    get,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from shiftbook.functions.values import coalesce_zero
from shiftbook.llm.batches import Batches, map_text_batches
from shiftbook.llm.edit_lattice import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    SOUND,
    TRUNCATED,
    EditCosts,
    find_min_cost_edits,
)
from shiftbook.llm.text import null_to_empty
from shiftbook.operators.frames import union_all
from shiftbook.operators.ordered import sum_before
from shiftbook.sources.scratch import materialize, materialize_and_measure

TURNS_PER_PART = 1024

_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_DEFECT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_MAX_GAPS = 2**63 - 1
_REPORTS_PER_BATCH = 4096

# Repair plan schema for one part. Each step describes an output turn by its source index and new
# role, both nullable. ``offset`` is the total number of steps in the preceding parts.
_STEP_TYPE = pa.struct({"edit": pa.string(), "source": pa.int32(), "role": pa.string()})
_PLAN_TYPE = pa.struct(
    {
        "audit": pa.string(),
        "cost": pa.int64(),
        "offset": pa.int64(),
        "steps": pa.list_(_STEP_TYPE),
    }
)


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> "Repair":
    """Plan repairs for rows with ``conv_id``, integer ``turn``, ``role`` and ``text`` columns.

    Rows are ordered by turn (nulls first), with ties broken by role and then text, so a repeated
    row is flagged as a duplicate. Null text is treated as blank. Roles are matched on their first
    letter, and a null or empty role is never valid. Texts are never truncated. Rows with a null
    ``conv_id`` and any extra columns are ignored. Empty input produces no rows.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError(
            f"No cost may be negative, and inserting may not be free: {costs}"
        )
    content_columns = (null_to_empty(name).alias(name) for name in ("role", "text"))
    cleaned_df = turns_df.select(
        "conv_id", col("turn").cast("long"), *content_columns
    ).dropna(subset="conv_id")
    long_convs_df = (
        cleaned_df.groupBy("conv_id").count().where(col("count") > turns_per_part)
    )
    long_convs_df, n_long_convs = materialize_and_measure(
        long_convs_df.select("conv_id"), count("*")
    )
    if not n_long_convs:
        return Repair(_plan_single_part(cleaned_df, costs), None)
    return Repair(
        _plan_single_part(
            cleaned_df.join(long_convs_df, "conv_id", "left_anti"), costs
        ),
        _plan_multi_part(
            cleaned_df.join(long_convs_df, "conv_id", "left_semi"),
            costs,
            turns_per_part,
        ),
    )


@dataclass(frozen=True)
class Repair:
    """Parts and repair plans of single-part (``short``) and multi-part (``long``) conversations."""

    short: DataFrame
    long: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns with ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

        ``edit`` is the one-letter edit code and ``source_turn`` is the original turn number.
        Inserted turns have empty text. A conversation whose turns are all deleted has no rows.
        """
        parts_df = (
            self.short if self.long is None else union_all([self.short, self.long])
        )
        steps_df = parts_df.select(
            "conv_id", "plan.offset", posexplode(_apply_repair_plan())
        )
        return steps_df.select(
            "conv_id", (col("offset") + col("pos")).alias("turn"), "col.*"
        )

    def report(self) -> DataFrame:
        """Return one row per conversation summarising its defects and the edits applied.

        ``gaps`` counts missing turn numbers between the first and last turn. ``blank``,
        ``duplicate`` and ``truncated`` count defects, and ``illegal`` counts invalid role
        transitions. ``audit`` is the sequence of edit codes and ``cost`` is their total cost.
        ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. Hashing is sequential,
        so the parts of a long conversation are streamed through a single task in small batches.
        The texts of all other conversations stay in the JVM.
        """
        report_dfs = [_summarise_single_part(_prepare_report_parts(self.short))]
        if self.long is not None:
            parts_df = _prepare_report_parts(self.long).repartition("conv_id")
            report_dfs.append(
                _summarise_multi_part(parts_df.sortWithinPartitions("conv_id", "part"))
            )
        return union_all(report_dfs)


def _plan_single_part(df: DataFrame, costs: EditCosts) -> DataFrame:
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    df = df.repartition("conv_id").withColumn(
        "seen", row_number().over(duplicate_window) - 1
    )
    parts_df = _collect_turns(df.withColumn("part", lit(0)))
    return parts_df.withColumn("plan", _repair_plans_column(array("letters"), costs)[0])


def _plan_multi_part(df: DataFrame, costs: EditCosts, turns_per_part: int) -> DataFrame:
    """Plan repairs in parts. Both running counts use range partitions, splitting even hot keys."""
    df = materialize(
        df.withColumns(
            {"hash": sha2("text", 256), "row": monotonically_increasing_id()}
        )
    )
    df = sum_before(df, ["conv_id", "role", "hash"], ["turn", "row"], lit(1), "seen")
    df = sum_before(df, ["conv_id"], ["turn", "role", "text", "seen"], lit(1), "place")
    part_index = floor(col("place") / turns_per_part).cast("int")
    parts_df = materialize(_collect_turns(df.withColumn("part", part_index)))
    ordered_codes = sort_array(collect_list(struct("part", "letters")))["letters"]
    codes_df = parts_df.groupBy("conv_id").agg(ordered_codes.alias("letters"))
    plans_df = codes_df.select(
        "conv_id", posexplode(_repair_plans_column(col("letters"), costs))
    )
    return parts_df.join(
        materialize(plans_df.toDF("conv_id", "part", "plan")), ["conv_id", "part"]
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    """Collect each part's sorted ``turns`` and concatenate their codes into ``letters``.

    The input column ``seen`` counts earlier turns with the same role and text.
    """
    trimmed_text = rtrim("text", lit(" \t\n\x0b\x0c\r"))
    is_complete = (
        trimmed_text.endswith(".")
        | trimmed_text.endswith("!")
        | trimmed_text.endswith("?")
    )
    defect_code = (
        when(trimmed_text == "", BLANK)
        .when(col("seen") > 0, DUPLICATE)
        .when(is_complete, SOUND)
        .otherwise(TRUNCATED)
    )
    role_code = substring("role", 1, 1)
    turn_code = concat(
        when(role_code.isin(*"sua"), role_code).otherwise("?"), defect_code
    )
    turn = struct("turn", "role", "text", "seen", turn_code.alias("letters"))
    parts_df = df.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    return parts_df.withColumn("letters", array_join("turns.letters", ""))


def _repair_plans_column(part_codes: Column, costs: EditCosts) -> Column:
    """Map a conversation's array of per-part turn codes to an array of per-part repair plans."""

    def plan_batch(conversations: pa.Array) -> pa.Array:
        # Most conversations share a few code patterns, so search each pattern only once per batch.
        pattern_to_index = {}
        indices = [
            pattern_to_index.setdefault(tuple(codes), len(pattern_to_index))
            for codes in conversations.to_pylist()
        ]
        plans = pa.array(
            [_plan_repair(pattern, costs) for pattern in pattern_to_index],
            pa.list_(_PLAN_TYPE),
        )
        return plans.take(pa.array(indices, pa.int64()))

    return arrow_udf(plan_batch, from_arrow_type(pa.list_(_PLAN_TYPE)))(part_codes)


def _plan_repair(parts: tuple[str, ...], costs: EditCosts) -> list[dict]:
    """Build one plan per part. Inserts go in the next turn's part, or the last part if trailing."""
    turn_codes = [part[i : i + 2] for part in parts for i in range(0, len(part), 2)]
    plans = [{"audit": "", "cost": 0, "offset": 0, "steps": []}]
    source_index = 0
    for edit in find_min_cost_edits(turn_codes, costs):
        if len(plans) < len(parts) and 2 * source_index == len(parts[len(plans) - 1]):
            offset = plans[-1]["offset"] + len(plans[-1]["steps"])
            source_index = 0
            plans.append({"audit": "", "cost": 0, "offset": offset, "steps": []})
        plans[-1]["audit"] += edit.letter
        plans[-1]["cost"] += edit.cost
        is_insert = edit.letter == INSERT
        if edit.letter != DELETE:
            plans[-1]["steps"].append(
                (edit.letter, None if is_insert else source_index, edit.role)
            )
        source_index += not is_insert
    return plans


def _apply_repair_plan() -> Column:
    def build_turn(step: Column) -> Column:
        source_turn = get("turns", step["source"])
        return struct(
            coalesce(step["role"], source_turn["role"]).alias("role"),
            null_to_empty(source_turn["text"]).alias("text"),
            step["edit"].alias("edit"),
            source_turn["turn"].alias("source_turn"),
        )

    return transform("plan.steps", build_turn)


def _prepare_report_parts(parts_df: DataFrame) -> DataFrame:
    lines = transform(
        _apply_repair_plan(), lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    turn_numbers = array_compact("turns.turn").alias("numbers")
    text = array_join(lines, "\n").alias("text")
    return parts_df.select(
        "conv_id", "part", "letters", "plan.audit", "plan.cost", turn_numbers, text
    )


def _summarise_single_part(conversations_df: DataFrame) -> DataFrame:
    """Summarise single-part conversations from the output of ``_prepare_report_parts``."""
    span = array_max("numbers").cast("decimal(20,0)") - array_min("numbers") + 1
    valid_transition_regex = "|".join(
        f"{role}(?=.{next_role})" for role, next_role in sorted(_VALID_ROLE_TRANSITIONS)
    )
    counts = {
        "gaps": least(
            coalesce_zero(span - size(array_distinct("numbers"))), lit(_MAX_GAPS)
        ),
        **{
            name: regexp_count("letters", lit(defect_code))
            for name, defect_code in _DEFECT_CODES.items()
        },
        "illegal": length("letters") / 2
        - 1
        - regexp_count("letters", lit(valid_transition_regex)),
        "cost": col("cost"),
    }
    return conversations_df.select(
        "conv_id",
        *(counts[name].cast("long").alias(name) for name in _COUNT_COLUMNS),
        "audit",
        sha2("text", 256).alias("repaired_sha256"),
    )


def _summarise_multi_part(parts_df: DataFrame) -> DataFrame:
    """Summarise multi-part conversations from the output of ``_prepare_report_parts``.

    Each conversation's parts must be contiguous and sorted within one partition.
    """

    def build_reports(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = []
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            reports.append({"conv_id": conv_id, **_summarise_conversation(conv_parts)})
            if len(reports) == _REPORTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(reports, arrow_schema)
                reports = []
        yield pa.RecordBatch.from_pylist(reports, arrow_schema)

    counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    schema = f"conv_id {parts_df.dtypes[0][1]}, {counts_ddl}, audit string, repaired_sha256 string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_text_batches(parts_df, build_reports, schema)


def _summarise_conversation(parts: Iterable[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    audits = []
    digest = sha256()
    turn_numbers, role_codes, separator = [], "", ""
    for part in parts:
        turn_codes = part["letters"]
        turn_numbers, role_codes = (
            turn_numbers[-1:] + part["numbers"],
            role_codes[-1:] + turn_codes[::2],
        )
        counts["gaps"] += sum(
            max(current - previous - 1, 0)
            for previous, current in pairwise(turn_numbers)
        )
        counts["illegal"] += sum(
            pair not in _VALID_ROLE_TRANSITIONS for pair in pairwise(role_codes)
        )
        for name, defect_code in _DEFECT_CODES.items():
            counts[name] += turn_codes.count(defect_code)
        counts["cost"] += part["cost"]
        audits.append(part["audit"])
        if part["text"]:
            digest.update((separator + part["text"]).encode())
            separator = "\n"
    counts["gaps"] = min(counts["gaps"], _MAX_GAPS)
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
