"""Line parsing and formatting for the employee and worktime feeds.

Fields are mapped by position. Extra separators stay in the last field, missing fields are empty,
and quotes are ordinary characters. An id is a signed 32-bit integer; an empty id parses as 0.

Each line reports at most one error: ``encoding`` if it is not valid UTF-8, otherwise the error of
its first invalid field, ``conversion`` for an id or ``truncation`` for text that is too long.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    is_valid_utf8,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    trim,
    when,
)
from pyspark.sql.types import DateType, LongType, StructType

from shiftbook import schemas
from shiftbook.functions.layouts import format_delivered_date
from shiftbook.operators.frames import evaluate_once
from shiftbook.sources.delimited import SEPARATOR

MAX_FIELD_WIDTH = 255

ENCODING_ERROR = "encoding"


@dataclass(frozen=True)
class Feed:
    """An input feed's schema and the names of its raw line and staging tables."""

    name: str
    lines_table: str
    staging_table: str
    schema: StructType

    @property
    def fields(self) -> list[str]:
        """The field names, in file order."""
        return self.schema.names

    @property
    def key(self) -> str:
        """The name of the primary key field."""
        return self.fields[0]

    @property
    def id_fields(self) -> list[str]:
        """The names of the integer fields."""
        return [field.name for field in self.schema if field.dataType == LongType()]

    @property
    def header(self) -> str:
        """The header line of a feed file."""
        return SEPARATOR.join(self.fields)


EMPLOYEE_FEED = Feed("employee", "employee_lines", "temp_employees", schemas.EMPLOYEES)
WORKTIME_FEED = Feed(
    "worktime", "worktime_lines", "temp_worktimes", schemas.STAGED_WORKTIMES
)
FEEDS = (EMPLOYEE_FEED, WORKTIME_FEED)


def is_data_line() -> Column:
    """Return whether a raw line is neither the header nor blank."""
    return (col("line_no") != 1) & (trim("raw_line") != "")


def with_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add the parsed fields as columns. Invalid fields are null; ``faulty_field`` names the first.

    All fields are null for a non-UTF-8 line, since splitting it would replace its invalid bytes.
    """
    field_exprs = {}
    for position, name in enumerate(feed.fields):
        raw_field = when(
            col("texts").isNotNull(), coalesce(get("texts", position), lit(""))
        )
        field_exprs[name] = (
            _parse_id_field(raw_field)
            if name in feed.id_fields
            else _parse_text_field(raw_field)
        )
    raw_fields = when(
        is_valid_utf8("raw_line"), split("raw_line", SEPARATOR, len(feed.fields))
    )
    tokenized_lines = lines.withColumn("texts", raw_fields)
    first_invalid_field = coalesce(*(when(isnull(name), name) for name in feed.fields))
    return (
        evaluate_once(tokenized_lines, **field_exprs)
        .drop("texts")
        .withColumn("faulty_field", first_invalid_field)
    )


def split_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Replace each raw line with its parsed fields and ``fault``. Does not require ``line_no``."""
    status_cols = {"fault": _parse_error_type(feed), "is_blank": trim("raw_line") == ""}
    return with_fields(lines, feed).withColumns(status_cols).drop("raw_line")


def is_parsed_data_line() -> Column:
    """Return whether a line from :func:`split_lines` is neither the header nor blank."""
    return (col("line_no") != 1) & ~col("is_blank")


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Drop header and blank lines and parse the rest using :func:`with_fields`."""
    return with_fields(lines.filter(is_data_line()), feed)


def is_well_formed() -> Column:
    """Return whether every field of a parsed line is valid."""
    return col("faulty_field").isNull()


def parse_well_formed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the well-formed data lines with parsed fields in place of the raw text."""
    return (
        parse_lines(lines, feed)
        .filter(is_well_formed())
        .drop("raw_line", "faulty_field")
    )


def malformed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines that would fail an import, with the first invalid column and the reason.

    For a non-UTF-8 line, the column name is null and invalid bytes are replaced with U+FFFD.
    """
    return (
        parse_lines(lines, feed)
        .filter(~is_well_formed())
        .select(
            "file_id",
            "line_no",
            when(is_valid_utf8("raw_line"), col("faulty_field")).alias("column_name"),
            _parse_error_type(feed).alias("reason"),
            make_valid_utf8("raw_line").alias("raw_line"),
        )
    )


def to_staging_format(df: DataFrame, feed: Feed) -> DataFrame:
    """Convert clean rows to the staging schema, formatting dates as d.MM.yyyy."""
    date_cols = [name for name in feed.fields if df.schema[name].dataType == DateType()]
    return df.select(*feed.fields).withColumns(
        {name: format_delivered_date(name) for name in date_cols}
    )


def format_lines(df: DataFrame, feed: Feed) -> DataFrame:
    """Serialize clean rows to ``raw_line``, with nulls as empty fields and line breaks as spaces."""
    fields = (coalesce(col(name).cast("string"), lit("")) for name in feed.fields)
    line = regexp_replace(concat_ws(SEPARATOR, *fields), r"[\r\n]", " ")
    return to_staging_format(df, feed).select(line.alias("raw_line"))


def _parse_error_type(feed: Feed) -> Column:
    return (
        when(is_well_formed(), None)
        .when(~is_valid_utf8("raw_line"), ENCODING_ERROR)
        .when(col("faulty_field").isin(feed.id_fields), "conversion")
        .otherwise("truncation")
    )


def _parse_id_field(text: Column) -> Column:
    trimmed = trim(text)
    parsed_id = when(trimmed == "", 0).when(
        trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("int")
    )
    return parsed_id.cast("long")


def _parse_text_field(text: Column) -> Column:
    return when(length(text) <= MAX_FIELD_WIDTH, text)
