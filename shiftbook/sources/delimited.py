"""Read delivered files as numbered lines, and write lines back to files.

Files are UTF-8 with a header line and no quoting. They are read as plain text because column
pruning makes Spark's CSV reader validate only the columns a query uses, so the same file could
pass one check and fail the next. Lines end at LF or CRLF; any other CR is field data. The raw
bytes of each line are preserved so that encoding errors can be detected.

A *delivery* is one entry in an inbox directory: either a file or, as written by a distributed job,
a directory of part files that each start with the header. Parts arrive one at a time, so a
directory is complete only once it contains a ``_SUCCESS`` marker. Directories named
``column=value`` are partitions from a single job and share its marker in the inbox root. A
delivery's arrival time is its modification time, unless a directory in its path overrides it with
an ``@yyyy-MM-ddTHH_mm_ss`` suffix.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    element_at,
    floor,
    get,
    greatest,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    split,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

from shiftbook.functions.values import decode_uri_path
from shiftbook.operators.frames import shuffle_partitions
from shiftbook.operators.ordered import sum_before
from shiftbook.sources.locations import Location, literal_path
from shiftbook.sources.scratch import materialize

SEPARATOR = ";"
LINE_END = "\r\n"
COMPLETION_MARKER = "_SUCCESS"

# Maximum number of lines in each part of a restored file.
MAX_LINES_PER_PART = 1_000_000

# By default, the streaming file source ignores files over a week older than the newest file.
MAX_FILE_AGE = "36500d"

# Without an explicit lineSep, the reader would also treat a lone CR as a line terminator.
_TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
# Disable the checksum files Hadoop writes on local disks, since real deliveries don't have them.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_FILE_METADATA_COLUMNS = ("path", "split", "modified_at")
_HIDDEN_NAME_PATTERN = re.compile(r"\.|_[^=]*\Z")


class Delivery(NamedTuple):
    """An inbox entry. ``obstacle`` and ``reason`` are set if it cannot be read yet."""

    file_id: str
    obstacle: str | None = None
    reason: str | None = None


def require_inbox(spark: SparkSession, inbox: str) -> None:
    """Raise ``FileNotFoundError`` if the inbox path does not exist."""
    if not Location(spark, inbox).exists():
        raise FileNotFoundError(f"There is no file or folder {inbox}.")


def list_deliveries(spark: SparkSession, inbox: str) -> list[Delivery]:
    """List the deliveries in ``inbox`` (a directory or a single file), sorted by name.

    A directory without a completion marker is ``incomplete``. A delivery is ``hidden`` if Spark
    would skip any of its lines, as it does for names starting with a dot or an underscore. Empty
    hidden files are ignored. The result is never larger than Spark's own file index for the scan.
    """
    require_inbox(spark, inbox)
    folder = Location(spark, inbox)
    names = folder.names()
    if folder.is_folder():
        hidden_candidates = folder.matches("{[._]*,*/[._]*,*/*/[._]*}")
    else:
        hidden_candidates = dict.fromkeys(names, False)

    def has_marker(name: str) -> bool:
        has_job_marker = "=" in name and COMPLETION_MARKER in hidden_candidates
        return has_job_marker or f"{name}/{COMPLETION_MARKER}" in hidden_candidates

    deliveries = {
        name: Delivery(name) for name in names if not _HIDDEN_NAME_PATTERN.match(name)
    }
    for name in folder.folder_names(
        lambda name: name in deliveries and not has_marker(name)
    ):
        deliveries[name] = Delivery(
            name, "incomplete", f"it has no {COMPLETION_MARKER} yet"
        )
    for path, is_empty in hidden_candidates.items():
        name, basename = path.partition("/")[0], path.rpartition("/")[2]
        if (
            _HIDDEN_NAME_PATTERN.match(basename)
            and not is_empty
            and basename != COMPLETION_MARKER
        ):
            deliveries[name] = Delivery(name, "hidden", f"Spark skips the name {path}")
    return sorted(deliveries.values())


def list_multipart_deliveries(spark: SparkSession, inbox: str) -> list[Delivery]:
    """List deliveries that need their own completion marker, which :func:`watch_files` skips."""
    if not (names := Location(spark, inbox).folder_names(lambda name: "=" not in name)):
        return []
    return [
        delivery
        for delivery in list_deliveries(spark, inbox)
        if delivery.file_id in names
    ]


def deliveries_to_dataframe(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Convert a list of deliveries to a DataFrame."""
    schema = pa.schema([(name, pa.string()) for name in Delivery._fields])
    return spark.createDataFrame(
        pa.Table.from_pylist([*map(Delivery._asdict, deliveries)], schema)
    )


def read_lines(
    spark: SparkSession,
    inbox: str,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
    deliveries: Sequence[Delivery] | None = None,
) -> DataFrame:
    """Read numbered lines from all of ``inbox``, or only from the readable ``deliveries`` if given.

    Completion markers of ``deliveries`` were checked before their parts are listed here, so no part
    can be missed. ``parse`` is applied once, before the lines are materialized for numbering.
    """
    return number_lines(parse(read_text(spark, inbox, deliveries)), inbox)


def read_text(
    spark: SparkSession, inbox: str, deliveries: Sequence[Delivery] | None = None
) -> DataFrame:
    """Read the raw lines and file metadata that :func:`read_lines` parses and numbers."""
    require_inbox(spark, inbox)
    paths = [inbox]
    if deliveries is not None:
        is_folder = Location(spark, inbox).is_folder()
        names = [delivery.file_id for delivery in deliveries if not delivery.obstacle]
        paths = [f"{inbox}/{name}" if is_folder else inbox for name in names]
    reader = spark.read.schema("value string").options(**_TEXT_OPTIONS)
    return _with_file_metadata(reader.text([*map(literal_path, paths)]))


def watch_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream raw lines from new deliveries, excluding directories that need their own marker.

    Pass each micro-batch to :func:`number_lines`.
    """
    uri = col("_metadata.file_path")
    folder = Location(spark, inbox)
    is_single_file = size(_path_segments(uri)) <= folder.depth() + 1
    df = spark.readStream.options(**_TEXT_OPTIONS, maxFileAge=MAX_FILE_AGE).text(inbox)
    return _with_file_metadata(
        df.filter(is_single_file | _delivery_name(uri, folder).contains("="))
    )


def number_lines(df: DataFrame, inbox: str) -> DataFrame:
    """Add ``file_id`` (the delivery name), ``line_no`` and ``received_at`` to scanned lines.

    Large files are read in parallel, with each split scanned sequentially. A line's number is its
    position in its split plus the line count of all preceding splits, so files are never sorted or
    collected. Part files are treated as one file in name order, keeping only the first header.
    """
    scanned = materialize(
        df.withColumns(
            {
                "position": monotonically_increasing_id(),
                "origin": xxhash64("path", "split"),
            }
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("path", "split")
    repeats_header = ((col("split") == 0) & (row_number().over(file_window) > 1)).cast(
        "int"
    )
    splits = (
        scanned.groupBy("origin", "path", "split", "modified_at")
        .agg(F.min("position").alias("first"), count("*").alias("lines"))
        .withColumn(
            "file_id", _delivery_name(col("path"), Location(df.sparkSession, inbox))
        )
        .withColumns(
            {
                "first": col("first") + repeats_header,
                "lines": col("lines") - repeats_header,
            }
        )
        .withColumn("received_at", _arrival_time(col("path"), col("modified_at")))
        .withColumn("lines_before", F.sum("lines").over(file_window) - col("lines"))
    )
    split_line_no = col("position") - col("first") + 1
    # The hash join key avoids carrying a path per line. Unique positions make collisions harmless.
    return (
        scanned.join(materialize(splits.drop(*_FILE_METADATA_COLUMNS)), "origin")
        .filter(split_line_no.between(1, col("lines")))
        .withColumn("line_no", col("lines_before") + split_line_no)
        .select(
            "file_id",
            "line_no",
            "received_at",
            *df.drop(*_FILE_METADATA_COLUMNS).columns,
        )
    )


def write_lines(lines: DataFrame, header: str, output_dir: str) -> None:
    """Write a single column of non-empty lines to a new directory, with a header in each file."""
    # The CSV writer is used only for its header support. Lines never contain a CR, so this
    # separator never triggers quoting.
    lines.toDF(header).write.options(
        header=True,
        sep="\r\r",
        lineSep=LINE_END,
        escapeQuotes=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(output_dir)


def restore_files(
    lines: DataFrame,
    inbox: str,
    longest_part: int = MAX_LINES_PER_PART,
    stamped: bool = False,
    folders: Sequence[str] = (),
) -> None:
    """Restore archived deliveries to an inbox, using names that sort in ``file_id`` order.

    Large files are split into parts so they can be written in parallel. The first part keeps the
    original header and the others get an empty one. If ``stamped`` is set, part names include the
    arrival time. ``folders`` lists partition columns; each ``column=value`` is a separate inbox.
    """
    part_index = floor(greatest("line_no", lit(0)) / longest_part)
    partition_cols = [*folders, "file", "part"]
    is_data_line = col("line_no") != 1
    parts = lines.withColumns(
        {
            "file": _sortable_name(col("file_id")),
            "part": _sortable_name(part_index),
            "place": when(is_data_line, col("line_no")),
        }
    ).repartition(shuffle_partitions(lines), *partition_cols)
    part_window = Window.partitionBy(*partition_cols).orderBy("place")
    lacks_header = is_data_line & (row_number().over(part_window) == 1)
    columns = {
        "raw_line": concat(when(lacks_header, LINE_END).otherwise(""), "raw_line")
    }
    if stamped:
        full_window = part_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        arrival_time = F.max("received_at").over(full_window).cast("string")
        columns["part"] = concat_ws("@", "part", translate(arrival_time, " :", "T_"))
    (
        parts.withColumns(columns)
        .sortWithinPartitions(*partition_cols, "place")
        .select(*partition_cols, "raw_line")
        .write.mode("append")
        .options(**_NO_CHECKSUM_OPTIONS)
        .partitionBy(*partition_cols)
        .text(inbox, lineSep=LINE_END)
    )


def archived_file_id(name: Column | str) -> Column:
    """Decode the archived ``file_id`` from the name of a restored delivery."""
    hex_digits = substring_index(name, "=", -1)
    return conv(hex_digits, 16, -10).cast("long").bitwiseXOR(lit(-(2**63)))


def restore_archived_positions(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Map rows from restored files back to the ``file_id`` and ``line_no`` archived in ``lines``.

    Line numbers change only for files with gaps in their archived numbering.
    """
    body = lines.filter(col("line_no") != 1).select(
        "file_id", col("line_no").alias("archived")
    )
    has_gaps = (F.min("archived") != 2) | (F.max("archived") != count("*") + 1)
    gaps_df = materialize(
        body.groupBy("file_id").agg(has_gaps.alias("has_gaps")).filter("has_gaps")
    )
    df = df.withColumn("file_id", archived_file_id("file_id"))
    if gaps_df.isEmpty():
        return df
    ranked = sum_before(
        body.join(gaps_df, "file_id"), ["file_id"], ["archived"], lit(1), "rank"
    )
    return (
        df.join(
            ranked.withColumn("line_no", col("rank") + 2),
            ["file_id", "line_no"],
            "left",
        )
        .withColumn("line_no", coalesce("archived", "line_no"))
        .select(*df.columns)
    )


def _sortable_name(number: Column) -> Column:
    """Encode a signed long as 16 hex digits, flipping the sign bit to preserve sort order."""
    return lpad(F.hex(number.bitwiseXOR(lit(-(2**63)))), 16, "0")


def _with_file_metadata(df: DataFrame) -> DataFrame:
    raw_bytes = col("value").cast("binary")
    without_cr = substring(raw_bytes, 1, length(raw_bytes) - 1).cast("string")
    line = when(col("value").endswith("\r"), without_cr).otherwise(col("value"))
    return df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_modification_time").alias("modified_at"),
        line.alias("raw_line"),
    )


def _arrival_time(uri: Column, modified_at: Column) -> Column:
    suffix = regexp_extract(uri, r"@([0-9-]{10}T[0-9_.]+)/", 1)
    path_timestamp = translate(suffix, "_", ":").try_cast("timestamp_ntz")
    return coalesce(path_timestamp, modified_at.cast("timestamp_ntz"))


def _path_segments(uri: Column) -> Column:
    return split(regexp_replace(uri, r"\A[^/]*(?://[^/]*)?/", ""), "/")


def _delivery_name(uri: Column, inbox: Location) -> Column:
    segments = _path_segments(uri)
    return decode_uri_path(
        coalesce(get(segments, inbox.depth()), element_at(segments, -1))
    )
