"""Read CSV files that may have different headers and contain malformed lines.

Spark's CSV reader applies one header to all files and silently repairs invalid quoting. This module
treats each line as one record, parses it against its file's header, and either loads it or marks it
as malformed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.labels import ascii_lower, first_match
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import evaluate_once
from forecourt.scratch import checkpoint

# Possible values of line_status.
HEADER = "header"
SKIPPED = "skipped"
MALFORMED = "malformed"
LOADED = "loaded"

# Matches a field and its trailing comma. The field is either quoted, with inner quotes doubled,
# or does not start with a quote.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def read_text_lines(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    separator: str | None = None,
) -> DataFrame:
    """Read text files as ``file_id`` (a hash of the path), ``line_no`` and ``line_text``.

    Large files are read in parallel blocks, with line numbers derived from per-block line counts.
    ``encoding`` must be a superset of ASCII, such as UTF-8 or ISO-8859-1. Without a ``separator``,
    lines end at LF, CR or CRLF.
    """
    text = F.make_valid_utf8("value")
    if encoding.upper() != "UTF-8":
        text = F.decode(F.col("value").cast("binary"), encoding)
    lines = checkpoint(
        spark.read.text(path, lineSep=separator).select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            text.alias("line_text"),
        )
    )
    blocks = grouped_summary(
        lines, ["file_id", "block"], size=F.count("*"), last=F.max("serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = blocks.select(
        "file_id", "block", (last_line_no - F.col("last")).alias("shift")
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lookup_join(lines, offsets, ["file_id", "block"]).select(
        "file_id", line_no, "line_text"
    )


def parse_csv_lines(
    lines: DataFrame, columns: Sequence[str], *, skip_headers: bool = True
) -> DataFrame:
    """Parse each line, adding ``line_status``, its file's ``missing_columns``, and ``columns``.

    A file's lowest-numbered line is its header. Null and empty lines are skipped, as are repeated
    headers if ``skip_headers`` is true. A line is malformed if it or its header has invalid
    quoting, or if their field counts differ. ``columns`` are lowercase names, matched ignoring
    ASCII case and surrounding spaces. Values are null if the field is empty or missing, or the line
    is not loaded.
    """
    text = F.col("line_text")
    status = first_match(
        [
            (F.col("line_no") == F.col("header_no"), HEADER),
            (text.isNull() | (text == ""), SKIPPED),
            (F.lit(skip_headers) & (text == F.col("header")), SKIPPED),
            (F.array_size("fields") == F.col("field_count"), LOADED),
        ],
        MALFORMED,
    )

    def extract_field(index: int) -> Column:
        field = F.get("fields", F.col("positions")[index] - 1)
        return F.nullif(field, F.lit(""))

    return (
        lookup_join(lines, _parse_headers(lines, columns), ["file_id"])
        .select("*", evaluate_once({"fields": _split_fields(text)}))
        .withColumn("line_status", status)
        .withColumn("fields", F.when(F.col("line_status") == LOADED, F.col("fields")))
        .select(
            *lines.columns,
            "line_status",
            "missing_columns",
            *(extract_field(index).alias(name) for index, name in enumerate(columns)),
        )
    )


def _parse_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's header and the 1-based position of each column (0 if missing)."""
    headers = grouped_summary(
        lines,
        ["file_id"],
        header_no=F.min("line_no"),
        header=F.min_by("line_text", "line_no"),
    )
    fields = _split_fields(F.col("header"))
    names = F.transform(fields, lambda field: ascii_lower(F.trim(field)))
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: F.coalesce(F.array_position("names", name).cast("int"), F.lit(0)),
    )
    missing_count = F.size(F.filter("positions", lambda position: position == 0))
    return (
        headers.withColumn("names", names)
        .withColumns({"field_count": F.array_size("names"), "positions": positions})
        .withColumn("missing_columns", missing_count)
        .drop("names")
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, returning null if it is empty or has invalid quoting."""
    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(FIELD_PATTERN), 1)
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(
            terminated.rlike(rf"\A(?:{FIELD_PATTERN})*+\z"),
            F.transform(fields, _unquote),
        )
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
