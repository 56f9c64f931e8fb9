"""Read and write standard CSV files whose quoted fields may contain line breaks.

Spark's built-in reader processes such a file in a single task and alters line endings inside values.
This module reads files in parallel blocks and only shuffles lines together for multiline records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.scratch import checkpoint
from forecourt.sources.csv_lines import FIELD_PATTERN, read_text_lines
from forecourt.sources.tables import VersionedFolder

_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN})*+"(?:[^"]++|"")*+\z'
_BLOCK_LINES = 100_000
_BLOCK_KEYS = ("file_id", "block")


class CsvExport(VersionedFolder):
    """A folder of RFC 4180 files, replaced on each export. External tools read ``live_paths``."""

    def replace(self, rows: DataFrame) -> str:
        """Export ``rows`` as UTF-8 CSV files, each with a header, and return the output folder."""
        folder_name = self.new_folder_name(self.next_version())
        rows.write.csv(
            f"{self.location}/{folder_name}",
            header=True,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        self.publish(folder_name)
        return f"{self.location}/{folder_name}"


def read_csv_records(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read files like ``read_text_lines``, but with one complete CSV record per ``line_text``.

    ``line_no`` refers to the record's first line. If a quote is not closed properly, all lines up to
    the next quote are merged and reported as a single malformed record.
    """
    line_text = F.col("line_text")
    lines_df = read_text_lines(spark, path, encoding, separator="\n").withColumns(
        {
            "block": F.floor(F.col("line_no") / _BLOCK_LINES),
            "from_outside": line_text.rlike(_UNCLOSED_QUOTE_PATTERN),
            "from_inside": F.concat(F.lit('"'), line_text).rlike(
                _UNCLOSED_QUOTE_PATTERN
            ),
        }
    )
    lines_df = checkpoint(_with_quote_state(lines_df))
    is_single_line = ~F.col("starts_inside") & ~F.col("from_outside")
    single_line_df = lines_df.filter(is_single_line).select(
        "file_id", "line_no", "line_text"
    )
    records_df = single_line_df.unionByName(
        _merge_multiline_records(lines_df.filter(~is_single_line))
    )
    return records_df.withColumn("line_text", F.regexp_replace(line_text, r"\r\z", ""))


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add a ``starts_inside`` column that flags lines starting inside a quoted field.

    Quote state is propagated across blocks first, then across the lines of each block.
    ``from_outside`` and ``from_inside`` indicate whether a line ends inside quotes when it starts
    outside or inside them, respectively.
    """
    block_window = _cumulative_window(_BLOCK_KEYS, "line_no", Window.currentRow)
    start_states = {"from_outside": F.lit(False), "from_inside": F.lit(True)}
    end_states_df = lines_df.withColumns(
        {
            name: _ends_inside_quotes(block_window, state)
            for name, state in start_states.items()
        }
    )
    blocks_df = grouped_summary(
        end_states_df,
        _BLOCK_KEYS,
        **{name: F.max_by(name, "line_no") for name in start_states},
    )
    entry_state = _ends_inside_quotes(
        _cumulative_window(["file_id"], "block", -1), F.lit(False)
    ).alias("entry")
    joined_df = lookup_join(
        lines_df, blocks_df.select(*_BLOCK_KEYS, entry_state), _BLOCK_KEYS
    )
    starts_inside = _ends_inside_quotes(
        _cumulative_window(_BLOCK_KEYS, "line_no", -1), F.col("entry")
    )
    return joined_df.withColumn("starts_inside", starts_inside)


def _ends_inside_quotes(rows: WindowSpec, starts_inside: Column) -> Column:
    """Return a boolean column indicating whether the window frame ``rows`` ends inside quotes.

    Each row preserves the quote state, toggles it, or resets it to a fixed value. The result is the
    parity of the toggles since the last reset, or since ``starts_inside`` if there was no reset.
    """
    opens_quote = F.col("from_outside").cast("int")
    preceding_rows = rows.rowsBetween(Window.unboundedPreceding, -1)
    toggles, prior_toggles = (
        F.coalesce(F.sum(opens_quote).over(window), F.lit(0))
        for window in (rows, preceding_rows)
    )
    resets_state = F.col("from_outside") == F.col("from_inside")
    toggles_before_reset = F.max(F.when(resets_state, prior_toggles)).over(rows)
    return (
        F.coalesce(toggles - toggles_before_reset, toggles + starts_inside.cast("int"))
        % 2
        == 1
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Append each line that starts inside quotes to the nearest preceding line that does not."""
    lines_df = lines_df.withColumn(
        "first", F.when(~F.col("starts_inside"), F.col("line_no"))
    )
    blocks_df = grouped_summary(lines_df, _BLOCK_KEYS, first=F.max("first"))
    prior_record_start = (
        F.max("first")
        .over(_cumulative_window(["file_id"], "block", -1))
        .alias("carried")
    )
    record_start = F.coalesce(
        F.max("first").over(
            _cumulative_window(_BLOCK_KEYS, "line_no", Window.currentRow)
        ),
        "carried",
    )
    lines_df = lookup_join(
        lines_df, blocks_df.select(*_BLOCK_KEYS, prior_record_start), _BLOCK_KEYS
    ).withColumn("first", record_start)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    records_df = grouped_summary(
        lines_df, ["file_id", "first"], line_text=F.array_join(sorted_lines, "\n")
    )
    return records_df.withColumnRenamed("first", "line_no")


def _cumulative_window(
    keys: Sequence[str], order_by: str, frame_end: int
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
