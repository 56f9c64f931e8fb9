"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures.

The corpus is added to a ``LineIndex`` in batches of descending ids, so each line's owner is the
largest document id containing it. Occurrences in any other document are duplicates. Only built-in
Spark functions are used.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import (
    ROW_KEY,
    row_key,
    text_or_empty,
    join_document_results,
)
from forecourt.llm.line_index import LineIndex
from forecourt.llm.words import WHITE_SPACE, lower_ascii
from forecourt.operators.skew import with_group_totals
from forecourt.scratch import create_scratch_dir, checkpoint_to_parquet

_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1


def deduplicate_lines(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 3,
    index: LineIndex | None = None,
    *,
    with_counts: bool = True,
) -> DataFrame:
    """Remove ``text`` lines found in at least ``min_documents`` documents, except from their owner.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lower-casing
    A-Z; normalised lines shorter than ``min_length`` characters are always kept. The owner keeps
    all of its occurrences. ``with_counts`` adds ``n_lines`` (before removal) and ``n_dropped``. The
    number of ``batches`` does not affect the result.

    Null or empty text counts as one empty line and is left unchanged. Rows that share an id count
    as one document. All rows with a null id also count as one, which ranks below every other id.

    Pass a persistent ``index`` to deduplicate incrementally across loads. Lines already in the
    index keep their owner, which counts towards ``min_documents``.
    """
    if min_documents < 2 or batches < 1:
        raise ValueError("min_documents must be at least 2, and batches at least 1")
    spark = documents.sparkSession
    index = index or LineIndex(spark, create_scratch_dir(spark, "line-index"), fanout=2)
    lines = checkpoint_to_parquet(_hash_lines(documents, min_length))
    for min_id, max_id in _descending_id_ranges(lines, batches):
        index.add(lines.filter(F.col("doc_id").between(min_id, max_id)))

    owners = index.entries().withColumnRenamed("owner", "doc_id")
    duplicates = checkpoint_to_parquet(
        lines.join(owners, ["line_hash", "doc_id"], "anti")
    )
    is_common = F.count_distinct("doc_id") + 1 >= min_documents
    lines_to_drop = with_group_totals(duplicates, ["line_hash"], having=is_common)
    lines_to_drop = checkpoint_to_parquet(
        lines_to_drop.groupBy(ROW_KEY).agg(F.collect_set("line_no").alias("lines"))
    )
    return join_document_results(
        documents,
        lines_to_drop,
        _remove_lines_with_counts if with_counts else _remove_lines,
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST_ID)).alias("doc_id")
    keyed = documents.select(
        doc_id, row_key(), F.split(text_or_empty(), "\n").alias("lines")
    )
    lines = keyed.select(
        "doc_id", ROW_KEY, F.posexplode_outer("lines").alias("line_no", "line")
    )
    line = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(F.substring(F.sha2(lower_ascii(line), 256), 1, 32)).alias(
        "line_hash"
    )
    return lines.filter(F.length(line) >= min_length).select(
        "doc_id", ROW_KEY, "line_no", line_hash
    )


def _descending_id_ranges(lines: DataFrame, batches: int) -> list[tuple[int, int]]:
    """Split the full id space into descending inclusive ranges with roughly equal line counts."""
    fractions = [batch / batches for batch in range(batches)]
    quantiles = lines.agg(F.percentile_approx("doc_id", fractions)).first()[0] or []
    boundaries = sorted({_LOWEST_ID, *quantiles[1:], _HIGHEST_ID + 1}, reverse=True)
    return [(lower, upper - 1) for upper, lower in pairwise(boundaries)]


def _remove_lines(dropped: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: F.get(lines, i)), "\n"
        )

    # Bind the array as a lambda argument so the text is split once, not once per remaining line.
    cleaned_text = F.transform(
        F.array(F.split(text_or_empty(), "\n")), join_remaining_lines
    )[0]
    return {"text": F.when(dropped.isNull(), F.col("text")).otherwise(cleaned_text)}


def _remove_lines_with_counts(dropped: Column) -> dict[str, Column]:
    return _remove_lines(dropped) | {
        "n_lines": F.size(F.split(text_or_empty(), "\n")).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
    }
