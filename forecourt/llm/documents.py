"""Add result columns to a DataFrame of documents while preserving its other columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.rows import unused_column_name

ROW_KEY = "row_key"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a join key from id and text hash, so that null or duplicate ids cannot mix up texts."""
    fields = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        text_or_empty()
    ).alias("text_hash")
    return F.struct(*fields).alias(ROW_KEY)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a corpus-sized input, so the plan is the same at any scale."""
    return df.hint("merge")


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add an expensive struct's fields as columns, evaluating it once even if filters follow."""
    temp_col = unused_column_name(df, "_record")
    df = df.withColumn(temp_col, F.explode(F.array(struct_expr)))
    fields = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    derive_cols: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join per-document results and add the columns that ``derive_cols`` builds from them.

    ``results`` has two columns: a unique ``row_key`` and the result. Unmatched documents get a null
    result.
    """
    left_key, right_key, result_col = (
        unused_column_name(documents, name) for name in ("_key", "_of", "_finding")
    )
    keyed_df = documents.withColumn(left_key, row_key())
    results = disable_broadcast(results.toDF(right_key, result_col))
    joined_df = keyed_df.join(results, F.col(left_key) == F.col(right_key), "left")
    return joined_df.withColumns(dict(derive_cols(F.col(result_col)))).drop(
        left_key, right_key, result_col
    )


def exclude_by_row_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` is in the single-column DataFrame ``keys``."""
    key_col = unused_column_name(documents, "_key")
    return documents.join(
        disable_broadcast(keys.toDF(key_col)), row_key() == F.col(key_col), "anti"
    )
