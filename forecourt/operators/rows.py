"""Row-level projections and filters."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with nulls in ``columns``. Unlike ``dropna``, this pushes down to the Parquet scan."""
    for column in columns:
        df = df.filter(F.isnotnull(column))
    return df


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Return a generator expression that expands each input row into ``rows`` of columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive expressions in a generator expression so each is evaluated once per row.

    Spark pushes a filter below a plain projection by inlining the projected expression into every
    comparison. It does not push filters below a generator, which avoids the repeated evaluation.
    """
    return explode_rows(columns)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals without starting Python workers."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    typed_structs = structs.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(F.inline(typed_structs))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
