"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's hash is
mapped to a uniform value, and the inverse Poisson CDF at that rate gives its number of copies.
Rates below 1 downsample a source and rates above 1 upsample it. Sampling is independent of other
documents and of partitioning, so task retries produce the same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import text_or_empty
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import unused_column_name
from forecourt.scratch import checkpoint

_COPIES_PER_ROW = 256


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and sampling ``rate`` for each ``source``.

    ``weights`` need not sum to 1, and omitted sources get zero weight. By default, a source's weight
    is its size to the power 1 / ``temperature``, which upweights small sources. The target output
    size is ``epochs`` times the input size. ``size`` measures each document and defaults to its
    character count. Null is treated as a regular source. Absent or zero-size sources have a rate
    of 0, and their weight is redistributed among the others.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive; epochs and weights finite and not negative"
        )
    size = F.length(text_or_empty()) if size is None else F.coalesce(size, F.lit(0))
    sources = documents.groupBy(F.col("source").cast("string").alias("source"))
    sources = checkpoint(sources.agg(F.sum(size).alias("size")))

    weight = (
        F.pow("size", 1 / temperature) if weights is None else _source_weight(weights)
    )
    weight = F.when(F.col("size") > 0, weight).otherwise(0.0)
    total_size, total_weight = sources.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    rate = F.try_divide(share * epochs * (total_size or 0), F.col("size"))
    return sources.withColumns(
        {"target_share": share, "rate": F.coalesce(rate, F.lit(0.0))}
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the rows globally.

    ``rates`` has one ``source`` and ``rate`` row per source, as from ``compute_sampling_rates``;
    documents from other sources are dropped. Adds a one-based ``copy_no`` and a ``shuffle_key`` in
    [0, 1) that orders rows within and across partitions. Sampling depends on ``seed``, id, source
    and text, any of which may be null, so duplicate rows are sampled identically.
    """
    source_col, rate_col, hash_col, copies_col, start_col = (
        unused_column_name(documents, name)
        for name in ("_source", "_rate", "_draw", "_copies", "_start")
    )
    rates = rates.select(
        F.col("source").cast("string").alias(source_col), F.col("rate").alias(rate_col)
    )
    keyed = documents.withColumn(source_col, F.col("source").cast("string"))
    sampled = (
        lookup_join(keyed, rates, [source_col], "inner", nulls_match=True)
        .withColumn(
            hash_col,
            F.xxhash64(
                F.lit(seed), F.col("doc_id").cast("long"), source_col, text_or_empty()
            ),
        )
        .withColumn(
            copies_col,
            poisson_quantile(_hash_to_uniform(F.col(hash_col)), F.col(rate_col)),
        )
    )

    # Spread heavily replicated documents across tasks in chunks of a few hundred copies.
    chunk_starts = F.sequence(F.lit(1), F.col(copies_col), F.lit(_COPIES_PER_ROW))
    sampled = sampled.withColumn(
        start_col, F.explode(F.when(F.col(copies_col) > 0, chunk_starts))
    )
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not rates.filter(F.col(rate_col) > _COPIES_PER_ROW).isEmpty():
        sampled = sampled.repartition(n_partitions, hash_col, start_col)
    copy_numbers = F.sequence(
        start_col, F.least(F.col(start_col) + _COPIES_PER_ROW - 1, copies_col)
    )
    mixed = sampled.withColumn("copy_no", F.explode(copy_numbers))
    mixed = mixed.withColumn(
        "shuffle_key", _hash_to_uniform(F.xxhash64(hash_col, "copy_no"))
    )

    # Keys are uniform, so equal-width range partitions give a global sort without a sampling pass.
    partition_id = F.floor(F.col("shuffle_key") * n_partitions).cast("int")
    mixed = mixed.drop(
        source_col, rate_col, hash_col, copies_col, start_col
    ).repartitionById(n_partitions, partition_id)
    return mixed.sortWithinPartitions("shuffle_key")


def poisson_quantile(uniform: Column, rate: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``uniform``.

    Terms are computed in log space to avoid underflow at large rates. The tail probability beyond
    the last count evaluated is negligible at double precision.
    """

    def make_state(count: Column, log_pmf: Column, cdf: Column) -> Column:
        return F.struct(
            count.alias("count"), log_pmf.alias("log_term"), cdf.alias("below")
        )

    def update_state(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_term"])
        quantile = F.when(cdf <= uniform, count).otherwise(acc["count"])
        return make_state(quantile, acc["log_term"] + F.log(rate / count), cdf)

    counts = F.sequence(F.lit(1).cast("long"), F.ceil(rate + 9 * F.sqrt(rate) + 12))
    initial_state = make_state(F.lit(0).cast("long"), -rate.cast("double"), F.lit(0.0))
    return F.when(
        rate > 0, F.aggregate(counts, initial_state, update_state)["count"]
    ).otherwise(0)


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    for source, value in weights.items():
        weight = weight.when(F.col("source") == source, float(value))
    return weight.otherwise(0.0)
