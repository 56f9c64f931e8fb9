"""Turn raw documents into one shuffled epoch of training data.

Each stage takes a session, the previous stage's output and the data directory. Intermediate
results are checkpointed to Parquet on shared storage, so losing an executor never recomputes an
earlier stage. All stages but the last preserve their input columns.

Any column may be null and ids may be duplicated; see each operator's docstring for how it handles
this. The first stage drops null and empty texts, and the last drops texts emptied by line
deduplication. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import decontaminate
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.lines import deduplicate_lines
from forecourt.llm.mixing import mix_sources, compute_sampling_rates
from forecourt.llm.quality import drop_low_quality
from forecourt.llm.shingles import Similarity
from forecourt.scratch import checkpoint_to_parquet
from forecourt.sources.inputs import scan_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside their language's fertility bands."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that appear in three or more documents, and recompute ``n_chars``."""
    cleaned = deduplicate_lines(docs, min_length=20, min_documents=3, with_counts=False)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return decontaminate(docs, scan_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Blank documents are dropped, since they would be empty training examples.
    """
    rates = compute_sampling_rates(docs, temperature=2.0, epochs=1.0)
    return mix_sources(docs.filter(F.col("text").rlike(r"\S")), rates)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; ``shuffle_key`` defines the training order."""
    docs = scan_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
