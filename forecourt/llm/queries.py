"""Predefined corpus jobs, each taking a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``labels`` (doc_id, toxic) and ``pages`` (page_id, url, html). Jobs that rewrite text return
a digest per document so runs are cheap to compare; the underlying operators return the full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_benchmark_matches, count_matched_words
from forecourt.llm.deobfuscation import fit_restorer
from forecourt.llm.documents import text_or_empty
from forecourt.llm.extraction import extract_main_text
from forecourt.llm.jaccard import near_duplicate_groups
from forecourt.llm.languages import identify_languages, fit_language_model
from forecourt.llm.license_templates import BASE_PHRASES
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.lines import deduplicate_lines
from forecourt.llm.mixing import mix_sources, compute_sampling_rates
from forecourt.llm.quality import (
    BASE_METRICS,
    fit_bands,
    apply_quality_rules,
    compute_quality_metrics,
)
from forecourt.llm.shingles import Similarity
from forecourt.llm.substrings import remove_repeated_spans
from forecourt.llm.toxicity import fit_toxicity_model, score_toxicity
from forecourt.llm.vocabularies import Fertility
from forecourt.scratch import checkpoint_to_parquet
from forecourt.sources.inputs import scan_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, in matches of ten or more words."""
    benchmark = scan_table(spark, data_dir, "benchmark")
    matches_df = find_benchmark_matches(
        _read_documents(spark, data_dir), benchmark, window=10
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return matches_df.select(
        "doc_id",
        "n_words",
        count_matched_words(F.col("matches")).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        _sha256(F.array_join(item_ids, ",")).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def tokeniser_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and the fertility bands for its language."""
    documents = _read_documents(spark, data_dir).select("doc_id", "lang", "text")
    metrics_df = checkpoint_to_parquet(compute_quality_metrics(documents).drop("text"))
    return apply_quality_rules(metrics_df, fit_bands(metrics_df)).select(
        "doc_id",
        *BASE_METRICS,
        "base_failed",
        "kept",
        "rejection",
        "script",
        *Fertility._fields
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 3-word shingles have a Jaccard similarity of 0.9 or more."""
    similarity = Similarity(shingle_words=3, threshold=0.9)
    return near_duplicate_groups(_read_documents(spark, data_dir), similarity)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(scan_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes, and locate the base phrases."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    matches = F.col("licenses")
    base_matches = F.filter(matches, lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents and predict on all of them."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    predictions_df = identify_languages(documents, model)
    shares = F.transform(
        "languages", lambda x: F.format_string("%s:%.2f", x.lang, x.share)
    )
    mixture = F.array_join(shares, ",").alias("mixture")
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", mixture)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents, keeping them in the largest id."""
    deduped_df = deduplicate_lines(
        _read_documents(spark, data_dir), min_length=20, min_documents=3
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty()).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels and score all deobfuscated documents."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    labels = (
        scan_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    model = fit_toxicity_model(documents, labels, fit_restorer(documents))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.array_join("cues", ",").alias("cues"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every span of 35 or more words that occurs more than once in the corpus."""
    deduped_df = remove_repeated_spans(_read_documents(spark, data_dir), window=35)
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    digest = _sha256(normalized_text).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    documents = _read_documents(spark, data_dir)
    return mix_sources(
        documents, compute_sampling_rates(documents, temperature=2.0, epochs=1.0)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
