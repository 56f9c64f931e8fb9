"""Entry points that run the data quality reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.datasets import load_listings, load_numbered, load_scored
from forecourt.quality import duplicates, locations, profiling, spellings, validation
from forecourt.sources.inputs import (
    read_csv_lines,
    read_postal_areas,
    read_raw_listings,
)


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count, distinct title count and numeric summary statistics."""
    return profiling.build_raw_report(read_raw_listings(spark, data_dir), "raw_profile")


def invalid_price_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings with a missing or invalid asking price."""
    return profiling.build_raw_report(
        read_raw_listings(spark, data_dir), "invalid_price_count"
    )


def invalid_year_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings with a missing or invalid registration year."""
    return profiling.build_raw_report(
        read_raw_listings(spark, data_dir), "invalid_year_count"
    )


def invalid_power_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings with missing or invalid engine power."""
    return profiling.build_raw_report(
        read_raw_listings(spark, data_dir), "invalid_power_count"
    )


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each of six categorical columns of the raw listings."""
    return profiling.build_raw_report(
        read_raw_listings(spark, data_dir), "missing_categories"
    )


def date_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings with invalid dates or a negative listing duration."""
    return profiling.build_raw_report(
        read_raw_listings(spark, data_dir), "date_issue_counts"
    )


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw profile and all violation counts in one pass over the table."""
    return profiling.raw_quality_report(read_raw_listings(spark, data_dir))


def rejection_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and clean row counts by combination of rule violations."""
    return profiling.rejection_overlap(read_raw_listings(spark, data_dir))


def label_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label for each gearbox, fuel and damage code, flagging untranslated codes."""
    return profiling.label_translations(read_raw_listings(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 21 raw columns in one scan, with approximate distinct counts."""
    return profiling.approx_column_cardinality(read_raw_listings(spark, data_dir))


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts by status and the number of missing columns for each input CSV file."""
    return profiling.csv_load_audit(read_csv_lines(spark, data_dir))


def clean_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table's row count and the ranges of its validated columns."""
    return validation.clean_validation(load_listings(spark, data_dir))


def opportunity_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare underpriced and normal listings."""
    return validation.opportunity_by_flag(load_scored(spark, data_dir))


def opportunity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall counts and averages for the opportunity table."""
    return validation.opportunity_totals(load_scored(spark, data_dir))


def underpriced_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of clean listings flagged as underpriced."""
    return validation.underpriced_share(load_scored(spark, data_dir))


def benchmark_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored listings that have no benchmark."""
    return validation.expected_benchmark_coverage(load_listings(spark, data_dir))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean listings that are duplicates on the five sort keys used to assign listing IDs."""
    return duplicates.find_duplicate_keys(load_listings(spark, data_dir))


def latest_row_per_advert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate adverts, keeping the latest row for each."""
    columns = (*duplicates.ADVERT_KEYS, "last_seen", "price", "listing_days")
    return duplicates.latest_row_per_advert(load_numbered(spark, data_dir, *columns))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand and model spelling variants that split peer groups."""
    return spellings.spelling_variants(load_listings(spark, data_dir))


def location_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate or correct each listing's coordinates using its postal area."""
    clean = load_numbered(spark, data_dir, "postal_code", "latitude", "longitude")
    return locations.location_quality(clean, read_postal_areas(spark, data_dir))
