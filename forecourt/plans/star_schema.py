"""The reporting star schema: an opportunity fact table with model and mileage dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import underpriced_count
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.checks import require_referential_integrity
from forecourt.plans.warehouse import Warehouse
from forecourt.schema import MODEL_KEYS
from forecourt.sources.tables import StagedVersion

FACT_TABLE = "fact_opportunity"

# Dimension name -> foreign key in the fact table. Dimension tables are named dim_<dimension>.
DIMENSION_KEYS = {"brand_model": "brand_model_key", "mileage_band": "mileage_band"}


def brand_model_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per display key, using the lowest (brand, model) pair on a key collision."""
    pairs = facts.select("brand_model_key", *MODEL_KEYS).distinct()
    deduplicated = grouped_summary(
        pairs, ["brand_model_key"], pair=F.min(F.struct(*MODEL_KEYS))
    )
    return deduplicated.select("brand_model_key", "pair.*")


def mileage_band_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per mileage band in ``facts``, with its sort order for charts."""
    return facts.select(
        "mileage_band", F.col("mileage_band_sort").alias("sort_order")
    ).distinct()


def stage_dimensions(
    facts: DataFrame, warehouse: Warehouse
) -> dict[str, StagedVersion]:
    """Stage both dimensions, failing unless every fact row matches exactly one row in each."""
    builders = {
        "brand_model": brand_model_dimension,
        "mileage_band": mileage_band_dimension,
    }
    staged = {}
    for dimension, key in DIMENSION_KEYS.items():
        table_name = f"dim_{dimension}"
        staged[table_name] = warehouse.draft(
            table_name, builders[dimension](facts), [key]
        )
        require_referential_integrity(facts, staged[table_name].rows, key)
    return staged


def publish_star_schema(opportunities: DataFrame, warehouse: Warehouse) -> None:
    """Publish the fact and dimension tables once all three are staged and validated."""
    staged_facts = warehouse.draft(FACT_TABLE, opportunities, ["listing_id"])
    warehouse.publish(
        stage_dimensions(staged_facts.rows, warehouse) | {FACT_TABLE: staged_facts}
    )


def describe_star_schema(warehouse: Warehouse) -> DataFrame:
    """List every stored dimension member with its total and underpriced fact row counts."""
    facts = warehouse.table(FACT_TABLE).read()

    def describe(dimension: str) -> DataFrame:
        key = DIMENSION_KEYS[dimension]
        fact_counts = facts.groupBy(key).agg(
            F.count("*").alias("fact_rows"), underpriced_count()
        )
        members = warehouse.table(f"dim_{dimension}").read().join(fact_counts, key)
        return members.withColumns(
            {"dimension": F.lit(dimension), "member_key": F.col(key)}
        )

    dims = describe("brand_model").unionByName(
        describe("mileage_band"), allowMissingColumns=True
    )
    return dims.select(
        "dimension",
        "member_key",
        *MODEL_KEYS,
        "sort_order",
        "fact_rows",
        "underpriced_count",
    )
