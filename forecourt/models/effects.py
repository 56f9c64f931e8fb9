"""Brand and model effects, with shrinkage for rare categories and fallbacks for unseen ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import Lookup
from forecourt.schema import MODEL_KEYS
from forecourt.scratch import checkpoint


class ModelEffects:
    """Per-model effects, ``sum(residual) / sum(weight)``, shrunk towards the brand effect.

    ``prior_weight`` is the weight of the parent group; brand effects are likewise shrunk towards 0.
    The effects are not collected to the driver, so they scale to any number of car models.
    """

    def __init__(
        self, rows: DataFrame, residual: Column, weight: Column, prior_weight: float
    ) -> None:
        totals = grouped_summary(
            rows, MODEL_KEYS, total=F.sum(residual), weight=F.sum(weight)
        )
        totals = checkpoint(totals)

        brand_effect = F.sum("total") / (F.sum("weight") + prior_weight)
        self._brands = Lookup(
            grouped_summary(totals, ["brand"], _of_brand=brand_effect), ["brand"]
        )

        model_effect = (F.col("total") + prior_weight * F.col("_of_brand")) / (
            F.col("weight") + prior_weight
        )
        models = self._brands.join(totals).select(
            *MODEL_KEYS, model_effect.alias("_of_model")
        )
        self._models = Lookup(models, MODEL_KEYS)

    def attach(self, listings: DataFrame, output_col: str) -> DataFrame:
        """Add the model effect as ``output_col``, falling back to the brand effect, then 0."""
        joined = self._models.join(self._brands.join(listings))
        effect = F.coalesce("_of_model", "_of_brand", F.lit(0.0))
        return joined.withColumn(output_col, effect).drop("_of_model", "_of_brand")
