"""Model tests: exact fits are compared with NumPy, and trained models are scored on holdout data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.models import fair_price, model_inference, queries, segments, slow_movers
from forecourt.models.holdout import is_held_out
from forecourt.models.plausibility import suspicious_listing_scores
from forecourt.plans.cleaning import clean_listings
from forecourt.sources.inputs import read_raw_listings
from tests.support import (
    make_clean_df,
    compute_expected_rows,
    make_listing,
    make_scored_df,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

HOLDOUT_DAY = 4


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_clean_table(data_dir) -> pd.DataFrame:
    clean_pdf = compute_expected_rows("clean_listings", data_dir).to_pandas()
    return clean_pdf.assign(
        log_price=np.log(clean_pdf.price.astype(float)),
        held_out=clean_pdf.date_created.dt.day % 5 == 0,
    )


@pytest.fixture(scope="module")
def sample(sample_dir):
    return load_clean_table(sample_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_regression_matches_numpy(spark, data_dir):
    listings_pdf = load_clean_table(data_dir)
    terms = {
        "intercept": np.ones(len(listings_pdf)),
        "vehicle_age": listings_pdf.vehicle_age,
        "vehicle_age_squared": listings_pdf.vehicle_age**2,
        "power_ps": listings_pdf.power_ps,
        **{
            f"mileage_band_{band}": listings_pdf.mileage_band_sort == band
            for band in (2, 3, 4)
        },
        "automatic": listings_pdf.gearbox == "Automatic",
        "diesel": listings_pdf.fuel_type == "Diesel",
        "damaged": listings_pdf.damage_status == "Damaged",
    }
    coefficients, (rss,), *_ = np.linalg.lstsq(
        pd.DataFrame(terms).astype(float), listings_pdf.log_price
    )
    r_squared = 1 - rss / len(listings_pdf) / listings_pdf.log_price.var(ddof=0)
    assert collect_tuples(queries.price_driver_regression(spark, data_dir)) == [
        (term, pytest.approx(coefficient), len(listings_pdf), pytest.approx(r_squared))
        for term, coefficient in sorted(zip(terms, coefficients, strict=True))
    ]


def test_mean_residual_is_zero_per_model_and_per_age(spark, data_dir):
    labelled_pdf = load_clean_table(data_dir).dropna(subset=["brand", "model"])
    effects_pdf = to_pandas(queries.model_age_price_effects(spark, data_dir))
    joined_pdf = labelled_pdf.merge(effects_pdf, validate="many_to_one")
    assert len(joined_pdf) == len(labelled_pdf) == effects_pdf.total_listings.sum()
    residuals = joined_pdf.log_price - np.log(joined_pdf.fitted_price)
    for group_keys in ([joined_pdf.brand, joined_pdf.model], joined_pdf.vehicle_age):
        assert residuals.groupby(group_keys).mean().abs().max() < 1e-9


def test_fair_price_error_is_less_than_half_of_median_baseline(
    spark, sample_dir, sample
):
    predictions_pdf = to_pandas(queries.fair_price_model(spark, sample_dir))
    assert sorted(predictions_pdf.listing_id) == sorted(
        sample.listing_id[sample.held_out]
    )
    log_prices = np.log(predictions_pdf.price.astype(float))
    baseline_mae = (
        (log_prices - sample.log_price[~sample.held_out].median()).abs().mean()
    )
    assert (log_prices - np.log(predictions_pdf.predicted_price)).abs().mean(
        skipna=False
    ) < 0.4 * baseline_mae


def test_slow_mover_auc_is_well_above_chance(spark, sample_dir, sample):
    scored_pdf = to_pandas(queries.slow_mover_model(spark, sample_dir))
    is_observed_holdout = sample.held_out & (sample.date_created < "2016-05-01")
    assert sorted(scored_pdf.listing_id) == sorted(
        sample.listing_id[is_observed_holdout]
    )
    assert scored_pdf.slow_probability.between(0, 1).all()
    positives, negatives = (
        scored_pdf.slow_probability[scored_pdf.is_slow == is_slow]
        for is_slow in (True, False)
    )
    assert (positives.to_numpy()[:, None] > negatives.to_numpy()).mean() > 0.72


def test_inferred_models_are_accurate_and_consistent_with_brand(
    spark, sample_dir, sample
):
    predictions_pdf = to_pandas(queries.missing_model_inference(spark, sample_dir))
    needs_prediction = sample.brand.notna() & (sample.held_out | sample.model.isna())
    assert sorted(predictions_pdf.listing_id) == sorted(
        sample.listing_id[needs_prediction]
    )
    labelled_pdf = predictions_pdf.dropna(subset="model")
    assert (labelled_pdf.model == labelled_pdf.inferred_model).mean() > 0.9

    train_pdf = sample[~sample.held_out].dropna(subset=["brand", "model"])
    assert predictions_pdf.inferred_model.notna().equals(
        predictions_pdf.brand.isin(train_pdf.brand)
    )
    predicted_pairs = (
        predictions_pdf[["brand", "inferred_model"]].dropna().itertuples(index=False)
    )
    assert set(predicted_pairs) <= set(
        train_pdf[["brand", "model"]].itertuples(index=False)
    )


def test_segments_are_compact_and_converged(spark, sample_dir, sample):
    clustered_pdf = to_pandas(queries.market_segment_clusters(spark, sample_dir))
    assert sorted(clustered_pdf.listing_id) == sorted(sample.listing_id)
    features = clustered_pdf[list(segments.FEATURE_COLUMNS)].astype(float)
    features["price"] = np.log(features.price)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clustered_pdf.segment_id).mean()
    assert list(centroids.index) == list(range(8))
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clustered_pdf.segment_id).mean() > 0.97
    assert (
        distances[clustered_pdf.index, clustered_pdf.segment_id].sum()
        < 0.3 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("prices", [[500], [500, 500], [500, 500, 9000]])
def test_clustering_handles_fewer_points_than_segments(spark, prices):
    clean_df = make_clean_df(spark, [make_listing(price=price) for price in prices])
    assignments = set(
        collect_tuples(
            segments.market_segment_clusters(clean_df), "price", "segment_id"
        )
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(prices))
    )


def test_tightly_clustered_points_leave_no_empty_segments(spark):
    prices = [*range(20_000, 21_200), *[100] * 60]
    clean_df = make_clean_df(spark, [make_listing(price=price) for price in prices])
    clustered_pdf = to_pandas(segments.market_segment_clusters(clean_df))
    log_prices = np.log(clustered_pdf.price.astype(float))
    centroids = log_prices.groupby(clustered_pdf.segment_id).mean()
    assert list(centroids.index) == list(range(8))
    nearest_centroid = np.abs(
        log_prices.to_numpy()[:, None] - centroids.to_numpy()
    ).argmin(axis=1)
    assert (nearest_centroid == clustered_pdf.segment_id).mean() >= 0.99


@pytest.mark.parametrize(
    ("job", "secret", "replacement"),
    [
        (fair_price.value_held_out_listings, "price", 777),
        (slow_movers.score_held_out_listings, "listing_days", 77),
        (model_inference.missing_model_inference, "model", "secret"),
    ],
)
def test_holdout_labels_do_not_leak(
    spark, as_if_large, awkward_dir, job, secret, replacement
):
    clean_df = clean_listings(read_raw_listings(spark, awkward_dir))
    masked_df = clean_df.withColumn(
        secret, F.when(is_held_out(), replacement).otherwise(F.col(secret))
    )
    before, after = (
        [row[-1] for row in collect_tuples(job(df))] for df in (clean_df, masked_df)
    )
    assert len(set(before)) > 1
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    "job",
    [
        fair_price.value_held_out_listings,
        slow_movers.score_held_out_listings,
        model_inference.missing_model_inference,
    ],
)
def test_predictions_are_null_only_without_training_data(spark, job):
    null_fields = dict.fromkeys(
        ["name", "seller", "vehicletype", "model", "kilometer", "gearbox"]
    )
    holdout_row = make_listing(day=HOLDOUT_DAY, **null_fields)
    assert job(make_clean_df(spark, [holdout_row])).first()[-1] is None
    assert job(make_clean_df(spark, [holdout_row, make_listing()])).first()[-1] in (
        pytest.approx(5000),
        0,
        "golf",
    )


def test_injected_bait_offers_and_errors_are_distinguished_from_bargains(spark):
    rng = random.Random(0)

    def make_car(model="golf", **overrides):
        defaults = {
            "name": f"VW_{model}_Klima",
            "price": round(rng.lognormvariate(9, 0.15)),
            "kilometer": rng.randrange(60_000, 110_000),
            "powerps": rng.randrange(90, 120),
            "yearofregistration": rng.randrange(2008, 2012),
        }
        return make_listing(model=model, **defaults | overrides)

    # Synthetic bait offers and deliberately corrupted values.
    cases = [
        (make_car(price=6000), "real bargain", None),
        (make_car(price=8200, name=None, kilometer=None), "plausible", None),
        (make_car(price=450), "bait offer", "price"),
        (make_car(price=81000), "typing error", "price"),
        (make_car(kilometer=900_000), "typing error", "mileage"),
        (make_car(kilometer=-1), "typing error", "mileage"),
        (make_car(powerps=700), "typing error", "power"),
        (make_car("rare", powerps=700), "typing error", "power"),
        (make_car(None, powerps=700), "typing error", "power"),
        (make_car(None, brand=None, powerps=700), "typing error", "power"),
        (
            make_car(yearofregistration=2013, kilometer=9_999_999),
            "typing error",
            "mileage",
        ),
        (make_car(yearofregistration=1910), "typing error", "age"),
        (make_car(name="VW_golf" + "_TOP" * 200), "misleading title", "title"),
    ]
    wrong_title_row = make_car(
        price=8100, kilometer=85_000, powerps=105, name="VW_polo_Klima"
    )
    baseline_rows = [make_car(model) for model in ("golf", "polo") for _ in range(300)]
    baseline_rows += [make_car("rare") for _ in range(8)]
    scored_df = make_scored_df(
        spark, [wrong_title_row, *(row for row, _, _ in cases), *baseline_rows]
    )
    mislabelled, *scores = sorted(suspicious_listing_scores(scored_df).collect())

    assert mislabelled.main_concern == "title" and mislabelled.title_score > 3
    for score, (_, verdict, concern) in zip(scores, cases, strict=False):
        assert (score.verdict, score.main_concern) == (
            verdict,
            concern or score.main_concern,
        )
    assert {score.verdict for score in scores[len(cases) :]} == {
        "plausible",
        "real bargain",
    }


def test_every_listing_has_finite_suspicion_score(spark, data_dir):
    scores_pdf = to_pandas(queries.suspicious_listing_scores(spark, data_dir))
    assert sorted(scores_pdf.listing_id) == sorted(
        load_clean_table(data_dir).listing_id
    )
    assert np.isfinite(scores_pdf.filter(like="_score")).all(axis=None)
    assert scores_pdf.verdict.isin(["plausible", "real bargain"]).mean() > 0.8


@pytest.mark.parametrize(
    "query",
    [
        queries.price_driver_regression,
        queries.model_age_price_effects,
        queries.fair_price_model,
        queries.slow_mover_model,
        queries.missing_model_inference,
        queries.market_segment_clusters,
        queries.suspicious_listing_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
