"""Validate and deduplicate the feed. A sighting is one crawler visit to one advert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.operators.repeats import deduplicate_rows
from forecourt.operators.rows import filter_not_null
from forecourt.plans.cleaning import get_valid_listings
from forecourt.rules import DEFAULT_RULES, Rules

# Event-time order of an advert's sightings, independent of arrival order.
SIGHTING_ORDER = ("last_seen", "sighting_id")


def get_valid_deliveries(
    feed: DataFrame, columns: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean and validate feed rows with a non-null ``ad_id``, keeping duplicate deliveries.

    Returns ``ad_id``, ``last_seen``, ``sighting_id`` and the requested ``columns``.
    """
    with_ad_id = filter_not_null(feed, ["ad_id"])
    valid = get_valid_listings(
        with_ad_id, rules, keep=["ad_id", "sighting_id", "sent_at"]
    )
    return valid.select("ad_id", *SIGHTING_ORDER, *columns)


def get_valid_sightings(
    feed: DataFrame, columns: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``get_valid_deliveries`` deduplicated by ``sighting_id``, in batch or streaming."""
    return deduplicate_rows(get_valid_deliveries(feed, columns, rules), ["sighting_id"])
