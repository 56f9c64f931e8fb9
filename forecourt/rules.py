"""Business rules: all thresholds and labels in one place.

Profiling, cleaning, quarantine and the streaming jobs share the same ``Rules``, which keeps them
consistent. Override defaults with ``Rules(price_range=(500, 80_000))`` or ``dataclasses.replace``.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from typing import Self

from forecourt.schema import PEER_KEYS

# Labels used in report filters.
UNKNOWN = "Unknown"
MANUAL = "Manual"
AUTOMATIC = "Automatic"
DIESEL = "Diesel"
DAMAGED = "Damaged"
UNDAMAGED = "No Damage"
HIGH_RISK = "High Risk"
SLOW_MOVING_RISK = "Slow Moving Risk"
HIGH_MILEAGE_RISK = "High Mileage Risk"
UNDERPRICED = "Underpriced Opportunity"
NORMAL = "Normal"

# Maps the marketplace's lowercase German codes to English labels.
TRANSLATIONS = {
    "gearbox": {"manuell": MANUAL, "automatik": AUTOMATIC},
    "fuel_type": {
        "benzin": "Petrol",
        "diesel": DIESEL,
        "lpg": "LPG",
        "cng": "CNG",
        "hybrid": "Hybrid",
        "elektro": "Electric",
        "andere": "Other",
    },
    "damage_status": {"ja": DAMAGED, "nein": UNDAMAGED},
}


@dataclass(frozen=True)
class Bands:
    """Labelled numeric ranges. Each edge is the inclusive lower bound of the next band."""

    edges: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("bands need one label more than they have edges")
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError("band edges must rise")


@dataclass(frozen=True)
class Rules:
    """Configuration for validating listings, segmenting them and flagging underpriced ones."""

    crawl_final_day: date = date(2016, 5, 31)

    # Valid ranges (inclusive).
    price_range: tuple[int, int] = (100, 100_000)
    year_range: tuple[int, int] = (1900, 2016)
    power_range: tuple[int, int] = (30, 700)

    translations: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: TRANSLATIONS
    )

    mileage_bands: Bands = Bands(
        (50_000, 100_000, 150_000), ("Under 50K", "50K-100K", "100K-150K", "150K+")
    )
    power_bands: Bands = Bands(
        (75, 150, 250), ("Low Power", "Standard", "Performance", "High Performance")
    )
    speed_bands: Bands = Bands((7, 31), ("Fast Moving", NORMAL, "Slow Moving"))
    high_mileage_from: int = 150_000

    # An opportunity is a recent, undamaged, low-mileage car priced below its peers' lower quartile.
    peer_keys: tuple[str, ...] = PEER_KEYS
    opportunity_min_year: int = 2003
    opportunity_kilometer_limit: int = 150_000

    def __post_init__(self) -> None:
        for name in ("price_range", "year_range", "power_range"):
            low, high = getattr(self, name)
            if not 0 < low <= high:
                raise ValueError(
                    f"{name} must be positive and ascending, not {(low, high)}"
                )
        if self.translations.keys() != TRANSLATIONS.keys():
            raise ValueError(
                f"translations must cover exactly {', '.join(TRANSLATIONS)}"
            )

    @classmethod
    def from_toml(cls, text: str) -> Self:
        """Parse rules from TOML keyed by field name. Omitted fields keep their defaults."""
        config = tomllib.loads(text)
        for name, value in config.items():
            if name.endswith("_bands"):
                config[name] = Bands(tuple(value["edges"]), tuple(value["labels"]))
            elif name == "translations":
                config[name] = {**TRANSLATIONS, **value}
            elif isinstance(value, list):
                config[name] = tuple(value)
        return cls(**config)

    @property
    def snapshot_year(self) -> int:
        """The reference year for vehicle age, independent of the current date."""
        return self.crawl_final_day.year

    @property
    def slow_from_days(self) -> int:
        """The minimum number of listing days that counts as slow moving."""
        return self.speed_bands.edges[-1]


DEFAULT_RULES = Rules()
