"""Business rules for click pricing, record validation and performance scoring."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from math import inf
from types import MappingProxyType


@dataclass(frozen=True)
class Band:
    """Labelled bins for the ``source`` column. Each bin covers ``(lower, upper]``."""

    name: str
    source: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(f"{self.name} needs one more edge than labels")
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError(f"the edges of {self.name} must rise")


@dataclass(frozen=True)
class Advice:
    """A budget recommendation that applies when the mean ROI percentage exceeds ``roi_above``."""

    roi_above: float
    label: str
    budget_factor: float


# Cost per click in dollars, keyed by exact platform name.
CLICK_RATES = {"Facebook": 1.72, "Instagram": 1.20, "Twitter": 0.38, "LinkedIn": 5.26}

# Bin edges and labels for the four category columns added to every silver row.
BANDS = (
    Band(
        "roi_category",
        "roi_percentage",
        (-inf, 0, 100, 300, inf),
        ("Loss", "Low ROI", "Good ROI", "Excellent ROI"),
    ),
    Band(
        "performance_category",
        "quality_score",
        (0, 20, 40, 60, 100),
        ("Poor", "Fair", "Good", "Excellent"),
    ),
    Band(
        "age_group",
        "age",
        (0, 25, 35, 45, 55, 100),
        ("18-25", "26-35", "36-45", "46-55", "56+"),
    ),
    Band(
        "spending_tier",
        "amount_spent",
        (0, 5, 10, 20, inf),
        ("Low", "Medium", "High", "Very High"),
    ),
)

# Budget recommendations by descending ROI threshold; the last also applies when ROI is null.
ADVICE = (
    Advice(200, "Increase Budget +30%", 1.30),
    Advice(100, "Increase Budget +15%", 1.15),
    Advice(50, "Maintain Budget", 1.00),
    Advice(-inf, "Reduce Budget -20%", 0.80),
)

# Weekday names in calendar order.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


@dataclass(frozen=True)
class Rules:
    """Business rule configuration, passed to the jobs that need it."""

    click_rates: Mapping[str, float] = field(
        default_factory=CLICK_RATES.copy, hash=False
    )
    default_click_rate: float = 1.50
    conversion_worth: float = 50.0
    min_age: int = 18
    max_age: int = 100
    ctr_weight: float = 0.3
    conversion_weight: float = 0.4
    engagement_weight: float = 0.3
    bands: tuple[Band, ...] = BANDS
    advice: tuple[Advice, ...] = ADVICE

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "click_rates", MappingProxyType(dict(self.click_rates))
        )
        if len(self.advice) < 2:
            raise ValueError("advice needs at least two levels")
        if any(
            higher.roi_above <= lower.roi_above
            for higher, lower in pairwise(self.advice)
        ):
            raise ValueError(
                "advice must be listed from the highest return to the lowest"
            )

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object, using defaults for omitted fields."""
        overrides = json.loads(text)
        if "bands" in overrides:
            overrides["bands"] = tuple(
                Band(
                    band["name"],
                    band["source"],
                    tuple(band["edges"]),
                    tuple(band["labels"]),
                )
                for band in overrides["bands"]
            )
        if "advice" in overrides:
            overrides["advice"] = tuple(
                Advice(**advice) for advice in overrides["advice"]
            )
        return cls(**overrides)


DEFAULT_RULES = Rules()
