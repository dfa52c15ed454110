"""Configuration for generating synthetic payments data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from paysieve.functions.draws import DEFAULT_SEED, Draws
from paysieve.operators.calendar import MonthWindow
from paysieve.settings import DEFAULT_MONTH, AnomalyRates

# Default market: France leads in adoption and frequency; Swiss transfers are rare but large.
COUNTRY_WEIGHTS = {
    "FR": 0.38,
    "PT": 0.12,
    "ES": 0.10,
    "DE": 0.10,
    "IT": 0.10,
    "NL": 0.07,
    "BE": 0.06,
    "GB": 0.05,
    "IE": 0.01,
    "CH": 0.01,
}
ADOPTION_RATES = {"FR": 0.75, "CH": 0.08}
SENDER_WEIGHTS = {"FR": 3.0, "CH": 0.4}
AMOUNT_MULTIPLIERS = {"FR": 1.1, "CH": 8.0}


@dataclass(frozen=True)
class Scenario:
    """Parameters for a month of synthetic data. Per-country weights and multipliers default to 1."""

    month: str = DEFAULT_MONTH
    seed: int = DEFAULT_SEED
    faults: AnomalyRates = AnomalyRates()
    country_weights: Mapping[str, float] = field(default_factory=COUNTRY_WEIGHTS.copy)
    adoption_rates: Mapping[str, float] = field(default_factory=ADOPTION_RATES.copy)
    default_adoption_rate: float = 0.25
    min_adopters: int = 10
    sender_weights: Mapping[str, float] = field(default_factory=SENDER_WEIGHTS.copy)
    same_country_chance: float = 0.65
    amount_multipliers: Mapping[str, float] = field(
        default_factory=AMOUNT_MULTIPLIERS.copy
    )
    # Lower and upper bounds of the base amount, as base-10 exponents.
    amount_exponents: tuple[float, float] = (0.3, 2.2)
    # Growth in transfer frequency and amount from the first day of the month to the last.
    count_trend: float = 2.5
    amount_trend: float = 0.8

    @property
    def window(self) -> MonthWindow:
        return MonthWindow.parse(self.month)

    def draws(self, *key_columns: str) -> Draws:
        """Return a random column generator keyed by `key_columns`, using the scenario's seed."""
        return Draws(*key_columns, seed=self.seed)
