"""Clean input tables for analyses and models, read from a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from paysieve.analytics import metrics
from paysieve.operators.calendar import MonthWindow
from paysieve.quality import cleaning
from paysieve.sources.folder import DataFolder


class CleanData(DataFolder):
    """A `DataFolder` that also exposes its tables with the cleaning rules applied."""

    @cached_property
    def window(self) -> MonthWindow:
        return cleaning.infer_event_window(self.transactions)

    def clean_transactions(self, *party_columns: str) -> DataFrame:
        return cleaning.clean_transactions(self.transactions, self.users, party_columns)

    def payments(self, *party_columns: str) -> DataFrame:
        return cleaning.payments(self.transactions, self.users, party_columns)

    def clean_events(self) -> DataFrame:
        return cleaning.clean_app_events(self.app_events, self.users, self.window)

    def activity(self) -> DataFrame:
        return metrics.aggregate_clean_activity(
            self.app_events, self.users, self.window
        )
