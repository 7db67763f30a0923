"""Parameters of every model, with the defaults the reports are defined by."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

UTC = dt.timezone.utc


@dataclass(frozen=True)
class Settings:
    """Frozen set of knobs shared by ingestion, models and reports."""

    # Reporting time, also stamped on loaded rows.
    as_of: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=UTC)
    # Documents updated (commits: committed) before this instant are not extracted.
    extraction_start: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=UTC)
    # KPIs and profiles keep rows whose local creation date is on or after this day.
    kpi_start: dt.date = dt.date(2025, 1, 1)
    # Reporting zone for wall-clock times and day counts.
    tz: str = "Europe/Amsterdam"
    human_type: str = "User"
    bot_type: str = "Bot"
    # PR size buckets: small up to the first limit, medium up to the second.
    small_max_lines: int = 50
    medium_max_lines: int = 250
    bug_label: str = "Bug"
    # Resolution buckets: hours for the first, days for the others.
    within_hours: int = 24
    within_days: tuple[int, int, int] = (7, 14, 30)
    review_target_hours: int = 24
    fix_target_days: int = 7
    outlier_hours: int = 720
    size_cap_lines: int = 1000
    review_wait_quantile: float = 0.95
    bug_close_quantile: float = 0.90
    trailing_months: int = 6
    freshness_days: int = 30
    # PRs created before this instant train the merge model; later ones are scored.
    merge_model_split: dt.datetime = dt.datetime(2025, 10, 1, tzinfo=UTC)


DEFAULTS = Settings()
