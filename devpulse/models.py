"""The model graph from raw tables to KPIs, built lazily and shared.

``Models`` composes the staging, fact, contributor and KPI functions over one
set of raw tables. Each property is computed once per instance, so every
consumer of, say, the PR fact shares one logical plan and Spark can reuse its
exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from devpulse.config import DEFAULTS, Settings
from devpulse.operators import contributors, facts, kpis, staging
from devpulse.sources.raw import Raw


class Models:
    """All models of one repository's raw tables."""

    def __init__(self, raw: Raw, settings: Settings = DEFAULTS):
        self.raw = raw
        self.settings = settings

    @cached_property
    def stg_pull_requests(self) -> DataFrame:
        return staging.stg_pull_requests(self.raw.pull_requests)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw.reviews)

    @cached_property
    def stg_issues(self) -> DataFrame:
        return staging.stg_issues(self.raw.issues)

    @cached_property
    def stg_commits(self) -> DataFrame:
        return staging.stg_commits(self.raw.commits)

    @cached_property
    def pr_versions(self) -> DataFrame:
        """Staged PRs with their payload text, which settles which of two versions is newer."""
        return staging.stg_pull_requests(self.raw.pull_requests, "payload")

    @cached_property
    def review_versions(self) -> DataFrame:
        """Staged reviews with their payload text."""
        return staging.stg_reviews(self.raw.reviews, "payload")

    @cached_property
    def issue_versions(self) -> DataFrame:
        """Staged issues with their payload text."""
        return staging.stg_issues(self.raw.issues, "payload")

    @cached_property
    def pr_review_summary(self) -> DataFrame:
        return facts.review_summary(self.stg_reviews, self.settings)

    @cached_property
    def fct_pull_requests(self) -> DataFrame:
        return facts.fct_pull_requests(
            self.stg_pull_requests, self.stg_reviews, self.settings
        )

    @cached_property
    def fct_issues(self) -> DataFrame:
        return facts.fct_issues(self.stg_issues, self.settings)

    @cached_property
    def contributor_activity(self) -> DataFrame:
        return contributors.contributor_activity(
            self.stg_pull_requests, self.stg_reviews, self.stg_issues, self.stg_commits
        )

    @cached_property
    def contributor_role_stats(self) -> DataFrame:
        return contributors.role_stats(self.contributor_activity)

    @cached_property
    def contributors_spine(self) -> DataFrame:
        return contributors.contributors_spine(self.contributor_activity)

    @cached_property
    def dim_contributors(self) -> DataFrame:
        return contributors.dim_contributors(self.contributor_activity)

    @cached_property
    def kpi_cycle_time(self) -> DataFrame:
        return kpis.kpi_cycle_time(self.fct_pull_requests, self.settings)

    @cached_property
    def kpi_time_to_first_review(self) -> DataFrame:
        return kpis.kpi_time_to_first_review(self.fct_pull_requests, self.settings)

    @cached_property
    def kpi_bug_resolution_time(self) -> DataFrame:
        return kpis.kpi_bug_resolution_time(self.fct_issues, self.settings)

    @cached_property
    def kpi_bug_resolution_buckets(self) -> DataFrame:
        return kpis.kpi_bug_resolution_buckets(self.fct_issues, self.settings)
