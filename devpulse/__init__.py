"""devpulse: delivery analytics of one code repository on Spark.

Raw JSON documents of pull requests, reviews, issues and commits become typed
staging frames, a contributor dimension, lifecycle facts and period KPIs
(cycle time, time to first review, bug resolution), plus distribution
profiles and data-quality checks. Every model is a function from DataFrames
to a DataFrame made of Spark built-ins, so one logical plan runs on a laptop
or a cluster.
"""

from devpulse.config import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
