"""Merge outcome model: held-out accuracy, valid probabilities, repeatable scores."""

import os

import pandas as pd
from pyspark.sql import functions as F

from devpulse import jobs
from devpulse.operators import merge_model


def _auc(y, p):
    ranks = pd.Series(p).rank().values
    y = pd.Series(y).astype(bool).values
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_held_out_auc_and_repeatability(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    first = jobs.merge_outcome_model(spark, d).toPandas().sort_values("pr_id")
    second = jobs.merge_outcome_model(spark, d).toPandas().sort_values("pr_id")
    assert first["pr_id"].is_unique
    assert first["merge_probability"].between(0, 1).all()
    assert (first["merge_probability"].values == second["merge_probability"].values).all()
    assert _auc(first["is_merged"], first["merge_probability"]) >= 0.65


def test_scored_rows_are_later_closed_prs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    m = jobs.models(spark, d)
    pop = merge_model.population(m.stg_pull_requests)
    later = pop.filter(F.col("created_at") >= F.lit(m.settings.merge_model_split))
    scored = jobs.merge_outcome_model(spark, d)
    assert sorted(r[0] for r in scored.select("pr_id").collect()) == sorted(
        r[0] for r in later.select("pr_id").collect()
    )
