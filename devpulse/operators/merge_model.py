"""Merge outcome model: will a closed PR be merged, from what is known at opening?

Features use only facts fixed when the PR is opened: author association,
size (additions and deletions), labels and target branch; creation time only
splits training from scoring. The classifier is Bernoulli naive Bayes from
Spark ML, which fits in one distributed aggregation pass over indicator
features. On a short history (fewer than ``MIN_ROWS_FOR_SEARCH`` training
PRs) the model is author association alone, the one robust signal at that
size; with more history, cross-validation on the training rows chooses
among nested feature sets. The fitted pipeline is stored, then loaded back
for scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.config import DEFAULTS, Settings

SIZE_COLUMNS = ("additions_count", "deletions_count", "changed_files_count", "commits_count")

# Nested candidate feature sets, from author association alone to all of them.
FEATURE_SETS = (
    ("association_v",),
    ("association_v", "size_v"),
    ("association_v", "size_v", "target_v"),
    ("association_v", "size_v", "target_v", "labels_v"),
)


def population(stg_prs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Closed, non-draft PRs by humans, one row per PR (its newest version)."""
    prs = stg_prs.filter(
        (F.col("is_draft") == F.lit(False))
        & (F.col("author_type") == settings.human_type)
        & (F.col("pr_state") == F.lit("closed"))
    )
    cols = [
        "updated_at", "created_at", "is_merged", "author_association", "target_branch",
        "label_names", *SIZE_COLUMNS,
    ]
    newest = prs.groupBy("pr_id").agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("n"))
    return newest.select("pr_id", *[F.col(f"n.{c}").alias(c) for c in cols])


def features(prs: DataFrame) -> DataFrame:
    """Categorical inputs known when the PR was opened."""
    lines = F.log1p(F.coalesce(F.col("additions_count"), F.lit(0)).cast("double")) + F.log1p(
        F.coalesce(F.col("deletions_count"), F.lit(0)).cast("double")
    )
    return prs.select(
        "pr_id",
        "created_at",
        F.col("is_merged").cast("double").alias("label"),
        F.coalesce(F.col("author_association"), F.lit("NONE")).alias("association"),
        F.coalesce(F.col("target_branch"), F.lit("")).alias("target"),
        F.filter(
            F.coalesce(F.col("label_names"), F.array().cast("array<string>")),
            lambda x: x.isNotNull(),
        ).alias("labels"),
        F.floor(lines).cast("double").alias("size_bucket"),
    )


def _encoders() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["association", "target"],
                          outputCols=["association_i", "target_i"],
                          handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["association_i", "target_i", "size_bucket"],
                          outputCols=["association_v", "target_v", "size_v"],
                          handleInvalid="keep", dropLast=False),
            CountVectorizer(inputCol="labels", outputCol="labels_v", vocabSize=2**31 - 1, binary=True),
        ]
    )


def fit(train: DataFrame, folds: int = 3, seed: int = 42) -> PipelineModel:
    """Fit on ``train``; choose the feature set by cross-validated AUC.

    The smallest set within one standard error of the best AUC wins.

    The encoders are fitted once on the training rows and the encoded rows
    are cached, so cross-validation refits only the assembler and the
    classifier.
    """
    encoders = _encoders().fit(train)
    assembler = VectorAssembler(inputCols=list(FEATURE_SETS[0]), outputCol="features")
    classifier = Pipeline(stages=[assembler, NaiveBayes(modelType="bernoulli", smoothing=1.0)])
    encoded = encoders.transform(train).cache()
    try:
        grid = ParamGridBuilder().addGrid(assembler.inputCols, [list(f) for f in FEATURE_SETS]).build()
        cv = CrossValidator(
            estimator=classifier,
            estimatorParamMaps=grid,
            evaluator=BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC"),
            numFolds=folds,
            seed=seed,
            parallelism=4,
        ).fit(encoded)
        top = max(range(len(grid)), key=lambda i: cv.avgMetrics[i])
        enough = cv.avgMetrics[top] - cv.stdMetrics[top] / folds**0.5
        best = classifier.fit(encoded, grid[next(i for i, auc in enumerate(cv.avgMetrics) if auc >= enough)])
    finally:
        encoded.unpersist()
    return PipelineModel(stages=[*encoders.stages, *best.stages])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of merge for each row, with the true label alongside."""
    return model.transform(rows).select(
        "pr_id",
        vector_to_array(F.col("probability"))[1].alias("merge_probability"),
        (F.col("label") == 1.0).alias("is_merged"),
    )


def train_and_score(
    stg_prs: DataFrame, model_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit on PRs created before the split, store the model, score later PRs.

    ``model_dir`` must not exist yet; the fitted pipeline is saved there and
    loaded back for scoring, as a separate scoring job would.
    """
    rows = features(population(stg_prs, settings))
    split = F.lit(settings.merge_model_split)
    train = rows.filter(F.col("created_at") < split)
    test = rows.filter(F.col("created_at") >= split)
    fit(train).write().save(model_dir)
    return score(PipelineModel.load(model_dir), test)
