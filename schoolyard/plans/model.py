"""Chance that a check passes peer review, learned from past reviews.

Labelled checks are those with exactly one P2P result (Success = 1). A
logistic regression (Spark ML, distributed L-BFGS) is fitted on checks of a
training period and scores the labelled checks of a later period. Features
come only from the training period's outcomes and from check metadata:

- smoothed pass rates of the peer, the task and the task's block, as logits;
  for training rows the row's own label is left out (leave-one-out), so the
  fit does not learn from its own target;
- how many earlier attempts the peer made at the task (checks only);
- the peer's and task's amount of training history, and the task maximum.

A scored check's own P2P rows and any later outcome are never used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from ..functions.columns import block_of
from ..operators.sequence import row_number_in_key
from ..sources.schema import RESULT_STATES

# Pseudo-count pulling small histories toward the overall pass rate.
PRIOR_WEIGHT = 10.0


def labelled_checks(checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Checks with exactly one P2P result: id, peer, task, date, label."""
    results = (p2p.where(F.col("state").isin(*RESULT_STATES)).groupBy("check_id")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.max((F.col("state") == "Success").cast("int")).alias("label")))
    return (checks.join(results.where(F.col("_n") == 1).withColumnRenamed("check_id", "id"), "id")
                  .select("id", "peer", "task", "date", F.col("label").cast("double").alias("label")))


def _rates(train: DataFrame, key: str, name: str) -> DataFrame:
    return train.groupBy(key).agg(F.sum("label").alias(f"{name}_s"), F.count(F.lit(1)).alias(f"{name}_n"))


def _logit_rate(s, n, prior) -> F.Column:
    rate = (s + F.lit(PRIOR_WEIGHT) * prior) / (n + F.lit(PRIOR_WEIGHT))
    rate = F.least(F.greatest(rate, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(rate / (1 - rate))


def _features(rows: DataFrame, train: DataFrame, tasks: DataFrame, prior: float, leave_one_out: bool) -> DataFrame:
    rows = rows.withColumn("block", F.coalesce(block_of("task"), F.lit("")))
    train = train.withColumn("block", F.coalesce(block_of("task"), F.lit("")))
    out = rows
    for key, name in (("peer", "peer"), ("task", "task"), ("block", "block")):
        out = out.join(_rates(train, key, name), key, "left")
        s = F.coalesce(F.col(f"{name}_s"), F.lit(0.0))
        n = F.coalesce(F.col(f"{name}_n"), F.lit(0)).cast("double")
        if leave_one_out:
            s, n = s - F.col("label"), n - 1
        out = (out.withColumn(f"{name}_logit", _logit_rate(s, n, F.lit(prior)))
                  .withColumn(f"{name}_hist", F.log1p(n)))
    maxima = tasks.select(F.col("title").alias("task"), F.log1p(F.col("max_xp").cast("double")).alias("log_max_xp"))
    return out.join(maxima, "task", "left").fillna({"log_max_xp": 0.0})


FEATURES = ["peer_logit", "task_logit", "block_logit", "peer_hist", "task_hist", "block_hist",
            "log_attempt", "log_max_xp"]


def logistic_regression(features: list[str]) -> Pipeline:
    """Logistic regression of column ``label`` on standardised features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-3),
    ])


def review_outcome_model(checks: DataFrame, p2p: DataFrame, tasks: DataFrame,
                         train_from: dt.date, train_to: dt.date,
                         score_from: dt.date, score_to: dt.date) -> DataFrame:
    """(check_id, p_success) for every labelled check dated in the scoring
    period, from a model fitted on labelled checks of the training period."""
    # Attempt number of each check within (peer, task), from checks alone,
    # numbered per day and offset by earlier days' attempts. Checks dated before
    # the training period count for nothing.
    known = checks.where(F.col("date").between(F.lit(train_from), F.lit(max(train_to, score_to))))
    attempts = (row_number_in_key(known.select("id", "peer", "task", "date"), ["peer", "task"], "date", ["id"],
                                  "attempt")
                .select("id", F.log(F.col("attempt").cast("double")).alias("log_attempt")))
    labelled = labelled_checks(checks, p2p).join(attempts, "id")
    train = labelled.where(F.col("date").between(F.lit(train_from), F.lit(train_to)))
    score = labelled.where(F.col("date").between(F.lit(score_from), F.lit(score_to)))
    prior = train.agg(F.avg("label")).first()[0]
    prior = 0.5 if prior is None else float(prior)

    # Fitting passes over these several times.
    train_x = _features(train, train, tasks, prior, leave_one_out=True).select("label", *FEATURES).persist()
    score_x = _features(score, train, tasks, prior, leave_one_out=False)
    model = logistic_regression(FEATURES).fit(train_x)
    train_x.unpersist()
    scored = model.transform(score_x)
    return scored.select(F.col("id").alias("check_id"),
                         vector_to_array("probability")[1].cast("double").alias("p_success"))
