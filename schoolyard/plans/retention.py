"""Chance that a peer hands in work soon, to reach those about to drop out.

The model learns from earlier cut-off dates, one for each quarter: what a peer had
done until then, and whether a check followed within the next three months. It then
scores what every peer has done until today. All cut-off dates are served by one
pass over the checks, which sums them up by peer before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from .model import logistic_regression

#: Months ahead that are predicted, and between cut-off dates.
AHEAD = 3
#: Months of history a cut-off date needs, so that all its features are complete.
HISTORY = 6

FEATURES = ["log_1_month", "log_3_months", "log_6_months", "months_active", "log_days_since", "log_days_known"]


def _state(cut_off: Column, label: Column) -> Column:
    """What the checks of one peer say before ``cut_off``; ``first`` is null if
    there were none."""
    day = F.col("date")
    past = day < cut_off
    since = lambda months: F.log1p(F.count_if(past & (day >= F.add_months(cut_off, -months))).cast("double"))
    recent = past & (day >= F.add_months(cut_off, -HISTORY))
    month = F.floor(F.months_between(cut_off, day)).cast("int")
    return F.struct(
        F.min(F.when(past, day)).alias("first"), label.cast("double").alias("label"),
        since(1).alias("log_1_month"), since(3).alias("log_3_months"), since(6).alias("log_6_months"),
        F.size(F.collect_set(F.when(recent, month))).cast("double").alias("months_active"),
        F.log(F.date_diff(cut_off, F.max(F.when(past, day))).cast("double")).alias("log_days_since"),
        F.log(F.date_diff(cut_off, F.min(F.when(past, day))).cast("double")).alias("log_days_known"))


def active_peer_model(checks: DataFrame, history_from: dt.date, as_of: dt.date) -> DataFrame:
    """(peer, p_active): the chance of a check in the three months from ``as_of``,
    for every peer with a check since ``history_from`` and before ``as_of``.

    Other checks are not read. Where the history is too short to learn from, every
    peer gets 0.5.
    """
    known = checks.where((F.col("date") >= F.lit(history_from)) & (F.col("date") < F.lit(as_of)) & F.col("peer").isNotNull())
    months = (as_of.year - history_from.year) * 12 + as_of.month - history_from.month
    today = F.lit(as_of)
    states = [_state(today, F.lit(None))]
    for back in range(AHEAD, months - HISTORY + 1, AHEAD):
        cut_off = F.add_months(today, -back)
        followed = F.count_if((F.col("date") >= cut_off) & (F.col("date") < F.add_months(cut_off, AHEAD))) > 0
        states.append(_state(cut_off, followed))
    peers = known.groupBy("peer").agg(F.array(*states).alias("states"))
    # Fitting passes over these several times.
    past = (peers.select(F.explode(F.slice("states", 2, max(1, len(states) - 1))).alias("state")).select("state.*")
                 .where(F.col("first").isNotNull()).select("label", *FEATURES).persist())
    now = peers.select("peer", F.col("states")[0].alias("state")).select("peer", "state.*")
    model = None if past.isEmpty() else logistic_regression(FEATURES).fit(past)
    past.unpersist()
    if model is None:
        return now.select("peer", F.lit(0.5).alias("p_active"))
    return model.transform(now).select("peer", vector_to_array("probability")[1].alias("p_active"))
