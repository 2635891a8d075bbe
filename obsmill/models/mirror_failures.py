"""Download failure prediction from each host's request history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from obsmill.functions.times import MINUTE, slot_number
from obsmill.models.linear import fit_logistic
from obsmill.monitoring.mirrors import responses_to_requests
from obsmill.sources.folders import materialize

RECENT_MINUTES = (2, 6, 20)


def predict_failure_probabilities(
    responses: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on requests before `train_before` and predict the failure probability of the rest.

    The features are the host's historical failure log-odds: overall, at this hour of the day, and
    in its last few active minutes, to detect outages. Only minutes before the request's are used.
    Requests are pre-aggregated by minute, so the windows see at most 1,440 rows a day per host.
    """
    requests = responses_to_requests(responses).withColumn(
        "minute_no", slot_number("requested_at", MINUTE)
    )
    minute_counts = requests.groupBy("host", "minute_no").agg(
        F.count_if("failed").alias("failures"), F.count("*").alias("requests")
    )
    hour_of_day = F.expr("pmod(minute_no, 1440) div 60")
    host_window = Window.partitionBy("host").orderBy("minute_no")
    host_hour_window = Window.partitionBy("host", hour_of_day).orderBy("minute_no")
    windows = {
        "overall": host_window.rowsBetween(Window.unboundedPreceding, -1),
        "this_hour": host_hour_window.rowsBetween(Window.unboundedPreceding, -1),
        **{
            f"last_{minutes}": host_window.rowsBetween(-minutes, -1)
            for minutes in RECENT_MINUTES
        },
    }
    host_features = minute_counts.withColumns(
        {name: _log_odds(window) for name, window in windows.items()}
    )
    examples = materialize(
        requests.join(host_features, ["host", "minute_no"]), "request-cases"
    )
    is_training = F.col("requested_at") < train_before
    probability = fit_logistic(
        examples.filter(is_training), list(map(F.col, windows)), F.col("failed")
    )
    return examples.filter(~is_training).select(
        "url", "failed", probability.alias("probability")
    )


def _log_odds(window: WindowSpec) -> Column:
    """Return Laplace-smoothed failure log-odds, so that a host without history has even odds."""
    failures = F.zeroifnull(F.sum("failures").over(window))
    requests = F.zeroifnull(F.sum("requests").over(window))
    return F.log((failures + 1) / (requests - failures + 1))
