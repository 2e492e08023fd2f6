"""Predict a request's resolution time from features known at filing."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    expm1,
    isnotnull,
    lit,
    log1p,
)

from boroscope.functions.arithmetic import clamp
from boroscope.functions.text import canonicalize_borough, normalize_name
from boroscope.models.traits import fit_linear_model
from boroscope.service_requests.resolution import MAX_PLAUSIBLE_HOURS, plausible_hours
from boroscope.workspace import materialize, materialize_with_metrics

FEATURE_COLUMNS = ("complaint_type", "descriptor", "agency", "borough", "day_of_week")
DEFAULT_RESOLUTION_HOURS = 24
_RIDGE_PENALTY = 0.005


def predict_resolution_hours(requests: DataFrame, test_start_year: int) -> DataFrame:
    """Return ``predicted_hours`` and ``actual_hours`` for requests from ``test_start_year`` on.

    Fits a ridge regression of ln(1 + hours) on features known at filing, using the earlier cleaned
    requests with a plausible duration. On the log scale the model predicts a typical duration that
    is not skewed by a few very slow outliers.
    """
    examples = materialize(
        requests.select(
            "row_id", "year", *FEATURE_COLUMNS, plausible_hours().alias("actual_hours")
        )
    )
    train_df, label_range = materialize_with_metrics(
        examples.filter((col("year") < test_start_year) & isnotnull("actual_hours"))
        .groupBy(*FEATURE_COLUMNS)
        .agg(avg(log1p("actual_hours")).alias("label"), count("*").alias("weight")),
        lowest=F.min("label"),
        highest=F.max("label"),
    )

    test_df = examples.filter(col("year") >= test_start_year)
    if label_range["lowest"] is None:
        score = lit(math.log1p(DEFAULT_RESOLUTION_HOURS))
    elif math.isclose(label_range["lowest"], label_range["highest"], abs_tol=1e-6):
        score = lit(label_range["lowest"])
    else:
        complaint_type = normalize_name("complaint_type")
        agency = normalize_name("agency")
        borough = canonicalize_borough("borough")
        features = {
            "kind": complaint_type,
            "detail": concat_ws("/", complaint_type, normalize_name("descriptor")),
            "agency": agency,
            "borough": borough,
            "office": concat_ws("/", agency, borough),
            "weekday": col("day_of_week"),
        }
        estimator = LinearRegression(regParam=_RIDGE_PENALTY)
        test_df = test_df.transform(fit_linear_model(train_df, features, estimator))
        score = col("score")

    predicted = clamp(expm1(score), 0, MAX_PLAUSIBLE_HOURS)
    return test_df.select("row_id", predicted.alias("predicted_hours"), "actual_hours")
