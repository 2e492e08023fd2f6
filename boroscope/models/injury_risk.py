"""Predict the probability that a crash causes an injury."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, exp, isnotnull, lit, weekday

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.functions.parsing import parse_minute_of_day
from boroscope.functions.text import canonicalize_borough, normalize_name
from boroscope.models.traits import fit_linear_model
from boroscope.workspace import materialize, materialize_with_metrics

# Ridge penalty as an equivalent number of crashes, so it weakens as the training set grows.
_PRIOR_CRASHES = 30


def score_injury_risk(collisions: DataFrame, test_start_year: int) -> DataFrame:
    """Return ``injury_probability`` and actual ``injury`` for crashes from ``test_start_year`` on.

    Fits a logistic regression on time, location, vehicle and cause features, using the earlier
    cleaned crashes with a known injury count.
    """
    feature_exprs = {
        "hour": (parse_minute_of_day(col("crash_time")) / 60).cast("int"),
        "on_weekend": weekday("crash_date") >= 5,
        "borough": canonicalize_borough("borough"),
        "first_cause": normalize_name("contributing_factor_vehicle_1"),
        "second_cause": normalize_name("contributing_factor_vehicle_2"),
        "first_vehicle": normalize_name("vehicle_type_code1"),
        "second_vehicle": normalize_name("vehicle_type_code2"),
    }
    crashes = materialize(
        collisions.withColumns(feature_exprs).select(
            "row_id",
            "year",
            *feature_exprs,
            (col("persons_injured") > 0).alias("injury")
        )
    )
    train_df, train_stats = materialize_with_metrics(
        crashes.filter((col("year") < test_start_year) & isnotnull("injury"))
        .groupBy(*feature_exprs, col("injury").cast("int").alias("label"))
        .agg(count("*").alias("weight")),
        crashes=sum_or_zero("weight"),
        injuries=sum_or_zero(col("weight") * col("label")),
    )

    test_df = crashes.filter(col("year") >= test_start_year)
    if train_stats["injuries"] in (0, train_stats["crashes"]):
        probability = lit((train_stats["injuries"] + 1) / (train_stats["crashes"] + 2))
    else:
        estimator = LogisticRegression(
            regParam=_PRIOR_CRASHES / train_stats["crashes"], tol=1e-5
        )
        features = {name: col(name) for name in feature_exprs}
        test_df = test_df.transform(fit_linear_model(train_df, features, estimator))
        probability = 1 / (1 + exp(-col("score")))

    return test_df.select("row_id", probability.alias("injury_probability"), "injury")
