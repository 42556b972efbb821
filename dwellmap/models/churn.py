"""Predict which active subscribers will churn (have no usage) in the coming week."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log,
    when,
)

from dwellmap.feeds.archive import LAST_WEEK_START, Archive
from dwellmap.functions.text import is_valid_subscriber_id
from dwellmap.models.linear import linear_score
from dwellmap.sources.scratch import checkpoint_df

LOOKBACK_DAYS = 14
HORIZON_DAYS = 7
RECENT_DAYS = 4


def _build_examples(usage_df: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build lookback ``features`` and a ``churned`` label for subscribers active before each ``cutoff``."""
    daily_df = usage_df.groupBy("subscriber", "day").agg(
        count_distinct("label_id").alias("labels")
    )
    days_before_cutoff = datediff("cutoff", "day")
    is_before_cutoff = days_before_cutoff >= 1
    recency_days = F.min(when(is_before_cutoff, days_before_cutoff))
    active_days = count_if(is_before_cutoff)
    # Inactivity is a stronger churn signal for subscribers who were previously active every day.
    activity_rate = active_days / (F.max(days_before_cutoff) - recency_days + 2)
    features = array(
        log(recency_days),
        (recency_days - 1) * activity_rate,
        active_days / LOOKBACK_DAYS,
        count_if(days_before_cutoff.between(1, RECENT_DAYS)) / RECENT_DAYS,
        log(avg(when(is_before_cutoff, col("labels")))),
    )
    return (
        daily_df.withColumn("cutoff", explode(lit(cutoffs)))
        .filter(days_before_cutoff.between(1 - HORIZON_DAYS, LOOKBACK_DAYS))
        .groupBy("subscriber", "cutoff")
        .agg(
            features.alias("features"),
            bool_and(is_before_cutoff).alias("churned"),
            active_days.alias("days"),
        )
        .filter(col("days") > 0)
    )


def predict_churn_risk(usage_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the ``risk`` that a recently active subscriber has no usage in the week starting at ``cutoff``.

    A logistic regression is trained on the previous week, whose labels are known by the cutoff.
    ``churned`` is the observed outcome, to the extent that the input covers the target week.
    """
    training_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    recent_usage_df = usage_df.filter(
        is_valid_subscriber_id("subscriber")
        & (col("day") >= training_cutoff - timedelta(days=LOOKBACK_DAYS))
    )
    examples_df = checkpoint_df(
        _build_examples(recent_usage_df, [training_cutoff, cutoff])
    )
    training_df = examples_df.filter(col("cutoff") == training_cutoff)
    n_churned, n_train = training_df.agg(count_if("churned"), count("*")).first()
    if 0 < n_churned < n_train:
        labelled_df = training_df.select(
            array_to_vector("features"), col("churned").cast("double")
        )
        estimator = LogisticRegression(regParam=1 / n_train, tol=1e-4)
        model = estimator.fit(labelled_df.toDF("features", "label"))
        risk = 1 / (1 + exp(-linear_score(model, "features")))
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed churn rate.
        risk = lit((n_churned + 1) / (n_train + 2))
    scoring_df = examples_df.filter(col("cutoff") == cutoff)
    return scoring_df.select("subscriber", risk.alias("risk"), "churned")


def churn_prediction(
    spark: SparkSession, tables_dir: str, cutoff: date = LAST_WEEK_START
) -> DataFrame:
    """Return predicted churn risk and observed outcomes for one week of the archive."""
    return predict_churn_risk(Archive(spark, tables_dir).usage(), cutoff)
