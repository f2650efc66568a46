"""A model of which ad events are clicks, learned from past events."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.workspace import new_run_dir, written

#: What is known of an event before anyone clicks.
CLICK_FEATURES = (
    "ad_id", "advertiser_id", "media_id", "media_industry", "video_resource_id", "scene_id", "style_id", "ctype",
    "platform", "user_current_province", "ui_sex", "hour_of_day",
)
#: Values share this many weights, which bounds the model however many ads there are.
WEIGHTS = 1 << 16
#: How far a value may move the log odds before it has events to show for it (a standard deviation).
PRIOR_DEVIATION = 0.1
LEAST = 1e-6


def click_probabilities(events: DataFrame, cut: dt.datetime | str, carry=("topic", "kafka_partition", "kafka_offset")) -> DataFrame:
    """The click probability of each click or expose from ``cut`` on, learned from all those before: ``carry, clicked, click_probability``.

    A logistic regression on the CLICK_FEATURES. Past events with equal features are counted first, so each pass of
    the fit reads one row for them. One made-up click and one expose without features are learned too: without
    any past events, every probability is 0.5, and it is never 0 or 1. Events without ``event_ts`` are left out.
    """
    cut = F.lit(str(cut)).cast("timestamp_ntz")
    clicked = (F.col("action") == "click").alias("clicked")
    rows = events.where("action IN ('click', 'expose')").withColumn("hour_of_day", F.hour("event_ts").cast("string"))
    past = rows.where(F.col("event_ts") < cut).groupBy(*CLICK_FEATURES, clicked.cast("double").alias("label"))
    past = past.agg(F.count("*").cast("double").alias("weight"))
    known = rows.sparkSession.createDataFrame([(0.0, 1.0), (1.0, 1.0)], "label double, weight double")
    past = written(past.unionByName(known, allowMissingColumns=True), "click_counts")
    learned = past.agg(F.sum("weight")).first()[0]

    hasher = FeatureHasher(inputCols=list(CLICK_FEATURES), outputCol="features", numFeatures=WEIGHTS)
    regression = LogisticRegression(weightCol="weight", standardization=False, tol=1e-4, regParam=1 / (PRIOR_DEVIATION**2 * learned))
    # A fitted model refers to the session, which can't be sent to tasks once it has observed a query. A stored one doesn't.
    stored = new_run_dir(rows.sparkSession, "click_model")
    regression.fit(hasher.transform(past)).save(stored)
    model = LogisticRegressionModel.load(stored)
    later = hasher.transform(rows.where(F.col("event_ts") >= cut).select(*carry, clicked, *CLICK_FEATURES))
    # The last digits depend on the order in which partial sums arrive.
    probability = F.round(vector_to_array("probability")[1], 9)
    return model.transform(later).select(*carry, "clicked", F.greatest(F.lit(LEAST), F.least(F.lit(1 - LEAST), probability)).alias("click_probability"))
