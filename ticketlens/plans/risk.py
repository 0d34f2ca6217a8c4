"""SLA breach risk: learn from resolved tickets, score every open ticket.

Features are only what is known when work starts: priority and its target,
category, subcategory, team, channel, type, impact, first response minutes
and the creation hour and weekday. A Spark ML pipeline (string indexing,
one-hot encoding, logistic regression) trains on resolved tickets created
before the cut-off; resolved tickets created from the cut-off are held out to
measure the area under the ROC curve. Fitting and scoring are distributed
jobs; nothing is collected but the model coefficients.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.rules import instant_lit, is_breached
from ticketlens.plans.trends import current_tickets

LOG = logging.getLogger(__name__)
CUTOFF = "2024-07-01T00:00:00Z"
CATEGORICAL = ["priority", "category_id", "subcategory_id", "assigned_team_id", "channel", "ticket_type", "impact"]
NUMERIC = ["sla_target_hours", "first_response_minutes", "created_hour", "created_weekday"]


def features(tickets: DataFrame) -> DataFrame:
    """Model inputs known at the start of work, with the breach label."""
    return tickets.select(
        "ticket_id", "created_at", "resolved_at", "resolution_minutes",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("sla_target_hours"), F.lit(0)).cast("double").alias("sla_target_hours"),
        F.coalesce(F.col("first_response_minutes"), F.lit(0)).cast("double").alias("first_response_minutes"),
        F.hour("created_at").cast("double").alias("created_hour"),
        F.dayofweek("created_at").cast("double").alias("created_weekday"),
        F.when(is_breached(), 1.0).otherwise(0.0).alias("label"),
    )


def pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01, tol=1e-5),
    ])


def fit_breach_model(tickets: DataFrame, cutoff: str = CUTOFF) -> tuple[PipelineModel, float | None]:
    """Fit on resolved tickets created before ``cutoff``; return the model and the held-out AUC."""
    data = features(tickets).filter(F.col("resolution_minutes").isNotNull())
    at = instant_lit(cutoff)
    # The optimizer passes over the training rows many times: keep them in
    # executor memory (spilling to disk) instead of recomputing the merge each pass.
    train = data.filter(F.col("created_at") < at).persist(StorageLevel.MEMORY_AND_DISK)
    held_out = data.filter(F.col("created_at") >= at)
    model = pipeline().fit(train)
    train.unpersist()
    auc = None
    if held_out.limit(1).count():
        scored = model.transform(held_out)
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    LOG.info("breach model held-out AUC: %s", auc)
    return model, auc


def score_open_tickets(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Breach probability for every ticket without a resolution time."""
    open_rows = features(tickets).filter(F.col("resolved_at").isNull())
    scored = model.transform(open_rows)
    return scored.select("ticket_id", vector_to_array("probability")[1].alias("breach_probability"))


def breach_risk_model(tickets: DataFrame, cutoff: str = CUTOFF) -> tuple[DataFrame, float | None]:
    """Fit, evaluate on held-out tickets and score open ones.

    The current tickets feed training, evaluation and scoring: they are
    kept in executor memory (spilling to disk) for the length of the job
    instead of re-merging the ticket table and the feed for each pass.
    """
    kept = tickets.persist(StorageLevel.MEMORY_AND_DISK)
    model, auc = fit_breach_model(kept, cutoff)
    scores = score_open_tickets(model, kept).persist(StorageLevel.MEMORY_AND_DISK)
    scores.count()
    kept.unpersist()
    return scores, auc


def breach_risk_model_job(spark, folder, work_dir=None):
    """Fit on the current tickets; record the held-out AUC in a metrics table and the open-ticket
    scores in a scores table, and return the scores from it."""
    from datetime import datetime, timezone

    from ticketlens.session import new_work_dir
    from ticketlens.sources.versioned import append_part, write_version
    root = work_dir or new_work_dir(spark, "breach-model")
    scores, auc = breach_risk_model(current_tickets(spark, folder))
    try:
        path = write_version(spark, scores, f"{root}/scores")
    finally:
        scores.unpersist()
    metrics = spark.createDataFrame([("held_out_auc", auc, CUTOFF, datetime.now(timezone.utc))],
                                    "metric string, value double, cutoff string, measured_at timestamp")
    append_part(spark, metrics, f"{root}/metrics")
    return spark.read.parquet(path)
