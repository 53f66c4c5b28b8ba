"""Campaign success prediction from category, country, goal and duration.

Campaigns restated in later exports are reduced to their current row first
(the snapshot), and only decided campaigns (state exactly 'successful' or
'failed') are used.  Each campaign is assigned to training or held-out data
by a hash of its ID, so the assignment is stable across runs and data
growth.  The model is an MLlib pipeline (indexed and one-hot encoded
categories, log goal, duration in days, logistic regression) fitted with
Spark's distributed optimizer; predictions are returned for every decided
campaign together with its split, so held-out accuracy can be read off the
result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.plans.campaigns import FAILURE, SUCCESS, campaigns, merge_snapshot
from lineworks.session import materialize

CATEGORICAL = ["main_category", "category", "country"]
NUMERIC = ["log_goal", "duration_days"]
SPLITS = ["train", "test"]
PREDICTION_SCHEMA = (
    "ID string, main_category string, category string, country string, goal double, duration_days double, "
    "label int, probability double, prediction int, split string"
)
# Share of campaigns, by ID hash, used for training; the rest is held out.
TRAIN_SHARE = 0.8


def model_rows(snapshot: DataFrame) -> DataFrame:
    """Decided campaigns with label, features inputs and a stable split."""
    decided = snapshot.where(F.col("state").isin(SUCCESS, FAILURE))
    goal = F.coalesce("usd_goal_real_int", "goal_int")
    days = F.datediff("deadline_date", "launched_date").cast("double")
    bucket = F.pmod(F.xxhash64("ID"), F.lit(1000)) / F.lit(1000.0)
    return decided.select(
        "ID",
        *[F.when(F.col(c) == "", F.lit("(empty)")).otherwise(F.col(c)).alias(c) for c in CATEGORICAL],
        goal.alias("goal"),
        F.log1p(F.greatest(goal, F.lit(0.0))).alias("log_goal"),
        days.alias("duration_days"),
        (F.col("state") == SUCCESS).cast("double").alias("label"),
        F.when(bucket < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    ).withColumns({
        # An unknown number enters the model as 0 beside a mark that it is missing.
        **{f"{c}_known": F.coalesce(c, F.lit(0.0)) for c in NUMERIC},
        **{f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC},
    })


def success_pipeline() -> Pipeline:
    """Indexers, one-hot encoder, feature assembler and logistic regression."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    numbers = [f"{c}_{part}" for c in NUMERIC for part in ("known", "missing")]
    assembler = VectorAssembler(inputCols=[*[f"{c}_vec" for c in CATEGORICAL], *numbers], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train_success_model(rows: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training split of :func:`model_rows`."""
    return success_pipeline().fit(rows.where(F.col("split") == "train"))


def predict_success(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``ID, ..., label, probability, prediction, split`` for every row."""
    scored = model.transform(rows)
    return scored.select(
        "ID", *CATEGORICAL, "goal", "duration_days",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
        "split",
    )


def campaign_success_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training split and score every decided campaign.

    The model rows are stored once in the checkpoint folder, so fitting and
    scoring read the same rows without holding them in executor memory.
    """
    snapshot = merge_snapshot(None, campaigns(spark, tables_dir, carry=("line_id", "file_name", "line_no")))
    rows = materialize(model_rows(snapshot))
    if rows.where(F.col("split") == "train").isEmpty():
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    model = train_success_model(rows)
    return predict_success(model, rows)


def success_metrics(predictions: DataFrame) -> DataFrame:
    """``split, n, accuracy, majority_rate, auc`` of scored campaigns.

    ``majority_rate`` is the accuracy of always predicting the split's more
    common outcome, the bar a useful model has to clear.  Counts and rates
    are one aggregation; the area under the ROC curve comes from MLlib's
    distributed evaluator, one number per split.
    """
    rates = predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.avg("label").alias("_pos"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                              metricName="areaUnderROC")
    scored = predictions.withColumn("label", F.col("label").cast("double"))
    aucs = []
    for split in SPLITS:
        part = scored.where(F.col("split") == split)
        # The area is undefined when a split holds only one outcome.
        both = part.select(F.count_distinct("label")).first()[0] == 2
        aucs.append((split, float(evaluator.evaluate(part)) if both else None))
    auc = predictions.sparkSession.createDataFrame(aucs, "split string, auc double")
    return rates.join(auc, "split").select(
        "split", "n", "accuracy", F.greatest(F.col("_pos"), 1 - F.col("_pos")).alias("majority_rate"), "auc"
    )


def campaign_success_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and held-out quality of the campaign success model."""
    return success_metrics(campaign_success_classifier(spark, tables_dir))
