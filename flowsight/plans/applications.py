"""Naming the application of flows that carry no category.

A multinomial classifier learns the categories from the labelled flows.  It sees
the 76 flow features alone: no address, port, time or tunnel label.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.models import training as TR
from flowsight.schema import FEATURES
from flowsight.session import new_run_path
from flowsight.sources.tables import read_flow_records


def category(label: Column | str = "label2") -> Column:
    """A category text without surrounding spaces, in lower case; null when nothing is left."""
    text = F.lower(F.trim(F.col(label) if isinstance(label, str) else label))
    return F.when(text != "", text)


def learn_applications(flows: DataFrame, reg_param: float = 0.001, max_iter: int = 100) -> tuple[PipelineModel, DataFrame]:
    """Learn from 80% of the usable flows with a category.

    Returns the model with its feature preparation, and per category its
    held-out flows and the share of them named correctly.
    """
    known = TR.prepared(TR.with_split(flows.withColumn("category", category()).where(F.col("category").isNotNull()))
                        .select(*FEATURES, "category", "part")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        training = known.where(F.col("part") == "train")
        n = training.count()
        if n == 0:
            raise ValueError("no usable flow with a category to learn from")
        learned = Pipeline(stages=[
            StringIndexer(inputCol="category", outputCol="label"),
            LogisticRegression(family="multinomial", regParam=reg_param, maxIter=max_iter),
        ]).fit(training.coalesce(math.ceil(n / TR.ROWS_PER_TRAINING_PARTITION)))
        held_out = known.where(F.col("part") == "test").withColumnRenamed("category", "actual")
        report = name_applications(learned, held_out).groupBy("actual").agg(
            F.count(F.lit(1)).alias("n"), F.avg((F.col("application") == F.col("actual")).cast("double")).alias("accuracy"))
        rows = report.collect()  # one per category
    finally:
        known.unpersist()
    model = PipelineModel([*TR.preparation(), *learned.stages])
    return model, flows.sparkSession.createDataFrame(rows, report.schema).withColumnRenamed("actual", "category")


def name_applications(model: PipelineModel, flows: DataFrame) -> DataFrame:
    """Usable flows with the likeliest ``application`` and its ``probability``; they need no label."""
    names = F.array(*[F.lit(name) for name in model.stages[-2].labels])
    scored = model.transform(flows)
    place = F.col("prediction").cast("int")
    return scored.withColumn("application", F.get(names, place)).withColumn(
        "probability", F.get(vector_to_array("probability"), place))


def classify_applications(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Name the likely application of every usable flow without a category.

    The model is saved at ``model_path`` (by default in a new folder under the
    shared one), and its held-out accuracy per category in ``accuracy`` in the same
    folder.  Without any flow to learn from there is no result row.
    """
    path = model_path or new_run_path(spark, "applications")
    flows = read_flow_records(spark, data_dir)
    try:
        model, report = learn_applications(flows)
    except ValueError:
        return spark.createDataFrame([], "flow_id string, src_ip string, ts timestamp, application string, probability double")
    TR.save(model, path)
    report.coalesce(1).write.parquet(path + "/accuracy")
    unnamed = flows.where(category().isNull())
    return name_applications(model, unnamed).select("flow_id", "src_ip", "ts", "application", "probability")
