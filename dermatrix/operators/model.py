"""Predict an evaluation's diagnosis code from its clinical characteristic marks.

Training rows are the counted evaluations with a plain diagnosis code and at
least one characteristic mark. Each attribute gives two features, marked
present and marked absent (an unknown mark gives neither). A multinomial
logistic regression from Spark ML is fitted on a deterministic hash split of
the evaluations; the rest is held out to measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.sql_text import map_of
from dermatrix.operators.characteristics import counted_characteristics
from dermatrix.operators.quality import CODE_PATTERN

# One evaluation in this many is held out, chosen by a hash of its id.
HOLD_OUT_EVERY = 5
SEED = 42


def feature_table(evaluations: DataFrame, derms: DataFrame, clinical_characteristics: DataFrame) -> tuple[DataFrame, list[str]]:
    """(id, diagnosis, split, one present/absent column pair per attribute) and the feature names."""
    marks = counted_characteristics(evaluations, derms, clinical_characteristics).where(
        F.col("diagnosis").rlike(CODE_PATTERN)
    )
    attributes = sorted(r["attribute"] for r in marks.select("attribute").distinct().collect())
    # Grouped as a short list of marks; a column per feature would multiply the memory of the grouping.
    number = F.expr(f"try_element_at({map_of({a: i for i, a in enumerate(attributes)})}, attribute)")
    present = F.collect_list(F.when(F.col("value"), number)).alias("present")
    absent = F.collect_list(F.when(~F.col("value"), number)).alias("absent")
    names = [f"{side}{i}" for i in range(len(attributes)) for side in "pa"]
    flags = [
        F.array_contains(marked, F.lit(i)).cast("double").alias(f"{marked[0]}{i}")
        for i in range(len(attributes)) for marked in ("present", "absent")
    ]
    table = marks.groupBy("id", "diagnosis").agg(present, absent).select("id", "diagnosis", *flags)
    split = F.when(F.pmod(F.xxhash64("id"), F.lit(HOLD_OUT_EVERY)) == 0, F.lit("test")).otherwise(F.lit("train"))
    return table.withColumn("split", split), names


def diagnosis_model(evaluations: DataFrame, derms: DataFrame, clinical_characteristics: DataFrame):
    """Fit the model on the training split; returns (fitted pipeline, feature table)."""
    table, names = feature_table(evaluations, derms, clinical_characteristics)
    indexer = StringIndexer(inputCol="diagnosis", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.001, family="multinomial")
    fitted = Pipeline(stages=[indexer, assembler, lr]).fit(table.where(F.col("split") == "train"))
    return fitted, table


def diagnosis_predictions(evaluations: DataFrame, derms: DataFrame, clinical_characteristics: DataFrame) -> DataFrame:
    """Every labelled evaluation with its predicted code: id, diagnosis, predicted, probability, split."""
    fitted, table = diagnosis_model(evaluations, derms, clinical_characteristics)
    labels = fitted.stages[0].labels
    scored = fitted.transform(table)
    to_code = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    probability = F.array_max(vector_to_array("probability")).alias("probability")
    return to_code.transform(scored).select("id", "diagnosis", "predicted", probability, "split")


def diagnosis_model_report(evaluations: DataFrame, derms: DataFrame, clinical_characteristics: DataFrame) -> DataFrame:
    """Per split: evaluations, accuracy of the model, and accuracy of always guessing the commonest code."""
    predictions = diagnosis_predictions(evaluations, derms, clinical_characteristics)
    commonest = (
        predictions.where(F.col("split") == "train")
        .groupBy("diagnosis")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("diagnosis"))
        .limit(1)
        .collect()
    )
    guess = commonest[0]["diagnosis"] if commonest else None
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.avg((F.col("predicted") == F.col("diagnosis")).cast("double")).alias("accuracy"),
        F.avg((F.col("diagnosis") == F.lit(guess)).cast("double")).alias("baselineAccuracy"),
    )
