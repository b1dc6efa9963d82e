"""Logistic regression pipeline shared by the device models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.storage.scratch import materialize
from footfall.storage.table import create_small_df

_CATEGORY_SLOTS = 256
_PRIOR_WEIGHT = 0.01


def fit(
    examples: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    reg_param: float = 0.01,
) -> PipelineModel:
    """Fit a classifier for the boolean ``label_col``. Uses no sampling, so fits are repeatable."""
    # Add one low-weight example per class so the fit is defined for single-class or empty input.
    prior = create_small_df(
        examples.sparkSession,
        ({"label": label, "weight": _PRIOR_WEIGHT} for label in (0.0, 1.0)),
        "label double, weight double",
    )
    training_df = (
        examples.select(
            F.col(label_col).cast("double").alias("label"),
            *numeric_cols,
            *categorical_cols
        )
        .withColumn("weight", F.lit(1.0))
        .unionByName(prior, allowMissingColumns=True)
        .fillna(0, subset=list(numeric_cols))
    )
    stages, input_cols = [], list(numeric_cols)
    if categorical_cols:
        hasher = FeatureHasher(inputCols=list(categorical_cols), outputCol="hashed")
        stages.append(hasher.setNumFeatures(_CATEGORY_SLOTS))
        input_cols.append("hashed")
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    stages.append(
        LogisticRegression(weightCol="weight", regParam=reg_param, family="binomial")
    )
    # Materialize first, because fitting scans its input several times before caching it.
    return Pipeline(stages=stages).fit(materialize(training_df, "examples"))


def score(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
