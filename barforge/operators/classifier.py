"""A model of the up label, trained on some rows and judged on others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.schema import FEATURE_COLUMNS, require_columns

LIMIT = 10.0


def _bounded(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scaled features cut to [-LIMIT, LIMIT], so that single extreme days don't steer the model."""
    return rows.withColumns({f"_{c}": F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.col(c))) for c in features})


def train_up_model(train: DataFrame, features: Sequence[str] = tuple(FEATURE_COLUMNS)) -> PipelineModel:
    """A regularised logistic regression of ``label`` (0 or 1) on complete, scaled rows."""
    require_columns(train, [*features, "label"], "label classifier")
    assemble = VectorAssembler(inputCols=[f"_{c}" for c in features], outputCol="_features")
    model = LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
                               predictionCol="_prediction", regParam=0.01, maxIter=50)
    return Pipeline(stages=[assemble, model]).fit(_bounded(train, features))


def score_rows(model: PipelineModel, rows: DataFrame, features: Sequence[str] = tuple(FEATURE_COLUMNS)) -> DataFrame:
    """Rows with ``up_probability`` and ``predicted`` (0 or 1) in place of the features."""
    scored = model.transform(_bounded(rows, features))
    kept = [c for c in rows.columns if c not in features]
    return scored.select(*kept, vector_to_array("_probability")[1].alias("up_probability"),
                         F.col("_prediction").cast("long").alias("predicted"))
