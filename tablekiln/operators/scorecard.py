"""A scorecard: the probability of a two-valued label from binned measures and
text levels, by logistic regression.

Measures are cut at their quantiles, so an extreme value counts no more than
its bin, and a gap is a bin of its own. Levels under one percent share a bin
with levels that were never seen. Preparation and regression form one
``pyspark.ml`` pipeline, which is saved and loaded as a whole.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (OneHotEncoder, QuantileDiscretizer, SQLTransformer, StringIndexerModel,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..core import col, field_type, is_text, quote
from .encoding import RareEncoder

BINS = 20
RARE_SHARE = 0.01
GAP = "(missing)"


def fit_scorecard(df: DataFrame, label: str, features) -> PipelineModel:
    """Learn ``label`` (0 or 1, never null) from number and text columns.

    Number columns without any value are left out, as are text columns without
    a frequent level. The table must have rows.
    """
    features = list(features)
    texts = [f for f in features if is_text(field_type(df, f))]
    present = df.agg(*[F.count(F.nanvl(col(f).cast("double"), F.lit(None))).alias(f) for f in features
                       if f not in texts]).first().asDict() if len(texts) < len(features) else {}
    numbers = [f for f, n in present.items() if n]

    # Gaps become NaN in numbers and a level of their own in text.
    ready = [f"coalesce(cast({quote(f)} as double), double('NaN')) as number_{i}" for i, f in enumerate(numbers)] \
        + [f"coalesce({quote(f)}, '{GAP}') as text_{i}" for i, f in enumerate(texts)]
    gaps = SQLTransformer(statement=f"select *, {', '.join(ready)} from __THIS__")
    stages, bins = [gaps], []
    if numbers:
        names = [f"number_{i}" for i in range(len(numbers))]
        stages.append(QuantileDiscretizer(numBucketsArray=[BINS] * len(names), inputCols=names,
                                          outputCols=[f"{n}_bin" for n in names], handleInvalid="keep"))
        bins += [f"{n}_bin" for n in names]
    names = [f"text_{i}" for i in range(len(texts))]
    frequent = RareEncoder(names, RARE_SHARE).fit(gaps.transform(df)).frequent if names else {}
    for name, levels in frequent.items():
        if levels:
            stages.append(StringIndexerModel.from_labels(sorted(levels), inputCol=name, outputCol=f"{name}_bin",
                                                         handleInvalid="keep"))
            bins.append(f"{name}_bin")
    stages += [OneHotEncoder(inputCols=bins, outputCols=[f"{b}_flags" for b in bins], handleInvalid="keep"),
               VectorAssembler(inputCols=[f"{b}_flags" for b in bins], outputCol="scorecard_features"),
               LogisticRegression(featuresCol="scorecard_features", labelCol=label, regParam=1e-3, maxIter=50,
                                  probabilityCol="scorecard_probability", rawPredictionCol="scorecard_raw",
                                  predictionCol="scorecard_prediction")]
    return Pipeline(stages=stages).fit(df)


def score(model: PipelineModel, df: DataFrame, name: str = "probability") -> DataFrame:
    """``df`` with the probability of label 1. Each row's depends on that row alone."""
    scored = model.transform(df)
    return scored.select(*[col(c) for c in df.columns],
                         vector_to_array("scorecard_probability")[1].alias(name))
