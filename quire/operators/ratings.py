"""Prediction of a rating from a text's weighted terms."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.features import index_corpus, vectors

PENALTIES = [0.1, 1.0, 10.0, 100.0]


def predicted_ratings(train: DataFrame, new: DataFrame, id_col: str, rating_col: str,
                      vocab_size: int = 5000, min_df: float = 2.0, seed: int = 42) -> DataFrame:
    """Return ``(id, rating, predicted)`` for ``new``, from a linear model of ``train``.

    Both tables have a ``bow``. Vocabulary, weights and model come from ``train`` alone, and a
    fifth of it decides how strongly the model is held back: where texts say nothing
    about the rating, predictions stay near the mean. They never leave the range of the
    ratings in ``train``. Without any vocabulary all predictions are the mean.
    """
    index = index_corpus(train, id_col, vocab_size, min_df)
    low, mean, high = train.agg(F.min(rating_col), F.avg(rating_col), F.max(rating_col)).first()
    if not index.terms:
        index.release()
        return new.select(id_col, rating_col, F.lit(mean).cast("double").alias("predicted"))
    regression = LinearRegression(labelCol=rating_col, predictionCol="_predicted", solver="l-bfgs", maxIter=50)
    search = TrainValidationSplit(
        estimator=regression, estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, PENALTIES).build(),
        evaluator=RegressionEvaluator(labelCol=rating_col, predictionCol="_predicted"), trainRatio=0.8, seed=seed,
    )
    model = search.fit(index.rows.select(rating_col, "features")).bestModel
    index.release()
    predicted = F.least(F.greatest("_predicted", F.lit(low)), F.lit(high))
    return model.transform(vectors(new, index.terms, index.idf)).select(id_col, rating_col, predicted.alias("predicted"))
