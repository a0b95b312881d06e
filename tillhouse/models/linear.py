"""Linear models as column expressions, and ROC AUC evaluation."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit

# Floating-point sums depend on task completion order. Rounding keeps reruns comparable.
PREDICTION_DECIMALS = 6


def fit_probability(
    training: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Column:
    """Fit a logistic regression and return the probability of the boolean ``label_col`` as a column expression.

    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    n_examples, n_positives = training.agg(count("*"), count_if(label_col)).first()
    if n_positives in (0, n_examples):
        return lit((n_positives + 1) / (n_examples + 2))
    # This L2 penalty is a standard normal prior on each standardized weight, so it weakens with more data.
    estimator = LogisticRegression(regParam=1 / n_examples, maxIter=40)
    log_odds = _fit_linear_predictor(estimator, training, label_col, feature_cols)
    return F.round(1 / (1 + exp(-log_odds)), PREDICTION_DECIMALS)


def fit_mean(
    training: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Column:
    """Fit a least-squares regression in a single pass and return the prediction as a column expression."""
    return _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=1e-3),
        training,
        label_col,
        feature_cols,
    )


def area_under_roc(
    predictions: DataFrame, label_col: str, *scores: Column
) -> list[float | None]:
    """Return the exact ROC AUC for each score (ties count half), or ``None`` for each unless both classes occur."""
    if predictions.select(label_col).distinct().count() < 2:
        return [None] * len(scores)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    label = col(label_col).cast("double").alias("label")
    return [
        evaluator.evaluate(
            predictions.select(score.cast("double").alias("score"), label)
        )
        for score in scores
    ]


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    training: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
) -> Column:
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training)
    model = estimator.fit(
        assembled.select("features", col(label_col).cast("double").alias("label"))
    )
    terms = [
        float(weight) * col(name)
        for name, weight in zip(feature_cols, model.coefficients.toArray(), strict=True)
    ]
    return sum(terms, lit(model.intercept))
