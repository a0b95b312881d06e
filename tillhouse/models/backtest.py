"""Backtest results comparing a model's holdout score with a baseline, and the table that stores them."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.schema import Table
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "report",
    "model_quality",
    {
        "model": "string",
        "cutoff": "date",
        "metric": "string",
        "score": "double",
        "baseline": "double",
    },
)


@dataclass(frozen=True)
class BacktestResult:
    """Predictions from the data before ``cutoff``. Scores are ``None`` if the metric is undefined on the holdout."""

    model: str
    cutoff: date
    predictions: DataFrame
    metric: str
    score: float | None
    baseline: float | None


def record_quality(warehouse: Warehouse, backtest: BacktestResult) -> None:
    """Log the two figures and append them to ``report.model_quality``."""
    logger.info(
        "%s: %s %s, baseline %s",
        backtest.model,
        backtest.metric,
        backtest.score,
        backtest.baseline,
    )
    columns = [lit(getattr(backtest, name)).alias(name) for name in MODEL_QUALITY.types]
    warehouse.append(
        {MODEL_QUALITY: warehouse.spark.range(1, numPartitions=1).select(columns)}
    )
