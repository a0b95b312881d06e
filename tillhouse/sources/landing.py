"""The landing zone: each scheduled run's answer is kept once, unchanged, before anything reads it.

An endpoint cannot repeat an answer, so all later steps work from what was landed. Bodies are
packed into Parquet files, since a file per answer and minute would swamp the file system.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    sha2,
    when,
)

from tillhouse.functions.values import request_failed, timestamp_ntz_literal
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.schema import RESPONSE_TYPES, TIME, Table, conform_to_schema
from tillhouse.storage.warehouse import Warehouse, WriteResult

RUN_KEY = ["url", "scheduled_at"]
MAX_ATTEMPTS = 2

LANDED_RESPONSES = Table(
    "raw",
    "landed_responses",
    {**RESPONSE_TYPES, "attempts": "int", "charset": "string"},
    key="scheduled_at",
    landing=True,
)
FAILED_RUNS = Table(
    "raw",
    "failed_runs",
    {"url": "string", "scheduled_at": TIME, "attempts": "int", "http_status": "int"},
    key="scheduled_at",
    landing=True,
)


def select_final_attempts(responses: DataFrame) -> DataFrame:
    """One response per run, with the ``attempts`` used: its first success or else its last allowed try."""
    run = Window.partitionBy(*RUN_KEY)
    # The limit on the row number is applied in each task before the shuffle too.
    numbered = responses.withColumn(
        "attempts", row_number().over(run.orderBy("fetched_at", "response_id"))
    )
    allowed = numbered.filter(col("attempts") <= MAX_ATTEMPTS)
    first_success = F.min(when(~request_failed(), col("attempts"))).over(run)
    decided = allowed.withColumn(
        "deciding", coalesce(first_success, F.max("attempts").over(run))
    )
    return decided.filter(col("attempts") == col("deciding")).drop("deciding")


def filter_since_batch_start(
    stored: DataFrame, batch: DataFrame, time: str
) -> DataFrame:
    """The stored rows from the batch's earliest ``time`` on, which spares reading older files."""
    if not stored.inputFiles():
        return stored
    earliest = batch.agg(F.min(time)).first()[0]
    return stored.filter(
        col(time) >= timestamp_ntz_literal(earliest) if earliest else lit(False)
    )


def filter_unlanded_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """The rows whose run has no landed answer."""
    landed = filter_since_batch_start(
        warehouse.read(LANDED_RESPONSES), runs, "scheduled_at"
    )
    return skew_join(runs, landed, RUN_KEY, "left_anti")


def land_responses(
    warehouse: Warehouse, responses: DataFrame
) -> dict[Table, WriteResult]:
    """Land the answer of each run that has none yet, and record the runs that failed."""
    if "charset" not in responses.columns:
        responses = responses.withColumn("charset", lit(None))
    responses = conform_to_schema(responses, {**RESPONSE_TYPES, "charset": "string"})
    with warehouse.writing(landing=True):
        runs = select_final_attempts(filter_unlanded_runs(warehouse, responses))
        recorded = filter_since_batch_start(
            warehouse.read(FAILED_RUNS), responses, "scheduled_at"
        )
        failures = runs.filter(request_failed()).join(
            recorded, [*RUN_KEY, "attempts"], "left_anti"
        )
        answers = runs.filter(~request_failed()).fillna({"body": ""})
        return warehouse.append({LANDED_RESPONSES: answers, FAILED_RUNS: failures})


def get_run_outcomes(warehouse: Warehouse) -> DataFrame:
    """One row per run: ``landed``, with the size and digest of what lies in the landing zone, or ``failed``."""
    landed = warehouse.read(LANDED_RESPONSES)
    successes = landed.select(
        *RUN_KEY,
        lit("landed").alias("outcome"),
        "attempts",
        "response_id",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )
    failures = (
        warehouse.read(FAILED_RUNS)
        .groupBy(*RUN_KEY)
        .agg(F.max("attempts").alias("attempts"))
    )
    return union_by_name(
        [
            successes,
            failures.join(landed, RUN_KEY, "left_anti").withColumn(
                "outcome", lit("failed")
            ),
        ]
    )
