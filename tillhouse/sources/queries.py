"""Landing, parsing and type casting jobs. Each runs on a data directory and returns its result."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.fields import ISO_DATE, NULL_TOKENS, FieldFormat
from tillhouse.schema import INGESTED_AT
from tillhouse.sources import deliveries, landing, text
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.sandbox import Sandbox

# Format for a source that uses month/day/year dates and has customers in Namibia (country code NA).
MONTH_FIRST_FORMAT = FieldFormat(
    column_null_tokens={"pays": tuple(token for token in NULL_TOKENS if token != "NA")},
    date_formats=(ISO_DATE, "M/d/yyyy"),
)


def land_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded responses and return each run's outcome."""
    warehouse = Sandbox(spark)
    landing.land_responses(warehouse, Dataset(spark, data_dir).responses())
    return landing.get_run_outcomes(warehouse)


def check_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate columns in each delivery's header."""
    return deliveries.check_headers(Dataset(spark, data_dir).responses())


def parse_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deliveries into text records, quarantining deliveries that cannot be parsed."""
    results = deliveries.store_parsed_deliveries(
        Sandbox(spark), Dataset(spark, data_dir).responses()
    )
    return results[deliveries.PARSED_RECORDS].rows


def blank_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text records with all null tokens replaced by null."""
    return text.replace_null_tokens(Dataset(spark, data_dir).text_records()).drop(
        "received_at"
    )


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of the text records that would fail a load."""
    return text.find_malformed_fields(Dataset(spark, data_dir).text_records())


def cast_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text records and add the ingestion timestamp, quarantining records that fail to cast."""
    results = text.store_typed_records(
        Sandbox(spark), Dataset(spark, data_dir).text_records()
    )
    return results[text.TYPED_RECORDS].rows.drop("rescued")


def reload_with_feed_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text records with a source-specific format, flagging those the default format would reject."""
    results = text.store_typed_records(
        Sandbox(spark), Dataset(spark, data_dir).text_records(), MONTH_FIRST_FORMAT
    )
    return results[text.TYPED_RECORDS].rows.drop(INGESTED_AT)
