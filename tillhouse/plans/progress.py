"""Checkpointing of processed deliveries, so that a load never reparses one with the same field format."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.fields import FieldFormat
from tillhouse.operators.lookup import filter_by_batch_ids
from tillhouse.schema import RESPONSE_TYPES, TIME, Table, conform_to_schema
from tillhouse.sources.landing import LANDED_RESPONSES, filter_since_batch_start
from tillhouse.storage import bookmarks
from tillhouse.storage.scratch import working_copy
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class LoadCheckpoint:
    """Tracks a job's processed deliveries. A load writes its checkpoint last, so interrupted deliveries are retried."""

    job: str

    @property
    def table(self) -> Table:
        types = {"response_id": "bigint", "fetched_at": TIME, "refused_with": "string"}
        return Table("raw", f"{self.job}_finished", types, key="fetched_at")

    @contextmanager
    def unfinished(
        self, warehouse: Warehouse, responses: DataFrame, field_format: FieldFormat
    ) -> Iterator[DataFrame]:
        """Yield responses that were neither loaded, nor rejected with this format. Avoids shuffling response bodies."""
        responses = conform_to_schema(responses, RESPONSE_TYPES)
        if not warehouse.listing(self.table).live_names:
            yield responses
            return
        recent_entries = filter_since_batch_start(
            warehouse.read(self.table), responses, "fetched_at"
        )
        processed = recent_entries.filter(
            col("refused_with").isNull()
            | (col("refused_with") == _hash_field_format(field_format))
        )
        with working_copy(
            responses.select("response_id").join(processed, "response_id", "left_anti")
        ) as pending_ids:
            yield filter_by_batch_ids(responses, pending_ids, "response_id")

    def entries(
        self, outcomes: DataFrame, field_format: FieldFormat
    ) -> dict[Table, DataFrame]:
        """Build the checkpoint rows to append from deliveries with an ``outcome`` column."""
        rejected_format_hash = when(
            col("outcome") != "loaded", _hash_field_format(field_format)
        )
        return {self.table: outcomes.withColumn("refused_with", rejected_format_hash)}

    @contextmanager
    def newly_landed(self, warehouse: Warehouse) -> Iterator[DataFrame]:
        """Yield responses landed since the ``with`` block last succeeded. Concurrent arrivals are read on the next run."""
        with warehouse.writing():
            end_offset = bookmarks.get_end_offset(warehouse, LANDED_RESPONSES)
            new_responses = bookmarks.read_since_bookmark(
                warehouse, LANDED_RESPONSES, self.table
            )
            yield (
                warehouse.read(LANDED_RESPONSES)
                if new_responses is None
                else new_responses
            )
            bookmarks.update_bookmark(
                warehouse, LANDED_RESPONSES, self.table, end_offset
            )


def _hash_field_format(field_format: FieldFormat) -> str:
    return sha256(repr(field_format).encode()).hexdigest()[:16]
