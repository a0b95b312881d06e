"""Erasure of customer PII from every table that contains it, preserving all sales figures.

A row is erased if a request lists its customer id, or if it has no customer id and its email address matches
that of an erased row. Erasure sets the PII columns to null; no rows are deleted.

Rewritten tables get a new version. Old versions still contain the data, so the erasure is complete only once the
directories returned by the job have been deleted. The library itself never deletes table data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    col,
    collect_set,
    count,
    count_if,
    exists,
    get,
    lit,
    lower,
    posexplode_outer,
    sha2,
    size,
    transform,
    when,
)

from tillhouse.functions import csv_text
from tillhouse.functions.fields import DEFAULT_FORMAT
from tillhouse.functions.values import any_of, present
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.parallelism import run_concurrently
from tillhouse.plans.compaction import RAW_BY_MONTH
from tillhouse.schema import RAW, Table
from tillhouse.storage.location import Location
from tillhouse.storage.scratch import working_copy
from tillhouse.storage.warehouse import Warehouse

PII_COLUMNS = ("nom_client", "email", "ville", "genre")

# Erased customers. Written first, since redaction destroys the emails a rerun needs to find the remaining rows.
ERASED_IDENTITIES = Table(
    "raw", "erased_identities", {"client_id": "bigint", "email_sha256": "string"}
)
UNSEARCHABLE_DELIVERIES = Table(
    "report",
    "unsearchable_deliveries",
    {"table_name": "string", "response_id": "bigint"},
)


class TotalsChangedError(RuntimeError):
    """Raised when an erasure would change a table's row count or amount totals."""


@dataclass(frozen=True)
class _Identities:
    """The distinct customer ids and email hashes to erase."""

    ids: DataFrame
    emails: DataFrame

    def marked(self, df: DataFrame) -> DataFrame:
        """Add a ``to_erase`` flag, matching on customer id, or on email hash when the id is null."""
        df = _with_identity(df)
        by_id = skew_join(
            df, self.ids.withColumn("id_listed", lit(True)), ["customer"], "left"
        )
        matched = skew_join(
            by_id,
            self.emails.withColumn("email_listed", lit(True)),
            ["email_sha256"],
            "left",
        )
        is_listed = when(present("customer"), col("id_listed")).otherwise(
            col("email_listed")
        )
        return matched.withColumn("to_erase", is_listed.isNotNull())


def erase(
    warehouse: Warehouse, requests: DataFrame, tables: Sequence[Table]
) -> list[Location]:
    """Erase the customers in these and all earlier requests from the tables, and return the directories to delete.

    Tables with a ``body`` are searched record by record; deliveries too malformed to search are listed in
    ``report.unsearchable_deliveries``. Nothing is published unless every table keeps its row count and totals. A table
    with nothing to redact is not written, so a rerun completes an interrupted job and is otherwise a no-op.
    """
    with warehouse.writing():
        table_dfs = {
            table: df
            for table in tables
            if (df := read_with_erased_flag(warehouse, table)).inputFiles()
        }
        pii_dfs = {
            table: df for table, df in table_dfs.items() if _get_pii_columns(table)
        }
        delivery_tables = [table for table in table_dfs if "body" in table.types]
        sources = [
            *pii_dfs.values(),
            *(_parse_body_records(table_dfs[table]) for table in delivery_tables),
        ]
        _record_erased_identities(warehouse, requests, sources)

        identities = warehouse.read(ERASED_IDENTITIES)
        with (
            working_copy(
                identities.select(col("client_id").alias("customer")).distinct()
            ) as ids,
            working_copy(identities.select("email_sha256").distinct()) as emails,
        ):
            _redact_tables(warehouse, pii_dfs, _Identities(ids, emails))
            for table in delivery_tables:
                _redact_deliveries(warehouse, table, _Identities(ids, emails))
        if delivery_tables:
            malformed = union_by_name(
                _find_unsearchable_deliveries(table, warehouse.read(table))
                for table in delivery_tables
            )
            warehouse.append(
                {
                    UNSEARCHABLE_DELIVERIES: malformed.subtract(
                        warehouse.read(UNSEARCHABLE_DELIVERIES)
                    )
                }
            )
        return [
            folder
            for table in (*pii_dfs, *delivery_tables)
            for folder in warehouse.superseded(table)
        ]


def read_with_erased_flag(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the table with the extra ``erased`` column, which an erasure adds to the files it writes."""
    return warehouse.read(_with_erased_column(table))


def _with_erased_column(table: Table) -> Table:
    return replace(
        RAW_BY_MONTH if table == RAW else table,
        types={**table.types, "erased": "boolean"},
    )


def _get_pii_columns(table: Table) -> list[str]:
    return [name for name in PII_COLUMNS if name in table.types]


def _with_identity(df: DataFrame) -> DataFrame:
    """Add the typed ``customer`` id, and the SHA-256 hash of the email if it contains ``@``."""
    customer = col("client_id")
    if dict(df.dtypes)["client_id"] == "string":
        customer = DEFAULT_FORMAT.value("client_id", customer)
    email = col("email") if "email" in df.columns else lit(None).cast("string")
    return df.withColumns(
        {
            "customer": customer,
            "email_sha256": when(email.contains("@"), sha2(email, 256)),
        }
    )


def _record_erased_identities(
    warehouse: Warehouse, requests: DataFrame, sources: Sequence[DataFrame]
) -> None:
    existing = warehouse.read(ERASED_IDENTITIES)
    requested = union_by_name(
        [requests.filter(present("client_id")).select("client_id"), existing]
    )
    with working_copy(
        requested.select(col("client_id").alias("customer")).distinct()
    ) as ids:
        identity_dfs = (
            _with_identity(df).select("customer", "email_sha256").distinct()
            for df in sources
        )
        matches = [
            skew_join(pairs, ids, ["customer"], "left_semi").toDF(*existing.columns)
            for pairs in identity_dfs
        ]
        warehouse.append(
            {ERASED_IDENTITIES: union_by_name([requested, *matches]).subtract(existing)}
        )


def _redact_tables(
    warehouse: Warehouse, pii_dfs: dict[Table, DataFrame], identities: _Identities
) -> None:
    def redact(table: Table) -> tuple[DataFrame, int] | None:
        pii_columns = _get_pii_columns(table)
        redacted = identities.marked(pii_dfs[table]).withColumns(
            {
                "changes": col("to_erase") & any_of(map(present, pii_columns)),
                "erased": col("to_erase") | col("erased").eqNullSafe(True),
                **{name: when(~col("to_erase"), col(name)) for name in pii_columns},
            }
        )
        totals = [
            count("*"),
            *(
                F.sum(name)
                for name, dtype in table.types.items()
                if dtype.startswith("decimal")
            ),
        ]
        n_changes, *totals_after = redacted.agg(count_if("changes"), *totals).first()
        if totals_after != list(pii_dfs[table].agg(*totals).first()):
            raise TotalsChangedError(
                f"erasing would change the rows or amounts of {table}"
            )
        return (redacted, totals_after[0]) if n_changes else None

    changed = {
        table: result
        for table, result in run_concurrently(warehouse.spark, redact, pii_dfs).items()
        if result
    }
    warehouse.replace(
        {_with_erased_column(table): df for table, (df, _) in changed.items()},
        {table: n_rows for table, (_, n_rows) in changed.items()},
    )


def _split_bodies(responses: DataFrame) -> DataFrame:
    """Add each body's ``lines``, header first, and the header's ``names`` in lower case."""
    split = responses.withColumn("lines", csv_text.split_records(col("body")))
    return split.withColumn(
        "names", transform(csv_text.parse_header_names(get("lines", 0)), lower)
    )


def _parse_body_records(responses: DataFrame) -> DataFrame:
    """Extract each record's ``client_id`` and ``email`` as strings, with its response id and line index (``place``)."""
    positions = {
        name: (array_position("names", name) - 1).cast("int")
        for name in ("client_id", "email")
    }
    lines = _split_bodies(responses).withColumns(positions)
    lines = lines.select(
        "response_id", *positions, posexplode_outer("lines").alias("place", "line")
    )
    split = lines.filter(col("place") > 0).withColumn(
        "fields", csv_text.fields(col("line"))
    )
    return split.select(
        "response_id",
        "place",
        *(get("fields", col(name)).alias(name) for name in positions),
    )


def _redact_deliveries(
    warehouse: Warehouse, table: Table, identities: _Identities
) -> None:
    """Empty the PII fields of matching records. Bodies with no matches are preserved byte for byte."""

    def redact_field(field: Column, position: Column) -> Column:
        return when(get("names", position).isin(*PII_COLUMNS), "").otherwise(field)

    def redact_line(line: Column, line_index: Column) -> Column:
        redacted_line = array_join(
            transform(csv_text.split_raw_fields(line), redact_field), ","
        )
        return when(array_contains("places", line_index), redacted_line).otherwise(line)

    with warehouse.writing(table.landing):
        responses = warehouse.read(table)
        matched = identities.marked(_parse_body_records(responses)).filter("to_erase")
        with working_copy(
            matched.groupBy("response_id").agg(collect_set("place").alias("places"))
        ) as line_indices:
            redacted = _split_bodies(
                responses.join(line_indices, "response_id", "left")
            )
            redacted = redacted.withColumn("new_lines", transform("lines", redact_line))
            is_changed = col("new_lines") != col("lines")
            if not redacted.filter(present("places")).filter(is_changed).isEmpty():
                body = when(is_changed, array_join("new_lines", "\n")).otherwise(
                    col("body")
                )
                warehouse.replace(
                    {table: redacted.withColumn("body", body)},
                    {table: responses.count()},
                )


def _find_unsearchable_deliveries(table: Table, responses: DataFrame) -> DataFrame:
    """Return malformed deliveries in which a customer's PII could go undetected."""

    def is_malformed(line: Column) -> Column:
        return ~csv_text.quotes_close(line) | (
            size(csv_text.fields(line)) > size("names")
        )

    n_id_cols = size(F.filter("names", lambda name: name == "client_id"))
    malformed = _split_bodies(responses).filter(
        (size("lines") > 0) & ((n_id_cols != 1) | exists("lines", is_malformed))
    )
    return malformed.select(lit(table.name).alias("table_name"), "response_id")
