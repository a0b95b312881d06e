"""Schemas for the order feed, the five entities it is normalized into, and their tables.

Table and column names are in French to match the shops' source systems.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(38,2)"
TIME = "timestamp_ntz"

RECEIVED_AT = "received_at"
EXPORTED_AT = "exported_at"
INGESTED_AT = "datetime_ingestion"

LAYERS = ("raw", "refined", "report")

# Feed columns, in order. Each row pairs one order line with one of the order's payments.
FEED_TYPES = {
    "client_id": "bigint",
    "nom_client": "string",
    "email": "string",
    "ville": "string",
    "pays": "string",
    "genre": "string",
    "commande_id": "bigint",
    "date_commande": "date",
    "montant_total": MONEY,
    "statut": "string",
    "produit_id": "bigint",
    "nom_produit": "string",
    "prix_unitaire": MONEY,
    "quantite": "int",
    "sous_total": MONEY,
    "stock": "int",
    "paiement_id": "bigint",
    "mode_paiement": "string",
    "statut_paiement": "string",
    "date_paiement": "date",
}
FEED_COLUMNS = tuple(FEED_TYPES)

# Schemas for the feed's four input formats. All timestamps are UTC.
RESPONSE_TYPES = {
    "response_id": "bigint",
    "url": "string",
    "scheduled_at": TIME,
    "fetched_at": TIME,
    "http_status": "int",
    "body": "string",
}
TEXT_TYPES = {
    "row_id": "bigint",
    **dict.fromkeys(FEED_COLUMNS, "string"),
    RECEIVED_AT: TIME,
}
BATCH_TYPES = {**FEED_TYPES, RECEIVED_AT: TIME}
EXPORT_TYPES = {**FEED_TYPES, EXPORTED_AT: TIME}

ERASURE_REQUEST_TYPES = {
    "request_id": "bigint",
    "client_id": "bigint",
    "requested_at": TIME,
}

# Offsetting from the epoch gives UTC regardless of the session time zone.
_UTC_NOW = "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


class ColumnError(ValueError):
    """Raised when required input columns are missing or ambiguous."""


def to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


def get_feed_types(*columns: str) -> dict[str, str]:
    return {name: FEED_TYPES[name] for name in columns}


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select, order and cast the columns named in ``types``.

    Column names are trimmed and matched exactly, falling back to a case-insensitive match. All
    missing or ambiguous columns are reported in one error, before any data is read.
    """
    candidates = {name: _find_matching_columns(name, df.columns) for name in types}
    errors = {
        "missing": [name for name, matches in candidates.items() if not matches],
        "ambiguous": [name for name, matches in candidates.items() if len(matches) > 1],
    }
    if any(errors.values()):
        raise ColumnError(
            "; ".join(
                f"{kind} columns: {','.join(names)}"
                for kind, names in errors.items()
                if names
            )
        )
    return df.selectExpr(
        *(
            f"CAST(`{candidates[name][0]}` AS {dtype}) AS {name}"
            for name, dtype in types.items()
        )
    )


def _find_matching_columns(target_name: str, columns: Sequence[str]) -> list[str]:
    exact_matches = [name for name in columns if name.strip(" \t") == target_name]
    return exact_matches or [
        name for name in columns if name.strip(" \t").lower() == target_name
    ]


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    ``defaults`` maps columns to the SQL expressions used when an insert omits them. ``divided_by``
    maps partition directory names to the SQL expressions that partition rows on write. ``key`` is the
    lookup key, so compacted files are sorted by it. The ``landing`` tables use a separate writer lease.
    """

    layer: str
    name: str
    types: Mapping[str, str] = field(compare=False, repr=False)
    defaults: Mapping[str, str] = field(default_factory=dict, compare=False, repr=False)
    divided_by: Mapping[str, str] = field(
        default_factory=dict, compare=False, repr=False
    )
    key: str | None = field(default=None, compare=False, repr=False)
    landing: bool = field(default=False, compare=False, repr=False)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class Entity:
    """A subset of the feed's columns. ``key`` is used to detect new rows; if ``unique``, it is also the primary key."""

    name: str
    key: str
    attributes: tuple[str, ...]
    unique: bool = True

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    @property
    def refined(self) -> Table:
        """The table that incremental loads append to."""
        return Table("refined", self.name, get_feed_types(*self.columns), key=self.key)

    @property
    def snapshot(self) -> Table:
        """The table that snapshot loads overwrite."""
        return Table("raw", self.name, get_feed_types(*self.columns))


CUSTOMERS = Entity(
    "clients", "client_id", ("nom_client", "email", "ville", "pays", "genre")
)
ORDERS = Entity(
    "commandes",
    "commande_id",
    ("client_id", "date_commande", "montant_total", "statut"),
)
LINES = Entity(
    "details_commandes",
    "commande_id",
    ("produit_id", "quantite", "prix_unitaire", "sous_total"),
    unique=False,
)
PRODUCTS = Entity("produits", "produit_id", ("nom_produit", "prix_unitaire", "stock"))
PAYMENTS = Entity(
    "paiements",
    "paiement_id",
    ("commande_id", "mode_paiement", "statut_paiement", "date_paiement"),
)

ENTITIES = (CUSTOMERS, ORDERS, LINES, PRODUCTS, PAYMENTS)
KEYED_ENTITIES = tuple(entity for entity in ENTITIES if entity.unique)

RAW = Table(
    "raw",
    "ecom_db",
    {**FEED_TYPES, INGESTED_AT: TIME},
    defaults={INGESTED_AT: _UTC_NOW},
    key="commande_id",
)
CORE_TABLES = (RAW, *(entity.refined for entity in ENTITIES))


def union_tables(
    tables: Mapping[Table, DataFrame], types: Mapping[str, str] = FEED_TYPES
) -> DataFrame:
    """Union the tables as ``table_name`` followed by the columns in ``types``, filling missing columns with null."""

    def align_columns(table: Table, df: DataFrame) -> DataFrame:
        columns = [
            name if name in table.types else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in types.items()
        ]
        return df.selectExpr(f"'{table.name}' AS table_name", *columns)

    return reduce(
        DataFrame.union, (align_columns(table, df) for table, df in tables.items())
    )
