"""Synthetic test data. None of the people, shops or addresses are real."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import (
    BATCH_TYPES,
    ENTITIES,
    ERASURE_REQUEST_TYPES,
    EXPORT_TYPES,
    FEED_COLUMNS,
    FEED_TYPES,
    KEYED_ENTITIES,
    MONEY,
    RAW,
    RESPONSE_TYPES,
    TEXT_TYPES,
    TIME,
    to_ddl,
)

# This time falls in the DST gap in much of Europe, which exposes any conversion through a local time zone.
BASE_TIME = datetime(2025, 3, 30, 2, 30)
HEADER = ",".join(FEED_COLUMNS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    MONEY: pa.decimal128(10, 2),
    TIME: pa.timestamp("us"),
}
_NAME_VARIANTS = ["Zoé", "Zoe\N{COMBINING ACUTE ACCENT}", "zoe", " Zoe "]
_NAMES = [
    *_NAME_VARIANTS,
    'a "b", c',
    "two\nlines",
    "back\\",
    "007",
    "\N{FULLWIDTH TILDE}",
    "\U0001f600",
]
_AMOUNTS = list(
    map(Decimal, ["0.00", "-3.50", "5.00", "10.00", "15.00", "99999999.99"])
)
_DAYS = [
    date(1970, 1, 1),
    date(2035, 1, 1),
    *(date(2025, 4, 2) - timedelta(days=n * n) for n in range(20)),
]
_VALUES_BY_COLUMN = {
    "client_id": [*range(14), -1, 2**40],
    "nom_client": _NAMES,
    "email": [
        "",
        " ",
        "A@shop.example ",
        "a@shop.example",
        *(f"{n}@shop.example" for n in range(9000)),
    ],
    "ville": ["Orléans", " ORLÉANS", "Lille", ""],
    "pays": ["FR", "fr ", "BE", "NA", ""],
    "genre": ["F", "M"],
    "date_commande": _DAYS,
    "montant_total": _AMOUNTS,
    "statut": ["open", "Open ", "shipped", "delivered", " CANCELLED", ""],
    "produit_id": [*range(14), -1, 2**40],
    "nom_produit": _NAMES,
    "prix_unitaire": _AMOUNTS,
    "quantite": [-1, 0, 1, 2, 3, 2**31 - 1],
    "sous_total": _AMOUNTS,
    "stock": [-(2**31), -1, 0, 1, 5, 9, 2**31 - 1],
    "paiement_id": [*range(90), 2**63 - 1],
    "mode_paiement": ["card", "Card ", "cash"],
    "statut_paiement": [
        "paid",
        " PAID",
        "failed",
        "Failed",
        "pending",
        "pending",
        "refunded",
        "other",
    ],
    "date_paiement": _DAYS,
}
# Deliberately malformed or edge-case string values for each type.
_RAW_VALUES_BY_TYPE = {
    "bigint": [
        "3.0",
        "+3",
        " 003 ",
        "2.7",
        "3.",
        "1e3",
        "3\n",
        "\t3",
        "-0",
        str(2**63),
        str(-(2**63)),
    ],
    "int": [
        "3.00",
        "2147483648",
        "-2147483648",
        "0" * 40 + "7",
        "1_000",
        "0x1F",
        "\N{THAI DIGIT THREE}",
    ],
    MONEY: [
        "2.675",
        "-2.675",
        "-0.004",
        "99999999.994",
        "99999999.995",
        "$5.00",
        "5,00",
        ".5",
        "9" * 50,
        " 7 ",
    ],
    "date": [
        "2025-02-30",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2025-3-4",
        "3/4/2025",
        "27/03/2025",
        "2025",
    ],
    "string": ["na", " NA", "None", "null"],
}


def at_minute(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def line(order: int | None, **changes: object) -> dict:
    """Build a valid feed row for one unit of product 10, received at ``BASE_TIME``; ``changes`` overrides columns."""
    row = {
        "client_id": 1,
        "nom_client": "Client Un",
        "email": "un@shop.example",
        "ville": "Lille",
        "pays": "FR",
        "genre": "F",
        "commande_id": order,
        "date_commande": date(2025, 3, 1),
        "montant_total": Decimal("5.00"),
        "statut": "open",
        "produit_id": 10,
        "nom_produit": "Stylo",
        "prix_unitaire": Decimal("5.00"),
        "quantite": 1,
        "sous_total": Decimal("5.00"),
        "stock": 40,
        "paiement_id": 900 + (order or 0),
        "mode_paiement": "card",
        "statut_paiement": "paid",
        "date_paiement": date(2025, 3, 1),
    }
    return {
        **row,
        "received_at": BASE_TIME,
        "exported_at": BASE_TIME,
        "datetime_ingestion": BASE_TIME,
        **changes,
    }


def csv_body(
    *rows: Mapping, columns: Iterable[str] = FEED_COLUMNS, ending: str = "\n"
) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    records = [
        ",".join(format_field(row.get(name.strip().lower())) for name in columns)
        for row in rows
    ]
    return ending.join([",".join(columns), *records, ""])


def response(
    response_id: int,
    body: str | None = None,
    minute: float | None = None,
    **changes: object,
) -> dict:
    """Build a successful HTTP response row for the run scheduled at ``minute`` (defaults to ``response_id``)."""
    timestamp = at_minute(response_id if minute is None else minute)
    row = {
        "url": "https://shop.example/1",
        "scheduled_at": timestamp,
        "fetched_at": timestamp,
        "http_status": 200,
    }
    return {"response_id": response_id, **row, "body": body, **changes}


def make_arrow_table(
    rows: Iterable[Mapping], column_types: Mapping[str, str]
) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    column_types: Mapping[str, str] = BATCH_TYPES,
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, column_types), to_ddl(column_types)
    )


def write_edge_case_tables(output_dir: Path, seed: int, size: int = 240) -> None:
    """Write Parquet tables sampled from small value sets to produce nulls, duplicates, ties, conflicts and extremes."""
    rng = random.Random(seed)

    def generate_rows(
        first_order_id: int, timestamp_column: str, timestamps: list[datetime]
    ) -> list[dict]:
        rows = [
            {
                **_make_edge_case_row(rng, first_order_id),
                timestamp_column: rng.choice(timestamps),
            }
            for _ in range(size)
        ]
        return rows + rows[: size // 8]

    week = timedelta(days=7)
    batch_times = [
        BASE_TIME + n * week + timedelta(microseconds=offset)
        for n in range(4)
        for offset in (0, 1)
    ]
    ingestion_times = [
        *(BASE_TIME - n * n * week for n in range(6)),
        datetime(2025, 3, 3),
        datetime(2025, 3, 10),
    ]
    export_rows = generate_rows(0, "exported_at", batch_times[::2])
    text_rows = [
        _corrupt_fields(rng, _make_edge_case_row(rng, 0), 0.1) for _ in range(size * 3)
    ]
    erasure_client_ids = [1, 1, 4, 9, 99, None][:size]
    erasure_requests = [
        {"request_id": n, "client_id": client_id, "requested_at": BASE_TIME}
        for n, client_id in enumerate(erasure_client_ids)
    ]
    tables = {
        "erasure_requests": (erasure_requests, ERASURE_REQUEST_TYPES),
        "feed_batches": (generate_rows(50, "received_at", batch_times), BATCH_TYPES),
        "feed_snapshots": (
            export_rows + _with_valid_unique_keys(export_rows, at_minute(1)),
            EXPORT_TYPES,
        ),
        "raw_ecom_db": (
            generate_rows(0, "datetime_ingestion", ingestion_times),
            RAW.types,
        ),
        "feed_text": (
            [
                {**row, "row_id": n, "received_at": at_minute(n)}
                for n, row in enumerate(text_rows)
            ],
            TEXT_TYPES,
        ),
        "feed_responses": (
            [_make_edge_case_response(rng, n) for n in range(size)],
            RESPONSE_TYPES,
        ),
    }
    for entity in ENTITIES:
        source_rows = tables["raw_ecom_db"][0][size // 2 :] + generate_rows(
            20, "received_at", [BASE_TIME]
        )
        if entity.unique:
            source_rows = list(
                {
                    row[entity.key]: row
                    for row in source_rows
                    if row[entity.key] is not None
                }.values()
            )
        refined_rows = [
            row for row in source_rows if row[entity.key] not in (2, 3, 5, 7)
        ]
        tables[f"refined_{entity.name}"] = (refined_rows, entity.refined.types)
    for name, (table_rows, column_types) in tables.items():
        pq.write_table(
            make_arrow_table(table_rows, column_types), output_dir / f"{name}.parquet"
        )


def _make_edge_case_row(rng: random.Random, first_order_id: int) -> dict:
    values = {
        **_VALUES_BY_COLUMN,
        "commande_id": range(first_order_id, first_order_id + 70),
    }
    row = {
        name: None if rng.random() < 0.08 else rng.choice(choices)
        for name, choices in values.items()
    }
    return (
        {**row, "email": rng.choice(_VALUES_BY_COLUMN["email"][:4])}
        if rng.random() < 0.03
        else row
    )


def _with_valid_unique_keys(rows: list[dict], exported_at: datetime) -> list[dict]:
    """Return export rows with no null keys and a single set of attribute values per key."""
    valid_rows = [
        dict(row)
        for row in rows
        if all(row[entity.key] is not None for entity in KEYED_ENTITIES)
    ]
    for entity in reversed(KEYED_ENTITIES):
        attributes_by_key = {
            row[entity.key]: {name: row[name] for name in entity.attributes}
            for row in valid_rows
        }
        valid_rows = [
            {**row, **attributes_by_key[row[entity.key]], "exported_at": exported_at}
            for row in valid_rows
        ]
    return valid_rows


def _corrupt_fields(rng: random.Random, row: dict, corruption_rate: float) -> dict:
    def to_raw_value(name: str) -> str | None:
        if rng.random() < corruption_rate:
            return rng.choice([*_RAW_VALUES_BY_TYPE[FEED_TYPES[name]], "NA", "", " "])
        return None if row[name] is None else str(row[name])

    return {name: to_raw_value(name) for name in FEED_COLUMNS}


def _make_edge_case_response(rng: random.Random, response_id: int) -> dict:
    columns = rng.choice(
        [
            FEED_COLUMNS,
            FEED_COLUMNS,
            rng.sample(FEED_COLUMNS, len(FEED_COLUMNS)),
            [f" {name.upper()}\t" for name in FEED_COLUMNS],
            ["note", "Stock", *FEED_COLUMNS],
            [*FEED_COLUMNS[2:], "email"],
        ]
    )
    rows = [
        _corrupt_fields(rng, _make_edge_case_row(rng, 0), 0.01)
        for _ in range(rng.randrange(4))
    ]
    body = csv_body(
        *rows, *rows[:1], columns=columns, ending=rng.choice(["\n", "\r\n", "\n\n"])
    )
    truncated_body = body[: rng.randrange(len(body))]
    edge_case_bodies = [
        None,
        "",
        "\N{BYTE ORDER MARK}" + body,
        truncated_body,
        body + '"open',
        body + "," * 30,
        '"' + body,
    ]
    scheduled_minute = rng.randrange(50) + rng.choice([0, 0, 0, 0.5])
    return response(
        response_id,
        rng.choice(edge_case_bodies) if rng.random() < 0.3 else body,
        scheduled_minute,
        url=rng.choice(
            [
                "https://shop.example/1",
                "https://SHOP.example/1",
                "https://shop.example/2",
            ]
        ),
        fetched_at=at_minute(scheduled_minute + rng.choice([0, 0, 5, 90])),
        http_status=rng.choice([200, 200, 200, 200, 399, 400, 503, None]),
    )
