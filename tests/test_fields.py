from datetime import date
from decimal import Decimal

import pytest

from tests.harness import values
from tests.made_up import BASE_TIME, make_df
from tillhouse.functions.fields import FieldFormat
from tillhouse.schema import TEXT_TYPES, ColumnError, conform_to_schema
from tillhouse.sources.text import (
    REJECTED_RECORDS,
    TYPED_RECORDS,
    find_malformed_fields,
    store_typed_records,
    with_typed_record,
)

VALID_CASES = [
    ("quantite", "3.0", 3),
    ("quantite", " +003 ", 3),
    ("quantite", "-2147483648", -(2**31)),
    ("commande_id", "9223372036854775807.00", 2**63 - 1),
    ("sous_total", "2.675", Decimal("2.68")),
    ("sous_total", "-2.675", Decimal("-2.68")),
    ("sous_total", "2.674" + "9" * 60, Decimal("2.67")),
    ("sous_total", "99999999.994", Decimal("99999999.99")),
    ("date_commande", " 2024-02-29", date(2024, 2, 29)),
    ("date_commande", "0001-01-01", date(1, 1, 1)),
    ("nom_client", " 007 ", " 007 "),
    ("pays", "na", "na"),
    ("pays", "NA", None),
    ("stock", "NaN", None),
]
# Synthetic field values that are deliberately malformed.
INVALID_CASES = [
    ("quantite", "2.7", "form"),
    ("quantite", "3\n", "form"),
    ("quantite", " ", "form"),
    ("quantite", " NA", "form"),
    ("quantite", "2147483648", "range"),
    ("sous_total", "$5.00", "form"),
    ("sous_total", "1e3", "form"),
    ("sous_total", "99999999.995", "range"),
    ("date_commande", "2025", "form"),
    ("date_commande", "3/27/2025", "form"),
    ("date_commande", "2025-02-30", "range"),
    ("date_commande", "0000-01-01", "range"),
]


def make_records_df(spark, cases):
    rows = [
        {"row_id": row_id, "received_at": BASE_TIME, name: text}
        for row_id, (name, text, _) in enumerate(cases)
    ]
    return make_df(spark, rows, TEXT_TYPES)


def test_valid_fields_parse_to_expected_values(spark):
    rows = (
        with_typed_record(make_records_df(spark, VALID_CASES))
        .orderBy("row_id")
        .collect()
    )
    assert [row.typed[name] for row, (name, _, _) in zip(rows, VALID_CASES)] == [
        value for _, _, value in VALID_CASES
    ]
    assert {row.malformed_columns for row in rows} == {""}


def test_malformed_fields_are_reported_with_reason(spark):
    assert values(find_malformed_fields(make_records_df(spark, INVALID_CASES))) == [
        (n, *case) for n, case in enumerate(INVALID_CASES)
    ]


def test_each_record_is_stored_in_exactly_one_table_across_reloads(spark, warehouse):
    input_df = make_records_df(spark, VALID_CASES + INVALID_CASES)
    for field_format, n_rescued in [
        (FieldFormat(), 0),
        (FieldFormat(date_formats=("yyyy-MM-dd", "M/d/yyyy")), 1),
    ]:
        store_typed_records(warehouse, input_df, field_format)
        typed_df = warehouse.read(TYPED_RECORDS)
        rejected_df = warehouse.read(REJECTED_RECORDS)
        assert sorted(
            values(typed_df, "row_id") + values(rejected_df, "row_id")
        ) == values(input_df, "row_id")
        assert (typed_df.filter("rescued").count(), rejected_df.count()) == (
            n_rescued,
            len(INVALID_CASES) - n_rescued,
        )
        assert set(values(rejected_df, *TEXT_TYPES)) <= set(values(input_df))


def test_uses_first_format_that_yields_valid_date(spark):
    cases = [
        ("date_paiement", "03.04.2025", None),
        ("date_paiement", "12.31.2025", None),
    ]
    typed_df = with_typed_record(
        make_records_df(spark, cases),
        FieldFormat(date_formats=("dd.MM.yyyy", "MM.dd.yyyy")),
    )
    assert values(typed_df, "typed.date_paiement") == [
        date(2025, 4, 3),
        date(2025, 12, 31),
    ]


@pytest.mark.parametrize(
    "setting",
    [
        {"date_formats": ("yy-MM-dd",)},
        {"date_formats": ("yyyy-MM",)},
        {"date_formats": ()},
        {"column_null_tokens": {"country": ()}},
    ],
)
def test_field_format_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        FieldFormat(**setting)


def test_column_resolution_trims_names_and_prefers_exact_case(spark):
    df = spark.sql("SELECT 1 AS ` Stock `, 2 AS extra, 'a' AS ` pays`, 'b' AS PAYS")
    assert values(conform_to_schema(df, {"pays": "string", "stock": "int"})) == [
        ("a", 1)
    ]


def test_missing_and_ambiguous_columns_are_reported_together(spark):
    df = spark.sql("SELECT 1 AS Stock, 2 AS STOCK")
    with pytest.raises(
        ColumnError, match="missing columns: pays,ville; ambiguous columns: stock"
    ):
        conform_to_schema(df, {"pays": "string", "ville": "string", "stock": "int"})
