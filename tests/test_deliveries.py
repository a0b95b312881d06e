import csv
import io
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, forall, transform

from tests import harness
from tests.harness import values
from tests.made_up import HEADER, BASE_TIME, csv_body, make_df, line, response
from tillhouse.functions import csv_text
from tillhouse.schema import FEED_COLUMNS, RESPONSE_TYPES, ColumnError
from tillhouse.sources.csv_files import read_bulk_csv, read_delivery_files
from tillhouse.sources.deliveries import (
    PARSED_RECORDS,
    REJECTED_DELIVERIES,
    check_headers,
    explode_records,
    parse_deliveries,
    store_parsed_deliveries,
    type_deliveries,
)


def responses(spark, *bodies):
    return make_df(
        spark,
        [response(response_id, body) for response_id, body in enumerate(bodies)],
        RESPONSE_TYPES,
    )


def split_documents(spark, documents):
    fields_col = transform(csv_text.split_records(col("body")), csv_text.fields)
    return [
        row[0]
        for row in responses(spark, *documents)
        .orderBy("response_id")
        .select(fields_col)
        .collect()
    ]


def test_split_matches_csv_module_for_all_short_documents(spark):
    def parse_csv(document):
        return [
            record for record in csv.reader(io.StringIO(document, newline="")) if record
        ]

    tokens = ["a", ",", '"', "\n", "\r\n"]
    documents = [
        "".join(sequence)
        for length in range(7)
        for sequence in product(tokens, repeat=length)
    ]
    valid_documents = [
        document
        for document in documents
        if parse_csv(document + "\nend")[-1] == ["end"]
    ]
    assert split_documents(spark, valid_documents) == [
        parse_csv(document) for document in valid_documents
    ]

    all_quotes_closed = forall(
        csv_text.split_records(col("body")), csv_text.quotes_close
    )
    assert values(
        responses(spark, *documents).filter(all_quotes_closed), "body"
    ) == sorted(valid_documents)


def test_bare_carriage_return_and_backslash_are_literals(spark):
    assert split_documents(spark, ['a\rb,"c\\",d\r']) == [[["a\rb", "c\\", "d\r"]]]


def test_large_field_with_many_quotes_does_not_overflow_stack(spark):
    name = 'x",\n' * 200_000
    parsed_df = parse_deliveries(responses(spark, csv_body(line(1, nom_client=name))))
    assert values(explode_records(parsed_df), "nom_client") == [name]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    names=st.lists(
        st.text(st.sampled_from(' ,"\\\r\n\té\U0001f600a'), min_size=1),
        min_size=5,
        max_size=30,
    ),
    columns=st.permutations([*FEED_COLUMNS, "note"]),
    ending=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trip_preserves_text_for_any_layout(spark, names, columns, ending):
    body = csv_body(
        *(line(1, nom_client=name) for name in names), columns=columns, ending=ending
    )
    records_df = explode_records(
        parse_deliveries(responses(spark, "\N{BYTE ORDER MARK}" + body))
    )
    assert values(records_df, "record_no", "nom_client") == list(enumerate(names, 1))


def test_invalid_deliveries_report_fault_and_reason(spark):
    # Synthetic deliveries with deliberate errors.
    valid_body = csv_body(line(1))
    cases = [
        (response(0, valid_body), None, None),
        (response(1, valid_body, http_status=500), "failed", "HTTP status 500"),
        (response(2, valid_body, http_status=None), "failed", "no answer"),
        (response(3, valid_body + '"cut'), "unreadable", "a quote is never closed"),
        (
            response(4, valid_body.replace("email", "mail")),
            "unreadable",
            "missing columns: email",
        ),
        (response(5, HEADER + ",pays"), "unreadable", "ambiguous columns: pays"),
        (
            response(6, valid_body + "," * 20),
            "unreadable",
            "a record has too many fields",
        ),
        (
            response(7, csv_body(line(1), line(2, stock="2.7"))),
            "malformed",
            "record 2 has malformed stock",
        ),
    ]
    typed_df = type_deliveries(
        make_df(spark, [case[0] for case in cases], RESPONSE_TYPES)
    )
    assert values(typed_df, "response_id", "fault", "reason") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
    assert values(explode_records(typed_df), "response_id") == [0]


def test_header_check_prefers_exact_case_match(spark):
    checks_df = check_headers(
        responses(
            spark,
            HEADER + ",Stock",
            HEADER.replace("stock", "Stock,STOCK"),
            '"' + HEADER,
        )
    )
    assert values(
        checks_df, "response_id", "n_names", "ambiguous_columns", "n_extra", "accepted"
    ) == [
        (0, 21, "", 1, True),
        (1, 21, "stock", 0, False),
        (2, 0, "", 0, False),
    ]


def test_store_parsed_deliveries_is_idempotent(spark, warehouse):
    for _ in range(2):
        store_parsed_deliveries(warehouse, responses(spark, HEADER + "\n7", "<html>"))
    assert values(warehouse.read(PARSED_RECORDS), "client_id", "nom_client") == [
        ("7", None)
    ]
    assert values(warehouse.read(REJECTED_DELIVERIES), "fault", "body") == [
        ("unreadable", "<html>")
    ]


def test_reads_delivery_files_with_different_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        csv_body(line(1, ville="Orléans")), encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text(csv_body(line(2), columns=FEED_COLUMNS[::-1]))
    (tmp_path / "notes.txt").write_text("not a delivery")
    records_df = explode_records(
        type_deliveries(read_delivery_files(spark, str(tmp_path)))
    )
    assert values(records_df, "commande_id", "ville") == [(1, "Orléans"), (2, "Lille")]


def test_bulk_read_casts_fields_and_sets_received_at(spark, tmp_path):
    row = line(1, nom_client='a "b",\nc', pays="NA", sous_total="2.675")
    (tmp_path / "a.csv").write_text(
        csv_body(row, columns=[f" {name.upper()} " for name in FEED_COLUMNS])
    )
    batch_df = read_bulk_csv(spark, str(tmp_path), received_at=BASE_TIME)
    assert values(batch_df, "nom_client", "pays", "sous_total", "received_at") == [
        ('a "b",\nc', None, Decimal("2.68"), BASE_TIME)
    ]


@pytest.mark.parametrize(
    ("body", "error", "message"),
    [
        (
            csv_body(line(1), columns=FEED_COLUMNS[1:]),
            ColumnError,
            "missing columns: client_id",
        ),
        (
            csv_body(line(7, quantite="2.7")),
            PySparkException,
            "order 7 has malformed quantite",
        ),
        (
            csv_body(line(1), columns=[*FEED_COLUMNS, "stock"]),
            ColumnError,
            "ambiguous columns: stock",
        ),
        ("", ColumnError, "no header"),
        (
            csv_body(*map(line, range(3))).replace("Stylo", '"Stylo', 1),
            PySparkException,
            "quote is never closed",
        ),
        (csv_body(line(1)).rstrip() + ",more\n", PySparkException, "too many fields"),
        (csv_body(line(1)) * 2, ColumnError, "repeats its header"),
    ],
    ids=[
        "column",
        "field",
        "ambiguous",
        "empty",
        "open quote",
        "overlong",
        "second header",
    ],
)
def test_bulk_read_rejects_invalid_file(spark, tmp_path, body, error, message):
    (tmp_path / "a.csv").write_text(body)
    for multiline in (True, False):
        with pytest.raises(error, match=message):
            read_bulk_csv(spark, str(tmp_path), line_breaks_in_fields=multiline)


def test_bulk_read_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        csv_body(line(1), columns=["Stock", *FEED_COLUMNS]).replace("\n40,", "\n7,")
    )
    reversed_columns_csv = csv_body(line(2), columns=FEED_COLUMNS[::-1], ending="\r\n")
    (tmp_path / "b.csv").write_text("\N{BYTE ORDER MARK}\r\n" + reversed_columns_csv)
    assert values(read_bulk_csv(spark, str(tmp_path)), "commande_id", "stock") == [
        (1, 40),
        (2, 40),
    ]


@pytest.mark.parametrize(
    "names",
    [["plain", 'a "b", c'], ["plain", "a\r\n\nb", '"\n' * 150, '\n",\n', "x\n" * 400]],
)
def test_parallel_bulk_read_preserves_records_across_split_boundaries(
    spark, tmp_path, names
):
    rows = [
        line(order_id, nom_client=names[order_id % len(names)])
        for order_id in range(40)
    ]
    (tmp_path / "a.csv").write_bytes(csv_body(*rows).encode())
    with harness.settings(
        spark, {**harness.LARGE_SCALE_CONF, "spark.sql.files.maxPartitionBytes": "333"}
    ):
        assert spark.read.text(str(tmp_path), lineSep="\n").rdd.getNumPartitions() > 10
        batch_df = read_bulk_csv(spark, str(tmp_path))
    assert len(batch_df.inputFiles()) > 10
    assert values(batch_df, "commande_id", "nom_client") == [
        (row["commande_id"], row["nom_client"]) for row in rows
    ]
