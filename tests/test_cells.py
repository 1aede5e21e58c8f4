"""Value-level tests for parsing and formatting money, dates, memos, CSV and header names."""

import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargetrace.functions import csv_text
from chargetrace.functions.dates import read_date, read_stamp
from chargetrace.functions.money import currency_text, read_milliunits
from chargetrace.functions.names import (
    NAMING_STYLES,
    normalize_header,
    normalize_column_name,
)
from chargetrace.functions.text import quoted, truncate_title
from chargetrace.operators import normalize
from chargetrace.sources.responses import parse_responses
from chargetrace.sources.schemas import TABLE_SCHEMAS, to_ddl
from tests.support import make_response_body, make_charge, june, make_response


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.range(1).select(
        F.explode(F.lit(list(values)).cast(f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_parses_money_strings_to_milliunits(spark):
    valid = {
        "$2.01": -2010,
        " $1,234.5": -1234500,
        "-$3.00": 3000,
        "$-0": 0,
        "999999999.999": -999999999999,
    }
    invalid = [None, "", "N/A", "$--", "USD 3.00", "1.", ".5", "+5", "1e3"]
    invalid += ["0.0001", "1234567890", "5\n", "\t5", "٥"]
    assert_maps(spark, read_milliunits, valid | dict.fromkeys(invalid))


def test_parses_cent_values_exactly(spark):
    cents = F.col("id")
    text = F.format_string("$%,d.%02d", F.expr("id DIV 100"), cents % 100)
    assert (
        spark.range(200_000)
        .where(~read_milliunits(text).eqNullSafe(cents * -10))
        .isEmpty()
    )


def test_formats_amounts_for_memos(spark):
    expected = {
        -12500: "12.5",
        -12050: "12.05",
        -1: "0.001",
        -100000: "100.0",
        3000: "-3.0",
        0: "0.0",
        None: "nan",
    }
    assert_maps(spark, currency_text, expected, "bigint")


def test_amount_conversion_round_trips(spark):
    ledger = spark.sql("SELECT explode(array(-12500, 1, -999999999999999)) AS amount")
    converted = normalize.convert_amounts(ledger, "currency")
    assert [row.amount for row in converted.collect()] == [
        Decimal("12.5"),
        Decimal("-0.001"),
        Decimal("999999999999.999"),
    ]
    assert (
        normalize.convert_amounts(converted, "milliunits").collect() == ledger.collect()
    )
    with pytest.raises(ValueError, match="euros"):
        normalize.convert_amounts(ledger, "euros")


def test_parses_date_strings(spark):
    format_cases = dict.fromkeys(
        ["03/09/21", "3/9/2021", " 2021-03-09 "], date(2021, 3, 9)
    )
    two_digit_years = {
        "1/1/69": date(1969, 1, 1),
        "1/1/68": date(2068, 1, 1),
        "2/29/00": date(2000, 2, 29),
    }
    invalid = [None, "", "pending", "02/29/21", "31/12/20", "0/1/21"]
    invalid += ["1/1/021", "1/1/2100", "2021-3-9", "1899-12-31"]
    assert_maps(
        spark, read_date, format_cases | two_digit_years | dict.fromkeys(invalid)
    )


def test_parses_file_name_dates(spark):
    invalid = ["31-Jun-2021", "01-JUL-2021", "01-Jul-1899", "00-Jul-2021", ""]
    assert_maps(
        spark, read_stamp, {"29-Feb-2020": date(2020, 2, 29)} | dict.fromkeys(invalid)
    )


def test_truncates_titles_by_character(spark):
    assert_maps(
        spark,
        lambda title: truncate_title(title, 3),
        {None: "...", "ab": "ab...", "🌿é🌿🌿": "🌿é🌿..."},
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("ab'\"\\\t\n\r é", max_size=6), min_size=30, max_size=30))
def test_quoted_titles_match_python_repr(spark, titles):
    assert evaluate(spark, quoted, titles) == [repr(title) for title in titles]


def parsed_csv(text):
    records = F.transform(csv_text.extract_records(text), csv_text.raw_cells)
    return F.transform(records, lambda cells: F.transform(cells, csv_text.cell_value))


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\n\r \\é', max_size=4), min_size=1, max_size=4), max_size=8
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trips(spark, records, quoting, line_terminator):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
        records
    )
    assert evaluate(spark, parsed_csv, [buffer.getvalue()]) == [
        [[cell or None for cell in record] for record in records]
    ]


def test_parses_csv_edge_cases(spark):
    expected = {
        '\N{ZERO WIDTH NO-BREAK SPACE}"a",b\n\n\r\nc,': [["a", "b"], ["c", None]],
        '12" pan,6" lid\n x ,a\rb': [['12" pan', '6" lid'], [" x ", "a\rb"]],
        'a,"cut\noff, here': [["a", "cut\noff, here"]],
        "": [],
    }
    assert_maps(spark, parsed_csv, expected)
    assert_maps(
        spark,
        csv_text.has_open_quote,
        {'"': True, '"a""': True, '"a"""': False, '""': False, 'a"': False},
    )


def test_parses_megabyte_cell_without_truncation(spark):
    content = 'a "quoted",\nline' * 70_000
    text = 'x,"' + content.replace('"', '""') + '"\n' + "y\r" * 100_000
    assert evaluate(spark, parsed_csv, [text]) == [[["x", content], ["y\r" * 100_000]]]


def test_accepts_only_well_formed_response_bodies(spark):
    # The malformed bodies are synthetic.
    valid_body = make_response_body(
        [
            make_charge(
                "t1",
                june(1),
                -5,
                memo='a "]}" b',
                subtransactions=[{"amount": -5, "memo": None}],
            )
        ]
    )
    malformed = [valid_body[:length] for length in range(len(valid_body))]
    malformed += [
        f"{valid_body}}}",
        f"{valid_body}]}}",
        f"{valid_body},{valid_body}",
        f"{valid_body} x",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    rows = [
        make_response(response_id, text)
        for response_id, text in enumerate([f" {valid_body}\n", *malformed])
    ]
    parsed = parse_responses(
        spark.createDataFrame(rows, to_ddl(TABLE_SCHEMAS["ledger_responses"]))
    )
    assert [row.response_id for row in parsed.where("outcome = 'good'").collect()] == [
        0
    ]


HEADERS = ["Order ID", "Carrier & Tracking No.", "buyerGroup", "Buyer Group", "#"]


@pytest.mark.parametrize(
    ("style", "names"),
    [
        (
            "space",
            ["order_id", "carrier_&_tracking_no.", "buyergroup", "buyer_group", "#"],
        ),
        (
            "runs",
            ["order_id", "carrier_tracking_no_", "buyergroup", "buyer_group", "_"],
        ),
        (
            "chars",
            ["order_id", "carrier___tracking_no_", "buyergroup", "buyer_group", "_"],
        ),
        (
            "snake",
            ["order_id", "carrier_tracking_no", "buyer_group", "buyer_group_2", "x"],
        ),
    ],
)
def test_normalizes_column_names(spark, style, names):
    report = spark.range(1).select(*["id"] * len(HEADERS)).toDF(*HEADERS)
    assert normalize.normalize_columns(report, style).columns == names


@pytest.mark.parametrize("style", NAMING_STYLES)
def test_header_normalization_matches_column_name_normalization(spark, style):
    headers = [*HEADERS, "", " PO Line #", "Größe\n", "a1B__c"]
    assert evaluate(spark, lambda cell: normalize_header(cell, style), headers) == [
        normalize_column_name(h, style) for h in headers
    ]


def test_infers_types_from_column_names_unless_columns_are_specified(spark):
    report = spark.sql(
        "SELECT '$1' AS `sub.total`, '$2' AS price, '1/2/21' AS order_date, 'Kim' AS updated_by"
    )
    assert tuple(normalize.type_report(report).first()) == (
        -1000,
        "$2",
        date(2021, 1, 2),
        None,
    )
    explicitly_typed = normalize.parse_dates(
        normalize.money_to_decimal(report, columns=["price"]), columns=["order_date"]
    )
    assert tuple(explicitly_typed.first()) == (
        "$1",
        Decimal(2),
        date(2021, 1, 2),
        "Kim",
    )
