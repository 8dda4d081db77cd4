from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tests.support import formats
from tests.support.tables import assert_same_rows, create_df, to_dicts, to_sorted_tuples
from tillhouse.functions import dates, numbers, text
from tillhouse.functions.archive_keys import with_key_parts
from tillhouse.functions.payloads import BATCH_BYTES, binary_batches
from tillhouse.functions.sql import literal
from tillhouse.functions.stock import AVAILABLE_QUANTITY, TOTAL_INBOUND

INT_MAX = 2**31 - 1


@pytest.fixture
def check(spark):
    """Return a helper that asserts a SQL expression maps each case's input columns to the expected value."""

    def assert_expression(expression: str, schema: str, cases: dict) -> None:
        df = create_df(
            spark,
            schema,
            [args if isinstance(args, tuple) else (args,) for args in cases],
        )
        assert (
            dict(
                zip(
                    cases,
                    (
                        row["value"]
                        for row in to_dicts(df.selectExpr(f"{expression} AS value"))
                    ),
                )
            )
            == cases
        )

    return assert_expression


def test_clean_text_strips_unicode_whitespace(check):
    cases = {
        " a b\t": "a b",
        "\xa0\x1f\u3000a\x85": "a",
        "\u200ba": "\u200ba",
        " \n": None,
        "": None,
        None: None,
    }
    check(text.clean_text("x"), "x string", cases)


def test_safe_int_accepts_only_plain_32_bit_integers(check):
    valid_cases = {
        "+5": 5,
        "-3": -3,
        "\xa0007 ": 7,
        str(INT_MAX): INT_MAX,
        "0" * 40 + "1": 1,
    }
    invalid_inputs = [
        "1.0",
        "1e3",
        "1_000",
        "1,000",
        "N/A",
        "",
        "+",
        "1 2",
        "\u0663",
        "\x005",
        str(INT_MAX + 1),
        None,
    ]
    check(text.safe_int("x"), "x string", valid_cases | dict.fromkeys(invalid_inputs))


def test_words_returns_distinct_ascii_tokens(check):
    cases = {
        'Red pan, RED 12"': ["red", "pan", "12"],
        "caf\xe9s \u212a": ["caf", "s"],
        "--": [],
        None: None,
    }
    check(text.words("x"), "x string", cases)


def test_total_inbound_is_null_only_when_all_inputs_are_null(check):
    schema = "inbound_working_quantity int, inbound_shipped_quantity int, inbound_receiving_quantity int"
    check(
        TOTAL_INBOUND,
        schema,
        {
            (1, 2, 3): 6,
            (None, 4, None): 4,
            (None,) * 3: None,
            (INT_MAX,) * 3: 3 * INT_MAX,
        },
    )


def test_available_quantity_is_never_null_or_negative(check):
    cases = {
        (10, 3): 7,
        (2, 5): 0,
        (None, None): 0,
        (8, None): 8,
        (INT_MAX, -1): INT_MAX + 1,
    }
    check(AVAILABLE_QUANTITY, "fulfillable_quantity int, reserved_quantity int", cases)


def test_coverage_pct_rounds_half_up(check):
    cases = {
        (1, 16): Decimal("6.3"),
        (2, 3): Decimal("66.7"),
        (5, 5): Decimal(100),
        (0, 0): Decimal(0),
    }
    check(numbers.coverage_pct("n", "total"), "n bigint, total bigint", cases)


def test_format_size_rounds_half_to_even(check):
    cases = {
        0: "0 B",
        1023: "1023 B",
        1280: "1.2 KB",
        1792: "1.8 KB",
        2**20 - 1: "1024.0 KB",
        2**20: "1.0 MB",
    }
    check(
        numbers.format_size("x"),
        "x bigint",
        cases | {2**30: "1.00 GB", 9 * 2**27: "1.12 GB", 2**45: "32768.00 GB"},
    )


def test_last_full_week_excludes_current_week_on_saturday(check):
    cases = {date(2026, 3, 14): date(2026, 3, 1), date(2026, 3, 15): date(2026, 3, 8)}
    check(dates.last_full_week("x"), "x date", cases)


def test_full_weeks_excludes_partial_weeks(check):
    new_year = date(2025, 1, 1)
    sunday = date(2025, 1, 5)
    cases = {
        (new_year, date(2026, 3, 16)): 62,
        (new_year, date(2025, 1, 8)): 0,
        (sunday, date(2025, 1, 12)): 1,
    }
    check(
        f"size({dates.full_weeks('since', 'today')})", "since date, today date", cases
    )


def test_date_and_minute_conversions_use_utc(check):
    dst_transition = datetime(2026, 3, 8, 2, 30, 59)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    check(
        dates.utc_date("x"),
        "x timestamp",
        {dst_transition: date(2026, 3, 8), before_epoch: date(1969, 12, 31)},
    )
    check(
        dates.format_utc_minute("x"),
        "x timestamp",
        {dst_transition: "2026-03-08 02:30", before_epoch: "1969-12-31 23:59"},
    )


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${spark.master}", "\\u0041 \n%_", "'); DROP"]
)
def test_string_literals_round_trip_through_sql(spark, value):
    assert to_sorted_tuples(spark.sql(f"SELECT {literal(value)}")) == [(value,)]


def test_timestamp_literals_preserve_instant_across_time_zones(spark):
    noon = datetime(2026, 3, 16, 12)
    with_offset = noon.replace(hour=14, tzinfo=timezone(timedelta(hours=2)))
    assert to_sorted_tuples(
        spark.sql(f"SELECT {literal(noon)} AS a, {literal(with_offset)} AS b")
    ) == [(noon, noon)]


def test_binary_batches_splits_at_size_limit():
    assert [
        len(batch) for batch in binary_batches([b"a", bytes(BATCH_BYTES), None, b""])
    ] == [2, 2]


def test_with_key_parts_validates_archive_key_format(spark):
    sales_prefix = formats.FEED_PREFIXES["sales"]
    inventory_prefix = formats.FEED_PREFIXES["inventory"]
    cases = {
        f"{sales_prefix}US/2026/02/08/amazon_sales_traffic_US_2026-02-08_2026-02-14.json.gz": True,
        f"{sales_prefix}US/x/y/z/retry/amazon_sales_traffic_AA_2026-2-8_2026-2-14.json": True,
        f"{sales_prefix}US/2026/02/amazon_sales_traffic_US_2026-02-08_2026-02-14.json.gz": False,
        f"{sales_prefix}US/2026/02/08/amazon_sales_traffic_US_2025-02-30_2026-02-14.json.gz": False,
        f"{sales_prefix}US/2026/02/08/amazon_sales_traffic_U_S_2026-02-08_2026-02-14.json.gz": False,
        f"{sales_prefix}US/2026/02/08/amazon_sales_traffic_US_2026-02-08_2026-02-14.json.gz\n": False,
        f"{inventory_prefix}U.S/2026/03/13/inventory_U.S_5_1.tsv": True,
        f"{inventory_prefix}U.S/2026/03/13/inventory_UxS_51.tsv": False,
        f"{inventory_prefix}US/2026/03/13/listings_US_51.tsv": False,
        f"{inventory_prefix}US/2026/03/13/inventory_US_.tsv": False,
        "amazon/catalog/US/B1.json": True,
        "amazon/catalog/US/old/B1.json": False,
        "amazon/catalog//B1.json": False,
        "": False,
    }
    parsed_df = with_key_parts(create_df(spark, "s3_key string", zip(cases)))
    assert dict(to_sorted_tuples(parsed_df, "s3_key", "is_valid")) == cases
    assert_same_rows(
        parsed_df, [formats.parse_archive_key(key) | {"s3_key": key} for key in cases]
    )
