"""Tests for the report parsers. All payloads, including the malformed ones, are synthetic."""

import gzip
import json
from datetime import date
from decimal import Decimal
from random import Random
from unittest.mock import patch

from tests.support import formats, odd_tables
from tests.support.tables import assert_same_rows, create_df, to_sorted_tuples
from tillhouse.functions import documents
from tillhouse.sources.catalog_items import parse_catalog_items
from tillhouse.sources.inventory_reports import parse_inventory_files
from tillhouse.sources.listings_reports import parse_listings_files
from tillhouse.sources.sales_reports import parse_sales_files, read_sales_folder
from tillhouse.sources.tsv import read_tsv_cells, read_tsv_folder, read_tsv_headers


def create_files_df(spark, payloads):
    rows = [
        (n, date(2026, 3, 8), p if isinstance(p, bytes) else p.encode())
        for n, p in enumerate(payloads)
    ]
    return create_df(spark, "file_id bigint, report_date date, payload binary", rows)


def report(*elements: str) -> str:
    return f'{{"salesAndTrafficByAsin": [{", ".join(elements)}]}}'


def make_sales_json(units: str, amount: str = "0") -> str:
    return f'{{"salesByAsin": {{"unitsOrdered": {units}, "orderedProductSales": {{"amount": {amount}}}}}}}'


def get_rejection_reasons(spark, payloads) -> list:
    return [
        reason
        for _, reason in to_sorted_tuples(
            parse_sales_files(create_files_df(spark, payloads)).files,
            "file_id",
            "reason",
        )
    ]


def test_metrics_are_exact_decimals_rounded_half_away_from_zero(spark):
    elements = [
        make_sales_json('"7"', "1.005"),
        make_sales_json("-2.5", '"-1.005"'),
        make_sales_json("2147483647.4", "1.00499999999999999999"),
        "null",
    ]
    sales_df = parse_sales_files(create_files_df(spark, [report(*elements)])).rows
    assert to_sorted_tuples(
        sales_df, "row_pos", "units_ordered", "ordered_product_sales_amount", "end_date"
    ) == [
        (0, 7, Decimal("1.01"), date(2026, 3, 14)),
        (1, -3, Decimal("-1.01"), date(2026, 3, 14)),
        (2, 2147483647, Decimal("1.00"), date(2026, 3, 14)),
        (3, None, None, date(2026, 3, 14)),
    ]


def test_one_invalid_metric_rejects_entire_file(spark):
    payloads = [
        report(make_sales_json("1"), make_sales_json(metric))
        for metric in [*odd_tables.INVALID_METRICS, "2147483647.5"]
    ]
    assert set(get_rejection_reasons(spark, payloads)) == {"bad_value"}
    assert parse_sales_files(create_files_df(spark, payloads)).rows.isEmpty()


def test_malformed_json_and_schema_mismatches_are_rejected_as_bad_json(spark):
    schema_mismatches = [
        report(make_sales_json('"n/a"'), element)
        for element in odd_tables.INVALID_SALES_ELEMENTS
    ] + ['{"salesAndTrafficByAsin": {}}']
    assert set(
        get_rejection_reasons(
            spark, [*odd_tables.INVALID_DOCUMENTS, *schema_mismatches, b'{"a": "\xff"}']
        )
    ) == {"bad_json"}


def test_extreme_numbers_and_deep_nesting_are_validated_without_crashing(spark):
    nested_array = "[" * 5000 + "]" * 5000
    numbers = [
        '"1e-999999999"',
        '"0e99"',
        "1e-999999999",
        '"1e999999999"',
        '"1e99999999999999999999"',
        "9" * 900,
    ]
    assert (
        get_rejection_reasons(
            spark, [report(make_sales_json(number)) for number in numbers]
        )
        == [None] * 3 + ["bad_value"] * 3
    )
    assert None not in get_rejection_reasons(
        spark, [nested_array, report(make_sales_json(nested_array)), "{" * 5000]
    )


def test_payloads_that_escape_the_json_envelope_are_rejected(spark):
    suffixes = [
        ',null],"sealed":true} junk',
        ',null],"x":[{}',
        '],"items":[{}',
        ',{}],"x":[{}',
        ",{}]} junk",
        ",{}",
    ]
    assert set(
        get_rejection_reasons(
            spark, [report(make_sales_json("1")) + suffix for suffix in suffixes]
        )
    ) == {"bad_json"}
    items_df = parse_catalog_items(
        create_df(spark, "payload string", [("{}" + suffix,) for suffix in suffixes])
    )
    assert items_df.filter("readable").isEmpty()


def test_numbers_are_parsed_without_precision_loss(spark):
    expected_amounts = {
        "1.00499999999999999999e0": "1.00",
        "1.004" + "9" * 40: "1.00",
        "1.004" + "9" * 100_000: "1.00",
        "9.99999999999994999e11": "999999999999.99",
        "-100.5E-2": "-1.01",
        "0." + "0" * 2000 + "7e2001": "7.00",
        "1" + "0" * 2000 + "e-2000": "1.00",
    }
    literals = [
        literal for amount in expected_amounts for literal in (amount, f'"{amount}"')
    ]
    sales_df = parse_sales_files(
        create_files_df(
            spark, [report(make_sales_json("1", literal)) for literal in literals]
        )
    ).rows
    assert [
        amount
        for _, amount in to_sorted_tuples(
            sales_df, "file_id", "ordered_product_sales_amount"
        )
    ] == [Decimal(expected_amounts[literal.strip('"')]) for literal in literals]
    invalid_elements = [
        '{"childAsin": 1e2}',
        '{"salesByAsin": 1e2}',
        "{1e2: 3}",
        '{"x": 01e2}',
        '{"x": 1e2.5}',
    ]
    assert set(get_rejection_reasons(spark, map(report, invalid_elements))) == {
        "bad_json"
    }
    json_like_sku = '1e2, "sku": [\\'
    valid_df = parse_sales_files(
        create_files_df(spark, [report(json.dumps({"sku": json_like_sku, "x": 1e100}))])
    ).rows
    assert to_sorted_tuples(valid_df, "sku") == [(json_like_sku,)]


def test_valid_documents_are_parsed_regardless_of_size_or_depth(spark):
    nested_array = "[" * 300_000 + "]" * 300_000
    unknown_fields = [
        f'"x": "{"s" * 20_100_000}"',
        f'"x": {nested_array}',
        f'"{"n" * 60_000}": 1',
        f'"x": {"7" * 5000}',
    ]
    assert (
        get_rejection_reasons(
            spark, [report(f"{{{field}}}") for field in unknown_fields]
        )
        == [None] * 4
    )
    invalid_elements = [
        make_sales_json(nested_array),
        f'{{"s\\u006Bu": {nested_array}}}',
        f'{{"{"n" * 60_000}\\q": 1}}',
        make_sales_json(nested_array[:-1]),
    ]
    assert get_rejection_reasons(spark, map(report, invalid_elements)) == [
        "bad_value",
        "bad_json",
        "bad_json",
        "bad_json",
    ]
    catalog_rows = [
        (f'{{"relationships": [{{"childAsins": ["[", {child}]}}]}}',)
        for child in ("null", nested_array)
    ]
    assert to_sorted_tuples(
        parse_catalog_items(create_df(spark, "payload string", catalog_rows)),
        "readable",
    ) == [(False,), (True,)]


def test_rejection_reasons_match_strict_json_parser_on_fuzzed_reports(spark):
    rng, payloads = Random(6), []
    valid_report = report(
        '{"childAsin": "A\\u00e9", "x": [1, {"y": null}], "trafficByAsin": {}}',
        make_sales_json('"7"', "-10.25"),
    )
    for _ in range(4000):
        text = valid_report
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'{}[]",:\\ \n\x0c0-.e/'])
                + text[offset + rng.choice([0, 1, 1, 4]) :]
            )
        payloads.append(text.encode())
    assert get_rejection_reasons(spark, payloads) == [
        formats.parse_sales_report(payload)[0] for payload in payloads
    ]


def test_typical_documents_do_not_use_fallback_parser(spark):
    element_with_extra_fields = '{"sku": "caf\\u00e9 \\"sku\\": 1", "childAsin" : null, "x": [1e400, {"y": 1234567890123456789}]}'
    item = {
        "summaries": [{"brand": "Zoë"}],
        "relationships": [{"childAsins": ["A", None, "]"]}],
        "rank": 1e30,
    }
    with patch.object(
        documents, "_parse_carefully", return_value="raise_error('careful')"
    ):
        assert get_rejection_reasons(
            spark,
            [
                report(
                    make_sales_json('"7"', "1.005"),
                    make_sales_json("3.0", "null"),
                    element_with_extra_fields,
                ),
                "{}",
            ],
        ) == [None, None]
        items_df = parse_catalog_items(
            create_df(spark, "payload string", [(json.dumps(item, indent=1),)])
        )
        assert to_sorted_tuples(items_df, "brand") == [("Zoë",)]


def test_fast_path_and_fallback_match_strict_json_parser_on_random_values(spark):
    rng = Random(8)
    numbers = [
        "0",
        "-0",
        "7",
        "2.5",
        "-0.005",
        "9999.995",
        "999999999.5",
        "2147483647",
        "1e2",
        "null",
    ]
    numbers.append("0.1" + "9" * 25)
    strings = ['""', '"A"', '"null"', '"\\n"', "null"]
    edge_cases = [
        '"1,000"',
        '" 7"',
        '"+7"',
        '"07"',
        '"7."',
        '".5"',
        '"7\\n"',
        '"NaN"',
        '"\\u0037"',
    ]
    edge_cases += ["true", "[]", "{}", "[7]"]

    def make_field(name: str, typical_values: list[str]) -> str:
        key = name if rng.random() < 0.95 else f"\\u{ord(name[0]):04x}{name[1:]}"
        values = (
            typical_values if rng.random() < 0.85 else numbers + strings + edge_cases
        )
        return f'"{key}"{rng.choice(["", " "])}:{rng.choice(["", "\n"])}{rng.choice(values)}'

    def make_fields(typical_values: list[str], *names: str) -> str:
        return ", ".join(make_field(name, typical_values) for name in names)

    def make_sales_element() -> str:
        metrics = make_fields(
            [*numbers, *(f'"{n}"' for n in numbers[:-1])],
            "sessions",
            "buyBoxPercentage",
        )
        return f'{{{make_fields(strings, "sku")}, "trafficByAsin": {{{metrics}}}}}'

    def make_catalog_item() -> str:
        relationship = f'{{{make_fields(strings, "parentAsin")}, {make_fields([f"[{v}]" for v in [*strings, "1", ""]], "childAsins")}}}'
        return f'{{"summaries": [{{{make_fields(strings, "brand")}}}], "relationships": [{relationship}]}}'

    payloads = [report(make_sales_element()).encode() for _ in range(3000)]
    items = [make_catalog_item() for _ in range(2000)]
    reference_results = [formats.parse_sales_report(payload) for payload in payloads]
    null_row = dict.fromkeys(["sku", "sessions", "buy_box_percentage"])
    expected = [
        {"file_id": n, "reason": reason} | [*rows, null_row][0]
        for n, (reason, rows) in enumerate(reference_results)
    ]
    for needs_fallback in (documents._is_doubtful, lambda *_: "true"):
        with patch.object(documents, "_is_doubtful", needs_fallback):
            lines_df = parse_sales_files(create_files_df(spark, payloads)).lines
            assert_same_rows(lines_df.select("file_id", "reason", *null_row), expected)
            items_df = parse_catalog_items(
                create_df(spark, "payload string", zip(items))
            ).drop("reason")
            assert_same_rows(
                items_df,
                [
                    formats.parse_catalog_item(text.encode()) | {"payload": text}
                    for text in items
                ],
            )


def test_document_cannot_spoof_fast_path_envelope_sentinel(spark):
    sentinels = ['{"envelope_seal": ""}', '{"\\u0065nvelope\\u005Fseal": ""}']
    assert get_rejection_reasons(
        spark, [f"{{}}, {sentinel}]}} junk" for sentinel in sentinels] + sentinels
    ) == ["bad_json", "bad_json", None, None]


def test_catalog_rejection_reason_distinguishes_bad_json_from_schema_mismatch(spark):
    cases = {
        "bad_json": [
            "[]",
            "null",
            "{} {}",
            '{"summaries": 1',
            '{"summaries": [{"brand": 1}], "x": tru}',
        ],
        "wrong_shape": [
            '{"summaries": 1}',
            '{"summaries": [{"brand": 1e2}]}',
            '{"attributes": {"size": {"a": [1]}}}',
        ],
    }
    rows = [
        (payload, reason) for reason, payloads in cases.items() for payload in payloads
    ]
    items_df = parse_catalog_items(
        create_df(spark, "payload string, expected string", rows)
    )
    assert to_sorted_tuples(items_df, "payload", "reason") == sorted(rows)


def test_oversized_gzip_is_rejected_without_affecting_other_files(spark):
    # Synthetic payloads: 2.5 GiB of spaces (too large for a Spark row) and a large but valid report.
    oversized_gzip = gzip.compress(b" " * 2**24) * 160
    large_gzip = gzip.compress((report("{}") + " " * 2**22).encode(), compresslevel=0)
    assert get_rejection_reasons(
        spark, [oversized_gzip, large_gzip, large_gzip[:-1]]
    ) == ["bad_gzip", None, "bad_gzip"]


def test_gzip_with_missing_or_trailing_bytes_is_rejected(spark):
    compressed = gzip.compress(report("{}").encode())
    assert get_rejection_reasons(
        spark, [compressed, compressed[:-1], compressed + b"tail", compressed[:2]]
    ) == [None, *["bad_gzip"] * 3]


def test_reports_without_elements_are_accepted(spark):
    files_df = parse_sales_files(
        create_files_df(spark, ["{}", report(), '\n{"salesAndTrafficByAsin": null}\n'])
    ).files
    assert (
        to_sorted_tuples(files_df, "reason", "rows_parsed", "payload")
        == [(None, 0, None)] * 3
    )


def test_catalog_item_must_be_single_object_matching_schema(spark):
    payloads = [*odd_tables.INVALID_DOCUMENTS, *odd_tables.INVALID_CATALOG_ITEMS, "{}"]
    items_df = parse_catalog_items(create_df(spark, "payload string", zip(payloads)))
    assert to_sorted_tuples(items_df.filter("readable"), "payload") == [("{}",)]


def test_parent_asin_comes_from_first_parent_relationship(spark):
    variation_parent = {"type": "VARIATION_PARENT", "identifiers": {"asin": "TYPED"}}
    cases = [
        ([{"parentAsin": "X", "childAsins": []}, variation_parent], "TYPED"),
        ([{"parentAsin": "PLAIN", "childAsins": None}, variation_parent], "PLAIN"),
        ([{"type": "VARIATION_PARENT"}, {"parentAsin": "X"}], None),
        ([None, {"parentAsin": ""}, {"parentAsin": "LATER"}], "LATER"),
        ([], None),
    ]
    rows = [
        (json.dumps({"relationships": relationships}), parent)
        for relationships, parent in cases
    ]
    items_df = parse_catalog_items(
        create_df(spark, "payload string, expected string", rows)
    )
    assert to_sorted_tuples(items_df, "readable AND parent_asin <=> expected") == [
        (True,)
    ] * len(cases)


def test_missing_values_do_not_fall_back_to_later_array_elements(spark):
    item = {
        "summaries": [{"itemName": " Pan "}, {"brand": "Late"}],
        "attributes": {"color": [], "size": [None, {}]},
    }
    items_df = parse_catalog_items(
        create_df(spark, "payload string", [(json.dumps(item),)])
    )
    assert to_sorted_tuples(items_df, "title", "brand", "color", "item_size") == [
        (" Pan ", None, None, None)
    ]


def test_each_file_is_parsed_using_its_own_header(spark):
    payloads = [
        "sku\tafn-reserved-quantity\n A \t1\n\t9\n",
        gzip.compress("\ufeffafn-reserved-quantity\tsku\r\n\r\nN/A\tB".encode()),
        "SKU\nC",
        b"sku\tsku\nfirst\tD\xff\tsurplus",
    ]
    inventory_df = parse_inventory_files(create_files_df(spark, payloads)).rows
    assert to_sorted_tuples(inventory_df, "sku", "reserved_quantity") == [
        ("A", 1),
        ("B", None),
        ("D\ufffd", None),
    ]


def test_listings_preserve_full_source_record(spark):
    payload = 'seller-sku\titem-name\tnote\tstatus\n A\t"Big" pan\t\nB\t"a\t""b""\nc"'
    rows = to_sorted_tuples(
        parse_listings_files(create_files_df(spark, [payload])).rows,
        "item_name",
        "raw_response",
    )
    assert [name for name, _ in rows] == ["Big pan", 'a\t"b"\nc']
    assert json.loads(rows[0][1]) == {
        "seller-sku": " A",
        "item-name": "Big pan",
        "note": "",
        "status": None,
    }


def test_tsv_parsing_matches_reference_parser_on_random_bytes(spark):
    rng = Random(3)
    tokens = [
        b"a",
        b"b",
        b" ",
        b'"',
        b'"',
        b"\t",
        b"\t",
        b"\n",
        b"\r",
        b"\r\n",
        b"\xff",
        b"\xe2\x80",
        b"\xa8",
        b"\0",
    ]
    payloads = [b"".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(3000)]
    files_df = create_files_df(spark, payloads)
    assert_same_rows(
        read_tsv_cells(files_df).select("file_id", "row_pos", "column_name", "cell"),
        [
            {"file_id": n, "row_pos": position, "column_name": name, "cell": cell}
            for n, payload in enumerate(payloads)
            for position, record in enumerate(formats.parse_tsv_records(payload))
            for name, cell in record.items()
        ],
    )
    expected_headers = [
        (n, formats.get_nested(formats.parse_tsv_table(payload), 0))
        for n, payload in enumerate(payloads)
    ]
    assert (
        to_sorted_tuples(read_tsv_headers(files_df), "file_id", "header")
        == expected_headers
    )


def test_very_long_cells_and_records_are_not_truncated(spark):
    long_cell = 'a "quote"\r\n' * 200_000
    payload = 'note\n"' + long_cell.replace('"', '""') + '"' + "\tsurplus" * 100_000
    assert to_sorted_tuples(
        read_tsv_cells(create_files_df(spark, [payload])), "cell"
    ) == [(long_cell,)]


def test_large_file_with_unsupported_line_endings_is_parsed_as_header_only(spark):
    payload = "seller-sku\tstatus\t" + "".join(
        f"\rS{n}\tActive\t" for n in range(200_000)
    )
    assert to_sorted_tuples(
        parse_listings_files(create_files_df(spark, [payload])).lines,
        "rows_parsed",
        "sku",
    ) == [(0, None)]


def test_folder_readers_ignore_file_extensions(spark, tmp_path):
    contents = {
        "sales/deep/er/a.json": gzip.compress(report(make_sales_json("3")).encode()),
        "sales/b.gz": report(make_sales_json("4")).encode(),
        "sales/empty": b"",
        "tsv/a.tsv": gzip.compress(b"sku\nA"),
        "tsv/cut.txt": gzip.compress(b"sku\nB")[:-4],
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    assert to_sorted_tuples(
        read_sales_folder(spark, f"{tmp_path}/sales").lines,
        "s3_key",
        "reason",
        "units_ordered",
    ) == [
        ("b.gz", None, 4),
        ("deep/er/a.json", None, 3),
        ("empty", "bad_json", None),
    ]
    records_df = read_tsv_folder(spark, f"{tmp_path}/tsv").lines
    assert to_sorted_tuples(records_df, "s3_key", "reason", "cells") == [
        ("a.tsv", None, ["A"]),
        ("cut.txt", "bad_gzip", None),
    ]
