"""Parse tab-separated reports, resolving columns from each file's own header.

Spark's CSV source cannot read these: it binds columns by position across all files, infers compression from the file
name, and keeps the quotes in a cell such as `"Big" pan`. Payloads are parsed with built-in string functions instead.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.payloads import decompress_payload
from tillhouse.functions.sql import comma_separated, literal, evaluate_once
from tillhouse.sources.folders import read_folder
from tillhouse.sources.parsed import (
    REJECTED_PAYLOAD_EXPR,
    ParsedFiles,
    ensure_parallelism,
)

# Repetition uses possessive quantifiers, so matching takes linear time and long cells cannot overflow the stack.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^\t\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:\t{_CELL_PATTERN})*+)(?:\r?\n|\z)"
_QUOTED_CELL_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)'
# Strip the byte order mark and replace invalid UTF-8 with U+FFFD.
_DECODED_TEXT_EXPR = "make_valid_utf8(string(substring(content, IF(substring(content, 1, 3) = X'EFBBBF', 4, 1))))"


def _split_cells_expr(record: str) -> str:
    """Build SQL to split a record into cells. Only a leading quote starts quoting; text after it closes is appended."""
    quoted_text, suffix = (
        f"regexp_extract(cell, r'{_QUOTED_CELL_PATTERN}', {group})" for group in (1, 2)
    )
    unquoted = f"""IF(startswith(cell, '"'), concat(replace({quoted_text}, '""', '"'), {suffix}), cell)"""
    quoted_cells = f"transform(regexp_extract_all(concat('\\t', {record}), r'\\t({_CELL_PATTERN})', 1), cell -> {unquoted})"
    return f"""IF(contains({record}, '"'), {quoted_cells}, split({record}, '\\t'))"""


def read_tsv_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's `header` names (null if the file is unreadable or empty) without parsing the other records."""
    first_record_expr = rf"nullif(regexp_extract({_DECODED_TEXT_EXPR}, r'^(?:\r?\n)*+{_RECORD_PATTERN}', 1), '')"
    return (
        files_df.withColumn("content", decompress_payload("payload"))
        .selectExpr(
            "* EXCEPT (content)", f"{evaluate_once(first_record_expr)} AS record"
        )
        .selectExpr("* EXCEPT (record)", f"{_split_cells_expr('record')} AS header")
    )


def read_tsv_files(files_df: DataFrame) -> DataFrame:
    """Add each file's `header` names, unsplit `records`, `reason` and `rows_parsed`.

    Corrupt gzip ('bad_gzip') is the only reason a file is rejected. An empty file has a null header.
    """
    lines_expr = f"array_remove(regexp_extract_all({_DECODED_TEXT_EXPR}, r'{_RECORD_PATTERN}', 1), '')"
    return (
        ensure_parallelism(files_df)
        .withColumn("content", decompress_payload("payload"))
        .selectExpr("* EXCEPT (content)", f"{evaluate_once(lines_expr)} AS lines")
        .selectExpr(
            "* EXCEPT (lines, payload)",
            f"{_split_cells_expr('get(lines, 0)')} AS header",
            "slice(lines, 2, array_size(lines)) AS records",
            "IF(lines IS NULL, 'bad_gzip', NULL) AS reason",
            "IF(lines IS NULL, NULL, greatest(array_size(lines) - 1, 0L)) AS rows_parsed",
            REJECTED_PAYLOAD_EXPR,
        )
    )


def _with_column_positions(
    files_df: DataFrame, names: Iterable[str] | None
) -> DataFrame:
    """Replace each file's `header` with `names` and the `positions` of their last occurrences.

    If `names` is None, the header is deduplicated by sorting rather than searching per name, because a file with
    unrecognized line endings parses as one huge header.
    """
    if names is None:
        sorted_header_expr = (
            "sort_array(transform(header, (name, i) -> struct(name, i AS position)))"
        )
        deduplicated_expr = "filter(by_name, (column, i) -> column.name IS DISTINCT FROM get(by_name, i + 1).name)"
        files_df = files_df.selectExpr(
            "*", f"{evaluate_once(sorted_header_expr)} AS by_name"
        )
        columns_expr = (
            f"array_sort({deduplicated_expr}, (a, b) -> a.position - b.position)"
        )
    else:
        last_position_expr = (
            "int(array_size(header) - nullif(array_position(reverse(header), name), 0))"
        )
        columns_expr = f"transform(array({comma_separated(map(literal, names))}), name -> struct(name, {last_position_expr} AS position))"
    positions_df = files_df.selectExpr(
        "*", f"{evaluate_once(columns_expr)} AS columns"
    ).drop("header", "by_name")
    return positions_df.selectExpr(
        "* EXCEPT (columns)", "columns.name AS names", "columns.position AS positions"
    )


def read_tsv_records(
    files_df: DataFrame, names: Iterable[str] | None = None
) -> ParsedFiles:
    """Return one row per record, with the parallel arrays `names` and `cells`.

    `names` defaults to all distinct header names in the file. A duplicate name resolves to its last column.
    Cells are untrimmed, and null if the name is missing from the header or the record is too short.
    """
    selected_cells_expr = f"transform(array({_split_cells_expr('record')}), cells -> transform(positions, position -> get(cells, position)))"
    lines_df = (
        _with_column_positions(read_tsv_files(files_df), names)
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (row_pos, record)"
        )
        .selectExpr(
            "* EXCEPT (positions, record)", f"explode({selected_cells_expr}) AS cells"
        )
    )
    return ParsedFiles(lines_df, (*files_df.columns, "reason", "rows_parsed"))


def read_tsv_cells(
    files_df: DataFrame, names: Iterable[str] | None = None
) -> DataFrame:
    """Return one row per record and header name, with `column_name` and `cell`."""
    unpivot_expr = "inline(arrays_zip(names, cells)) AS (column_name, cell)"
    return read_tsv_records(files_df, names).rows.selectExpr(
        "* EXCEPT (names, cells)", unpivot_expr
    )


def read_tsv_folder(spark: SparkSession, folder: str) -> ParsedFiles:
    """Read records from all files under a folder, regardless of extension. `s3_key` is the file's relative path."""
    return read_tsv_records(read_folder(spark, folder))
