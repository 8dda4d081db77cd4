"""Small input fixtures for load tests, and helpers for spying on a load's table reads and writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tests.support.odd_tables import LAST_WEEK, NOW
from tests.support.tables import create_df
from tillhouse.schemas import REPORT_FILES
from tillhouse.sources.warehouse import Table

# Synthetic payloads: a valid sales report, a truncated one, and a truncated gzip stream.
VALID_PAYLOAD = b'{"salesAndTrafficByAsin": [{"childAsin": "A1", "salesByAsin": {"unitsOrdered": 3}}, {"childAsin": "A2"}]}'
MALFORMED_PAYLOAD = VALID_PAYLOAD[:30]
TRUNCATED_GZIP = b"\x1f\x8b\x08"


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


def landed(
    spark: SparkSession,
    *files: tuple[str, str, bytes],
    feed: str = "sales",
    day: date = LAST_WEEK
) -> DataFrame:
    """Build a DataFrame of report files, landed one minute apart, from `(marketplace, report_id, payload)` tuples."""
    rows = [
        {
            "file_id": n,
            "feed": feed,
            "marketplace": marketplace,
            "report_date": day,
            "report_id": report_id,
        }
        | {
            "document_id": "D",
            "landed_at": NOW + timedelta(minutes=n - 60),
            "payload": payload,
        }
        for n, (marketplace, report_id, payload) in enumerate(files)
    ]
    return create_df(spark, REPORT_FILES, rows)


@contextmanager
def table_calls(method: str) -> Iterator[dict[str, list[tuple]]]:
    """Record the positional arguments of each call to a `Table` method, keyed by table name.

    The yielded dict is populated only after the block exits.
    """
    calls = {}
    with patch.object(
        Table, method, autospec=True, side_effect=getattr(Table, method)
    ) as spy:
        yield calls
    for table, *args in (call.args for call in spy.call_args_list):
        calls.setdefault(table.spec.name, []).append(tuple(args))
