"""Asking a cursor-paged catalogue API for result pages, as a Spark data source.

Every answer is recorded as one row, failed attempts included, in the shape of
the scan answers table; `bibflow.sources.scans` then decides which pages land.
The client is injected by name (`module:function`, importable on executors) and
called as `fetch(filter, cursor, page_size)`. It returns the HTTP status and
the response body; an OSError (a timeout, a lost connection) counts as an
answer without status.

    spark.dataSource.register(CatalogAnswers)
    answers = (spark.read.format("catalog_answers")
               .option("fetcher", "mypkg.client:fetch_page").option("date_basis", "created")
               .option("start", "2024-03-15").option("stop", "2024-03-18").option("request_id", "7")
               .load())

Each task follows the cursors of its days one after the other. `at_once` bounds
the number of tasks, and with it how many asks reach the catalogue at a time,
whatever the size of the cluster. A scan with a `limit` asks its days in order
in a single task, so that it stops as soon as it holds enough results, and asks
for pages no larger than the limit. Write the answers before using them: a
second read would ask again.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from bibflow.schemas import SCAN_ANSWERS

# Upstream maximum results per page.
PAGE_SIZE = 200

# Tasks of one scan, each with one ask at a time.
AT_ONCE = 4

# Retries of one ask after its first attempt.
RETRIES = 10

NOT_FOUND = 404


def load_fetcher(name: str):
    module, _, attr = name.partition(":")
    return getattr(importlib.import_module(module), attr)


def day_filter(basis: str, day: str, extra: str | None = None) -> str:
    """The upstream filter for one day of a scan, followed by any further filter."""
    return f"from_{basis}_date:{day},to_{basis}_date:{day}" + (f",{extra}" if extra else "")


def page_outline(body: str | None) -> tuple[str | None, int]:
    """A page's next cursor and its number of results; (None, 0) where the body doesn't say."""
    try:
        page = json.loads(body or "")
    except ValueError:
        return None, 0
    if not isinstance(page, dict):
        return None, 0
    meta, results = page.get("meta"), page.get("results")
    cursor = meta.get("next_cursor") if isinstance(meta, dict) else None
    return (cursor if isinstance(cursor, str) and cursor else None), len(results) if isinstance(results, list) else 0


class DaysPartition(InputPartition):
    def __init__(self, days: list[dt.date]):
        super().__init__(",".join(d.isoformat() for d in days))
        self.days = days


class CatalogAnswersReader(DataSourceReader):
    def __init__(self, options: dict):
        self.fetcher = options["fetcher"]
        self.basis = options.get("date_basis", "created")
        self.start = dt.date.fromisoformat(options["start"])
        self.stop = dt.date.fromisoformat(options["stop"])
        self.request_id = int(options.get("request_id", "0"))
        self.extra = options.get("filter") or None
        self.limit = int(options["limit"]) if options.get("limit") else None
        self.page_size = min(int(options.get("page_size", PAGE_SIZE)), self.limit or PAGE_SIZE)
        self.at_once = int(options.get("at_once", AT_ONCE)) if self.limit is None else 1
        self.wait = float(options.get("wait_seconds", "5"))

    def partitions(self) -> list[DaysPartition]:
        days = [self.start + dt.timedelta(days=i) for i in range((self.stop - self.start).days + 1)]
        return [DaysPartition(dealt) for i in range(self.at_once) if (dealt := days[i :: self.at_once])]

    def _attempts(self, fetch, text: str, cursor: str) -> Iterator[tuple]:
        """Each attempt of one ask until it succeeds or can't; every wait is longer than the one before."""
        for attempt in range(1, RETRIES + 2):
            try:
                status, body = fetch(text, cursor, self.page_size)
            except OSError:
                status, body = None, None
            yield attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body
            if status in (200, NOT_FOUND):
                return
            if attempt <= RETRIES:
                time.sleep(self.wait * attempt)

    def read(self, partition: DaysPartition) -> Iterator[tuple]:
        fetch = load_fetcher(self.fetcher)
        held = 0
        for day in partition.days:
            text = day_filter(self.basis, day.isoformat(), self.extra)
            cursor: str | None = "*"
            asked: set[str] = set()
            while cursor is not None and cursor not in asked and (self.limit is None or held < self.limit):
                asked.add(cursor)
                status = body = None
                for attempt, at, status, body in self._attempts(fetch, text, cursor):
                    yield self.request_id, self.basis, day, text, cursor, attempt, at, status, body
                if status != 200:
                    if self.limit is not None:
                        return
                    break
                cursor, found = page_outline(body)
                held += found


class CatalogAnswers(DataSource):
    """`spark.read.format("catalog_answers")`: one row per answer of the catalogue."""

    @classmethod
    def name(cls) -> str:
        return "catalog_answers"

    def schema(self) -> str:
        return SCAN_ANSWERS

    def reader(self, schema) -> CatalogAnswersReader:
        return CatalogAnswersReader(self.options)
