"""The paginated web-analytics feed as a Spark data source.

``spark.read.format("visitlake_feed")`` makes requests to one endpoint and
returns every response as a row, in the shape of captured feed pages.  A
request asks for pages 1, 2, ... until ``pagination.has_next`` is not true,
a page fails, or ``max_pages`` is reached, pausing between pages.  Failures are
rows too, with their status (0 if no response came), so that one failed
request stops no other; ``feed_pages.read_feed_records`` sets them aside.

The requests are dealt to at most ``parallel`` tasks, and each task makes one
at a time, so the service never sees more than that many at once, however
large the cluster.  Reading the result twice asks the service twice, so jobs
save it first.

Options:
  endpoint      ``ga-sessions-data`` (one request per day) or ``daily-visits``
  start_date    first day, ``yyyy-MM-dd``; end_date: last day, inclusive
  requests      instead of dates: query strings, one a line
  parallel      requests made at the same time over all tasks (default 8)
  limit         records per page (default 100); pause: seconds between pages (0.3)
  max_pages     stop after this many pages (default: no limit)
  run_id        names this read in its rows (default: a new id)
  base_url, api_key, api_key_header, timeout   of the service
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from visitlake.entities import DAILY_ENDPOINT, SESSIONS_ENDPOINT

SCHEMA = "request_id string, run_id string, endpoint string, params string, page bigint, status bigint, body string, fetched_at timestamp"
NO_RESPONSE = 0


@dataclass
class Requests(InputPartition):
    """The query strings that one task requests, one after the other."""

    params: list[str]


class HttpTransport:
    """Fetches single pages over HTTP."""

    def __init__(self, options: dict):
        self.base_url = options["base_url"].rstrip("/")
        self.headers = {}
        if options.get("api_key"):
            self.headers[options.get("api_key_header", "x-api-key")] = options["api_key"]
        self.timeout = float(options.get("timeout", 60))

    def fetch(self, endpoint: str, params: str, page: int, limit: int) -> tuple[int, str, dt.datetime]:
        """Status, body and time of one response."""
        url = f"{self.base_url}/{endpoint}?{params}&{urllib.parse.urlencode({'page': page, 'limit': limit})}"
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=self.headers), timeout=self.timeout) as response:
                status, body = response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            status, body = error.code, error.read().decode("utf-8", "replace")
        except (OSError, ValueError) as error:  # no connection, a timeout, or bytes that are not text
            status, body = NO_RESPONSE, str(error)
        return status, body, dt.datetime.now(dt.timezone.utc)


def days_between(endpoint: str, start: dt.date, end: dt.date) -> list[str]:
    """The query strings that cover a date range."""
    if endpoint == DAILY_ENDPOINT:
        return [f"start_date={start.isoformat()}&end_date={end.isoformat()}"]
    return [f"date={start + dt.timedelta(days=i):%Y%m%d}" for i in range((end - start).days + 1)]


def goes_on(body: str) -> bool:
    """Whether a page says that another one follows."""
    try:
        document = json.loads(body)
    except ValueError:
        return False
    pagination = document.get("pagination") if isinstance(document, dict) else None
    return isinstance(pagination, dict) and pagination.get("has_next") is True


class FeedReader(DataSourceReader):
    def __init__(self, options: dict, transport: type):
        self.options = dict(options)
        self.transport = transport
        self.endpoint = self.options.get("endpoint", SESSIONS_ENDPOINT)

    def partitions(self) -> list[Requests]:
        o = self.options
        if "requests" in o:
            wanted = [r for r in o["requests"].split("\n") if r]
        else:
            wanted = days_between(self.endpoint, dt.date.fromisoformat(o["start_date"]), dt.date.fromisoformat(o["end_date"]))
        parallel = int(o.get("parallel", 8))
        return [Requests(wanted[i::parallel]) for i in range(min(parallel, len(wanted)))] or [Requests([])]

    def read(self, partition: Requests) -> Iterator[tuple]:
        transport = self.transport(self.options)
        for params in partition.params:
            yield from self.pages(transport, params)

    def pages(self, transport, params: str) -> Iterator[tuple]:
        """The responses to one request, each passed on before the next is asked for."""
        o = self.options
        limit, pause, most = int(o.get("limit", 100)), float(o.get("pause", 0.3)), int(o.get("max_pages", 0))
        page = 1
        while True:
            status, body, at = transport.fetch(self.endpoint, params, page, limit)
            yield f"{o['run_id']}/{self.endpoint}?{params}", o["run_id"], self.endpoint, params, page, status, body, at
            if status != 200 or page == most or not goes_on(body):
                return
            page += 1
            time.sleep(pause)


class FeedDataSource(DataSource):
    """The feed over HTTP; a subclass can name another ``transport``."""

    transport: type = HttpTransport

    @classmethod
    def name(cls) -> str:
        return "visitlake_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader({"run_id": uuid.uuid4().hex, **self.options}, self.transport)


def read_feed(spark: SparkSession, source: type[FeedDataSource] = FeedDataSource, **options) -> DataFrame:
    """Read the feed with the given options (see the module docstring)."""
    spark.dataSource.register(source)
    reader = spark.read.format(source.name())
    for k, v in options.items():
        if v is not None:
            reader = reader.option(k, str(v))
    return reader.load()
