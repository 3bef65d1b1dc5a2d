"""Loading the live feeds, and taking a date range from the feed to the marts."""

import datetime as dt
import json
import time

import pytest

from tests.helpers import session
from visitlake.entities import SESSION_KEY
from visitlake.operators import merge
from visitlake.operators.flatten import flatten_sessions
from visitlake.operators.stage import stage_sessions_from_flat
from visitlake.plans import feeds
from visitlake.plans.extract import sessions_raw_batch
from visitlake.sources import live_feed
from visitlake.sources.tables import read_table

T = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
PAGES = "request_id string, run_id string, endpoint string, params string, page bigint, status bigint, body string, fetched_at timestamp"


def page(records, more=False):
    return json.dumps({"records": records, "pagination": {"has_next": more}})


# Responses made up for the test: status and body of each page of each request.
ANSWERS = {
    "date=20240101": [(200, page([session(visit=1), session(visit=2)], True)), (200, page([], True)), (200, page([session(visit=3)]))],
    "date=20240102": [(200, page([session(visit=4)], True)), (500, "busy")],
    "date=20240103": [(200, page([]))],
    "start_date=2024-01-01&end_date=2024-01-03": [(200, page([{"visit_date": "2024-01-01", "total_visits": 7.0}, {"visit_date": "2024-01-02", "total_visits": 9}]))],
}


class MadeUpAnswers:
    def __init__(self, options):
        self.log = options["log"]

    def fetch(self, endpoint, params, page, limit):
        with open(f"{self.log}/{params}-{page}", "x") as f:  # fails if a page is asked for twice
            f.write(str(time.time()))
        status, body = ANSWERS[params][page - 1] if params in ANSWERS else (live_feed.NO_RESPONSE, "no connection")
        return status, body, T


class MadeUpFeed(live_feed.FeedDataSource):
    transport = MadeUpAnswers

    @classmethod
    def name(cls):
        return "made_up_feed"


def written_at(log, name):
    with open(f"{log}/{name}") as f:
        return float(f.read())


def test_requests_are_dealt_to_a_limited_number_of_tasks():
    options = {"start_date": "2024-01-01", "end_date": "2024-12-31", "parallel": "3"}
    parts = live_feed.FeedReader(options, live_feed.HttpTransport).partitions()
    days = [p for part in parts for p in part.params]
    assert len(parts) == 3 and len(set(days)) == len(days) == 366


def captured(spark):
    rows = [
        (params, "run", "daily-visits" if "start" in params else "ga-sessions-data", params, k + 1, status, body, T)
        for params, pages in ANSWERS.items()
        for k, (status, body) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, PAGES)


def mart_rows(spark, store, name):
    return sorted(str(r) for r in spark.read.parquet(store.path(name)).drop("record_id").collect())


def test_the_whole_job_equals_its_steps(spark, sf001, scratch):
    found = feeds.feed_to_marts(spark, sf001, "2024-06-01", "2024-12-31", scratch).drop("record_id")
    batch, _ = sessions_raw_batch(read_table(spark, sf001, "feed_pages"), "2024-06-01", "2024-12-31")
    staged = stage_sessions_from_flat(flatten_sessions(batch))
    want = merge.upsert(read_table(spark, sf001, "mart_ga_sessions").select(staged.columns), staged, SESSION_KEY).drop("record_id")
    assert staged.count() > 0
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
