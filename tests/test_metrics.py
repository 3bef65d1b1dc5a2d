"""Traffic metrics on small made-up marts, with expected rows worked out by hand."""

import datetime as dt
import os

import pytest

from visitlake.plans import metrics

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
SESSIONS = "fullVisitorId string, visitId bigint, date date, channelGrouping string, pageviews bigint, bounces bigint"
HITS = (
    "fullVisitorId string, visitId bigint, hitNumber bigint, time bigint, type string, isInteraction boolean, "
    "pagePath string, pageTitle string, hostname string, record_id string"
)


def hit(visitor, visit, number, time, path, kind="PAGE", interaction=True, record="r"):
    return (visitor, visit, number, time, kind, interaction, path, None, "shop.example.com", record)


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("marts"))
    sessions = [
        ("a", 1, D1, "Direct", 2, None),
        ("b", 1, D1, "Direct", 1, 1),
        # One visit over midnight: its earlier row owns the hits.
        ("c", 7, D1, None, 1, 1),
        ("c", 7, D2, "Referral", None, None),
        # A session without hits.
        ("d", 9, D2, "Referral", 0, None),
    ]
    hits = [
        hit("a", 1, 2, 50, "/cart"),
        hit("a", 1, 1, 0, "/home"),
        # The same hit from a second load counts once.
        hit("a", 1, 1, 0, "/home", record="again"),
        hit("a", 1, 3, 90, None, kind="EVENT", interaction=False),
        hit("b", 1, 1, 0, "/home"),
        # Equal times: the hit without a number comes last.
        hit("c", 7, None, 0, "/about"),
        hit("c", 7, 4, 0, "/help"),
        # No session has this visit.
        hit("z", 3, 1, 0, "/home"),
    ]
    spark.createDataFrame(sessions, SESSIONS).write.parquet(os.path.join(base, "mart_ga_sessions.parquet"))
    spark.createDataFrame(hits, HITS).write.parquet(os.path.join(base, "mart_ga_hits.parquet"))
    return base


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_landing_pages(spark, marts):
    assert rows(metrics.landing_pages(spark, marts)) == {("/home", 2, 1, 0.5), ("/help", 1, 1, 1.0)}


def test_exit_pages(spark, marts):
    assert rows(metrics.exit_pages(spark, marts)) == {("/cart", 1, 1, 1.0), ("/home", 2, 3, 2 / 3), ("/about", 1, 1, 1.0)}


def test_web_metrics_by_channel(spark, marts):
    assert rows(metrics.web_metrics_by_channel(spark, marts)) == {
        ("Direct", 2, 3, 1, 0.5, 3, 4),
        (None, 1, 1, 1, 1.0, 2, 2),
        ("Referral", 2, 0, 0, 0.0, 0, 0),
    }


def test_page_transitions(spark, marts):
    assert rows(metrics.page_transitions(spark, marts)) == {("/home", "/cart", 1, 1)}
