"""All URLs and blocklist entries in these tests are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.llm.url_filter import build_validity_intervals, with_blocklist_status
from riskloom.sources.tables import create_small_df
from tests.llm.support import collect_sorted_tuples, with_conflicting_columns


def timestamp_for_day(day):
    return (
        None if day is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day)
    )


def entries(spark, rows):
    schema = "list_name string, pattern string, action string, dated_at timestamp"
    return with_conflicting_columns(
        create_small_df(
            spark, [(*row[:3], timestamp_for_day(row[3])) for row in rows], schema
        )
    )


def run_url_filter(spark, fetches, blocklist_rows, **options):
    rows = [
        (index, url, timestamp_for_day(day)) for index, (url, day) in enumerate(fetches)
    ]
    captures_df = with_conflicting_columns(
        create_small_df(spark, rows, "n int, url string, fetched_at timestamp")
    )
    captures_df = captures_df.selectExpr("*", "'old' AS blocked", "'old' AS url_digest")
    result = (
        with_blocklist_status(captures_df, entries(spark, blocklist_rows), **options)
        .orderBy("n")
        .collect()
    )
    return [(row.blocked, row.pattern) for row in result]


def test_builds_validity_intervals_from_blocklist_entries(spark):
    blocklist_rows = [
        ("a", "Spam.example", "block", 0),
        ("a", "https://spam.example/", "remove", 400),
        ("a", "spam.example.", "allow", 800),
        ("a", "spam.example", "block", 800),
        ("a", "spam.example", "block", 800),
        (None, "old.example/x/", "block", None),
        ("a", None, "block", 1),
        ("a", "", "block", 1),
        ("a", "spam.example", None, 2),
    ]
    intervals_df = build_validity_intervals(entries(spark, blocklist_rows))
    assert collect_sorted_tuples(
        intervals_df,
        "list_name",
        "pattern",
        "action",
        *map(F.unix_seconds, ("valid_from", "valid_to")),
    ) == [
        (
            "a",
            "spam.example",
            "block",
            timestamp_for_day(0).timestamp(),
            timestamp_for_day(400).timestamp(),
        ),
        ("a", "spam.example", "block", timestamp_for_day(800).timestamp(), None),
        (None, "old.example/x", "block", None, None),
    ]


def test_blocklist_status_is_evaluated_as_of_fetch_time(spark):
    blocklist_rows = [
        ("a", "spam.example", "block", 10),
        ("a", "spam.example", "remove", 20),
        ("a", "spam.example", "block", 30),
        ("a", "spam.example/help", "allow", 12),
        ("b", "spam.example", "allow", 0),
    ]
    cases = [
        (("http://spam.example/", -1), (False, None)),
        (("http://spam.example/", 10), (True, "spam.example")),
        (("http://spam.example/", 10), (True, "spam.example")),
        (("http://spam.example/", 20), (False, "spam.example")),
        (("http://spam.example/", None), (True, "spam.example")),
        (
            ("HTTPS://user:pw@WWW.Spam.example.:8080?q=/help", 15),
            (True, "spam.example"),
        ),
        (("http://spam.example/help/faq#top", 15), (False, "spam.example/help")),
        (("http://spam.example/helpless", 15), (True, "spam.example")),
        (("http://notspam.example/", 15), (False, None)),
        (("http://spam.example@good.example/spam.example", 15), (False, None)),
        (
            ("http://" + "a." * 5_000 + "spam.example" + "/b" * 5_000, 15),
            (True, "spam.example"),
        ),
        ((None, 15), (False, None)),
        (("", 15), (False, None)),
    ]
    assert run_url_filter(spark, [fetch for fetch, _ in cases], blocklist_rows) == [
        expected for _, expected in cases
    ]


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_hot_domain_with_frequent_updates_matches_log_replay(
    spark, many_tasks, max_broadcast_rows
):
    rng = random.Random(1)
    actions = ["remove", "allow", "block"]
    patterns = ["hot.example", "hot.example/a", "hot.example/a/b", "www.hot.example"]
    blocklist_rows = [
        (
            rng.choice("ab"),
            rng.choice(patterns),
            rng.choice(actions),
            rng.randrange(400),
        )
        for _ in range(300)
    ]
    fetches = [(rng.choice(patterns), rng.randrange(-20, 420)) for _ in range(500)]

    def replay_log(url, day):
        history = sorted(
            (row[3], actions.index(row[2]), *row[:2])
            for row in blocklist_rows
            if row[3] <= day and row[1] in url
        )
        latest_actions = {
            (list_name, pattern): action for _, action, list_name, pattern in history
        }
        best_match = max(
            (
                (patterns.index(key[1]), action)
                for key, action in latest_actions.items()
                if action
            ),
            default=None,
        )
        return (
            (best_match[1] == 2, patterns[best_match[0]])
            if best_match
            else (False, None)
        )

    assert run_url_filter(
        spark, fetches, blocklist_rows, max_broadcast_rows=max_broadcast_rows
    ) == [replay_log(*row) for row in fetches]


def test_handles_empty_inputs(spark):
    assert run_url_filter(spark, [("http://a.example", 1)], []) == [(False, None)]
    assert run_url_filter(spark, [], [("a", "a.example", "block", 1)]) == []
