"""Tests for output timing and exactly-once results of streaming jobs that restart after every delivery."""

import random
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from searoom.settings import DEFAULTS, StreamingSettings, Settings
from searoom.sources.archive import add_to_archive, read_archive_stream
from searoom.sources.inputs import read_input
from searoom.streaming import alerts, feed, jobs, lookback, queries
from searoom.streaming.output import SHUFFLE_PARTITIONS, StreamOutput, await_queries
from searoom.tracks.cleaning import POSITION_KEY
from tests import awkward
from tests.builders import (
    CENTRE,
    SECONDS_TO_MIDNIGHT,
    to_raw_csv_row,
    at,
    collision,
    collect_records,
    report,
    table,
    make_straight_track,
)
from tests.comparing import assert_same_rows, connect, run_reference_query, to_pandas

ALERT_ALL_SETTINGS = Settings(live=StreamingSettings(alert_below_score=float("inf")))


@pytest.fixture
def output(tmp_path):
    return StreamOutput(str(tmp_path))


@pytest.fixture
def deliver(spark, output):
    """Return a helper that appends reports to the feed (or closes it if given none) and runs a job to completion."""

    def append_and_run(job, rows):
        folder = output.path("feed")
        if rows:
            table(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        else:
            feed.close_feed(spark, folder)
        started_queries = job(feed.read_feed(spark, folder), output)
        await_queries(started_queries)
        return started_queries

    return append_and_run


def delete_last_commit(output, query_name):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output.path(f"checkpoints/{query_name}/commits"))
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_each_csv_file_is_loaded_once(spark, output):
    for name in ("b.csv", "a.csv"):
        add_to_archive(
            table(spark, [to_raw_csv_row(report(name, 0), name)], "ais_reports"),
            output.path("csv"),
        )
        await_queries(
            jobs.preprocess(read_archive_stream(spark, output.path("csv")), output)
        )
    assert collect_records(spark.read.parquet(output.path("positions")), "mmsi") == [
        ("a.csv",),
        ("b.csv",),
    ]


def test_deduplicates_across_restarts_and_quarantines_late_or_future_reports(
    spark, output, deliver
):
    deliver(
        jobs.deduplicate,
        [
            report("1", 0),
            report("2", 600, delay=0),
            report("ahead", 10**6, delay=-(10**6)),
        ],
    )
    deliver(
        jobs.deduplicate,
        [
            report("1", 0, delay=600),
            report("3", 0, delay=600),
            report("late", 0, delay=601),
        ],
    )
    assert collect_records(
        spark.read.parquet(output.path("distinct_positions")), "mmsi"
    ) == [("1",), ("2",), ("3",)]
    assert collect_records(spark.read.parquet(output.path("untimely")), "mmsi") == [
        ("ahead",),
        ("late",),
    ]


def test_pairs_are_emitted_once_across_restarts_and_expired_state_is_evicted(
    spark, output, deliver
):
    def read_pairs():
        return collect_records(
            lookback.read_results(spark, output, "close_pairs"), "mmsi_1", "mmsi_2"
        )

    deliver(jobs.close_pairs, [report("2", 0), report("clock", 630, 9000, delay=0)])
    deliver(jobs.close_pairs, [report("1", 30, 50, delay=600)])
    assert read_pairs() == [("1", "2")]
    delete_last_commit(output, "close_pairs")
    deliver(
        jobs.close_pairs, [report("1", 30, 50, delay=600), report("clock", 9000, 9000)]
    )
    assert read_pairs() == [("1", "2")]

    for second in (9010, 9020):
        deliver(jobs.close_pairs, [report("clock", second, 9000)])
    state_df = spark.read.parquet(output.path("close_pairs_state/[0-9]*"))
    assert collect_records(state_df, "ts") == [(at(9000),), (at(9010),), (at(9020),)]


def test_restart_fails_when_state_is_missing(output, deliver):
    deliver(jobs.close_pairs, [report("1", 0)])
    Path(output.path("close_pairs_state/progress-0.json")).unlink()
    with pytest.raises(StreamingQueryException, match="cannot resume"):
        deliver(jobs.close_pairs, [report("2", 10)])


def test_session_is_emitted_after_it_ends(spark, output, deliver):
    def read_sessions():
        return collect_records(
            spark.read.parquet(output.path("sessions")).where("mmsi = '1'"),
            "start_ts",
            "end_ts",
            "ended_under_way",
        )

    deliver(jobs.track_sessions, [report("1", 0), report("clock", 1200, delay=0)])
    deliver(
        jobs.track_sessions,
        [
            report("1", 600, delay=600),
            report("1", 1201, sog=0.0),
            report("clock", 1900),
        ],
    )
    assert read_sessions() == [(at(0), at(600), True)]
    deliver(jobs.track_sessions, [])
    assert read_sessions() == [(at(0), at(600), True), (at(1201), at(1201), False)]


def test_job_uses_own_state_partition_count_and_preserves_session_config(
    spark, output, deliver
):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    two_partition_output = replace(output, state_partitions=2)
    (query,) = deliver(
        lambda stream_df, _: jobs.track_sessions(stream_df, two_partition_output),
        [report("1", 0)],
    )
    assert [
        state.numShufflePartitions for state in query.lastProgress.stateOperators
    ] == [2]
    assert spark.conf.get(SHUFFLE_PARTITIONS) == original_partitions


def test_latest_position_handles_late_reports_and_replayed_batches(
    spark, output, deliver
):
    deliver(jobs.latest_positions, [report("1", 100), report("1", 100)])
    delete_last_commit(output, "latest_positions")
    deliver(jobs.latest_positions, [report("1", 0, delay=90_000)])
    assert collect_records(
        jobs.latest_table(spark, output).read(), "ts", "n_reports"
    ) == [(at(100), 3)]


def test_jump_is_evaluated_only_after_watermark_passes(spark, output, deliver):
    rule = alerts.jump_rule()
    job = partial(alerts.raise_alerts, rule=rule)
    deliver(job, [report("1", 0), report("1", 20, 5000), report("clock", 610, delay=0)])
    deliver(job, [report("1", 10, 5000, delay=600), report("clock", 3000)])
    assert collect_records(alerts.read_alerts(spark, output, rule), "ts", "reason") == [
        (at(10), "too_fast")
    ]
    delete_last_commit(output, rule.name)
    deliver(job, [report("1", 3620, 200_000), report("clock", 9000)])
    assert collect_records(alerts.read_alerts(spark, output, rule), "ts") == [
        (at(10),),
        (at(3620),),
    ]


def test_out_of_order_file_is_reported(spark, output, deliver, caplog):
    def start_both_jobs(stream_df, stream_output):
        return jobs.close_pairs(stream_df, stream_output) + jobs.deduplicate(
            stream_df, stream_output
        )

    deliver(start_both_jobs, [report("1", 9000)])
    deliver(start_both_jobs, [report("2", 0), report("3", 9000, 50)])
    assert collect_records(
        lookback.read_results(spark, output, "close_pairs_out_of_order"), "mmsi"
    ) == [("2",)]
    assert collect_records(
        lookback.read_results(spark, output, "close_pairs"), "mmsi_1", "mmsi_2"
    ) == [("1", "3")]
    assert (
        "1 reports landed after" in caplog.text and "1 rows came after" in caplog.text
    )


def test_hourly_traffic_window_is_emitted_before_feed_closes(spark, output, deliver):
    area = {
        "area_id": 1,
        "center_latitude": CENTRE[0],
        "center_longitude": CENTRE[1],
        "radius_m": 100.0,
    }
    job = partial(jobs.area_traffic, areas=table(spark, [area], "watch_areas"))
    deliver(job, [report("1", 0), report("1", 10, sog=4.0), report("3", 4199, delay=0)])
    assert spark.read.parquet(output.path("area_traffic")).isEmpty()
    deliver(job, [report("2", 3599, delay=600), report("3", 4300)])
    traffic_df = spark.read.parquet(output.path("area_traffic"))
    assert collect_records(traffic_df, *traffic_df.columns) == [
        (1, at(0), 3, 2, 8.0, 10.0)
    ]


@pytest.mark.parametrize("n_reports", [200, 800])
def test_replay_batch_size_and_query_starts_do_not_grow_with_input(
    spark, output, n_reports
):
    started_queries, batches = [], []

    def run_query(stream_df):
        started_queries.append(
            output.for_each_batch(
                stream_df,
                "seen",
                lambda batch_df, _: batches.append(collect_records(batch_df, "ts")),
            )
        )
        await_queries(started_queries[-1:])

    feed.replay(
        table(spark, [report("1", -n) for n in range(n_reports)]),
        output.path("feed"),
        run_query,
        20,
        3,
    )
    assert len(started_queries) == 2 and max(map(len, batches)) <= 120
    *timestamps, sentinel_ts = (ts for batch in batches for (ts,) in batch)
    assert (
        timestamps == [at(n) for n in range(1 - n_reports, 1)]
        and sentinel_ts.year == 9999
    )


def test_collision_alert_is_emitted_after_post_event_window_while_feed_is_open(
    spark, output, deliver
):
    rule = alerts.collision_rule()
    job = partial(alerts.raise_alerts, rule=rule)
    delayed_track = make_straight_track(
        "8", range(20, 900, 20), 0, through=(0, 20_000, 0), delay=600
    )
    rows = (
        collision()
        + collision(ids=("8", "9"), north_m=20_000)
        + delayed_track
        + [report("clock", 1900, 50_000)]
    )
    deliver(job, [row for row in rows if row["received_at"] < at(610)])
    assert alerts.read_alerts(spark, output, rule).isEmpty()
    deliver(job, [row for row in rows if row["received_at"] >= at(610)])
    assert collect_records(
        alerts.read_alerts(spark, output, rule), "mmsi_1", "collision_ts"
    ) == [("007", at(0))]


def test_collision_alerts_match_batch_scores_for_on_time_reports(
    spark, data_dir, tmp_path
):
    on_time_reports = connect(data_dir).sql(
        "FROM ais_positions WHERE epoch(received_at) - epoch(ts) BETWEEN 0 AND 600"
    )
    on_time_reports.write_parquet(str(tmp_path / "ais_positions.parquet"))
    expected = run_reference_query(str(tmp_path), "encounter_scores").filter(
        pc.field("score") < 0
    )
    assert len(expected) > 0
    assert_same_rows(queries.stream_collision_alerts(spark, data_dir), expected)


def test_deduplication_keeps_one_source_row_per_on_time_position(spark, data_dir):
    deduplicated_df = queries.stream_dedup_positions(spark, data_dir)
    assert_same_rows(
        deduplicated_df.select(POSITION_KEY),
        run_reference_query(data_dir, "timely_positions").select(POSITION_KEY),
    )
    source_pdf = to_pandas(
        run_reference_query(data_dir, "timely_reports").select(deduplicated_df.columns)
    ).drop_duplicates()
    assert len(to_pandas(deduplicated_df).merge(source_pdf)) == deduplicated_df.count()


@pytest.fixture(scope="module")
def busy_hour(tmp_path_factory, spark):
    """Return a data folder of on-time edge-case reports around one midnight, so every batch boundary splits tracks."""
    rng = random.Random(6)
    folder = tmp_path_factory.mktemp("busy")
    rows = [
        row for _ in range(2) for row in awkward.generate_tables(rng)["ais_positions"]
    ]
    rows = [
        row
        for row in rows
        if abs(row["received_at"] - at(SECONDS_TO_MIDNIGHT)) < timedelta(hours=2)
    ]
    for i, second in enumerate(
        range(SECONDS_TO_MIDNIGHT - 3000, SECONDS_TO_MIDNIGHT + 1000, 500)
    ):
        rows += collision(second, ids=(f"a{i}", f"b{i}"), north_m=9000 * (i + 1))
    table(spark, rows).where(feed.is_on_time(DEFAULTS.live)).write.parquet(
        f"{folder}/ais_positions.parquet"
    )
    return str(folder)


@pytest.mark.parametrize(
    ("job", "name", "statement"),
    [
        (jobs.close_pairs, "close_pairs", "stream_close_pairs"),
        (jobs.track_sessions, "sessions", "stream_track_sessions"),
        (
            partial(alerts.raise_alerts, rule=alerts.jump_rule()),
            "jump_alerts",
            "stream_jump_alerts",
        ),
        (
            partial(
                alerts.raise_alerts, rule=alerts.collision_rule(ALERT_ALL_SETTINGS)
            ),
            "collision_alerts",
            "encounter_scores",
        ),
    ],
)
def test_results_are_unchanged_when_encounters_span_micro_batches(
    spark, output, busy_hour, job, name, statement
):
    reports_df = read_input(spark, busy_hour, "ais_positions")
    feed.replay(
        reports_df,
        output.path("feed"),
        lambda stream_df: await_queries(job(stream_df, output)),
        reports_df.count() // 8,
        2,
    )
    assert_same_rows(
        lookback.read_results(spark, output, name),
        run_reference_query(busy_hour, statement),
    )
