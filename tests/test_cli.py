"""End-to-end tests for the CLI."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from footfall.cli import build_parser, main
from footfall.plans import get_all_queries
from footfall.schemas import APP_LOG_SCHEMA
from footfall.sinks.offset_store import OffsetStore
from footfall.storage.files import ManagedDirectories
from footfall.streaming.ledger import BatchLedger
from tests.support import message, collect_sorted_rows, view, write_parquet


@pytest.fixture
def log(spark, tmp_path) -> str:
    rows = [
        message(n, view("a", hours), hours, topic="T")
        for n, hours in enumerate([1, 20])
    ]
    write_parquet(
        tmp_path / "log/0.parquet",
        [*rows, message(0, view("other topic", 1))],
        APP_LOG_SCHEMA,
    )
    return f"{tmp_path}/log"


def run(command: str) -> None:
    main(command.split())


def stored(spark, path: str) -> list[tuple]:
    return collect_sorted_rows(
        spark.read.schema("dt string, mid string").parquet(path), "dt", "mid"
    )


def test_stream_with_settings_file_then_compact_and_dump(spark, log, tmp_path):
    (tmp_path / "settings").write_text(
        "# the Shanghai job\n--topic T\n--zone Asia/Shanghai\n"
    )
    job_dir = f"{tmp_path}/job"
    source_args = f"--log-folder {log} --reset earliest --drain"
    run(f"stream index @{tmp_path}/settings {source_args} --folder {job_dir}")
    run(
        f"compact --journal {job_dir}/index --days 20240302 --output {tmp_path}/current"
    )
    run(f"dump-day-sets --day-sets {job_dir}/day_sets --output {tmp_path}/sets")
    assert stored(spark, f"{tmp_path}/current") == [("2024-03-02", "a")]
    assert stored(spark, f"{tmp_path}/sets") == [
        ("2024-03-01", "a"),
        ("2024-03-02", "a"),
    ]


def test_replay_resumes_after_crash_without_duplicates(
    spark, log, tmp_path, monkeypatch
):
    job_dir = f"{tmp_path}/job"
    command = f"stream offsets --replay {log} --topic T --reset earliest --drain --folder {job_dir}"

    def fail(*args):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(BatchLedger, "record", fail)
        with pytest.raises(StreamingQueryException, match="disk full"):
            run(command)
    run(command)
    run(command)
    reports_df = BatchLedger(spark, f"{job_dir}/ledger").reports()
    assert collect_sorted_rows(reports_df, "batch_id", "messages") == [(0, 1), (1, 1)]


@pytest.mark.parametrize("command", ["backfill", "load --through 2024-03-01"])
def test_batch_jobs_apply_topic_and_time_zone_options(spark, log, tmp_path, command):
    run(f"{command} --log {log} --topic T --zone Asia/Shanghai --output {tmp_path}/out")
    assert stored(spark, f"{tmp_path}/out/devices") == [
        ("2024-03-01", "a"),
        ("2024-03-02", "a"),
    ]


def test_new_job_reprocesses_log_after_consumer_group_rewind(spark, log, tmp_path):
    common_args = f"--topic T --offset-store {tmp_path}/offsets"
    source_args = f"--log-folder {log} --drain"
    run(
        f"stream offsets {common_args} {source_args} --folder {tmp_path}/old --reset earliest"
    )
    run(f"rewind {common_args} --log {log} --to 2024-03-01")
    run(f"stream landing {common_args} {source_args} --folder {tmp_path}/new")
    assert stored(spark, f"{tmp_path}/new/landed") == [("2024-03-01", "a")] * 2


def test_archive_and_replay(spark, log, tmp_path):
    run(f"archive --log {log} --topic T --output {tmp_path}/archive")
    run(f"replay-archive --archive {tmp_path}/archive --output {tmp_path}/out")
    assert stored(spark, f"{tmp_path}/out/devices") == [("2024-03-01", "a")]


def test_partial_log_does_not_overwrite_partitions_outside_day_range(
    spark, log, tmp_path
):
    run(f"backfill --log {log} --topic T --output {tmp_path}/out")
    events = [view("late", 23), view("b", 25), view("ahead", 49)]
    new_rows = [message(n, event, 25) for n, event in enumerate(events)]
    write_parquet(tmp_path / "newer/0.parquet", new_rows, APP_LOG_SCHEMA)

    day_range_args = "--first-day 2024-03-02 --last-day 2024-03-02"
    run(f"backfill --log {tmp_path}/newer --output {tmp_path}/out {day_range_args}")
    assert stored(spark, f"{tmp_path}/out/devices") == [
        ("2024-03-01", "a"),
        ("2024-03-02", "b"),
    ]
    run(f"archive --log {log} --topic T --output {tmp_path}/archive {day_range_args}")
    assert list(tmp_path.glob("archive/arrival_day=*")) == []


def test_import_offsets_uses_latest_commits_and_preserves_existing_offsets(
    spark, tmp_path
):
    source_store = OffsetStore(spark, f"{tmp_path}/old", journal=f"{tmp_path}/journal")
    target_store = OffsetStore(spark, f"{tmp_path}/new")
    for group, offsets in [("g", {0: 9, 1: 4}), ("g", {0: 2}), ("moved", {0: 1})]:
        source_store.save("T", group, offsets)
    target_store.save("T", "moved", {0: 8})
    run(
        f"import-offsets --offset-journal {tmp_path}/journal --offset-store {tmp_path}/new"
    )
    assert (target_store.load("T", "g"), target_store.load("T", "moved")) == (
        {0: 2, 1: 4},
        {0: 8},
    )


def test_superseded_state_from_previous_process_is_listed_but_not_deleted(
    spark, inbox, tmp_path, monkeypatch, capsys
):
    job_dir = f"{tmp_path}/job"
    source_args = f"--log-folder {tmp_path}/inbox --reset earliest --drain"
    for offset, hours in enumerate([1, 73, 145]):
        monkeypatch.setattr(ManagedDirectories, "_made", set())
        inbox.add(message(offset, view("a", hours), hours))
        run(f"stream seen-state {source_args} --folder {job_dir}")
    capsys.readouterr()
    run(f"list-superseded --folder {job_dir}")
    [listed_path] = capsys.readouterr().out.split()
    assert (
        listed_path == f"{job_dir}/day_sets/added/version=0"
        and Path(listed_path).exists()
    )


@pytest.mark.parametrize(
    ("query", "score", "command"),
    [
        (
            "bot_device_model",
            "bot_score",
            "score-bots --model {fitted}/model --log {data}/app_log.parquet",
        ),
        (
            "device_return_model",
            "p_return",
            "score-returns --model {fitted} --cutoff 2024-02-18 "
            "--activity {data}/index_writes.parquet",
        ),
    ],
)
def test_saved_model_reproduces_original_scores(
    spark, odd_data, tmp_path, query, score, command
):
    run(
        f"query {query} --data {odd_data} --output {tmp_path}/fitted --save {tmp_path}/then"
    )
    run(
        command.format(fitted=f"{tmp_path}/fitted", data=odd_data)
        + f" --output {tmp_path}/now"
    )
    original_df, rescored_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("then", "now")
    )
    assert dict(collect_sorted_rows(rescored_df)) == pytest.approx(
        dict(collect_sorted_rows(original_df, "mid", score))
    )
    assert rescored_df.count() > 30


def test_search_prints_requested_page_and_appends_submissions(
    spark, odd_rows, odd_data, tmp_path, capsys
):
    search_args = "--phrase REDWOOD --order asc --from 3 --size 2 --fields doc_id"
    run(f"search --data {odd_data} --output {tmp_path}/submitted {search_args}")

    hits = sorted(
        (movie["score"], movie["doc_id"])
        for movie in odd_rows["movies"]
        if "redwood" in (movie["name"] or "")
        and movie["score"] is not None
        and movie["score"] < 10
    )
    output_rows = [
        line.replace("|", " ").split() for line in capsys.readouterr().out.splitlines()
    ]
    assert output_rows[1] == ["hit", "doc_id"]
    assert output_rows[3:5] == [["4", str(hits[3][1])], ["5", str(hits[4][1])]]
    assert spark.read.parquet(f"{tmp_path}/submitted").count() == len(
        odd_rows["movie_submissions"]
    )


def test_query_saves_its_result(spark, odd_data, tmp_path):
    run(f"query offset_store_latest --data {odd_data} --discard")
    run(f"query offset_store_latest --data {odd_data} --save {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 18


@pytest.mark.parametrize(
    "command",
    [
        "stream index --folder f",
        "stream index --folder f --replay t --log-folder l",
        "stream dashboard --folder f --replay t --seen-devices s",
        "stream index --folder f --replay t --source-option novalue",
        "query no_such_query --data d",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
    assert [name for name in get_all_queries() if f"| `{name}`" not in query_docs] == []
