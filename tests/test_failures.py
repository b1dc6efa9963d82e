"""Tests that task failures and executor loss do not affect results."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from footfall.jobs import cleaning, daily_table
from footfall.operators import expiry, offsets, records, visits
from footfall.sinks.documents import SubmissionTable
from footfall.sources.catalog import read_table, read_topic
from footfall.storage.scratch import ScratchDirectory
from footfall.streaming.dau_jobs import IndexJob
from tests.support import message, collect_sorted_rows, view

JOBS = {
    "backfill": lambda log_df, output_dir: daily_table.backfill(log_df, output_dir),
    "quarantine": lambda log_df, output_dir: cleaning.split_rejects(log_df, output_dir),
    "expiry": lambda log_df, output_dir: expiry.deduplicate_with_ttl(
        records.openings(log_df)
    ),
    "sessions": lambda log_df, output_dir: visits.sessions(
        records.get_valid_records(log_df)
    ),
    "replay points": lambda log_df, output_dir: offsets.replay_points(log_df),
}


def inject_task_failures(df):
    """Wrap the DataFrame so that each task's first attempt fails after yielding its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def simulate_executor_loss(spark) -> None:
    """Delete all cached blocks and shuffle files of the test session to simulate executor loss."""
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    for rdd_id in spark._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)
    for local_dir in block_manager.diskBlockManager().localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*"):
            file.unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_task_retries_do_not_lose_or_duplicate_rows(spark, odd_data, tmp_path, job):
    log_df = read_topic(spark, odd_data)
    assert collect_sorted_rows(
        job(inject_task_failures(log_df), f"{tmp_path}/flaky")
    ) == collect_sorted_rows(job(log_df, f"{tmp_path}/clean"))


def test_retried_append_stores_each_submission_once(spark, odd_data, tmp_path):
    submissions_df = read_table(spark, odd_data, "movie_submissions")
    table = SubmissionTable(spark, str(tmp_path))
    table.append(inject_task_failures(submissions_df))
    assert collect_sorted_rows(table.read(), "id", "movie_name") == collect_sorted_rows(
        submissions_df
    )


def test_intermediate_tables_survive_executor_loss(spark, odd_data, monkeypatch):
    def collect_sessions() -> list[tuple]:
        return collect_sorted_rows(
            visits.sessions(records.get_valid_records(read_topic(spark, odd_data)))
        )

    expected = collect_sessions()
    materialize = ScratchDirectory.materialize

    def materialize_then_lose_executor(scratch, df):
        materialized_df = materialize(scratch, df)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(ScratchDirectory, "materialize", materialize_then_lose_executor)
    assert collect_sessions() == expected


def test_batch_rereads_messages_after_cache_loss(spark, inbox, settings, monkeypatch):
    inbox.add(
        message(0, view("a", 1), 1), message(1, view("a", 2), 2), message(2, "{}", 2)
    )
    job = IndexJob(spark, settings())
    deliver = job.deliver

    def lose_executor_then_deliver(batch):
        simulate_executor_loss(spark)
        return deliver(batch)

    monkeypatch.setattr(job, "deliver", lose_executor_then_deliver)
    job.drain(inbox)
    assert collect_sorted_rows(job.index.documents(), "mid", "hr") == [("a", "01")]
