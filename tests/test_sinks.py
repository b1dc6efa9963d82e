"""Tests for the offset store, index journal, bulk files, device registry and search tables."""

import json
import time

import pytest

from footfall.operators import indexing, offsets, records, search
from footfall.schemas import INDEX_DOCUMENT_SCHEMA, SEARCH_REQUESTS_SCHEMA
from footfall.sinks.bulk_files import read_bulk_files, write_bulk_files
from footfall.sinks.daily_index import IndexJournal, compact
from footfall.sinks.documents import SubmissionTable, InvertedIndex
from footfall.sinks.offset_store import OffsetStore
from footfall.sinks.registry import DeviceRegistry
from footfall.sinks.request_files import SearchRequestFiles
from footfall.sources.catalog import read_table, read_topic
from footfall.storage.table import create_small_df
from tests.support import collect_sorted_rows


@pytest.fixture
def writes(spark, odd_data):
    return read_table(spark, odd_data, "index_writes")


def test_offset_store_keeps_latest_commit_across_writers_and_stays_bounded(
    spark, log_of, tmp_path, monkeypatch
):
    store_a, store_b = (
        OffsetStore(spark, f"{tmp_path}/store", f"{tmp_path}/saves") for _ in "ab"
    )
    store_a.save("T", "other", {0: 1})
    for store, offset in [(store_a, 10), (store_b, 20), (store_b, 50)]:
        store.save("T", "g", {0: offset, 1: offset})
    monkeypatch.setattr(time, "time_ns", lambda: 0)
    store_a.save("T", "g", {0: 40})

    assert (store_b.load("T", "g"), store_b.load("T", "other")) == (
        {0: 40, 1: 50},
        {0: 1},
    )
    assert (store_a.entries().count(), len(list((tmp_path / "store").iterdir()))) == (
        3,
        2,
    )
    commits_df = spark.read.parquet(f"{tmp_path}/saves")
    assert len(set(collect_sorted_rows(commits_df, "commit_id"))) == 8
    rewinds_df = offsets.find_offset_rewinds(log_of(), commits_df)
    assert collect_sorted_rows(
        rewinds_df, "partition_id", "previous_offset", "until_offset"
    ) == [(0, 50, 40)]


def test_journal_bounds_part_count_and_compacts_idle_day_to_one_row_per_key(
    spark, tmp_path
):
    def upsert(day: str, write_id: int) -> IndexJournal:
        journal = IndexJournal(spark, str(tmp_path), fold_every=3, quiet_writes=2)
        rows = [{"index_day": day, "mid": "ab"[write_id % 2], "ts": write_id}]
        assert journal.upsert(
            create_small_df(spark, rows, INDEX_DOCUMENT_SCHEMA), write_id
        ) == {day: 1}
        return journal

    def count_parts() -> int:
        return len(list(tmp_path.glob("index_day=20240301/*")))

    for write_id in (0, 1, 2, 2, 3, 4):
        journal = upsert("20240301", write_id)
    assert count_parts() == 3
    assert collect_sorted_rows(journal.documents(), "mid", "ts") == [("a", 4), ("b", 3)]

    for write_id in (5, 6):
        journal = upsert("20240302", write_id)
    assert (count_parts(), journal.next_write_id()) == (1, 7)
    assert collect_sorted_rows(journal.writes(["20240301"]), "mid", "ts") == [
        ("a", 4),
        ("b", 3),
    ]
    compacted_df = journal.documents(["20240301"])
    assert (
        "Exchange" not in compacted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_bulk_files_contain_complete_action_document_pairs(spark, writes, tmp_path):
    documents_df = indexing.get_latest_documents(
        writes.filter("index_day >= '20240228'")
    )
    write_bulk_files(documents_df, f"{tmp_path}/bulk", documents_per_file=3)

    pair_count = 0
    for file in tmp_path.glob("bulk/*/part-*"):
        lines = [json.loads(line) for line in file.read_text("utf-8").splitlines()]
        assert len(lines) in (2, 4, 6)
        index_name = file.parent.name.removeprefix("index_name=")
        for action, document in zip(lines[::2], lines[1::2]):
            expected_metadata = {
                "_index": index_name,
                "_type": "_doc",
                "_id": document["mid"],
            }
            assert action == {"index": expected_metadata}
            assert None not in document.values() and isinstance(document["ts"], int)
            pair_count += 1
    assert (
        pair_count
        == documents_df.count()
        == read_bulk_files(spark, f"{tmp_path}/bulk").count()
    )


def test_search_requests_include_match_sort_pagination_and_source_fields(
    spark, tmp_path
):
    columns = ("request_id", "query_text", "sort_order", "page_from", "page_size")
    valid_requests = [(1, ' "Réd"\n海\\', "asc", 3, 0), (2, "", "ASC", None, None)]
    invalid_requests = [
        (3, None, None, 0, 1),
        (4, "a", None, -1, 1),
        (5, "a", None, None, -1),
    ]
    rows = (dict(zip(columns, row)) for row in valid_requests + invalid_requests)
    sink = SearchRequestFiles(spark, str(tmp_path))
    sink.write(
        create_small_df(spark, rows, SEARCH_REQUESTS_SCHEMA),
        "title",
        "rating",
        ["title"],
    )

    first, second = collect_sorted_rows(sink.read())
    assert (first[:5], second[:5]) == (valid_requests[0], (2, "", "desc", 0, 2))
    assert json.loads(first[5]) == {
        "query": {"match": {"title": valid_requests[0][1]}},
        "sort": [{"rating": {"order": "asc"}}],
        "from": 3,
        "size": 0,
        "_source": ["title"],
    }
    reasons = collect_sorted_rows(sink.quarantine.read(), "request_id", "reason")
    assert reasons == [(3, "no_text"), (4, "negative_from"), (5, "negative_size")]


def test_compaction_is_idempotent(writes, tmp_path):
    first_result = collect_sorted_rows(compact(writes, str(tmp_path)))
    assert collect_sorted_rows(compact(writes, str(tmp_path))) == first_result


def test_registry_merge_is_order_independent_and_idempotent(
    spark, odd_data, writes, tmp_path
):
    session_starts_df = records.openings(read_topic(spark, odd_data))
    results = []
    for name, batches in {
        "once": [writes, session_starts_df],
        "often": [session_starts_df, writes, session_starts_df],
    }.items():
        for batch_df in batches:
            registry = DeviceRegistry(spark, f"{tmp_path}/{name}")
            registry.merge(batch_df)
        results.append(collect_sorted_rows(registry.read()))
    assert results[0] == results[1]
    assert len(list(tmp_path.glob("often/version=*"))) == 2


def test_submissions_get_unique_stable_ids(spark, odd_data, tmp_path):
    submissions_df = read_table(spark, odd_data, "movie_submissions")
    table = SubmissionTable(spark, str(tmp_path))
    table.append(submissions_df)
    initial_rows = collect_sorted_rows(table.read())
    assert collect_sorted_rows(table.read(), "id", "movie_name") == collect_sorted_rows(
        submissions_df
    )

    table.append(submissions_df)
    all_rows = collect_sorted_rows(table.read())
    assert set(initial_rows) < set(all_rows)
    assert len({doc_id for doc_id, _, _ in all_rows if doc_id}) == 2 * len(initial_rows)


@pytest.mark.parametrize("phrase", ["RED, 海风 unknown", "?!"])
def test_inverted_index_lookup_matches_full_scan(spark, odd_data, tmp_path, phrase):
    movies_df = read_table(spark, odd_data, "movies")
    index = InvertedIndex(spark, f"{tmp_path}/terms")
    index.build(movies_df)
    match_counts_df = index.find(phrase).groupBy("doc_id").count()
    assert collect_sorted_rows(match_counts_df) == collect_sorted_rows(
        search.match(movies_df, phrase), "doc_id", "matched_terms"
    )
