"""Tests for the Kafka and Elasticsearch integrations, using stubbed Spark connectors."""

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from footfall.cli import main
from footfall.defaults import GROUP, TOPIC
from footfall.schemas import MOVIE_SUBMISSIONS_SCHEMA
from footfall.sinks.offset_store import OffsetStore
from footfall.sources.broker import KafkaLogSource
from footfall.sources.streams import StartPosition
from footfall.storage.table import create_small_df
from tests.support import at, collect_sorted_rows, view, write_parquet

KAFKA_ROW_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def stub_connector(
    monkeypatch, builder_cls: type, terminal_method: str, replacement
) -> dict:
    """Capture a reader's or writer's format and options, and stub its ``terminal_method``."""
    captured_options = {}

    def capture_options(self, **options):
        captured_options.update(options)
        return self

    def capture_and_delegate(self, path=None, **options):
        return replacement(capture_options(self, path=path, **options))

    monkeypatch.setattr(
        builder_cls, "format", lambda self, name: capture_options(self, format=name)
    )
    monkeypatch.setattr(builder_cls, "options", capture_options)
    monkeypatch.setattr(builder_cls, terminal_method, capture_and_delegate)
    return captured_options


def test_index_job_streams_from_kafka_to_elasticsearch(spark, tmp_path, monkeypatch):
    record = {"topic": TOPIC, "partition": 1, "offset": 40, "timestamp": at(1)}
    write_parquet(
        tmp_path / "topic/0",
        [record | {"value": view("设备", 1).encode()}],
        KAFKA_ROW_SCHEMA,
    )
    store = OffsetStore(spark, f"{tmp_path}/offsets")
    store.save(TOPIC, GROUP, {1: 40})
    source_options = stub_connector(
        monkeypatch,
        DataStreamReader,
        "load",
        lambda reader: reader.schema(KAFKA_ROW_SCHEMA).parquet(f"{tmp_path}/topic"),
    )
    sink_path = f"{tmp_path}/sent"
    sink_options = stub_connector(
        monkeypatch, DataFrameWriter, "save", lambda writer: writer.json(sink_path)
    )

    # The hostnames are test placeholders.
    main(
        f"""stream index --drain --folder {tmp_path}/job --offset-store {tmp_path}/offsets
        --brokers broker.example:9092 --partitions 2 --source-option minPartitions=64
        --search-cluster search.example --cluster-option es.port=9201""".split()
    )

    assert json.loads(source_options.pop("startingOffsets")) == {
        TOPIC: {"0": -1, "1": 40}
    }
    assert source_options == {
        "format": "kafka",
        "path": None,
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": TOPIC,
        "minPartitions": "64",
    }
    assert sink_options == {
        "format": "es",
        "path": "dau_info_{index_day}",
        "es.nodes": "search.example",
        "es.port": "9201",
        "es.write.operation": "index",
        "es.mapping.id": "mid",
        "es.mapping.exclude": "index_day",
    }
    assert collect_sorted_rows(spark.read.json(sink_path), "index_day", "mid") == [
        ("20240301", "设备")
    ]
    assert store.load(TOPIC, GROUP) == {1: 41}


def test_search_cluster_prints_top_hit_and_appends_with_new_ids(
    spark, tmp_path, monkeypatch, capsys
):
    hits = [
        {"name": "Red Sea", "rating": 8.5, "_metadata": {"_id": "x"}},
        {"name": "Sea", "rating": 2.0, "_metadata": {"_id": "y"}},
    ]
    movies_df = create_small_df(
        spark, hits, "name string, rating float, _metadata map<string, string>"
    )
    source_options = stub_connector(
        monkeypatch, DataFrameReader, "load", lambda reader: movies_df
    )
    sink_path = f"{tmp_path}/sent"
    sink_options = stub_connector(
        monkeypatch, DataFrameWriter, "save", lambda writer: writer.json(sink_path)
    )
    write_parquet(
        tmp_path / "new/0",
        [{"id": "007", "movie_name": "海"}] * 2,
        MOVIE_SUBMISSIONS_SCHEMA,
    )

    # The hostname is a test placeholder.
    main(
        f"""search-cluster --nodes search.example --index movies --score-field rating
        --phrase sea --size 1 --fields doc_id highlighted --append {tmp_path}/new added""".split()
    )

    assert json.loads(source_options["es.query"]) == {
        "query": {"match": {"name": "sea"}}
    }
    assert source_options["es.read.field.include"] == "name,rating"
    assert (
        source_options["path"],
        sink_options["path"],
        sink_options["es.mapping.id"],
    ) == ("movies", "added", "doc_id")
    output_rows = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert output_rows[1:] == ["|1  |x     |Red <span color='red'>Sea</span>|"]
    assert (
        len(
            set(
                collect_sorted_rows(
                    spark.read.json(sink_path).filter("id = '007'"), "doc_id"
                )
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    ("reset", "stand_in_offset"), [("latest", -1), ("earliest", -2)]
)
def test_kafka_starting_offsets_include_every_partition(spark, reset, stand_in_offset):
    def get_starting_offsets(offsets: dict, partitions: int | None = None) -> dict:
        offsets_json = KafkaLogSource(spark, "", partitions).starting_offsets(
            StartPosition(TOPIC, offsets, reset)
        )
        return json.loads(offsets_json)[TOPIC]

    with pytest.raises(ValueError, match="an offset is stored for partition 5"):
        get_starting_offsets({1: 7, 5: 9}, partitions=2)
    assert get_starting_offsets({0: 7, 2: 9}) == {"0": 7, "1": stand_in_offset, "2": 9}
    assert get_starting_offsets({0: 7}, partitions=2) == {"0": 7, "1": stand_in_offset}
    assert get_starting_offsets({1: 7}) == {"0": stand_in_offset, "1": 7}
    assert (
        KafkaLogSource(spark, "").starting_offsets(StartPosition(TOPIC, {}, reset))
        == reset
    )


def test_kafka_source_reports_offsets_for_idle_and_new_partitions(spark):
    start = StartPosition(TOPIC, {0: 3, 1: 7}, "latest")
    end_offsets = {TOPIC: {"0": 5, "2": 40}}
    assert KafkaLogSource(spark, "").assigned(start, end_offsets) == {0: 5, 1: 7, 2: 40}


def test_kafka_backlog_equals_total_consumer_lag(spark):
    progress = {
        "endOffset": {TOPIC: {"0": 5, "1": 9}},
        "latestOffset": {TOPIC: {"0": 8, "1": 9}},
    }
    assert (
        KafkaLogSource(spark, "").backlog(
            StartPosition(TOPIC, {}, "latest"), progress, None
        )
        == 3
    )
