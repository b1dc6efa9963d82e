"""End-to-end pipeline tests and empty-input tests for all operators."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from footfall.llm import chat, queries
from footfall.llm.corpus import read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.llm.test_chat import EVENTS_SCHEMA
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import collect_sorted_rows


def write_tables(spark, folder, documents=(), labels=(), benchmark=()) -> str:
    tables = {
        "documents": create_df(spark, documents, DOCUMENTS_SCHEMA),
        "labels": create_df(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": create_df(spark, benchmark, "item_id bigint, text string"),
        "embeddings": create_df(spark, [], "vec_id bigint, embedding array<float>"),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


def test_each_stage_removes_expected_rows_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    item = generate_text(900, 25)
    passage = generate_text(901, 80)
    prefix = f"{generate_text(520, 40)}|"
    suffix = f"|{generate_text(521, 40)}"
    clean_texts = {n: generate_text(n, 150) for n in range(100, 300)} | {
        1: None,
        2: "",
        3: generate_text(3, 30_000),
    }
    texts = clean_texts | {n: generate_toxic_text(n) for n in range(400, 460)}
    texts |= {
        500: f"{generate_text(500, 5000)} {generate_toxic_text(501)}",
        510: clean_texts[100],
        511: replace_random_words(clean_texts[101], 1, 1),
        520: prefix + passage,
        521: passage + suffix,
        530: f"{generate_text(530, 90)} {item}",
    }
    rows = [(n, text, None, ["a", "b", None][n % 3], None) for n, text in texts.items()]
    labels = [(n, None, int(n >= 400)) for n in texts if 100 <= n < 500] + [
        (None, 1, None)
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*rows, rows[5], (None, "no id")],
        labels,
        [(1, item), (2, None)],
    )
    stage_inputs = []

    def capture_inputs(stage):
        def run_stage(spark, docs, sf_dir):
            assert docs.dtypes == read_table(spark, sf_dir, "documents").dtypes
            stage_inputs.append(dict(collect_sorted_rows(docs, "doc_id", "text")))
            return stage(spark, docs, sf_dir)

        return run_stage

    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mix = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "epoch", "text"
    )

    removed_ids = [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert removed_ids == [{*range(400, 460), 500}, {None, 510, 511}, set(), {530}]
    assert stage_inputs[-1] == clean_texts | {520: prefix, 521: suffix}
    assert len(set(mix)) == len(mix) and {epoch for _, epoch, _ in mix} == {0, 1}
    n_input_words = sum(len(text.split()) for text in stage_inputs[-1].values() if text)
    n_output_words = sum(len(text.split()) for *_, text in mix if text)
    assert n_output_words == pytest.approx(1.5 * n_input_words, abs=15_200)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.benchmark_leaks,
        queries.document_tokens,
        queries.near_duplicate_embeddings,
        queries.language_model_scores,
    ],
)
def test_empty_input_returns_empty_output(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_mixing_licenses_and_chats_handle_empty_input_without_udfs_or_cross_joins(
    spark, empty_data, monkeypatch
):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    results = [
        queries.source_mix(spark, empty_data),
        queries.document_licenses(spark, empty_data),
        chat.audit_chats(chat.format_chats(create_df(spark, [], EVENTS_SCHEMA))),
    ]
    assert [result.collect() for result in results] == [[], [], []]
    for df in written_dfs + results:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not [
            node
            for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
            if node in plan
        ]
