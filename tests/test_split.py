"""Tests that splitting the log preserves edge-case records and shares work across tables."""

import re

import pytest

from footfall.functions import offset_bits
from footfall.operators import dedup
from footfall.operators.sections import SECTIONS
from footfall.streaming.landing import SplitJob
from tests.support import message, collect_sorted_rows


def record(*fields: str) -> str:
    return "{" + ",".join(['"common":{"mid":"a"}', *fields, '"ts":5']) + "}"


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_detection_runs_once_for_all_tables(
    spark, inbox, settings, monkeypatch
):
    calls = []
    original_repeated = offset_bits.repeated
    monkeypatch.setattr(
        offset_bits, "repeated", lambda: calls.append(1) or original_repeated()
    )
    inbox.add(*[message(0, record('"page":{}', '"err":{}'))] * 2)
    job = SplitJob(spark, settings())
    job.drain(inbox)
    assert collect_sorted_rows(job.overview(), "section") == [("err",), ("page",)]
    assert len(calls) == 1


def test_batch_keeps_only_required_payloads_and_parses_each_object_once(
    spark, log_of, settings
):
    payloads = [record('"page":{}'), record('"page":{}', '"shown":[]'), record(), "{}"]
    log_df = log_of(
        *(message(offset, payload) for offset, payload in enumerate(payloads))
    )
    batch_df = SplitJob(spark, settings()).plan(log_df).localCheckpoint()
    assert collect_sorted_rows(batch_df.dropna(subset="msg_value"), "msg_offset") == [
        (1,),
        (3,),
    ]

    plans = {
        section.name: section.rows(batch_df)._jdf.queryExecution().sparkPlan()
        for section in SECTIONS
    }
    assert "from_json" not in plans.pop("page").toString()
    for plan in plans.values():
        assert (
            len(re.findall(r"from_json\((?:StructField\S+ )+value#", plan.toString()))
            == 1
        )


@pytest.mark.parametrize("few_messages", [0, 100])
def test_split_handles_edge_case_pages_null_payloads_and_duplicate_offsets(
    spark, inbox, settings, monkeypatch, few_messages
):
    monkeypatch.setattr(dedup, "FEW_MESSAGES", few_messages)
    # These edge-case and malformed records are synthetic.
    payloads = [
        record('"page":{"page_id":2.10,"item":1e3,"dark":true,"stay_ms":"7"}'),
        record(
            '"page":{"page_id":"{x","item":{"mid":1.50,"ts":1.50},"dark":-0,"stay_ms":1.5}'
        ),
        record('"page":{"item":"first"}', '"page":{"page_id":"","dark":[1, null]}'),
        record('"page":{"item":"first"}', '"page":null'),
        record('"page":{"item":"page"}', '"shown":[{"slot":1},{"item":"shown"}]'),
        record('"page":"{}"'),
        "",
        None,
    ]
    unique_messages = [
        message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    same_offset_messages = [
        message(8, record(f'"page":{{"item":{n}}}')) for n in (1, 2)
    ]
    inbox.add(*unique_messages, *unique_messages[::2], *same_offset_messages)
    job = SplitJob(spark, settings())
    job.drain(inbox)

    tables = {section.name: table.read() for section, table in job.tables.items()}
    assert collect_sorted_rows(
        tables["page"], "msg_offset", "page_id", "item", "dark", "stay_ms"
    ) == [
        (0, "2.10", "1e3", "true", 7),
        (1, "{x", '{"mid":1.5,"ts":"1.50"}', "-0", None),
        (2, "", None, "[1,null]", None),
        (4, None, "page", None, None),
        (8, None, "1", None, None),
        (8, None, "2", None, None),
    ]
    assert collect_sorted_rows(tables["shown"], "place", "item", "slot") == [
        (1, None, 1),
        (2, "shown", None),
    ]
    assert collect_sorted_rows(
        job.quarantine.read(), "msg_offset", "reason", "msg_value"
    ) == [
        (5, "bad_page", payloads[5]),
        (6, "empty", ""),
        (7, "empty", None),
    ]
