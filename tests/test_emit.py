"""Tests that EmitJob builds each output line once and retains only the payloads it writes."""

from pyspark.sql import functions as F

from footfall.functions import json_text
from footfall.streaming.dau_jobs import EmitJob
from tests.support import message, collect_sorted_rows, view

MID_SESSION_PAGE_VIEW = (
    '{"common":{"mid":"r"},"page":{"page_id":"cart","last_page_id":"home"},"ts":5}'
)


def test_line_is_built_once_for_both_outputs(spark, inbox, settings, monkeypatch):
    build_count = spark.sparkContext.accumulator(0)
    set_fields = json_text.set_fields
    counting_udf = F.udf(lambda line: build_count.add(1) or line, useArrow=False)
    monkeypatch.setattr(
        json_text,
        "set_fields",
        lambda *args, **kwargs: counting_udf(set_fields(*args, **kwargs)),
    )
    inbox.add(*(message(offset, view(mid, 1), 1) for offset, mid in enumerate("aba")))
    job = EmitJob(spark, settings())
    job.drain(inbox)
    assert collect_sorted_rows(
        spark.read.text(job.path("lines")), "value"
    ) == collect_sorted_rows(job.emitted.read(), "record")
    assert build_count.value == 2


def test_batch_retains_payloads_only_for_app_opens_and_rejected_records(
    spark, log_of, settings
):
    payloads = [view("a", 1), view("a", 1, "home"), MID_SESSION_PAGE_VIEW, "{}"]
    log_df = log_of(
        *(message(offset, payload) for offset, payload in enumerate(payloads))
    )
    batch_df = EmitJob(spark, settings()).plan(log_df)
    expected = [(0, payloads[0]), (1, None), (2, None), (3, "{}")]
    assert collect_sorted_rows(batch_df, "msg_offset", "msg_value") == expected


def test_handles_null_payloads_duplicates_and_batch_with_no_output(
    spark, inbox, settings
):
    # The malformed records are synthetic.
    payloads = [
        view("", 1, ""),
        view(None, 1),
        None,
        "",
        '{"ts":',
        MID_SESSION_PAGE_VIEW,
    ]
    inbox.add(
        *[message(offset, payload, 1) for offset, payload in enumerate(payloads)] * 2
    )
    job = EmitJob(spark, settings())
    job.drain(inbox)
    inbox.add(message(6, payloads[0], 2))
    job.drain(inbox)

    expected_line = payloads[0][:-1] + ',"dt":"2024-03-01","hr":"01"}'
    assert collect_sorted_rows(job.emitted.read()) == [
        (0, 0, "", "2024-03-01", "01", expected_line)
    ]
    assert collect_sorted_rows(spark.read.text(job.path("lines")), "value") == [
        (expected_line,)
    ]
    assert collect_sorted_rows(
        job.quarantine.read(), "msg_offset", "reason", "msg_value"
    ) == [
        (1, "no_mid", payloads[1]),
        (2, "empty", None),
        (3, "empty", ""),
        (4, "not_object", payloads[4]),
    ]
    assert collect_sorted_rows(job.offset_store.entries(), "until_offset") == [(7,)]
