"""Parsing messages. All texts here, the corrupted ones included, are made up for the tests."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.functions import json_text, layout
from footfall.operators import log_audit, records
from tests import brute_force
from tests.support import message, collect_sorted_rows, view

REJECTION_REASON_CASES = [
    (None, "empty"),
    (" \t\r\n", "empty"),
    (" ", "not_object"),
    ("null", "not_object"),
    ('"text"', "not_object"),
    ('[{"common":{"mid":"a"},"ts":1}]', "not_object"),
    ('{"common":{"mid":"a"},"ts":1', "not_object"),
    ('{"common":{"mid":"a"},"ts":1,}', "not_object"),
    ('{"common":{"mid":"a"},"ts":1} and more', "not_object"),
    ('{"common":{"mid":"a"},"ts":1}{}', "not_object"),
    ('{"common":{"mid":"a"},"ts":1},{}', "not_object"),
    ('{"common":{"mid":"a"},"ts":1}],"more":[{}', "not_object"),
    ("{'common':{'mid':'a'},'ts':1}", "not_object"),
    ('{"common":{"mid":"a"},"ts":1,"x":NaN}', "not_object"),
    ('{"common":{"mid":"a","x":tru},"ts":1}', "not_object"),
    ('{"common":{"mid":"a"},"ts":01}', "not_object"),
    ("{}", "bad_ts"),
    ('{"common":{"mid":"a"},"TS":1}', "bad_ts"),
    ('{"common":{"mid":"a"},"ts":-1}', "bad_ts"),
    ('{"common":{"mid":"a"},"ts":-0}', "bad_ts"),
    ('{"common":{"mid":"a"},"ts":1.0}', "bad_ts"),
    ('{"common":{"mid":"a"},"ts":1e3}', "bad_ts"),
    ('{"common":{"mid":"a"},"ts":"1\\n"}', "bad_ts"),
    ('{"common":{"mid":"a"},"ts":"１"}', "bad_ts"),
    ('{"common":{"mid":"a"},"ts":10000000000000}', "bad_ts"),
    ('{"common":5,"page":5,"err":{"ts":1}}', "bad_ts"),
    ('{"ts":1,"page":5}', "no_mid"),
    ('{"common":{"mid":null},"ts":1}', "no_mid"),
    ('{"common":[{"mid":"a"}],"ts":1}', "no_mid"),
    ('{"common":"{\\"mid\\":\\"a\\"}","ts":1}', "no_mid"),
    ('{"page":"{}","common":{"mid":"a"},"ts":1}', "bad_page"),
    ('{"page":"","common":{"mid":"a"},"ts":1}', "bad_page"),
    ('{"page":[],"common":{"mid":"a"},"ts":1}', "bad_page"),
    ('{"common":{"mid":""},"ts":"0000000000001"}', None),
    ('\n{"page":null, "common":{"mid":7}, "ts":0, "flaw":[1e999]}\n', None),
]


EDGE_CASE_MESSAGE = '{"common":{"mid":"\\u006d\\"1","uid":-12.5e3},"page":{"a: 1":[true,null]},"ts":"17","b":0}'
TYPICAL_MESSAGE = (
    '{"common":{"mid":"m","uid":null},"page":{"page_id":"a","last_page_id":"b","n":10},'
    '"taps":[{"ts":0},{"x":true}],"ts":1709251200000}'
)


def generate_mutated_messages(
    count: int, valid_payload: str = EDGE_CASE_MESSAGE
) -> list[str]:
    """Return copies of a valid payload with up to two characters inserted, replaced or removed."""
    rng = random.Random(0)
    payloads = []
    for _ in range(count):
        payload = valid_payload
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload) + 1)
            replacement = rng.choice(["", "", *'{}[]",:\\0 -.e\nx'])
            payload = (
                payload[:position]
                + replacement
                + payload[position + rng.randint(0, 1) :]
            )
        payloads.append(payload)
    return payloads


@pytest.fixture
def log_with(log_of):
    return lambda payloads: log_of(
        *(message(n, payload) for n, payload in enumerate(payloads))
    )


def test_parse_assigns_first_matching_rejection_reason(log_with):
    parsed_df = records.parse(
        log_with(payload for payload, _ in REJECTION_REASON_CASES)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(parsed_df, "msg_offset", "msg_value", "reason")
    ] == REJECTION_REASON_CASES


def test_rejection_reasons_match_strict_parser_on_mutated_messages(log_with):
    actual = collect_sorted_rows(
        records.parse(log_with(generate_mutated_messages(5000))), "msg_value", "reason"
    )
    assert {reason for _, reason in actual} >= {None, "not_object", "bad_ts", "no_mid"}
    assert actual == [(payload, brute_force.reason(payload)) for payload, _ in actual]


def test_prefilter_preserves_all_session_starts_and_rejects(log_with):
    near_matches = [
        TYPICAL_MESSAGE.replace('"b"', '""'),
        TYPICAL_MESSAGE.replace('"n":10', '"last_page_id":null'),
        TYPICAL_MESSAGE.replace('"n":10', '"last_page_i\\u0064":""'),
        TYPICAL_MESSAGE.replace('"uid"', '"mid"'),
        TYPICAL_MESSAGE.replace('"taps"', '"page"'),
        TYPICAL_MESSAGE.replace('"taps"', '"common"'),
        TYPICAL_MESSAGE.replace('"taps":[{"ts":0},{"x":true}]', '"page":{"x":1}'),
        TYPICAL_MESSAGE.replace('"m"', '"\t"'),
        TYPICAL_MESSAGE + "\n{}",
    ]
    payloads = [
        TYPICAL_MESSAGE,
        *near_matches,
        *generate_mutated_messages(12_000, TYPICAL_MESSAGE),
        *(payload for payload, _ in REJECTION_REASON_CASES),
    ]
    log_df = log_with(payloads)
    skippable_df = log_df.filter(layout.is_known_non_session_start(F.col("msg_value")))
    assert (
        collect_sorted_rows(skippable_df, "msg_offset")[0] == (0,)
        and skippable_df.count() > 1000
    )

    parsed_df = records.parse(log_df)
    session_starts_df = parsed_df.filter(
        records.is_valid() & records.is_session_start()
    ).drop("reason")
    assert (
        collect_sorted_rows(records.openings(log_df))
        == collect_sorted_rows(session_starts_df)
        != []
    )
    rejects = collect_sorted_rows(records.rejects(log_df), "msg_offset", "reason")
    assert rejects == collect_sorted_rows(
        parsed_df.filter(~records.is_valid()), "msg_offset", "reason"
    )
    assert [payloads[n] for n, _ in rejects] == list(
        filter(brute_force.reason, payloads)
    )

    def collect_classifications(df):
        is_session_start = records.is_valid() & records.is_session_start()
        return collect_sorted_rows(
            df.select("msg_offset", "reason", is_session_start.alias("opens"))
        )

    assert collect_classifications(
        records.parse(log_df, skip_routine=True)
    ) == collect_classifications(parsed_df)


def test_parse_preserves_strings_and_serializes_other_values_as_json(log_with):
    payload = '{"common":{"mid":"\\u006d 1 ","uid":12,"ar":true,"ch":["x"],"VC":"v"},"ts":"86399999"}'
    parsed_df = records.get_valid_records(log_with([payload]))
    assert collect_sorted_rows(
        parsed_df, "mid", "uid", "ar", "ch", "vc", "has_page", "ts", "dt", "hr"
    ) == [("m 1 ", "12", "true", '["x"]', None, False, 86399999, "1970-01-01", "23")]


def test_parse_preserves_numeric_literals(log_with):
    common = '"mid":1.50,"uid" : 1e3,"ar":-0,"c\\u0068":10000000.0,"vc":2.10,"x":"\\"vc\\":1.0"'
    payload = f'{{"common":{{{common}}},"page":{{"page_id":{"9" * 42},"stay_ms":1E-7}},"ts":1}}'
    parsed_df = records.get_valid_records(log_with([payload]), also=["page.stay_ms"])
    assert collect_sorted_rows(
        parsed_df, "mid", "uid", "ar", "ch", "vc", "page_id", "stay_ms"
    ) == [("1.50", "1e3", "-0", "10000000.0", "2.10", "9" * 42, "1E-7")]


def test_only_page_without_last_page_id_starts_session(log_with):
    session_start_pages = [{}, {"last_page_id": None}, {"last_page_id": ""}]
    other_pages = [
        None,
        {"last_page_id": " "},
        {"last_page_id": 0},
        {"last_page_id": "null"},
    ]
    pages = session_start_pages + other_pages
    payloads = [
        json.dumps({"common": {"mid": "a"}, "page": page, "ts": 1}) for page in pages
    ]
    assert collect_sorted_rows(records.openings(log_with(payloads)), "msg_offset") == [
        (0,),
        (1,),
        (2,),
    ]


def test_day_and_hour_use_time_zone_across_dst_transition(log_with):
    payloads = [view("a", 9 * 24 + hours) for hours in (4.5, 6.5, 7.5)]
    parsed_df = records.get_valid_records(log_with(payloads), "America/New_York")
    assert collect_sorted_rows(parsed_df, "dt", "hr") == [
        ("2024-03-09", "23"),
        ("2024-03-10", "01"),
        ("2024-03-10", "03"),
    ]


def test_set_fields_adds_or_replaces_fields_and_returns_single_line_json(log_with):
    objects = [
        {"a": {"dt": "inner"}, "text": "two\nlines }", "big": 2**70},
        {"dt": "old", "hr": 5, "list": [1.25, None, {"x": "é"}], "none": None},
    ]
    log_df = log_with(json.dumps(value, indent=1) + "\t\r\n" for value in objects)
    updated_json = json_text.set_fields(
        F.col("msg_value"), dt=F.lit("2024-03-01"), hr=F.lit("07")
    )
    lines = [
        line
        for _, line in collect_sorted_rows(
            log_df.select("msg_offset", updated_json.alias("line"))
        )
    ]
    assert [json.loads(line) for line in lines] == [
        value | {"dt": "2024-03-01", "hr": "07"} for value in objects
    ]
    assert not any("\n" in line or "old" in line for line in lines)


def test_set_fields_preserves_other_fields_verbatim(log_with):
    other_fields = (
        f'"big":{"1" * 42}, "x":[1e400,{{"dt":2.10}},"hr"],"s":",\\"dt\\":{{"'
    )
    log_df = log_with(
        [
            f' {{"d\\u0074":{{"a":[1,"}}"]}},{other_fields}, "hr" :5,"dt":null}}',
            '{"dt":1}',
        ]
    )
    updated_json = json_text.set_fields(
        F.col("msg_value"), dt=F.lit("D"), hr=F.lit("H")
    )
    assert collect_sorted_rows(
        log_df.select("msg_offset", updated_json.alias("line"))
    ) == [
        (0, f'{{{other_fields},"dt":"D","hr":"H"}}'),
        (1, '{"dt":"D","hr":"H"}'),
    ]


def test_json_field_profile_matches_strict_parser(log_with):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    payloads = [
        *generate_mutated_messages(3000),
        '{"a.b":1,"a":{"b":2,"":{"c":"{}"}},"s":"true","s":" 0"}',
    ]
    expected = Counter()
    for record in filter(None, map(brute_force.json_object, payloads)):
        fields = list(record.items())
        for name, value in record.items():
            if isinstance(value, dict):
                fields += [
                    (f"{name}.{child_name}", child)
                    for child_name, child in value.items()
                ]
        expected.update(
            {(path, json_types.get(type(value), "number")) for path, value in fields}
        )

    profile_df = log_audit.profile_json_fields(log_with(payloads))
    assert collect_sorted_rows(profile_df, "path", "json_type", "records") == sorted(
        (*field, count) for field, count in expected.items()
    )
