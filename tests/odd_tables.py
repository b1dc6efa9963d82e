"""Generators for small random tables with many ties, duplicates, nulls and boundary values.

All data is synthetic, including the malformed messages.
"""

import json
import random
from datetime import timedelta

from footfall.defaults import GROUP, TOPIC
from tests.support import at, message, to_epoch_ms

DEVICES = [
    "",
    "a",
    "A",
    "a ",
    "7",
    "设备",
    "ｚ",
    "😀",
    'q"\\',
    *(f"m{n}" for n in range(30)),
]
ACCOUNTS = [None, None, "", "demo", "demo", *map(str, range(100, 160))]
CHANNELS = [None, "", "web", "Web", "web ", "应用市场"]
VERSIONS = [
    None,
    "",
    "v2.9.3",
    "v2.10.0",
    "v02.10.0",
    "v2.10",
    "v3.0.0\n",
    "v1.2.9999999999",
]
PAGES = [None, "", " ", "null", "home", "cart", 404]
WORDS = [
    "Red",
    "RED",
    "sea",
    "sea's",
    "Operation",
    "redwood",
    "Réd",
    "Ｒｅｄ",
    "海风",
    "2",
    "the",
]
EDGE_CASE_DATES = ["2031-01-03", "2024-02-30", "2024-2-3", "2024-02-03 ", ""]
MALFORMED_MESSAGES = [
    None,
    "",
    " \t\r\n",
    "collector timed out",
    '{"common":{"mid":"a"},"ts":17',
    '[{"common":{"mid":"a"},"page":{},"ts":1}]',
    "null",
    "{}",
    '{"common":{"mid":"a"},"page":{},"ts":1.5}',
    '{"common":{"mid":"a"},"page":{},"ts":17092512000000}',
    '{"common":"unset","page":{},"ts":1}',
    '{"common":{"MID":"a"},"page":{},"ts":1}',
    '{"common":{"mid":"a"},"page":"{}","ts":1}',
    '{"common":{"mid":"a"},"page":[],"ts":1,"common.mid":"b"}',
]

# The first offset of each partition.
PARTITION_START_OFFSETS = {
    (TOPIC, 0): 2**33 - 40,
    (TOPIC, 1): 0,
    (TOPIC, 2): 500,
    (TOPIC, 9): 7,
    ("BETA", 0): 3,
}


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "app_log": _with_duplicates(rng, _generate_app_log(rng)),
        "offset_commits": _generate_offset_commits(rng),
        "subscriptions": [
            {"group_id": GROUP, "topic": TOPIC, "reset_policy": "latest"},
            {"group_id": "a/b=c", "topic": TOPIC, "reset_policy": "earliest"},
            {"group_id": "a/b=c", "topic": "BETA", "reset_policy": None},
            {"group_id": "new", "topic": TOPIC, "reset_policy": "Earliest"},
            {"group_id": "new", "topic": "IDLE", "reset_policy": "earliest"},
        ],
        "seen_devices": _with_duplicates(
            rng, [_generate_seen_device(rng) for _ in range(50)]
        ),
        "index_writes": _with_duplicates(
            rng, [_write(rng, n) for n in rng.sample(range(9999), 900)]
        ),
        "device_labels": _with_duplicates(
            rng, [_generate_label(rng) for _ in range(50)]
        ),
        "movies": [_generate_movie(rng, n) for n in rng.sample(range(-50, 999), 120)],
        "movie_submissions": _with_duplicates(
            rng, [_generate_submission(rng) for _ in range(30)]
        ),
        "search_requests": [_generate_request(rng, n) for n in range(60)],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_device_id(rng: random.Random) -> str:
    return "busy" if rng.random() < 1 / 3 else rng.choice(DEVICES)


def _day(hours: float) -> str:
    return at(hours).date().isoformat()


def _generate_record(rng: random.Random, arrival_hours: float) -> str:
    delay_hours = rng.choice([0, 0, 0, 0.5, 1, -1, 6, 24, 48, 120, -24, -48, -60_000])
    ts = to_epoch_ms(at(arrival_hours - delay_hours)) + rng.choice([0, 0, 1, -1])
    ts = rng.choice(
        [ts] * 12 + [str(ts), 0, "0000005", 946_684_800_000, 9_999_999_999_999]
    )
    mid = rng.choice([_generate_device_id(rng)] * 12 + [7, f"new{rng.randrange(9)}"])
    common = {
        "uid": rng.choice([*ACCOUNTS, 100] + [None] * 200),
        "ar": rng.choice([None, "", "01", 1]),
        "ch": rng.choice(CHANNELS),
        "vc": rng.choice(VERSIONS),
    }
    record = {
        "common": {"mid": mid, **dict(rng.sample(list(common.items()), 3))},
        "ts": ts,
    }
    last_page = rng.choice([None, "", rng.choice(PAGES)])
    page = {"page_id": rng.choice(PAGES), "last_page_id": last_page}
    page["stay_ms"] = rng.randint(-5, 9999)
    record["page"] = rng.choice([page] * 8 + [{}, None])
    record |= rng.choice(
        [{}, {}, {"dt": "1999"}, {"err": {"ts": 1.25, "ok": False, "at": [1]}}]
    )
    shuffled_fields = rng.sample(list(record.items()), len(record))
    format_options = rng.choice([{"separators": (",", ":")}, {"indent": 1}])
    return json.dumps(
        dict(shuffled_fields), ensure_ascii=rng.random() < 0.5, **format_options
    )


def _generate_app_log(rng: random.Random) -> list[dict]:
    """Generate log rows with coarse arrival times, so ties and exact one-day gaps are common."""
    next_offsets = dict(PARTITION_START_OFFSETS)
    rows = []
    for n in range(700):
        topic, partition = rng.choice(list(PARTITION_START_OFFSETS))
        hours = 6 * (n // 25 + rng.choice([0] * 9 + [-3, 5]))
        duplicate_value = rng.choice(rows)["msg_value"] if rows else None
        value = rng.choice(
            [_generate_record(rng, hours)] * 10
            + [rng.choice(MALFORMED_MESSAGES), duplicate_value]
        )
        row = message(next_offsets[topic, partition], value, hours, partition, topic)
        row["arrived_at"] += timedelta(
            microseconds=rng.choice([0] * 6 + [1, -1, 5_000_000])
        )
        rows.append(row)
        next_offsets[topic, partition] += rng.choice([1] * 9 + [2, 40])
    return rows


def _generate_offset_commits(rng: random.Random) -> list[dict]:
    topic_partitions = [
        *list(PARTITION_START_OFFSETS)[:3],
        ("BETA", 0),
        (TOPIC, 77),
        ("IDLE", 0),
    ]
    rows = []
    for commit_id in rng.sample(range(-20, 900), 150):
        topic, partition = rng.choice(topic_partitions)
        group = rng.choice([GROUP, GROUP.upper(), "a/b=c"])
        offset_delta = rng.randint(-5, 40 if group == GROUP else 900)
        rows.append(
            {
                "commit_id": commit_id,
                "topic": topic,
                "group_id": group,
                "partition_id": partition,
                "until_offset": PARTITION_START_OFFSETS.get((topic, partition), 0)
                + offset_delta,
                "committed_at": at(rng.randrange(48)),
            }
        )
    return rows


def _generate_seen_device(rng: random.Random) -> dict:
    recent_days = [(_day(0), 24), (_day(-24), 6), (_day(-48), -6), (_day(48), 9000)]
    dt, expiry_hours = rng.choice([*recent_days, ("2000-01-01", 30), ("", 1)])
    return {
        "dt": dt,
        "mid": _generate_device_id(rng),
        "expires_at": at(expiry_hours - rng.choice([0, 6])),
    }


def _write(rng: random.Random, write_id: int) -> dict:
    hours = 24 * rng.choice([rng.randint(-64, 2), rng.randint(-20, 2)]) + rng.choice(
        [0, 9, 23]
    )
    dt = rng.choice([_day(hours)] * 40 + EDGE_CASE_DATES)
    index_day = _day(hours + rng.choice([0, 0, 24])).replace("-", "")
    return {
        "write_id": write_id,
        "batch_id": write_id // 500,
        "index_day": rng.choice([index_day] * 40 + ["", "007"]),
        "mid": _generate_device_id(rng),
        "uid": rng.choice(ACCOUNTS + [None] * 900),
        "ar": rng.choice([None, "", "01"]),
        "ch": rng.choice([*CHANNELS, 'line\nbreak {"index":']),
        "vc": rng.choice(VERSIONS),
        "dt": dt,
        "hr": f"{hours % 24:02d}",
        "ts": to_epoch_ms(at(hours)),
    }


def _generate_label(rng: random.Random) -> dict:
    return {
        "mid": rng.choice([*DEVICES, "not in the log"]),
        "is_bot": rng.choice([None, True, False]),
        "reviewed_at": at(rng.choice([0, 143, 144, 170])),
    }


def _generate_name(rng: random.Random) -> str | None:
    words = rng.choices(WORDS, k=rng.randint(1, 4))
    name = rng.choice([" ", "-", "_", "\t", " 🌊 "]).join(words)
    return rng.choice([name] * 9 + [None, "", "?!"])


def _generate_movie(rng: random.Random, doc_id: int) -> dict:
    score = rng.choice([None, float("nan"), float("inf"), -0.0, 0.0, 7.5, 7.5, 9.1])
    return {
        "doc_id": doc_id,
        "name": _generate_name(rng),
        "score": score,
        "synopsis": "red sea",
    }


def _generate_submission(rng: random.Random) -> dict:
    return {"id": rng.choice([None, "", "007"]), "movie_name": _generate_name(rng)}


def _generate_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "query_text": _generate_name(rng),
        "sort_order": rng.choice([None, "asc", "asc", "ASC", "desc"]),
        "page_from": rng.choice([None, -1, 0, 3, 30, 2**31 - 1]),
        "page_size": rng.choice([None, -1, 0, 1, 7, 2**31 - 1]),
    }
