"""Pure-Python, row-by-row reference implementation of the job logic, used to verify results."""

import json
import math
import re
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from operator import itemgetter

from footfall.defaults import GROUP, TOPIC
from tests.support import EPOCH


class JsonNumber(str):
    """A JSON number preserved as its original text."""


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(
            text or "",
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reason(text: str | None) -> str | None:
    if not (text or "").strip(" \t\r\n"):
        return "empty"
    record = json_object(text)
    if record is None:
        return "not_object"
    if not (
        isinstance(record.get("ts"), str) and re.fullmatch("[0-9]{1,13}", record["ts"])
    ):
        return "bad_ts"
    if (
        not isinstance(record.get("common"), dict)
        or record["common"].get("mid") is None
    ):
        return "no_mid"
    return None if isinstance(record.get("page"), dict | None) else "bad_page"


def openings(log: Iterable[Mapping]) -> list[dict]:
    """Return the topic's session starts with their parsed fields, in arrival order."""
    session_starts = []
    for row in log:
        if row["topic"] != TOPIC or reason(row["msg_value"]):
            continue
        record = json_object(row["msg_value"])
        if record.get("page") is not None and record["page"].get("last_page_id") in (
            None,
            "",
        ):
            ts = int(record["ts"])
            dt, hr = f"{EPOCH + timedelta(milliseconds=ts):%Y-%m-%d %H}".split()
            common = {
                name: record["common"].get(name)
                for name in ("mid", "uid", "ar", "ch", "vc")
            }
            session_starts.append({**row, **common, "dt": dt, "hr": hr, "ts": ts})
    return sorted(
        session_starts, key=itemgetter("arrived_at", "partition_id", "msg_offset")
    )


def get_unread_messages(
    log: Iterable[Mapping], commits: Iterable[Mapping]
) -> list[Mapping]:
    committed = {
        commit["partition_id"]: commit["until_offset"]
        for commit in sorted(commits, key=lambda commit: commit["commit_id"])
        if (commit["topic"], commit["group_id"]) == (TOPIC, GROUP)
    }
    return [
        row
        for row in log
        if row["msg_offset"] >= committed.get(row["partition_id"], math.inf)
    ]


class DaySets:
    def __init__(self, seen_devices: Iterable[Mapping] = ()):
        self._members: dict[str, set[str]] = {}
        self._expiry: dict[str, datetime] = {}
        for row in sorted(seen_devices, key=lambda row: row["expires_at"]):
            self._members.setdefault(row["dt"], set()).add(row["mid"])
            self._expiry[row["dt"]] = row["expires_at"]

    def admit(self, session_start: Mapping) -> bool:
        dt = session_start["dt"]
        now = session_start["arrived_at"]
        if self._expiry.get(dt, now) <= now:
            self._members[dt] = set()
        self._expiry[dt] = now + timedelta(hours=24)
        is_new = session_start["mid"] not in self._members[dt]
        self._members[dt].add(session_start["mid"])
        return is_new

    def dump(self, now: datetime) -> list[tuple]:
        unexpired = {dt: expiry for dt, expiry in self._expiry.items() if expiry > now}
        return sorted(
            (dt, mid, unexpired[dt]) for dt in unexpired for mid in self._members[dt]
        )
