"""Parse raw messages into typed records, rejected messages and session starts.

All transformations are row-wise and support both batch and streaming DataFrames.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.defaults import ZONE
from footfall.functions import clock, json_text, layout
from footfall.schemas import COMMON_FIELDS, PAGE_FIELDS


class InvalidRecordError(ValueError):
    """Raised when a job in strict mode encounters an invalid message."""

    def __init__(self, topic: str, partition_id: int, msg_offset: int, reason: str):
        super().__init__(
            f"invalid record ({reason}) in {topic}, partition {partition_id}, offset {msg_offset}"
        )
        self.position = (topic, partition_id, msg_offset)
        self.reason = reason


def parse_epoch_ms(text: Column) -> Column:
    """Parse a string of 1 to 13 digits as epoch milliseconds; return null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,13}\z"), text.try_cast("bigint"))


def _build_string_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)


def parse(
    messages: DataFrame,
    zone: str = ZONE,
    skip_routine: bool = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """Parse ``msg_value`` into typed columns and add the event date and hour in ``zone``.

    ``reason`` is null for valid records. Otherwise it is the first failed check among ``empty``,
    ``not_object``, ``bad_ts``, ``no_mid`` and ``bad_page``, and the parsed fields are undefined.
    ``also`` lists extra fields to extract as strings, such as ``err`` or ``page.stay_ms``.

    With ``skip_routine``, messages known to be valid and not session starts are not parsed. They
    are returned with no page and all parsed fields null, for callers that only count them.
    """
    raw_json = F.col("msg_value")
    envelope = F.col("_envelope")
    ts = F.col("ts")
    fields = json_text.content(envelope)
    common, page = fields["common"], fields["page"]

    is_fully_parsed = json_text.is_fully_parsed(envelope)
    has_mid = common["mid"].isNotNull()
    is_valid_record = (
        is_fully_parsed
        & ~json_text.has_parse_error(envelope)
        & has_mid
        & ts.isNotNull()
    )
    reject_reason = (
        F.when(json_text.is_blank(raw_json), "empty")
        .when(~is_fully_parsed | ~json_text.is_object(raw_json), "not_object")
        .when(ts.isNull(), "bad_ts")
        .when(~has_mid, "no_mid")
        .otherwise("bad_page")
    )
    # Read ts as a string too, because devices send it both quoted and unquoted.
    names_by_parent = {"common": [*COMMON_FIELDS], "page": [*PAGE_FIELDS], "": ["ts"]}
    extra_fields = [path.rpartition(".")[::2] for path in also]
    for parent, name in extra_fields:
        names_by_parent[parent].append(name)
    schema = "common struct<{}>, page struct<{}>, {}".format(
        *map(_build_string_fields_ddl, names_by_parent.values())
    )
    normalized_json = json_text.quote_inexact_numbers(
        raw_json, itertools.chain(*names_by_parent.values())
    )
    parsed = json_text.parse_envelope(normalized_json, schema)
    if skip_routine:
        parsed = F.when(~layout.is_known_non_session_start(raw_json), parsed)
        is_valid_record |= envelope.isNull() & raw_json.isNotNull()

    # Predicate pushdown would copy the parse expression into every filter on a parsed field.
    # Exploding a single-element array blocks the pushdown, so each message is parsed once.
    parsed_once = F.explode(F.array(parsed))
    return (
        messages.withColumn("_envelope", parsed_once)
        .withColumn("ts", parse_epoch_ms(fields["ts"]))
        .select(
            *messages.columns,
            F.when(~is_valid_record, reject_reason).alias("reason"),
            *(common[name].alias(name) for name in COMMON_FIELDS),
            page.isNotNull().alias("has_page"),
            *(page[name].alias(name) for name in PAGE_FIELDS),
            ts,
            clock.format_date(clock.to_local_date(ts, zone)).alias("dt"),
            clock.format_hour(clock.to_local_hour(ts, zone)).alias("hr"),
            *(
                (fields[parent_name] if parent_name else fields)[name].alias(name)
                for parent_name, name in extra_fields
            ),
        )
    )


def is_valid() -> Column:
    """Return whether a parsed message passed validation."""
    return F.col("reason").isNull()


def is_session_start() -> Column:
    """Return whether a valid record is a page view with no previous page."""
    return F.col("has_page") & (F.coalesce("last_page_id", F.lit("")) == "")


def get_account_id() -> Column:
    """Return the account ID, or null for guests (missing or empty ``uid``)."""
    return F.nullif("uid", F.lit(""))


def prefilter_messages(messages: DataFrame) -> DataFrame:
    """Filter out most valid messages that are not session starts, without parsing the JSON."""
    return messages.filter(
        ~layout.is_known_non_session_start(F.col("msg_value")).eqNullSafe(True)
    )


def get_valid_records(
    messages: DataFrame, zone: str = ZONE, also: Sequence[str] = ()
) -> DataFrame:
    """Parse ``messages`` and return the valid records. Duplicates are preserved."""
    return parse(messages, zone, also=also).filter(is_valid()).drop("reason")


def openings(messages: DataFrame, zone: str = ZONE) -> DataFrame:
    """Return the session start records. Duplicates are preserved."""
    return get_valid_records(prefilter_messages(messages), zone).filter(
        is_session_start()
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Return the invalid messages with their rejection ``reason``. Duplicates are preserved."""
    return (
        parse(prefilter_messages(messages))
        .filter(~is_valid())
        .select(*messages.columns, "reason")
    )


def drop_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Set ``msg_value`` to null for valid records so that parsed messages are cheap to cache."""
    return parsed.withColumn("msg_value", F.when(~is_valid(), F.col("msg_value")))
