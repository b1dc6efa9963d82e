"""Convert a chat service's event log to training text using only DataFrame operations.

Each event has a message key (``conv_id``, ``turn``, ``message_id``), a ``seq`` that orders the
message's events, a ``kind``, and an optional ``role`` and ``text``:

- ``message``, ``edit`` and ``regenerate`` replace the message's text;
- ``delta`` appends to it;
- ``delete`` removes the message, unless a later event replaces its text.

Conversations are split into *parts*, each covering a fixed range of turn numbers, so that a very
long one does not end up in a single task or row. Concatenating the parts in order gives the full
text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_BITS = 8

_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
_LAST_PART = 2**63 - 1
_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, a space, the role, ``separator``, the text and ``closing``."""

    opening: str = "###"
    separator: str = ":\n"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = (self.opening, self.separator, self.closing)
        if not all(markers) or set("".join(markers)) & set(_ESCAPE + "0123"):
            raise ValueError(
                "marks must not be empty, nor hold the characters of an escape"
            )
        if any(
            marker.startswith(marker[i:])
            for marker in markers[1:]
            for i in range(1, len(marker))
        ):
            raise ValueError(
                "the separator and the closing must not overlap themselves"
            )

    def _codes(self) -> list[tuple[Column, Column]]:
        markers = (_ESCAPE, self.opening, self.closing, self.separator)
        return [
            (F.lit(marker), F.lit(f"{_ESCAPE}{i}")) for i, marker in enumerate(markers)
        ]

    def escape(self, text: Column, is_role: bool = False) -> Column:
        """Escape backslashes and template markers as a backslash followed by a digit.

        The separator is escaped only in roles.
        """
        for marker, code in self._codes()[: None if is_role else -1]:
            text = F.replace(text, marker, code)
        return text

    def unescape(self, text: Column) -> Column:
        for marker, code in reversed(self._codes()):
            text = F.replace(text, code, marker)
        return text

    def header(self, role: Column) -> Column:
        role = self.escape(role, is_role=True)
        return F.concat(F.lit(f"{self.opening} "), role, F.lit(self.separator))

    @property
    def footer(self) -> str:
        return f"{self.closing}\n"

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of (role, text) structs, one per turn."""

        def parse_turn(segment: Column) -> Column:
            body = F.substr(segment, F.lit(len(self.opening) + 2))
            role = F.substring_index(body, self.separator, 1)
            text = F.substr(body, F.length(role) + len(self.separator) + 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.footer}\E"), ""), parse_turn
        )

    def under_mask(self, formatted: Column | str, spans: Column | str) -> Column:
        """Extract and unescape the text covered by each of ``spans``."""

        def extract_span(span: Column) -> Column:
            return F.substr(formatted, span["start"] + 1, span["stop"] - span["start"])

        return F.transform(spans, lambda span: self.unescape(extract_span(span)))


def resolve_messages(events: DataFrame) -> DataFrame:
    """Resolve events into final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Events are applied in ``seq`` order, nulls first, with ties broken by kind, text and role.
    Duplicate events are applied once, and events with a null or unknown kind are dropped. Each
    message takes its last non-null role. Null texts and roles become empty strings, and nulls in
    the message key are grouped like any other value. Other columns are ignored.
    """
    message_key = ["conv_id", "part", "turn", "message_id"]
    part = F.coalesce(
        F.shiftright(F.col("turn").cast("bigint"), PART_BITS), F.lit(_LAST_PART)
    )
    is_delta = F.col("kind") == "delta"
    window = Window.partitionBy(*message_key).orderBy(
        "seq", is_delta, "kind", "text", "role"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event = F.struct("seq", "kind", "text")
    annotated_events = (
        events.withColumn("part", part)
        .select(*message_key, "seq", "kind", "role", "text")
        .filter(F.col("kind").isin("delta", *_RESET_EVENT_KINDS))
        .repartition("conv_id", "part")
        .withColumns(
            {
                "step": F.row_number().over(window),
                "again": F.lag(event).over(window) == event,
            }
        )
        .withColumns(
            {
                "begun": F.max(F.when(~is_delta, F.col("step")).otherwise(0)).over(
                    full_window
                ),
                "speaker": F.last("role", ignorenulls=True).over(full_window),
            }
        )
        .withColumn(
            "said", F.when(F.col("again") & is_delta, "").otherwise(F.col("text"))
        )
    )
    fragments = F.sort_array(F.collect_list(F.struct("step", "said")))["said"]
    is_deleted = F.bool_or(F.col("kind") == "delete")
    return (
        annotated_events.filter("step >= begun")
        .groupBy(*message_key, "speaker")
        .agg(F.array_join(fragments, "").alias("text"), is_deleted.alias("withdrawn"))
        .filter("NOT withdrawn")
        .select(
            "conv_id",
            "part",
            "turn",
            F.coalesce("speaker", F.lit("")).alias("role"),
            "text",
        )
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Resolve events with ``resolve_messages`` and apply the chat template, in a single shuffle.

    Returns one row per ``conv_id`` and ``part`` with the ``formatted`` text and ``loss_spans``, the
    zero-based (start, stop) code point offsets of the texts from ``loss_role``. Messages are
    ordered by turn, nulls last, then by role and text. Empty, long and identical messages are
    rendered like any other. Empty input produces no rows.
    """
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    formatted_turn = F.concat(
        template.header(F.col("role")), "body", F.lit(template.footer)
    )
    stop = F.col("end") - len(template.footer)
    span = F.struct((stop - F.length("body")).alias("start"), stop.alias("stop"))
    return (
        resolve_messages(events)
        .withColumn("body", template.escape(F.col("text")))
        .withColumn("piece", formatted_turn)
        .withColumn("end", F.sum(F.length("piece")).over(cumulative_window).cast("int"))
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"].alias(
                "pieces"
            ),
            F.collect_list(F.when(F.col("role") == loss_role, span)).alias("spans"),
        )
        .select(
            "conv_id",
            "part",
            F.array_join("pieces", "").alias("formatted"),
            F.sort_array("spans").alias("loss_spans"),
        )
    )


def audit_chats(
    chat_parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted chats and summarize each conversation's turns and loss span text.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. SHA-256 cannot be
    combined from partial results, so this is the only step that collects a whole conversation into
    one row.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_part = F.struct(
        "part",
        F.array_join(lines, "").alias("turns"),
        F.array_join(template.under_mask("formatted", "loss_spans"), "").alias("loss"),
    )
    loss_text = F.array_join(F.col("read")["loss"], "")
    return (
        chat_parts.withColumn("turns", template.parse("formatted"))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(parsed_part)).alias("read"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join(F.col("read")["turns"], ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
