"""Flatten nested record sections: app launches, page views, errors, actions and impressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.defaults import ZONE
from footfall.functions import clock, json_text
from footfall.functions.conditions import any_of
from footfall.operators.records import parse_epoch_ms, is_valid
from footfall.schemas import COMMON_FIELDS

_METADATA_SCHEMA = (
    "partition_id bigint, msg_offset bigint, place int, dt string, ts bigint"
)
_SHARED_FIELDS = (*COMMON_FIELDS, "model")


def _build_string_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


def _with_object_fields(
    rows: DataFrame, parsed: Column, names: Sequence[str]
) -> DataFrame:
    # Put the parsed struct in its own column, or Spark re-parses the JSON for each extracted field.
    fields = {name: F.col("object")[name] for name in names}
    return rows.withColumn("object", parsed).withColumns(fields)


@dataclass(frozen=True)
class Section:
    """A top-level JSON object, or an array of objects if ``is_list`` is set.

    The first field serves as the section's label.
    """

    name: str
    texts: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    is_list: bool = False
    has_own_time: bool = False

    @property
    def schema(self) -> str:
        column_defs = [f"{name} string" for name in (*_SHARED_FIELDS, *self.texts)]
        column_defs += [f"{name} bigint" for name in self.numbers]
        return ", ".join([_METADATA_SCHEMA, *column_defs])

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.texts, *self.numbers)

    def rows(self, valid_records: DataFrame, zone: str = ZONE) -> DataFrame:
        """Return one row per object in this section. Input must come from ``with_page_fields``.

        ``place`` is the object's 1-based position among all array elements, or 0 for non-arrays.
        """
        if self.name == "page":
            objects = valid_records.filter("has_page").withColumn("index", F.lit(0))
        else:
            objects = self._objects(valid_records)
        ts = (
            F.coalesce(parse_epoch_ms(F.col("object.ts")), "ts")
            if self.has_own_time
            else F.col("ts")
        )
        return objects.select(
            "partition_id",
            "msg_offset",
            (F.col("index") + int(self.is_list)).alias("place"),
            clock.format_date(clock.to_local_date(ts, zone)).alias("dt"),
            ts.alias("ts"),
            *_SHARED_FIELDS,
            *self.texts,
            *(F.col(name).try_cast("bigint").alias(name) for name in self.numbers),
        )

    def _objects(self, valid_records: DataFrame) -> DataFrame:
        """Explode records to one row per ``object``, adding its ``index`` and fields as columns."""
        names = (*self.fields, "ts")
        raw_json = F.col("msg_value")
        values = self._elements(json_text.quote_inexact_numbers(raw_json, names))
        # A string containing a JSON object parses to the same value as a real object, so use the
        # structural outline to distinguish them.
        outlines = F.when(
            raw_json.rlike(r'"(?:\{|\\u007[bB])'),
            self._elements(json_text.outline(raw_json)),
        )
        return (
            valid_records.filter(F.isnotnull(self.name))
            .withColumn("shapes", outlines)
            .select("*", F.posexplode(values).alias("index", "value"))
            .filter(
                F.coalesce(F.get("shapes", F.col("index")), "value").startswith("{")
            )
            .transform(
                _with_object_fields,
                F.from_json("value", _build_string_fields_ddl(names)),
                self.fields,
            )
        )

    def _elements(self, message_json: Column) -> Column:
        if self.is_list:
            return F.from_json(message_json, f"{self.name} array<string>")[self.name]
        return F.array(F.from_json(message_json, f"{self.name} string")[self.name])


_PAGE_SECTION = Section(
    "page", ("page_id", "last_page_id", "item", "dark"), ("stay_ms",)
)

SECTIONS = (
    Section("start", ("entry",), ("load_ms",)),
    _PAGE_SECTION,
    Section("err", ("code", "msg")),
    Section("actions", ("kind",), is_list=True, has_own_time=True),
    Section("shown", ("item",), ("slot",), is_list=True),
)

# Fields the initial parse must extract so that each section only processes records containing it.
EXTRA_FIELDS = ("common.model", "start", "err", "actions", "shown")


def with_page_fields(parsed: DataFrame) -> DataFrame:
    """Add all page fields to messages parsed with ``EXTRA_FIELDS``.

    Valid records with no other section no longer need their raw JSON, so ``msg_value`` is set to
    null to keep cached batches small. Rejected messages retain it.
    """
    names = (*_PAGE_SECTION.fields, "ts")
    raw_json = F.col("msg_value")
    normalized_json = json_text.quote_inexact_numbers(raw_json, names)
    # A valid record's page is always an object, so the outline check is not needed.
    page = F.from_json(
        normalized_json,
        f"page struct<{_build_string_fields_ddl(_PAGE_SECTION.fields)}>",
    )["page"]
    has_other_sections = any_of(
        [F.isnotnull(section.name) for section in SECTIONS if section != _PAGE_SECTION]
    )
    return (
        _with_object_fields(
            parsed, F.when(is_valid() & F.col("has_page"), page), _PAGE_SECTION.fields
        )
        .withColumn("msg_value", F.when(~is_valid() | has_other_sections, raw_json))
        .drop("object")
    )
