"""Daily sets of seen devices with a TTL, persisted between micro-batches.

Spark's state store expires each key independently, but any session start must refresh the TTL of
its day's entire set (see ``operators.expiry``), and one state key per day would send the whole
day to a single task. Members are therefore stored in tables that each batch joins and appends to:

* ``added``: per-batch deltas containing the session starts of first-seen devices;
* ``folded``: members compacted from earlier versions, partitioned by set and sorted by hash.

Each batch also writes metadata recording when each set expires and which versions hold its
members. Like per-partition offsets, this metadata does not grow with traffic: it has one entry
per day, and ``ts`` can represent only 115,741 days. A batch reads only the sets for which it has
session starts, and an expired set's directories are deleted without rewriting any others.

A batch deduplicates only against state from earlier batches, and a replay returns the same session
starts. A crash therefore cannot leave a device marked as seen whose record was never delivered.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from footfall.defaults import SET_TTL_SECONDS
from footfall.functions.conditions import any_of
from footfall.operators.dedup import first_per_key
from footfall.operators.expiry import set_periods, with_lifetime
from footfall.schemas import ARRIVAL_ORDER
from footfall.storage import files
from footfall.storage.snapshots import SnapshotStore
from footfall.storage.table import create_small_df
from footfall.streaming.consumer import MicroBatch

# Lifetime IDs are unique across all days, so an expired member never matches a later one.
_MEMBER_KEY = ["lifetime", "mid"]
_MEMBER_SCHEMA = "lifetime bigint, mid string"
_SEED_BATCH_ID = -1

# Broadcast a batch's 8-byte device hashes if it has at most _SMALL_BATCH_THRESHOLD session starts
# and the affected sets have accumulated at least _SIZE_RATIO_THRESHOLD times as many.
_SMALL_BATCH_THRESHOLD = 2_000_000
_SIZE_RATIO_THRESHOLD = 4

# Use point lookups for up to _THIN_SETS sets, with at most _LOOKUPS lookups each, if the set has
# accumulated at least OPENINGS_PER_LOOKUP session starts per lookup.
_THIN_SETS, _LOOKUPS = 16, 256
OPENINGS_PER_LOOKUP = 50_000

# Upper bound on the broadcast size of one day or period entry.
_ENTRY_BYTES = 64


def _hash() -> Column:
    return F.xxhash64("mid")


class _Set(NamedTuple):
    """Metadata for one day's seen set.

    Members are stored in the ``added`` delta versions and in the compacted segments that
    ``folds`` lists as (version, tier) pairs.
    """

    lifetime: int
    expires_us: int
    openings: int = 0
    seeded: bool = False
    added: tuple[int, ...] = ()
    folds: tuple[tuple[int, int], ...] = ()

    def renewed(self, expires_us: int, openings: int, version: int) -> "_Set":
        """Return a copy updated with new session starts and a refreshed expiry.

        A seeded expiry is always replaced. Otherwise the expiry only increases, so a lagging
        partition cannot shorten it.
        """
        expiry = expires_us if self.seeded else max(expires_us, self.expires_us)
        delta_versions = tuple(dict.fromkeys((*self.added, version)))
        return _Set(
            self.lifetime,
            expiry,
            self.openings + openings,
            False,
            delta_versions,
            self.folds,
        )


@dataclass
class _State:
    """The unexpired ``sets`` after a batch, and the number of ``lifetimes`` started so far."""

    sets: dict[str, _Set] = field(default_factory=dict)
    lifetimes: int = 0

    @classmethod
    def from_note(cls, note: dict) -> Self:
        return cls(
            {dt: _Set(*entry) for dt, entry in note["sets"].items()}, note["lifetimes"]
        )

    def after(
        self, periods: Iterable[Row], now_us: int | None, version: int
    ) -> tuple["_State", list[dict]]:
        """Apply a batch's periods and evict expired sets.

        Return the new state and the periods with their assigned lifetime IDs.
        """
        sets, next_lifetime, assigned_periods = dict(self.sets), self.lifetimes, []
        for dt, period, openings, first_us, expires_us in sorted(periods):
            day = sets.get(dt)
            if day is None or day.expires_us <= first_us:
                day, next_lifetime = _Set(next_lifetime, expires_us), next_lifetime + 1
            sets[dt] = day.renewed(expires_us, openings, version)
            assigned_periods.append(
                {
                    "dt": dt,
                    "period": period,
                    "lifetime": day.lifetime,
                    "openings": openings,
                }
            )
        if now_us is not None:
            sets = {dt: day for dt, day in sets.items() if day.expires_us > now_us}
        return _State(sets, next_lifetime), assigned_periods


class DailySeenSets:
    """Stores one job's daily sets of seen devices.

    Each set's deltas are compacted every ``fold_every`` batches. Compaction is tiered:
    ``fold_every`` segments of one tier merge into one of the next, limiting write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ttl_seconds: int = SET_TTL_SECONDS,
        fold_every: int = 24,
    ):
        self._spark = spark
        self._ttl_seconds = ttl_seconds
        self._fold_every = fold_every
        self._folded_path = f"{path}/folded"
        self._added = SnapshotStore(spark, f"{path}/added", _MEMBER_SCHEMA)
        self._folded = SnapshotStore(spark, self._folded_path, _MEMBER_SCHEMA)
        self._counts: dict[str, dict[int, int]] = {}
        self._in_use: set[str] | None = None

    def seed(self, seen_df: DataFrame) -> None:
        """Initialize state from a dump of (dt, mid, expires_at), unless state already exists."""
        if self._added.latest() is not None or self._folded.has(_SEED_BATCH_ID):
            return
        daily_stats = (
            seen_df.groupBy("dt")
            .agg(F.unix_micros(F.max("expires_at")), F.count("*"))
            .collect()
        )
        sets = {
            dt: _Set(
                lifetime,
                expiry,
                row_count,
                seeded=True,
                folds=((_SEED_BATCH_ID, _SEED_BATCH_ID),),
            )
            for lifetime, (dt, expiry, row_count) in enumerate(sorted(daily_stats))
        }
        members_df = (
            seen_df.join(F.broadcast(self._listing(sets)), "dt")
            .select(_MEMBER_KEY)
            .distinct()
        )
        self._write_fold(_SEED_BATCH_ID, members_df, _State(sets, len(sets)))

    def dump(self) -> DataFrame:
        """Return (dt, mid, expires_at) for the members of all unexpired sets."""
        sets = self._state(self._latest()).sets
        members_df = self._read_added(sets.values()).union(
            self._read_folds(sets.values())
        )
        return members_df.join(F.broadcast(self._listing(sets)), "lifetime").select(
            "dt", "mid", F.timestamp_micros("expires_us").alias("expires_at")
        )

    def size(self) -> int:
        """Return the row count of ``dump``. Directories are immutable, so counts are cached."""
        sets = self._state(self._latest()).sets.values()
        locations = [
            (self._added.folder(v), day.lifetime) for day in sets for v in day.added
        ]
        locations += [
            (self._folded.folder(v), day.lifetime) for day in sets for v, _ in day.folds
        ]
        self._counts = {folder: self._count(folder) for folder in dict(locations)}
        return sum(
            self._counts[folder].get(lifetime, 0) for folder, lifetime in locations
        )

    def admit(self, openings: DataFrame, batch: MicroBatch) -> DataFrame:
        """Add a batch's session starts to the sets and return the first for each new member."""
        previous_state = self._state(batch.id - 1)
        self._release(previous_state, batch.id - 1)
        periods = set_periods(openings, self._ttl_seconds).collect()
        state, periods = previous_state.after(periods, batch.last_arrival_us, batch.id)
        keyed_df = with_lifetime(
            openings,
            create_small_df(
                self._spark, periods, "dt string, period bigint, lifetime bigint"
            ),
            self._ttl_seconds,
            periods_bytes=len(periods) * _ENTRY_BYTES,
        )
        seen_df = self._known(keyed_df, periods, previous_state)
        new_df = first_per_key(keyed_df, _MEMBER_KEY, ARRIVAL_ORDER).join(
            seen_df, _MEMBER_KEY, "left_anti"
        )
        first_seen_df = self._added.write_once(batch.id, new_df, asdict(state))
        if (batch.id + 1) % self._fold_every == 0:
            self._fold(state, batch.id)
        return first_seen_df.select(*openings.columns)

    def superseded(self) -> list[str]:
        """Return directories that no batch will read again, even if the latest is replayed."""
        committed_version = max(self._latest() - 1, _SEED_BATCH_ID)
        return self._unused(
            self._folders_of(self._state(committed_version), committed_version),
            committed_version,
        )

    def _known(
        self, openings: DataFrame, periods: Iterable[Mapping], state: _State
    ) -> DataFrame:
        """Return a superset of the stored members that match ``openings``."""
        batch_counts = defaultdict(int)
        for period in periods:
            batch_counts[period["lifetime"]] += period["openings"]
        affected_sets = [
            day for day in state.sets.values() if day.lifetime in batch_counts
        ]

        # Earlier days get only a few late records, so point lookups skip most compacted pages.
        lookup_sets, scan_sets = [], []
        for day in sorted(affected_sets, key=lambda day: -day.openings):
            is_sparse = batch_counts[day.lifetime] <= min(
                _LOOKUPS, day.openings // OPENINGS_PER_LOOKUP
            )
            (
                lookup_sets
                if is_sparse and day.folds and len(lookup_sets) < _THIN_SETS
                else scan_sets
            ).append(day)
        seen_df = self._read_added(affected_sets).union(self._read_folds(scan_sets))
        if lookup_sets:
            late_df = openings.filter(
                F.col("lifetime").isin([day.lifetime for day in lookup_sets])
            )
            lookup_keys = set(late_df.select("lifetime", _hash()).collect())
            for day in lookup_sets:
                hashes = [
                    value for lifetime, value in lookup_keys if lifetime == day.lifetime
                ]
                # isin() is fast per row, but only equality predicates enable Parquet page skipping.
                predicate = F.col("hash").isin(hashes) & any_of(
                    [F.col("hash") == value for value in hashes]
                )
                seen_df = seen_df.union(self._read_folds([day], predicate))

        stored_count = sum(day.openings for day in affected_sets)
        if sum(batch_counts.values()) <= min(
            _SMALL_BATCH_THRESHOLD, stored_count // _SIZE_RATIO_THRESHOLD
        ):
            # The sets are much larger than the batch; a broadcast semi-join avoids shuffling them.
            hashes_df = F.broadcast(openings.select(_hash().alias("sought")))
            seen_df = seen_df.join(hashes_df, _hash() == F.col("sought"), "left_semi")
        return seen_df

    def _read_added(self, sets: Iterable[_Set]) -> DataFrame:
        sets = [day for day in sets if day.added]
        df = self._added.read(
            *sorted({version for day in sets for version in day.added})
        )
        return df.filter(F.col("lifetime").isin([day.lifetime for day in sets]))

    def _read_folds(
        self, sets: Iterable[_Set], predicate: Column | None = None
    ) -> DataFrame:
        if not (
            folders := [self._fold_folder(day, v) for day in sets for v, _ in day.folds]
        ):
            return self._folded.read()
        reader = self._spark.read.schema(f"{_MEMBER_SCHEMA}, hash bigint")
        df = reader.option("basePath", self._folded_path).parquet(*folders)
        return (df if predicate is None else df.filter(predicate)).select(_MEMBER_KEY)

    def _fold_folder(self, day: _Set, version: int) -> str:
        return f"{self._folded.folder(version)}/lifetime={day.lifetime}"

    def _fold(self, state: _State, version: int) -> None:
        sets, compaction_inputs = dict(state.sets), []
        for dt, day in state.sets.items():
            if day.added:
                retained, tier = list(day.folds), 0
                while [segment[1] for segment in retained].count(tier) >= max(
                    self._fold_every - 1, 1
                ):
                    retained, tier = [
                        segment for segment in retained if segment[1] != tier
                    ], tier + 1
                compaction_inputs.append(
                    day._replace(
                        folds=[
                            segment for segment in day.folds if segment not in retained
                        ]
                    )
                )
                sets[dt] = day._replace(added=(), folds=(*retained, (version, tier)))
        members_df = self._read_added(compaction_inputs).union(
            self._read_folds(compaction_inputs)
        )
        self._write_fold(version, members_df, replace(state, sets=sets))

    def _write_fold(self, version: int, members_df: DataFrame, state: _State) -> None:
        hashed_df = members_df.hint("rebalance", "lifetime").withColumn("hash", _hash())
        sorted_df = hashed_df.sortWithinPartitions("lifetime", "hash")
        self._folded.write_once(
            version, sorted_df, asdict(state), split_by=["lifetime"]
        )

    def _state(self, version: int) -> _State:
        if self._folded.has(version):
            return _State.from_note(self._folded.note(version))
        return (
            _State()
            if version == _SEED_BATCH_ID
            else _State.from_note(self._added.note(version))
        )

    def _latest(self) -> int:
        return max([_SEED_BATCH_ID, *self._added.versions()])

    def _listing(self, sets: Mapping[str, _Set]) -> DataFrame:
        rows = ({"dt": dt, **day._asdict()} for dt, day in sets.items())
        return create_small_df(
            self._spark, rows, "dt string, lifetime bigint, expires_us bigint"
        )

    def _count(self, folder: str) -> dict[int, int]:
        if folder in self._counts:
            return self._counts[folder]
        members_df = self._spark.read.schema(_MEMBER_SCHEMA).parquet(folder)
        return dict(members_df.groupBy("lifetime").count().collect())

    def _folders_of(self, state: _State, version: int) -> set[str]:
        """Return the directories with the state's metadata or members after batch ``version``."""
        folders = {self._added.folder(version), self._folded.folder(version)}
        for day in state.sets.values():
            folders.update(map(self._added.folder, day.added))
            for segment_version, _ in day.folds:
                folders |= {
                    self._folded.folder(segment_version),
                    self._fold_folder(day, segment_version),
                }
        return folders

    def _unused(self, in_use: set[str], version: int) -> list[str]:
        folders = [
            self._added.folder(v) for v in self._added.versions() if v <= version
        ]
        for compacted_path in (
            self._folded.folder(v) for v in self._folded.versions() if v <= version
        ):
            partitions = (
                files.list_directory(self._spark, compacted_path)
                if compacted_path in in_use
                else []
            )
            folders += [
                compacted_path,
                *(f"{compacted_path}/{name}" for name in partitions),
            ]
        return [folder for folder in folders if folder not in in_use]

    def _release(self, committed_state: _State, version: int) -> None:
        """Delete directories the committed state no longer uses. Only later batches can replay."""
        in_use = self._folders_of(committed_state, version)
        if self._in_use is None:
            unused = self._unused(in_use, version)
        else:
            unused = sorted(self._in_use - in_use)
        for folder in unused:
            files.ManagedDirectories(self._spark).remove(folder)
        self._in_use = in_use
