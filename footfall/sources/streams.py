"""Common interface for streaming log sources.

The Kafka, file and replay sources all produce the columns of ``schemas.APP_LOG_SCHEMA``, so
every job can run on any of them.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Literal, Self

from pyspark.sql import DataFrame

# The next offset to read in each partition of one topic.
Offsets = dict[int, int]

# Where to start in a partition that has no stored offset.
OffsetResetPolicy = Literal["earliest", "latest"]


@dataclass(frozen=True)
class StartPosition:
    """A consumer's starting ``offsets`` in a topic, with a ``reset`` policy for other partitions."""

    topic: str
    offsets: Offsets
    reset: OffsetResetPolicy

    def to_json(self) -> str:
        return json.dumps(vars(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> Self:
        fields = json.loads(text)
        offsets = {
            int(partition): offset for partition, offset in fields["offsets"].items()
        }
        return cls(fields["topic"], offsets, fields["reset"])


class LogSource(ABC):
    """Base class for streaming log sources. ``ends`` indicates whether the source is bounded."""

    ends = False

    def pin(self, start: StartPosition) -> StartPosition:
        """Resolve ``start`` to a position that stays fixed as the log grows."""
        return start

    @abstractmethod
    def stream(self, start: StartPosition) -> DataFrame:
        """Return a streaming DataFrame of the topic's messages from a pinned ``start``."""

    @abstractmethod
    def backlog(
        self, start: StartPosition, progress: Mapping, last_arrival: datetime | None
    ) -> int:
        """Count unconsumed messages, given the source's ``progress`` and last arrival time read."""

    def assigned(self, start: StartPosition, batch_end: Mapping) -> Offsets:
        """Return the consumer's offset in every partition, including those with no messages read.

        ``batch_end`` is the current batch's end offset as reported by the Spark source.
        """
        return start.offsets

    def holds_back(self) -> bool:
        """Return whether there are pending messages for ``deliver_more`` to deliver."""
        return False

    def deliver_more(self) -> None:
        """Make the next pending messages, if any, available after a batch."""

    def release(self) -> None:
        """Release the resources held for a job once it has fully consumed the source."""
