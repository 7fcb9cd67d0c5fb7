"""Run metadata: the execution ID and start time attached to every record of a run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """One execution of a job. Pass the same ``execution_id`` again to resume it."""

    execution_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started: datetime = field(default_factory=utc_now)

    @property
    def timestamp(self) -> str:
        return self.started.isoformat(sep=" ", timespec="seconds")

    @property
    def iso_time(self) -> str:
        return self.started.isoformat()

    def part(self, name: str) -> Run:
        """Return a child run with a deterministic ID that stays the same when this run is resumed."""
        return Run(
            str(uuid.uuid5(uuid.NAMESPACE_OID, f"{self.execution_id}/{name}")),
            self.started,
        )
