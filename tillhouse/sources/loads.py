"""Directory layout and compaction of a stored table's loads.

Every write goes to a new directory, ``load=<first>-<last>.<attempt>.<labels>``, and is committed once Spark
writes its ``_SUCCESS`` marker. Batches are numbered from 1, and a table's initial load is 0. A load
supersedes those whose batch range lies within its own; this rule covers both overwrites and compaction.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

# Number of equal-span loads compacted into one, which keeps a table of a million batches under fifty directories.
COMPACTION_FACTOR = 8


class Load(NamedTuple):
    first: int
    last: int
    attempt: str
    labels: tuple[str, ...]

    @classmethod
    def new(cls, first: int, last: int, *labels: str) -> "Load":
        for label in labels:
            if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
                raise ValueError(f"{label!r} cannot be part of a folder name")
        return cls(first, last, uuid.uuid4().hex[:8], labels)

    @classmethod
    def folding(cls, loads: Sequence["Load"]) -> "Load":
        """Create a load that compacts ``loads``, keeping each job's latest ``<job>-<id>`` label in case of replay."""
        labels = [label for load in loads for label in load.labels]
        latest_index_by_job = {
            label.rpartition("-")[0]: i for i, label in enumerate(labels)
        }
        return cls.new(
            loads[0].first,
            loads[-1].last,
            *[labels[i] for i in sorted(latest_index_by_job.values())],
        )

    @classmethod
    def parse(cls, dir_name: str) -> "Load":
        batch_range, attempt, labels = dir_name.removeprefix("load=").split(".", 2)
        return cls(*map(int, batch_range.split("-")), attempt, tuple(labels.split("~")))

    @property
    def name(self) -> str:
        return f"load={self.first:08d}-{self.last:08d}.{self.attempt}.{'~'.join(self.labels)}"


def get_active_loads(committed_loads: Sequence[Load]) -> list[Load]:
    """Return the loads that have not been superseded, oldest first."""
    active_loads: list[Load] = []
    for load in sorted(
        committed_loads, key=lambda load: (load.first, -load.last, load.attempt)
    ):
        if not active_loads or load.last > active_loads[-1].last:
            active_loads.append(load)
    return active_loads


def select_batches_to_compact(loads: Sequence[Load]) -> list[Load]:
    """Return any batches due for compaction, excluding the latest. Requiring equal spans limits write amplification."""
    candidates = [load for load in loads[:-1] if load.first][-COMPACTION_FACTOR:]
    return (
        candidates
        if len(candidates) == COMPACTION_FACTOR
        and len({load.last - load.first for load in candidates}) == 1
        else []
    )
