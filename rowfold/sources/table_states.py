"""Snapshot metadata in a stored table's version file: the table definition and its data files."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql.types import StructType

from rowfold.operators.constraints import Constraints
from rowfold.sources.arrangement import TableLayout


@dataclass(frozen=True)
class DataSegment:
    """A directory of data files produced by a single write.

    Attributes:
        version: the table version that added the segment's latest rows.
        byte_count: the size of the active files. ``retired`` files are counted in ``retired_bytes``.
    """

    folder: str
    version: int
    byte_count: int
    retired: Sequence[str] = ()
    retired_bytes: int = 0

    def own(self, files: Iterable[str]) -> list[str]:
        """Return the ``files`` that belong to this segment and are not retired."""
        return sorted(
            {file for file in files if file.startswith(f"{self.folder}/")}
            - set(self.retired)
        )

    def without(self, file_sizes: Mapping[str, int]) -> DataSegment:
        files = self.own(file_sizes)
        size = sum(map(file_sizes.get, files))
        return DataSegment(
            self.folder,
            self.version,
            self.byte_count - size,
            [*self.retired, *files],
            self.retired_bytes + size,
        )


@dataclass(frozen=True)
class TableState:
    """A table snapshot, as recorded in a version file.

    Attributes:
        schema: None if the table was dropped or never created.
        upserts: segments whose rows replace those in ``loads`` with the same ``upsert_key``, oldest first.
        changed_in: the latest version that made a data change other than an append.
    """

    version: int = 0
    schema: dict | None = None
    constraints: Constraints = field(default_factory=Constraints)
    arrangement: TableLayout = field(default_factory=TableLayout)
    upsert_key: Sequence[str] = ()
    loads: Sequence[DataSegment] = ()
    upserts: Sequence[DataSegment] = ()
    changed_in: int = 0
    properties: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> TableState:
        metadata = json.loads(text)
        metadata |= {
            name: [DataSegment(**segment) for segment in metadata[name]]
            for name in ("loads", "upserts")
        }
        constraints = Constraints(**metadata.pop("constraints"))
        layout = TableLayout(**metadata.pop("arrangement"))
        return cls(constraints=constraints, arrangement=layout, **metadata)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def row_type(self) -> StructType:
        return schema_from_json(self.schema)

    @property
    def folders(self) -> set[str]:
        return {segment.folder for segment in (*self.loads, *self.upserts)}

    @property
    def byte_count(self) -> int:
        return sum(segment.byte_count for segment in self.loads)

    def without(self, file_sizes: Mapping[str, int]) -> TableState:
        """Return a copy with the given files retired and no pending upserts. Segments with no active files are dropped."""
        segments = (segment.without(file_sizes) for segment in self.loads)
        return self.changed_to([segment for segment in segments if segment.byte_count])

    def changed_to(
        self, segments: Sequence[DataSegment] = (), upserts: Sequence[DataSegment] = ()
    ) -> TableState:
        """Return a copy with the given segments, marking the next version as a non-append change."""
        return replace(
            self, loads=segments, upserts=upserts, changed_in=self.version + 1
        )


def schema_from_json(schema: dict) -> StructType:
    """Deserialize a schema from a deep copy, because PySpark mutates the collation metadata in its input."""
    return StructType.fromJson(deepcopy(schema))
