"""Types that a job can publish to a table store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableChange:
    """Rows to publish with a write mode or options other than a plain full-table overwrite.

    With ``replaces``, a DataFrame of keys, only existing rows that match one of those keys are deleted.
    With ``append``, no rows are deleted. ``partition_by`` and ``options`` are passed to the Parquet writer.
    """

    rows: DataFrame
    replaces: DataFrame | None = None
    append: bool = False
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)


class WritableModel(Protocol):
    """An object that can be saved to a directory, such as a fitted Spark ML model."""

    def save(self, path: str) -> None: ...


Tables = Mapping[str, DataFrame | TableChange | WritableModel]
