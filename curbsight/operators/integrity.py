"""Validate constraints on a city's tables and maintain referential integrity on deletes and updates.

Parquet enforces no constraints, so those defined in :mod:`curbsight.schemas` are applied with joins.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.operators import tiles
from curbsight.operators.frames import (
    aggregate,
    join_summary,
    literal_rows,
    bloom_prefilter,
    repartition_if_large,
    union_all,
    with_pinned,
)
from curbsight.schemas import CITY_TABLES, FOREIGN_KEYS, ForeignKey
from curbsight.sources.scratch import materialize

# Approximate memory footprint of a key as a fraction of a full row.
_KEY_WEIGHT = 0.2


class IntegrityError(RuntimeError):
    """Raised when tables violate their schema constraints."""


@dataclass(frozen=True)
class ConstraintCheck:
    """A constraint on one table, and the rows that violate it."""

    table: str
    rule: str
    columns: Sequence[str]
    offenders: DataFrame

    @property
    def labels(self) -> list[str]:
        """SQL select expressions that identify this check."""
        return [
            f"'{self.table}' AS table_name",
            f"'{self.rule}' AS rule",
            f"'{','.join(self.columns)}' AS column_name",
        ]


class ConstraintAudit:
    """All primary key, unique, not-null and foreign key checks that apply to ``tables``."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._checks = list(_checks(tables))

    def offending_rows(self) -> DataFrame:
        """Return each violating row as JSON. For duplicate keys, ``shared_key`` holds the key value."""
        return union_all(
            check.offenders.selectExpr(*check.labels, "*") for check in self._checks
        )

    def summary(self, offending_rows: DataFrame) -> DataFrame:
        """Count ``violations`` per check. One row per duplicate key is treated as valid."""
        label_structs = ", ".join(
            f"struct({', '.join(check.labels)})" for check in self._checks
        )
        all_checks = literal_rows(
            offending_rows.sparkSession, f"inline(array({label_structs}))"
        )
        combined = union_all([offending_rows, all_checks])
        return aggregate(
            combined,
            all_checks.columns,
            violations="count(row) - count(DISTINCT shared_key)",
        )


@dataclass
class CascadeResult:
    """The result of a cascading delete, by table. ``unlinked`` rows retain their original foreign key values."""

    remaining: dict[str, DataFrame] = field(default_factory=dict)
    deleted: dict[str, DataFrame] = field(default_factory=dict)
    unlinked: dict[str, DataFrame] = field(default_factory=dict)


def cascade_delete(
    tables: Mapping[str, DataFrame], parent: str, keys: DataFrame
) -> CascadeResult:
    """Delete the ``parent`` rows whose key is in the single-column ``keys``, and cascade to child tables.

    Each foreign key applies either ON DELETE CASCADE or ON DELETE SET NULL. Existing orphan rows are kept.
    """
    (key,) = CITY_TABLES[parent].key
    result = CascadeResult()

    def delete_rows(name: str, column: str, keys_to_delete: DataFrame) -> None:
        table = result.remaining.get(name, tables[name])
        result.remaining[name] = join_summary(
            table, keys_to_delete, [column], "anti"
        ).select(*table.columns)
        result.deleted[name] = join_summary(
            table, keys_to_delete, [column], "semi"
        ).select(*table.columns)

    delete_rows(parent, key, keys.toDF(key))
    for fk in _sort_foreign_keys_topologically(tables):
        if fk.parent not in result.deleted:
            continue
        deleted_keys = _select_parent_keys(result.deleted[fk.parent], fk)
        if fk.cascades:
            delete_rows(fk.table, fk.column, deleted_keys)
        else:
            table = result.remaining.get(fk.table, tables[fk.table])
            flagged = join_summary(
                table,
                deleted_keys.withColumn("_gone", F.lit(True)),
                [fk.column],
                "left",
            )
            nullified = flagged.withColumn(
                fk.column, F.expr(f"IF(_gone, NULL, {fk.column})")
            )
            result.remaining[fk.table] = nullified.select(*table.columns)
            result.unlinked[fk.table] = flagged.where("_gone").select(*table.columns)
    return result


def cascade_update(
    tables: Mapping[str, DataFrame], key_maps: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Remap primary keys from ``old_key`` to ``new_key`` and propagate the change to all referencing tables.

    Unmapped keys are unchanged. Orphaned foreign keys are set to null so that they cannot match a newly
    assigned key; if the foreign key is part of the row's primary key, the row is dropped.
    """
    updated = dict(tables)
    for parent, key_map in key_maps.items():
        (key,) = CITY_TABLES[parent].key
        full_key_map = _remap_keys(
            tables[parent].selectExpr(key, f"{key} AS _old"),
            key,
            key_map,
            keep_unmapped=True,
        )
        full_key_map = full_key_map.selectExpr("_old AS old_key", f"{key} AS new_key")
        updated[parent] = _remap_keys(updated[parent], key, key_map, keep_unmapped=True)
        for fk in _sort_foreign_keys_topologically(tables):
            if fk.parent == parent:
                child = _remap_keys(
                    updated[fk.table], fk.column, full_key_map, keep_unmapped=False
                )
                in_primary_key = fk.column in CITY_TABLES[fk.table].key
                updated[fk.table] = (
                    child.dropna(subset=fk.column) if in_primary_key else child
                )
    return updated


def broken_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows by table, column and missing parent key."""
    orphans = union_all(
        _find_orphans(tables, fk).selectExpr(
            f"'{fk.table}' AS table_name",
            f"'{fk.column}' AS column_name",
            f"string({fk.column}) AS missing_key",
        )
        for fk in _sort_foreign_keys_topologically(tables)
    )
    return aggregate(orphans, orphans.columns, row_count="count(*)")


def _checks(tables: Mapping[str, DataFrame]) -> Iterator[ConstraintCheck]:
    row_counts = {name: table.count() for name, table in tables.items()}
    for name, table in tables.items():
        spec = CITY_TABLES[name]
        yield ConstraintCheck(
            name,
            "primary_key",
            spec.key,
            _find_key_violations(table, spec.key, row_counts[name]),
        )
        for column in spec.unique:
            yield ConstraintCheck(
                name,
                "unique",
                [column],
                _find_key_violations(table, [column], row_counts[name]),
            )
        for column in spec.required:
            yield ConstraintCheck(
                name, "not_null", [column], _rows_to_json(table.where(F.isnull(column)))
            )
    for fk in _sort_foreign_keys_topologically(tables):
        orphans = _find_orphans(
            tables, fk, row_counts[fk.table] + row_counts[fk.parent]
        )
        yield ConstraintCheck(
            fk.table, "foreign_key", [fk.column], _rows_to_json(orphans)
        )


def _find_key_violations(
    table: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Return the rows with a null or duplicate key. ``row_count`` is the size of the table.

    Duplicates are rare, so map-side aggregation would hold a whole file's keys in memory for no benefit.
    """
    non_null_keys = table.select(*key).where(
        " AND ".join(f"{column} IS NOT NULL" for column in key)
    )
    keys = repartition_if_large(non_null_keys, row_count * _KEY_WEIGHT, *key)
    duplicate_keys = aggregate(keys, key, _rows="count(*)").where("_rows > 1")
    if row_count >= tiles.MANY_ROWS:
        duplicate_keys = materialize(duplicate_keys)
    duplicate_rows = _rows_to_json(
        _filter_by_keys(table, duplicate_keys, key),
        f"to_json(struct({', '.join(key)}))",
    )
    return duplicate_rows.union(
        _rows_to_json(table.where(" OR ".join(f"{column} IS NULL" for column in key)))
    )


def _filter_by_keys(
    table: DataFrame, invalid_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi-join ``table`` to ``invalid_keys``. A Bloom filter drops most other rows before the shuffle."""
    return join_summary(
        bloom_prefilter(table, invalid_keys, key), invalid_keys, key, "semi"
    )


def _rows_to_json(df: DataFrame, shared_key: str = "NULL") -> DataFrame:
    return df.selectExpr(
        f"string({shared_key}) AS shared_key", "to_json(struct(*)) AS row"
    )


def _sort_foreign_keys_topologically(
    tables: Mapping[str, DataFrame],
) -> list[ForeignKey]:
    """Return the foreign keys among ``tables``, ordered so that a parent's own foreign keys come first."""
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.table in tables and fk.parent in tables
    ]
    parents = {
        name: [fk.parent for fk in foreign_keys if fk.table == name] for name in tables
    }
    table_order = list(TopologicalSorter(parents).static_order())
    return sorted(foreign_keys, key=lambda fk: table_order.index(fk.table))


def _select_parent_keys(parent: DataFrame, fk: ForeignKey) -> DataFrame:
    return parent.select(*CITY_TABLES[fk.parent].key).toDF(fk.column)


def _find_orphans(
    tables: Mapping[str, DataFrame], fk: ForeignKey, row_count: int = 0
) -> DataFrame:
    """Return the rows whose parent is missing. ``row_count`` is the combined size of both tables, if known."""
    child_rows = tables[fk.table].where(F.col(fk.column).isNotNull())
    parent_keys = repartition_if_large(
        _select_parent_keys(tables[fk.parent], fk), row_count * _KEY_WEIGHT, fk.column
    )
    # Force a sort-merge join: sequential keys compress so well that Spark would broadcast millions of them.
    missing_keys = child_rows.select(fk.column).join(
        parent_keys.hint("merge"), fk.column, "anti"
    )
    return _filter_by_keys(
        child_rows,
        with_pinned(missing_keys, **{fk.column: F.col(fk.column)}).distinct(),
        [fk.column],
    )


def _remap_keys(
    table: DataFrame, column: str, key_map: DataFrame, keep_unmapped: bool
) -> DataFrame:
    joined = join_summary(
        table, key_map.selectExpr(f"old_key AS {column}", "new_key"), [column], "left"
    )
    new_key = F.coalesce("new_key", column) if keep_unmapped else F.col("new_key")
    return joined.withColumn(column, new_key).select(*table.columns)
