"""Copy-on-write upserts that rewrite only the files containing matched rows."""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from tierhouse.clock import Moment
from tierhouse.errors import AmbiguousMerge, TableExists, WriteConflict
from tierhouse.functions.columns import all_of, quote_identifiers, any_of, row_bytes
from tierhouse.operators.conditions import Comparison, alternatives
from tierhouse.operators.latest import latest_per_key
from tierhouse.operators.merge_rows import (
    ACTION,
    AMBIGUOUS,
    SOURCE_ROW,
    Assignments,
    MergeClauses,
    Route,
    get_referenced_columns,
    build_key_condition,
)
from tierhouse.operators.range_join import RangeBuckets
from tierhouse.operators.sieve import BloomFilter, sieve_of
from tierhouse.scratch import Staged, stage
from tierhouse.tables.commits import Change, Pending, Stamp, Written
from tierhouse.tables.layout import FILE_COLUMN
from tierhouse.tables.loads import (
    Load,
    LoadSlice,
    get_loads_with_new_files,
    get_load_slices,
    remove_slices,
)
from tierhouse.tables.rewrites import require_same_layout, retry_on_conflict
from tierhouse.tables.table import Table
from tierhouse.tables.versions import Batch, Version

log = logging.getLogger(__name__)

BROADCAST_BYTES = 128 * 1024 * 1024
HASH_ENTRY_BYTES = 64

_HASH_SAFE_TYPES = {
    "binary",
    "boolean",
    "date",
    "decimal",
    "timestamp",
    "timestamp_ntz",
}


def merge(
    table: Table,
    source: DataFrame,
    condition: str,
    update_set: Assignments | None = None,
    insert_values: Assignments | None = None,
    *,
    update_if: str | None = None,
    at: Moment | None = None,
    batch: Batch | None = None,
    labels: Mapping[str, str] | None = None,
    broadcast_bytes: int | None = None,
) -> Version | None:
    """Update matched target rows and insert unmatched source rows.

    The merge commits one new version. A missing table is created directly from the source. If
    multiple source rows match one target row, ``AmbiguousMerge`` is raised and nothing changes.

    :param condition: any SQL predicate over ``target`` and ``source``, for a source of any size.
        Equalities, a target value between two source values, and disjunctions of these run as
        equi-joins. Predicates on the target's partition columns prune partitions, and integer
        comparisons restrict the scan to the source's min/max range. Any other condition logs a
        warning and is evaluated on a cross join of the distinct compared values.
    :param update_set: column assignments for matched rows; defaults to all columns.
    :param insert_values: column assignments for inserted rows; defaults to all columns.
    :param update_if: an additional predicate that a matched row must satisfy to be updated.
    :param broadcast_bytes: the maximum measured in-memory size at which the source is broadcast to
        avoid shuffling the table. If only the join columns fit, they are broadcast to find matches.
        Before any shuffle, a Bloom filter on the source keys selects the candidate rows. Defaults
        to ``BROADCAST_BYTES``, capped at the session's ``spark.sql.autoBroadcastJoinThreshold``
        when the Bloom filter applies, since every broadcast passes through the driver.

    See ``Table.write`` for ``at``, ``batch`` and ``labels``.
    """
    if not table.exists():
        try:
            return table.write(source, "error", at=at, batch=batch, labels=labels)
        except TableExists:
            pass
    current = table.version()
    if current.includes(batch):
        return None
    source = _align_nested_fields(source, current.layout.schema).withColumn(
        SOURCE_ROW, F.monotonically_increasing_id()
    )
    with _prepare_join(current.layout.schema, source, condition) as plan:
        clauses = MergeClauses(
            condition,
            plan.routes,
            [FILE_COLUMN],
            update_set or {},
            insert_values or {},
            update_if,
        )
        broadcast_threshold = (
            _broadcast_limit(plan) if broadcast_bytes is None else broadcast_bytes
        )
        with _build_prefilter(plan, broadcast_threshold) as bloom_filter:
            job = _MergeJob(table, plan, clauses, broadcast_threshold, bloom_filter)
            return retry_on_conflict(lambda: job.attempt(Stamp(at, batch, labels)))


def upsert_latest(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    batch: Batch | None = None,
) -> Version | None:
    """Upsert the latest change per key according to ``order_by``, regardless of arrival order.

    The table stores the ``order_by`` columns, and rows where they are null are overwritten by any
    change. Changes with a null key cannot identify a row and are skipped.
    """
    latest_df = latest_per_key(
        changes_df.dropna(subset=quote_identifiers(keys)), keys, order_by
    )
    sort_keys = {
        side: ", ".join(f"{side}.{name}" for name in quote_identifiers(order_by))
        for side in ("source", "target")
    }
    is_newer = f"struct({sort_keys['source']}) > struct({sort_keys['target']})"
    return merge(
        table, latest_df, build_key_condition(keys), update_if=is_newer, batch=batch
    )


def _align_nested_fields(source: DataFrame, target_schema: StructType) -> DataFrame:
    """Reorder nested source fields to match the target schema, because casts match fields by position."""
    nested_fields = {
        f.name.lower(): f
        for f in target_schema
        if not isinstance(f.dataType, AtomicType)
    }
    aligned_fields = []
    for field in source.schema.toNullable():
        target_field = nested_fields.get(field.name.lower(), field)
        aligned_fields.append(
            target_field
            if type(target_field.dataType) is type(field.dataType)
            else field
        )
    return source.to(StructType(aligned_fields)) if nested_fields else source


class _JoinPlan(NamedTuple):
    """A staged source, with the strategies and statistics for joining it to the target.

    ``in_reach`` is true for every target row that can match. ``key_bytes`` and ``row_bytes`` are the
    broadcast sizes of the join columns and of full rows. If ``hashes`` is non-empty, every matching
    pair of rows is equal on at least one of them.
    """

    source: Staged
    routes: Sequence[Route]
    in_reach: Column
    key_bytes: int
    row_bytes: int
    hashes: Sequence[Comparison]


@contextmanager
def _prepare_join(
    schema: StructType, source: DataFrame, condition: str
) -> Iterator[_JoinPlan]:
    """Stage the source and yield a join plan based on its size and the min/max of each integer join key."""
    target = source.sparkSession.range(0).select().to(schema).alias("target")
    source = source.alias("source")
    disjuncts = alternatives(condition, target, source)
    comparisons = sorted(frozenset.union(*disjuncts))
    types = _resolve_types(target, [c.target for c in comparisons]) | _resolve_types(
        source, [c.source for c in comparisons]
    )
    int_comparisons = [
        c
        for c in comparisons
        if all(isinstance(types[side], IntegralType) for side in (c.target, c.source))
    ]
    range_aggs = {
        f"range_{i}": F.expr(f"array(min({c.source}), max({c.source}))")
        for i, c in enumerate(int_comparisons)
    }
    join_keys_df = source.select(*get_referenced_columns(condition, source), SOURCE_ROW)

    with stage(
        source,
        keys=_broadcast_size(join_keys_df),
        whole=_broadcast_size(source),
        **range_aggs,
    ) as staged:
        range_filters = {
            c: _target_range_filter(c, *staged.measures[name])
            for c, name in zip(int_comparisons, range_aggs)
        }
        target_filter = any_of(
            all_of(range_filters[c] for c in sorted(disjunct) if c in range_filters)
            for disjunct in disjuncts
        )
        strategies = [
            _choose_join_strategy(disjunct, types, staged) for disjunct in disjuncts
        ]
        if not all(strategy.keys for strategy in strategies):
            log.warning(
                "No key or range narrows %s; trying %d source rows on every value",
                condition,
                staged.count,
            )
            strategies = [Route()]
        bucketed_dfs = [
            strategy.source(staged.rows) for strategy in strategies if strategy.buckets
        ]
        bucketed_bytes = sum(
            df.agg(_broadcast_size(df)).first()[0] for df in bucketed_dfs
        )
        key_bytes = staged.measures["keys"] * len(strategies) + bucketed_bytes
        total_bytes = key_bytes - staged.measures["keys"] + staged.measures["whole"]
        hashes = [_build_hash_comparison(disjunct, types) for disjunct in disjuncts]
        yield _JoinPlan(
            staged,
            strategies,
            target_filter,
            key_bytes,
            total_bytes,
            hashes if all(hashes) else [],
        )


def _broadcast_limit(plan: _JoinPlan) -> int:
    """Return the default broadcast threshold in bytes.

    Without a Bloom filter, even a large broadcast is cheaper than shuffling the table.
    """
    sql_conf = plan.source.rows.sparkSession._jsparkSession.sessionState().conf()
    return (
        min(BROADCAST_BYTES, sql_conf.autoBroadcastJoinThreshold())
        if plan.hashes
        else BROADCAST_BYTES
    )


def _build_prefilter(
    plan: _JoinPlan, broadcast_bytes: int
) -> AbstractContextManager[BloomFilter | None]:
    if plan.row_bytes <= broadcast_bytes or not plan.hashes:
        return nullcontext()
    return sieve_of(
        plan.source.rows.alias("source"),
        [c.source for c in plan.hashes],
        plan.source.count,
    )


def _resolve_types(df: DataFrame, expressions: Sequence[str]) -> dict[str, DataType]:
    return {
        sql: field.dataType
        for sql, field in zip(expressions, df.selectExpr(*expressions).schema)
    }


def _target_range_filter(
    comparison: Comparison, source_min: int | None, source_max: int | None
) -> Column:
    """Return a filter for target rows that could satisfy the comparison, given the source's min and max."""
    value = F.expr(comparison.target)
    if comparison.relation == ">=":
        return value >= source_min
    if comparison.relation == "<=":
        return value <= source_max
    in_range = value.between(source_min, source_max)
    return in_range if comparison.relation == "=" else in_range | value.isNull()


def _choose_join_strategy(
    comparisons: Collection[Comparison], types: Mapping[str, DataType], source: Staged
) -> Route:
    """Prefer an equi-join, then a bucketed range join if a value and its bounds have the same sort order."""
    if join_keys := sorted(
        comparison for comparison in comparisons if comparison.is_equality
    ):
        return Route(join_keys)
    lower_bounds, upper_bounds = (
        {c.target: c.source for c in sorted(comparisons) if c.relation == op}
        for op in (">=", "<=")
    )
    for expr in sorted(lower_bounds.keys() & upper_bounds.keys()):
        data_types = {types[expr], types[lower_bounds[expr]], types[upper_bounds[expr]]}
        if len(data_types) == 1 or all(
            isinstance(data_type, NumericType) for data_type in data_types
        ):
            return Route.through(
                RangeBuckets.fitted(
                    expr,
                    lower_bounds[expr],
                    upper_bounds[expr],
                    source.rows,
                    source.count,
                )
            )
    return Route()


def _build_hash_comparison(
    comparisons: Collection[Comparison], types: Mapping[str, DataType]
) -> Comparison | None:
    """Build an equality on join key hashes that holds whenever the comparisons do, or None if no key qualifies.

    Keys that are equal only after a cast or under a collation are excluded. So are computed source keys,
    since other predicates may guard them against invalid input, except integers, which are evaluated anyway.
    """
    key_pairs = []
    for key in sorted(
        comparison for comparison in comparisons if comparison.is_equality
    ):
        target_type = types[key.target]
        source_type = types[key.source]
        if isinstance(target_type, IntegralType) and isinstance(
            source_type, IntegralType
        ):
            key_pairs.append((f"bigint({key.target})", f"bigint({key.source})"))
        elif target_type == source_type and "(" not in key.source:
            if target_type == StringType():
                # Trim trailing spaces because fixed-width CHAR values are padded for comparison.
                key_pairs.append((f"rtrim({key.target})", f"rtrim({key.source})"))
            elif target_type.typeName() in _HASH_SAFE_TYPES:
                key_pairs.append((key.target, key.source))
    if not key_pairs:
        return None
    target_hash, source_hash = (
        f"xxhash64({', '.join(side)})" for side in zip(*key_pairs)
    )
    return Comparison(target_hash, "=", source_hash)


def _broadcast_size(df: DataFrame) -> Column:
    return F.coalesce(F.sum(row_bytes(df.schema) + HASH_ENTRY_BYTES), F.lit(0))


@dataclass(frozen=True)
class _MergeJob:
    """Merge a staged source by finding matches on the join columns, then rewriting the matched files."""

    table: Table
    join: _JoinPlan
    rules: MergeClauses
    broadcast_bytes: int
    sieve: BloomFilter | None

    def attempt(self, commit_info: Stamp) -> Version | None:
        snapshot = self.table.version()
        with stage(
            self._matches(snapshot, snapshot.loads), ambiguous=F.bool_or(AMBIGUOUS)
        ) as matches:
            if matches.measures["ambiguous"]:
                condition = self.rules.condition
                raise AmbiguousMerge(
                    f"several source rows match one row of {self.table.path} on {condition}"
                )
            matched_files_df = matches.rows.select(
                F.col(FILE_COLUMN).alias("path")
            ).distinct()
            matched_slices = (
                get_load_slices(self.table.files(snapshot.loads), matched_files_df)
                if matches.count
                else []
            )
            write_result = self._rewrite(snapshot, matched_slices, matches.rows)
        checked_loads = snapshot.loads

        def build_change(latest: Version) -> Change:
            """Check for write conflicts and build the change to commit.

            Each new load is checked only once, or a continuously appending stream could starve the commit.
            """
            nonlocal checked_loads
            require_same_layout(snapshot, latest)
            remaining_loads = remove_slices(latest.loads, matched_slices)
            new_loads, checked_loads = (
                get_loads_with_new_files(checked_loads, latest.loads),
                latest.loads,
            )
            if new_loads and not self._matches(snapshot, new_loads).isEmpty():
                raise WriteConflict(
                    f"another writer added matching rows to {self.table.path}"
                )
            files_replaced = sum(load_slice.files for load_slice in matched_slices)
            metrics = {
                "source_rows": self.join.source.count,
                "files_replaced": files_replaced,
                **write_result.measures,
            }
            return Change(
                "merge",
                snapshot.layout,
                remaining_loads,
                latest.row_count + metrics["rows_inserted"],
                metrics,
            )

        return Pending(
            self.table.trail, build_change, write_result, commit_info
        ).commit()

    def _matches(self, snapshot: Version, loads: Sequence[Load]) -> DataFrame:
        candidates_df = (
            self.table.scan(snapshot, loads, positions=True)
            .alias("target")
            .filter(self.join.in_reach)
        )
        use_broadcast = self.join.key_bytes <= self.broadcast_bytes
        if (
            self.sieve
            and not use_broadcast
            and sum(load.size for load in loads) > self.sieve.size
        ):
            candidates_df, _ = self._sifted(candidates_df)
        return self.rules.matches(candidates_df, self.join.source.rows, use_broadcast)

    def _rewrite(
        self,
        snapshot: Version,
        matched_slices: Sequence[LoadSlice],
        matches_df: DataFrame,
    ) -> Written:
        source_df = self.join.source.rows
        use_broadcast = self.join.row_bytes <= self.broadcast_bytes
        schema = snapshot.layout.schema
        target_df = self.table.scan_shares(snapshot, matched_slices)
        unmatched_df = self.rules.inserted(source_df, matches_df, schema, use_broadcast)
        if self.sieve:
            target_df, unchanged_df = self._sifted(target_df)
            unmatched_df = unchanged_df.selectExpr(
                *quote_identifiers(schema.names), f"NULL AS {ACTION}"
            ).union(unmatched_df)
        return self.table.store(
            self.rules.updated(
                target_df, source_df, matches_df, schema, use_broadcast
            ).union(unmatched_df),
            snapshot.layout,
            rows_updated=F.expr(f"count_if({ACTION} = 'update')"),
            rows_inserted=F.expr(f"count_if({ACTION} = 'insert')"),
        )

    def _sifted(self, target_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split target rows into possible matches and definite non-matches using the Bloom filter."""
        return self.sieve.split(
            target_df.alias("target"), [c.target for c in self.join.hashes]
        )
