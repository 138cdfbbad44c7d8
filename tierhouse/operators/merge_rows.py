"""Joins that implement SQL ``MERGE``: find matching rows, then build the updated and inserted rows.

A small source is broadcast, which avoids shuffling the target. With a large source, each target
row's storage location, such as its file, is used as a salt: however skewed a key is, no task
processes more of its rows than one location holds. A condition with OR branches runs as one join
per branch.

Joins with a large source or its matches use explicit join hints. Otherwise Spark would estimate their size
from the compressed files and broadcast many times that amount of data through the driver.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.errors import SchemaMismatch
from tierhouse.functions.columns import quote_identifiers, quote_identifier
from tierhouse.operators.compare import union_by_name
from tierhouse.operators.conditions import Comparison
from tierhouse.operators.range_join import BUCKET, RangeBuckets

SOURCE_ROW = "__source_row"
AMBIGUOUS = "__ambiguous"
ACTION = "__action"

_SALT = "__salt"
_PARTNER = "__partner"

Assignments = Mapping[str, str | Column]


def build_key_condition(keys: Sequence[str], nulls_match: bool = False) -> str:
    """Build an equi-join merge condition on ``keys``, null-safe if ``nulls_match`` is set."""
    operator = "<=>" if nulls_match else "="
    return " AND ".join(
        f"target.{key} {operator} source.{key}" for key in quote_identifiers(keys)
    )


def get_referenced_columns(condition: str, df: DataFrame) -> list[str]:
    """Return the quoted columns a condition may reference. False positives are harmless, so a text search suffices."""
    unescaped = condition.replace("``", "`")
    if re.search(r"(?i)\b(target|source)\.\*", unescaped):
        raise ValueError(
            "a merge condition must name the columns that it compares, without *"
        )
    return quote_identifiers(
        name
        for name in df.columns
        if re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", unescaped)
    )


@dataclass(frozen=True)
class Route:
    """A join strategy that finds candidate matches by equality on ``keys``. With no keys, all pairs are compared."""

    keys: Sequence[Comparison] = ()
    buckets: RangeBuckets | None = None

    @classmethod
    def through(cls, buckets: RangeBuckets) -> "Route":
        return cls([Comparison(f"target.{BUCKET}", "=", f"source.{BUCKET}")], buckets)

    def target(self, df: DataFrame) -> DataFrame:
        return (self.buckets.values(df) if self.buckets else df).alias("target")

    def source(self, df: DataFrame) -> DataFrame:
        return (self.buckets.spans(df) if self.buckets else df).alias("source")

    def on(self, condition: str, salted: bool) -> Column:
        salt_conditions = [f"target.{_SALT} = source.{_SALT}"] if salted else []
        return F.expr(
            " AND ".join([*map(str, self.keys), *salt_conditions, f"({condition}\n)"])
        )

    def salted_source(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Replicate each source row once per salt value that its join keys have in the target."""
        aliases = [f"__key_{index}" for index in range(len(self.keys))]
        salts = (
            target.selectExpr(*(key.target for key in self.keys), _SALT)
            .toDF(*aliases, _SALT)
            .distinct()
        )
        join_condition = " AND ".join(
            str(key._replace(target=alias)) for key, alias in zip(self.keys, aliases)
        )
        return (
            source.join(salts.hint("merge"), F.expr(join_condition))
            .drop(*aliases)
            .alias("source")
        )


@dataclass(frozen=True)
class MergeClauses:
    """The clauses of a merge, as SQL over the aliases ``target`` and ``source``.

    Every pair that satisfies the condition must be covered by one of the ``routes``. The methods expect a
    unique ID in ``SOURCE_ROW`` on each source row, and the location columns (``place``) on each target row.
    """

    condition: str
    routes: Sequence[Route]
    place: Sequence[str]
    update_set: Assignments = field(default_factory=dict)
    insert_values: Assignments = field(default_factory=dict)
    update_if: str | None = None

    def matches(
        self, target: DataFrame, source: DataFrame, broadcast: bool
    ) -> DataFrame:
        """Return the target location, ``SOURCE_ROW`` and ``AMBIGUOUS`` flag of each match.

        Only the compared columns are read. Both sides are deduplicated on those columns before
        the shuffle, so a hot key does not cause a join explosion.
        """
        source_keys = source.groupBy(
            *get_referenced_columns(self.condition, source) or [SOURCE_ROW]
        ).agg(
            F.expr("count(*) AS __group_size"), F.expr(f"min({SOURCE_ROW}) AS __group")
        )
        group_cols = [
            *get_referenced_columns(self.condition, target),
            *quote_identifiers(self.place),
        ]
        pairs = union_by_name(
            self.pairs(route, target.select(*group_cols), source_keys, broadcast)
            for route in self.routes
        )
        matches = pairs.groupBy(*group_cols).agg(
            F.expr(f"min(__group) AS {SOURCE_ROW}"),
            F.expr(
                f"max(__group_size) > 1 OR max(__group) > min(__group) AS {AMBIGUOUS}"
            ),
        )
        return matches.select(*quote_identifiers(self.place), SOURCE_ROW, AMBIGUOUS)

    def pairs(
        self, route: Route, target: DataFrame, source_keys: DataFrame, broadcast: bool
    ) -> DataFrame:
        """Join the target rows to each matching group of source rows using ``route``."""
        target_cols = [f"target.{name}" for name in quote_identifiers(target.columns)]
        salted = bool(route.keys) and not broadcast
        target = route.target(
            self._with_salt(target if route.keys and broadcast else target.distinct())
        )
        source_keys = route.source(source_keys)
        if broadcast:
            source_keys = F.broadcast(source_keys)
        elif salted:
            source_keys = route.salted_source(target, source_keys).hint("merge")
        return target.join(source_keys, route.on(self.condition, salted)).select(
            *target_cols, "__group", "__group_size"
        )

    def updated(
        self,
        target: DataFrame,
        source: DataFrame,
        matches: DataFrame,
        schema: StructType,
        broadcast: bool,
    ) -> DataFrame:
        """Return all rows of ``target``, with updates applied to the matched rows."""
        values = _resolve_assignments(self.update_set, source, schema)
        should_update = F.expr(
            f"source.{SOURCE_ROW} IS NOT NULL AND ({self.update_if or 'true'})"
        )
        columns = []
        for column in schema:
            value = F.col(f"target.{quote_identifier(column.name)}")
            if column.name in values:
                value = F.when(should_update, values[column.name]).otherwise(value)
            columns.append(value)

        if not broadcast:
            salts = self._with_salt(matches).select(SOURCE_ROW, _SALT).distinct()
            source = source.join(salts.hint("merge"), SOURCE_ROW)

        def join_source(df: DataFrame, route: Route, condition: str) -> DataFrame:
            hinted_source = (
                F.broadcast(route.source(source))
                if broadcast
                else route.source(source).hint("merge")
            )
            return route.target(df).join(
                hinted_source, route.on(condition, salted=not broadcast), "left"
            )

        target = self._with_salt(target)
        if len(self.routes) == 1:
            joined = join_source(target, self.routes[0], self.condition)
        else:
            target_cols = [
                f"target.{name}" for name in quote_identifiers(target.columns)
            ]
            target = target.withColumn(_PARTNER, F.lit(None))
            first_match_expr = (
                f"coalesce({_PARTNER}, source.{SOURCE_ROW}) AS {_PARTNER}"
            )
            for route in self.routes:
                target = join_source(target, route, self.condition).selectExpr(
                    *target_cols, first_match_expr
                )
            joined = join_source(
                target, Route(), f"target.{_PARTNER} = source.{SOURCE_ROW}"
            )
        return joined.select(*columns, F.when(should_update, "update")).toDF(
            *schema.names, ACTION
        )

    def inserted(
        self, source: DataFrame, matches: DataFrame, schema: StructType, broadcast: bool
    ) -> DataFrame:
        """Build the rows to insert from the unmatched source rows."""
        values = _resolve_assignments(self.insert_values, source, schema)
        columns = [
            values[c.name] if c.name in values else F.lit(None).cast(c.dataType)
            for c in schema
        ]
        matched = matches.select(SOURCE_ROW).distinct()
        unmatched = source.join(
            matched if broadcast else matched.hint("merge"), SOURCE_ROW, "left_anti"
        )
        return (
            unmatched.alias("source")
            .select(*columns, F.lit("insert"))
            .toDF(*schema.names, ACTION)
        )

    def _with_salt(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SALT, F.xxhash64(*quote_identifiers(self.place)))


def _resolve_assignments(
    assignments: Assignments, source: DataFrame, schema: StructType
) -> dict[str, Column]:
    """Map each assigned column to its value, cast to the target type. If empty, assign all columns by name."""
    if not assignments:
        source_names = {name.lower() for name in source.columns}
        missing = [name for name in schema.names if name.lower() not in source_names]
        if missing:
            raise SchemaMismatch(f"the merge source has no column {', '.join(missing)}")
        return {
            c.name: F.col(f"source.{quote_identifier(c.name)}").cast(c.dataType)
            for c in schema
        }
    columns_by_name = {column.name.lower(): column for column in schema}
    values = {}
    for name, value in assignments.items():
        column = columns_by_name.get(name.lower().removeprefix("target.").strip("`"))
        if column is None:
            raise SchemaMismatch(f"the merge target has no column {name}")
        values[column.name] = (F.expr(value) if isinstance(value, str) else value).cast(
            column.dataType
        )
    return values


def conflicting_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that make an equi-join merge on ``keys`` ambiguous, with source and target row counts."""
    duplicates = (
        source.groupBy(*quote_identifiers(keys))
        .agg(F.count("*").alias("source_rows"))
        .filter("source_rows > 1")
    )
    target_counts = target.groupBy(*quote_identifiers(keys)).agg(
        F.count("*").alias("target_rows")
    )
    return duplicates.join(target_counts, list(keys))
