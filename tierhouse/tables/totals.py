"""Incremental aggregation: merge each batch into running totals without rereading earlier batches."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import quote_identifiers, quote_identifier
from tierhouse.operators.merge_rows import build_key_condition
from tierhouse.tables.merges import merge
from tierhouse.tables.table import Table
from tierhouse.tables.versions import Batch, Version

# SQL templates for each kind of measure: (aggregate, pairwise merge). Null represents an empty aggregate.
_COMBINERS = {
    "sum": ("sum({0})", "coalesce({0} + {1}, {0}, {1})"),
    "min": ("min({0})", "least({0}, {1})"),
    "max": ("max({0})", "greatest({0}, {1})"),
    "sketch": ("hll_union_agg({0})", "coalesce(hll_union({0}, {1}), {0}, {1})"),
}


@dataclass(frozen=True)
class Totals:
    """The grouping keys, measures and derived columns of an aggregate table.

    :param measures: maps each column to its aggregation: ``sum``, ``min``, ``max`` or ``sketch`` (HyperLogLog).
    :param derived: derived columns as SQL templates over the measures, such as ``{"mean": "{total} / {count}"}``.
    """

    keys: Sequence[str]
    measures: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)

    def roll_up(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key, or to a single row if there are no keys."""
        agg_exprs = {
            name: _COMBINERS[kind][0].format(quote_identifier(name))
            for name, kind in self.measures.items()
        }
        columns = [
            F.expr(f"{expr} AS {quote_identifier(name)}")
            for name, expr in self._with_derived(agg_exprs).items()
        ]
        return df.groupBy(*quote_identifiers(self.keys)).agg(*columns)

    @property
    def update_set(self) -> dict[str, str]:
        """The merge's ``UPDATE SET`` expressions, which combine the target and source aggregates."""
        operands = {
            name: (
                f"target.{quote_identifier(name)}",
                f"source.{quote_identifier(name)}",
            )
            for name in self.measures
        }
        merge_exprs = {
            name: _COMBINERS[kind][1].format(*operands[name])
            for name, kind in self.measures.items()
        }
        return self._with_derived(merge_exprs)

    def _with_derived(self, measures: dict[str, str]) -> dict[str, str]:
        return {
            **measures,
            **{
                name: template.format_map(measures)
                for name, template in self.derived.items()
            },
        }


def accumulate(
    table: Table, df: DataFrame, totals: Totals, *, batch: Batch | None = None
) -> Version | None:
    """Aggregate a batch of key and measure columns and upsert it into the totals. Key matching is null-safe."""
    return merge(
        table,
        totals.roll_up(df),
        build_key_condition(totals.keys, nulls_match=True),
        totals.update_set,
        batch=batch,
    )
