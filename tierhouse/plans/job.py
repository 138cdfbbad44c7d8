"""ETL job template whose three stages share a configuration, a run timestamp and a data quality check."""

from __future__ import annotations

import functools
import logging
import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierhouse.clock import Moment, utc
from tierhouse.config import Config
from tierhouse.storage import Folder
from tierhouse.tables import Pending, Table

log = logging.getLogger(__name__)

CLOCK_LABEL = "clock"
LAYERS = ("bronze", "silver", "gold")

ConfigLike = Config | str | os.PathLike | None


@dataclass(frozen=True)
class Run:
    """Execution context for a job's stages. ``clock`` is captured once, so all tables share the run timestamp.

    A ``backdated`` run, such as a backfill, also uses ``clock`` as its commit timestamp.
    """

    spark: SparkSession
    config: Config
    clock: datetime
    backdated: bool = False

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        config: ConfigLike = None,
        clock: Moment | None = None,
        **variables,
    ) -> Run:
        """Create a run. ``config`` may be the path to a YAML file, with ``variables`` filling its placeholders."""
        if isinstance(config, (str, os.PathLike)):
            config = Config.load(config, **variables)
        return cls(spark, config or Config(), utc(clock))

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, f"{self.config.layer_path(layer)}/{name}")

    def stored_tables(self) -> dict[tuple[str, str], Table]:
        """Return the tables directly under each layer's folder, keyed by ``(layer, name)``."""
        folders = {
            layer: Folder.at(self.spark, self.config.layer_path(layer)).children()
            for layer in LAYERS
        }
        table_keys = [
            (layer, name)
            for layer in LAYERS
            for name in sorted(folder.name for folder in folders[layer])
        ]
        return {
            key: table for key in table_keys if (table := self.table(*key)).exists()
        }

    def checkpoint(self, name: str) -> str:
        return f"{self.config.checkpoint_path}/{name}"

    def check_not_empty(self, rows: DataFrame | None, stage: str) -> str:
        return self.config.quality.check_rows(stage, rows)

    def publish(self, rows: DataFrame, layer: str, name: str, **options) -> Table:
        """Overwrite a table in the given layer. See ``prepare``."""
        self.prepare(rows, layer, name, **options).commit()
        return self.table(layer, name)

    def prepare(
        self, rows: DataFrame, layer: str, name: str, *, checked: bool = True, **options
    ) -> Pending:
        """Write the data files for an overwrite without committing. ``options`` are passed to ``Table.prepare``.

        Rows are counted during the write and validated before the commit, so validation needs no
        second scan and a failure leaves the previous version in place. The run timestamp is
        recorded in the version's history entry.

        An existing table keeps its partitioning and rejects schema changes, unless the quality policy
        or ``replace_schema`` overrides this.
        """
        options["labels"] = {
            CLOCK_LABEL: self.clock.isoformat(),
            **options.get("labels", {}),
        }
        check = (
            functools.partial(self.config.quality.check_count, f"{layer} {name}")
            if checked
            else None
        )
        options.setdefault("at", self.clock if self.backdated else None)
        options.setdefault("replace_schema", not self.config.quality.enforce_schema)
        return self.table(layer, name).prepare(
            rows, "overwrite", check=check, **options
        )


@dataclass(frozen=True)
class Job:
    """An ETL job built from three plain functions. Use ``dataclasses.replace`` to override a stage."""

    name: str
    extract: Callable[[Run], DataFrame]
    transform: Callable[[Run, DataFrame], DataFrame]
    load: Callable[[Run, DataFrame], object]

    def run(
        self,
        spark: SparkSession,
        config: ConfigLike = None,
        clock: Moment | None = None,
        **variables,
    ) -> Run:
        """Create a run and execute the stages in order. If a stage fails, the remaining stages do not run."""
        return self.execute(Run.begin(spark, config, clock, **variables))

    def execute(self, run: Run) -> Run:
        log.info("%s starts with its clock at %s", self.name, run.clock)
        self.load(run, self.transform(run, self.extract(run)))
        log.info("%s is done", self.name)
        return run
