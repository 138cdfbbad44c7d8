"""Data quality policy for detecting empty stages and handling validation failures."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierhouse.errors import CheckFailed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityPolicy:
    """Settings from the ``data_quality`` config section.

    :param enable_validation: check that no stage is empty.
    :param fail_on_error: fail the run on an empty stage instead of logging a warning.
    :param keep_rejects: store rejected rows in a ``<name>_rejected`` table, at the cost of an extra write.
    :param enforce_schema: require a job's overwrites to preserve each table's columns, types and partitioning.
        Disable it for a run that intentionally changes them.
    """

    enable_validation: bool = True
    fail_on_error: bool = True
    keep_rejects: bool = False
    enforce_schema: bool = True

    def outcome(self, row_count: int) -> str:
        """Return the validation outcome for a row count: ``unchecked``, ``passed``, ``warned`` or ``failed``."""
        if not self.enable_validation:
            return "unchecked"
        if row_count:
            return "passed"
        return "failed" if self.fail_on_error else "warned"

    def check_count(self, stage: str, row_count: int) -> str:
        """Log and validate a stage's row count. Writers pass the count already collected during the write."""
        log.info("%s has %d rows", stage, row_count)
        return self._enforce(stage, self.outcome(row_count))

    def check_rows(self, stage: str, df: DataFrame | None) -> str:
        """Check that a DataFrame is not empty without writing it. The scan stops at the first row."""
        has_rows = self.enable_validation and df is not None and not df.isEmpty()
        return self._enforce(stage, self.outcome(has_rows))

    @staticmethod
    def _enforce(stage: str, outcome: str) -> str:
        if outcome == "failed":
            raise CheckFailed(f"{stage} is empty")
        if outcome == "warned":
            log.warning("%s is empty", stage)
        return outcome
