"""Bronze, silver and gold tables on plain Parquet, built and maintained by Spark jobs."""

from tierhouse.config import Config
from tierhouse.operators.latest import latest_per_key
from tierhouse.operators.merge_rows import conflicting_keys
from tierhouse.plans.adhoc import run_sql
from tierhouse.plans.job import Job, Run
from tierhouse.session import open_session
from tierhouse.sources import literal_rows
from tierhouse.streaming import StreamJob
from tierhouse.tables import Table, cluster, compact, merge, optimize

__all__ = [
    "Config",
    "Job",
    "Run",
    "StreamJob",
    "Table",
    "cluster",
    "compact",
    "conflicting_keys",
    "latest_per_key",
    "literal_rows",
    "merge",
    "open_session",
    "optimize",
    "run_sql",
]
