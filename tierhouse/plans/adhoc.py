"""Ad-hoc SQL over stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tierhouse.tables import Table


def run_sql(
    spark: SparkSession, query: str, views: Mapping[str, Table | DataFrame]
) -> DataFrame:
    """Run a Spark SQL query with each entry of ``views`` registered as a temporary view.

    Each view is pinned to the table version current at call time. To query an earlier version, pass
    ``table.read(version)``.
    """
    for name, source in views.items():
        (
            source.read() if isinstance(source, Table) else source
        ).createOrReplaceTempView(name)
    return spark.sql(query)
