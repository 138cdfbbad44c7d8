"""Build a SparkSession from configuration. Optional, since library code works with any session."""

from pyspark.sql import SparkSession

from tierhouse.config import Config

DEFAULTS = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}


def open_session(config: Config | None = None) -> SparkSession:
    """Get or create a session from the ``spark`` config section (``app_name``, ``master`` and ``config``).

    If ``master`` is not set, ``spark-submit`` determines it.
    """
    settings = (config or Config()).section("spark")
    builder = SparkSession.builder.appName(settings.get("app_name", "tierhouse"))
    if "master" in settings:
        builder = builder.master(settings["master"])
    return builder.config(
        map={**DEFAULTS, **(settings.get("config") or {})}
    ).getOrCreate()
