from pathlib import Path

import pytest

from tierhouse import Config
from tierhouse.errors import ConfigError
from tierhouse.quality import QualityPolicy
from tierhouse.sources import Database, FileSource, KafkaTopics, ListedRows, MessageLog

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "config" / "example.yaml"

# Dummy credential used only in tests.
PASSWORD = "not-a-real-password"


def test_example_config_covers_all_source_and_target_types(monkeypatch, tmp_path):
    monkeypatch.chdir(tmp_path)
    monkeypatch.setenv("APP_DB_PASSWORD", PASSWORD)
    config = Config.load(EXAMPLE_CONFIG_PATH, REPORTING_DB_PASSWORD=PASSWORD)
    source_types = {type(config.source(name)) for name in config.source_names}
    assert source_types == {FileSource, Database, ListedRows, KafkaTopics, MessageLog}
    assert config.source() == config.source("employees")
    assert config.source("receipts") == FileSource(
        "parquet", "s3a://example-exports/receipts"
    )
    assert config.layer_path("gold") == str(
        EXAMPLE_CONFIG_PATH.parents[1].resolve() / "lake" / "gold"
    )
    assert (
        config.with_sections(target="object_store").layer_path("gold")
        == "s3a://example-lake/gold"
    )
    assert (
        config.database_target("reporting", default_table="figures").table == "figures"
    )
    assert config.quality == QualityPolicy()


def test_password_is_resolved_lazily_and_hidden_from_repr(monkeypatch):
    monkeypatch.delenv("APP_DB_PASSWORD", raising=False)
    with pytest.raises(ConfigError, match="APP_DB_PASSWORD"):
        Config.load(EXAMPLE_CONFIG_PATH).source("users")
    config = Config.load(EXAMPLE_CONFIG_PATH, APP_DB_PASSWORD=PASSWORD)
    assert config.source("users").properties["password"] == PASSWORD
    assert PASSWORD not in repr(config) + repr(config.source("users"))


def test_layer_paths_can_be_set_in_database_section():
    config = Config({"database": {"bronze_path": "data/bronze/"}}, Path("/jobs"))
    assert config.layer_path("bronze") == "/jobs/data/bronze"
    assert config.checkpoint_path == "/jobs/data/bronze/_checkpoints"


@pytest.mark.parametrize(
    "settings, use",
    [
        ({}, lambda config: config.layer_path("gold")),
        ({}, lambda config: config.source()),
        ({"source": "unlisted"}, lambda config: config.source()),
        ({"source": {"type": "csv"}}, lambda config: config.source()),
        (
            {"source": {"type": "jdbc", "url": "jdbc:example"}},
            lambda config: config.source(),
        ),
        ({"data_quality": {"fail_on_error": "no"}}, lambda config: config.quality),
        ({"data_quality": {"fail_on_eror": False}}, lambda config: config.quality),
    ],
)
def test_missing_or_invalid_settings_raise_config_error(settings, use):
    with pytest.raises(ConfigError):
        use(Config(settings))


@pytest.mark.parametrize("text", [None, "a: [", "- a list"])
def test_missing_or_malformed_file_raises_config_error(tmp_path, text):
    if text:
        (tmp_path / "job.yaml").write_text(text)
    with pytest.raises(ConfigError):
        Config.load(tmp_path / "job.yaml")
