"""Settings from a YAML file. ``config/example.yaml`` shows every section."""

from __future__ import annotations

import os
import re
from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

import yaml

from tierhouse.errors import ConfigError
from tierhouse.quality import QualityPolicy
from tierhouse.sources import Database, FileSource, KafkaTopics, ListedRows, MessageLog

BatchSource = FileSource | Database | ListedRows
Topics = KafkaTopics | MessageLog

_VARIABLE = re.compile(r"\$\{(\w+)\}")
_URI_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")


@dataclass(frozen=True)
class Config:
    """Job configuration.

    ``${name}`` placeholders are resolved from ``variables``, then from the environment, which keeps
    passwords out of files. Relative paths are resolved against ``folder``, the config file's directory,
    so a job finds the same tables from any working directory. Sections are validated on first use.
    """

    settings: Mapping[str, Any] = field(default_factory=dict, repr=False)
    folder: Path = field(default_factory=Path.cwd)
    variables: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str | os.PathLike, **variables: str) -> Config:
        path = Path(path).resolve()
        try:
            settings = yaml.safe_load(path.read_text(encoding="utf-8")) or {}
        except (OSError, yaml.YAMLError) as error:
            raise ConfigError(f"cannot read {path}: {error}") from error
        if not isinstance(settings, Mapping):
            raise ConfigError(f"{path} must hold a mapping of sections")
        return cls(settings, path.parent, variables)

    def with_sections(self, **sections: Any) -> Config:
        """Return a copy with the given sections overridden."""
        return replace(self, settings={**self.settings, **sections})

    def section(self, name: str) -> dict[str, Any]:
        """Return a section with variables interpolated, or an empty dict if it is missing or null."""
        return self._filled(self.settings.get(name) or {})

    @property
    def quality(self) -> QualityPolicy:
        flags = self.section("data_quality")
        defaults = vars(QualityPolicy())
        if not all(
            name in defaults and isinstance(flag, bool) for name, flag in flags.items()
        ):
            raise ConfigError(
                f"data_quality takes {', '.join(defaults)}, each true or false"
            )
        return QualityPolicy(**flags)

    def layer_path(self, layer: str) -> str:
        """Return the ``bronze``, ``silver`` or ``gold`` path from the ``target`` or ``database`` section."""
        target = self._entry(
            "targets",
            self.settings.get("target") or self.settings.get("database") or {},
        )
        return self._located(_get_required(target, f"{layer}_path"))

    @property
    def checkpoint_path(self) -> str:
        """The streaming checkpoint location. Defaults to ``_checkpoints`` under the bronze path."""
        path = self.section("streaming").get("checkpoint_location")
        return (
            self._located(path) if path else f"{self.layer_path('bronze')}/_checkpoints"
        )

    @property
    def source_names(self) -> list[str]:
        return list(self.settings.get("data_sources") or {})

    def source(self, name: str | None = None) -> BatchSource | Topics:
        """Build the named source from ``data_sources``, or the job's ``source`` if no name is given."""
        entry = self._entry(
            "data_sources", name or _get_required(self.settings, "source")
        )
        source_type = _get_required(entry, "type").lower()
        options = entry.get("options") or {}
        match source_type:
            case "jdbc":
                return _parse_database(entry)
            case "kafka":
                return KafkaTopics(
                    ",".join(_get_list(entry, "bootstrap_servers")),
                    _get_list(entry, "topics"),
                    options,
                )
            case "message_log":
                return MessageLog(
                    self._located(_get_required(entry, "address")),
                    _get_list(entry, "topics"),
                    options,
                )
            case "rows":
                return ListedRows(_get_required(entry, "rows"))
        return FileSource(
            source_type,
            self._located(_get_required(entry, "path")),
            options,
            entry.get("lenient") is True,
        )

    def batch_source(self, name: str | None = None) -> BatchSource:
        """Like ``source``, but require a source that supports batch reads."""
        return _require_source_type(
            self.source(name), BatchSource, "files, a database or listed rows"
        )

    def file_source(self, name: str | None = None) -> FileSource:
        """Like ``source``, but require a file source, for jobs that stream a directory or read raw lines."""
        return _require_source_type(self.source(name), FileSource, "files")

    def topic_source(self, name: str | None = None) -> Topics:
        """Like ``source``, but require a Kafka or message log source."""
        return _require_source_type(self.source(name), Topics, "topics")

    def declared_schema(self, name: str) -> str | None:
        """Return the DDL schema of a ``data_sources`` entry, if any, such as ``id bigint, name string``."""
        return self._entry("data_sources", name).get("schema")

    def database_target(self, name: str, default_table: str | None = None) -> Database:
        """Build the named database from ``targets``, using ``default_table`` if the entry specifies no table."""
        return _parse_database({"table": default_table, **self._entry("targets", name)})

    def _entry(self, section: str, entry: str | Mapping[str, Any]) -> dict[str, Any]:
        """Resolve an entry that is defined inline or referenced by its name in ``section``."""
        if isinstance(entry, str):
            name = self._filled(entry)
            entries = self.settings.get(section) or {}
            if name not in entries:
                raise ConfigError(f"{section} has no entry {name}")
            entry = entries[name]
        return self._filled(entry)

    def _filled(self, value: Any) -> Any:
        if isinstance(value, Mapping):
            return {key: self._filled(item) for key, item in value.items()}
        if isinstance(value, list):
            return [self._filled(item) for item in value]
        if isinstance(value, str):
            variables = ChainMap(self.variables, os.environ)
            return _VARIABLE.sub(
                lambda match: str(_get_required(variables, match[1])), value
            )
        return value

    def _located(self, path: str) -> str:
        return (
            path.rstrip("/")
            if _URI_SCHEME.match(path)
            else os.path.normpath(self.folder / path)
        )


def _get_required(entry: Mapping[str, Any], key: str) -> Any:
    if entry.get(key) is None:
        raise ConfigError(f"the configuration lacks a value for {key}")
    return entry[key]


def _require_source_type[T](
    source: object, expected_type: type[T], description: str
) -> T:
    if not isinstance(source, expected_type):
        raise ConfigError(f"this job needs {description} as its source")
    return source


def _get_list(entry: Mapping[str, Any], key: str) -> list[str]:
    value = _get_required(entry, key)
    return (
        [item.strip() for item in value.split(",")]
        if isinstance(value, str)
        else list(value)
    )


def _parse_database(entry: Mapping[str, Any]) -> Database:
    properties = {
        name: str(value) for name, value in (entry.get("properties") or {}).items()
    }
    tuning_options = {
        name: entry[name] for name in ("key", "connections") if name in entry
    }
    return Database(
        _get_required(entry, "url"),
        _get_required(entry, "table"),
        properties,
        **tuning_options,
    )
