"""Data sources: files, relational databases, message topics and literal rows."""

from tierhouse.sources.database import Database
from tierhouse.sources.files import FileSource
from tierhouse.sources.literals import ListedRows, literal_rows
from tierhouse.sources.topics import KafkaTopics, MessageLog

__all__ = [
    "Database",
    "FileSource",
    "KafkaTopics",
    "ListedRows",
    "MessageLog",
    "literal_rows",
]
