"""Small test corpora built entirely from synthetic text."""

import random
import struct
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierhouse import literal_rows

Document = tuple[int | None, str | None]

SYLLABLES = ["ba", "ki", "lo", "mu", "ne", "ra", "si", "tö", "vé", "zu"]
COMMON_WORDS = ["the", "of", "and", "to", "in", "is"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row shard ids count hash bucket node root size start end score toxic digest block keep payload_bytes"


def words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return [
        rng.choice(COMMON_WORDS) if rng.random() < 0.3 else generate_word()
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    sentences = [
        " ".join(words(rng, rng.randint(4, 14))).capitalize()
        for _ in range(num_sentences)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", "? ", ".\n"]) for sentence in sentences
    ).strip()


def edge_case_documents() -> list[Document]:
    """Return documents with null, empty, blank and very long texts, duplicate rows, and null, duplicate and extreme ids."""
    rng = random.Random(0)
    duplicate = (9003, generate_text(rng, 6))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t "),
        *[duplicate] * 3,
        (9003, generate_text(rng, 3)),
        (None, generate_text(rng, 2)),
        (None, None),
        (-(2**63), "x"),
        (2**63 - 1, "Ünï 日本語。😀 İ\N{NO-BREAK SPACE} é\x00 <|endoftext|>\r\n\r\n"),
        (9004, generate_text(rng, 18_000)),
    ]


def create_test_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with internal ones."""
    df = literal_rows(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMNS.split()
            if name not in df.columns
        }
    )


def tokenize_documents(
    path: str, documents: Iterable[Document], eos_id: int
) -> list[tuple[int | None, list[int]]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        (id_, [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id])
        for id_, text in documents
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


def by_id(row: Sequence) -> tuple:
    return row[0] is None, row[0] or 0
