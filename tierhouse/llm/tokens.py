"""Tokenize whole documents using a tokenizer file from the ``tokenizers`` library."""

import itertools
import os
import string
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tierhouse.llm.arrays import (
    to_binary_array,
    byte_lookup_table,
    to_list_array,
    parent_indices_at,
    unpack,
)
from tierhouse.llm.documents import KEY_TYPE, select_keyed_text
from tierhouse.llm.shards import plan_shards
from tierhouse.llm.tasks import Batches, Columns, chunks, map_batches
from tierhouse.llm.workers import cached_for_step

TOKENIZE_CHUNK_BYTES = 2**21
CACHED_PIECES = 1_000_000
MAX_CACHED_PIECE_BYTES = 40
MAX_CACHED_CHUNKS = 200
PIECES_PER_CALL = 50

_SPACE_OR_NEWLINE = byte_lookup_table(b" \n")
_LETTERS = byte_lookup_table(string.ascii_letters.encode())
_SENTENCE_TERMINATORS = byte_lookup_table(b".!?")
# Control characters, the ASCII space, and the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+\z"
# Byte-level tokenizers map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE = byte_lookup_table(bytes([*range(0x21), *range(0x7F, 0xA1), 0xAD]))
_BYTE_CHARACTERS = np.where(
    _NON_PRINTABLE, 0xFF + np.cumsum(_NON_PRINTABLE), np.arange(256)
).astype("<u2")
_PROBE_PARTS = [
    "a",
    "It",
    "'s",
    "é",
    "7",
    ".",
    ",",
    "!",
    " ",
    "\n",
    "\t",
    "\N{NO-BREAK SPACE}",
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_in_order(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    shard_bytes: int,
    *,
    sentences: bool = False,
) -> DataFrame:
    """Return each document's ``key``, ``shard``, ``n_tokens`` and ``ids``, in one sorted partition per shard.

    The ids end with ``end_id`` and can be read with ``unpack_token_ids``. If ``sentences`` is true, an
    extra ``sentence_ends`` column holds the token offset at which each sentence or line ends.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    texts_df = select_keyed_text(docs)
    schema = f"key {KEY_TYPE}, n_tokens bigint, ids binary" + (
        ", sentence_ends array<int>" if sentences else ""
    )
    tokens_df = map_batches(
        texts_df,
        _tokenize,
        schema,
        definition=definition,
        end_id=end_id,
        sentences=sentences,
    )
    return plan_shards(texts_df, shard_bytes).in_order(tokens_df)


def unpack_token_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of a batch of tokenized documents, and each document's offset."""
    data, offsets = unpack(batch["ids"])
    bytes_per_id = int(offsets[1]) // batch["n_tokens"][0].as_py()
    return data.view(f"u{bytes_per_id}").astype("<u4"), offsets // bytes_per_id


def _tokenize(
    batches: Batches, definition: Broadcast, end_id: int, sentences: bool
) -> Iterator[Columns]:
    for chunk in chunks(batches, limit=TOKENIZE_CHUNK_BYTES):
        ids, offsets, get_sentence_ends = _get_worker_tokenizer(
            definition.value, end_id
        ).encode(chunk["text"])
        columns = [chunk["key"], np.diff(offsets), to_binary_array(ids, offsets)]
        if sentences:
            ends = get_sentence_ends()
            columns.append(
                to_list_array(
                    ends - offsets[parent_indices_at(ends, offsets)],
                    np.searchsorted(ends, offsets),
                )
            )
        yield columns


class PieceTokenizer:
    """Caching tokenizer wrapper that encodes only uncached words but matches whole-text tokenization.

    Texts are split into pieces at boundaries where a word-splitting tokenizer would split anyway. If a
    probe string shows that this changes the ids, texts are encoded whole and no sentences are reported.
    """

    def __init__(self, definition: bytes, end_id: int):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._id_type = (
            "H" if max(self._tokenizer.get_vocab_size() - 1, end_id) < 2**16 else "I"
        )
        self._known = pa.table(
            dict.fromkeys(["piece", "ids"], pa.array([], pa.binary()))
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = (
            ~byte_lookup_table(
                _WHITESPACE_LEAD_BYTES
                + bytes(token.encode()[0] for token in added_tokens)
            )
        ).tobytes()
        self._separator = f"\0{uuid.uuid4().hex[-14:]}"
        self._tokenizer.add_special_tokens([self._separator])

        probe = "".join(
            map("".join, itertools.product(_PROBE_PARTS + added_tokens[:2], repeat=3))
        ) + " ".join(added_tokens)
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self.cuts_words = True
        self.cuts_words = (
            self.encode(pa.array([probe]))[0][:-1].tolist() == expected_ids
        )
        self._known = self._known[:0]

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, Callable[[], np.ndarray]]:
        """Return the flattened token ids, each text's offset, and a function that computes sentence end offsets."""
        data, text_offsets = unpack(texts)
        boundaries = self._cuts(data, text_offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, byte_offsets = unpack(
            self._look_up(pieces.dictionary.cast(pa.binary())).take(pieces.indices)
        )
        ids = id_bytes.view(self._id_type)
        piece_offsets = byte_offsets // ids.itemsize
        offsets = piece_offsets[np.searchsorted(boundaries, text_offsets)]

        def get_sentence_ends() -> np.ndarray:
            next_bytes = data[boundaries[1:-1]]
            is_sentence_end = _SENTENCE_TERMINATORS[
                data[boundaries[1:-1] - 1]
            ] & _SPACE_OR_NEWLINE[next_bytes] | (next_bytes == ord("\n"))
            end_indices = np.flatnonzero(is_sentence_end) + 1
            return piece_offsets[end_indices] + parent_indices_at(
                boundaries[end_indices], text_offsets
            )

        return (
            np.insert(ids, offsets[1:], self._end_id),
            offsets + np.arange(len(offsets)),
            get_sentence_ends,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the piece boundaries.

        Texts are split before a word's leading space, on both sides of a newline that precedes a word,
        and between a letter and a period or comma.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.cuts_words and len(data):
            prev_bytes, next_bytes = data[:-1], data[1:]
            word_follows = (
                np.frombuffer(next_bytes.tobytes().translate(self._starts_word), bool)
                & ~is_boundary[1:-1]
            )
            line_starts = (prev_bytes == ord("\n")) & word_follows
            is_boundary[:-2] |= (prev_bytes == ord(" ")) & word_follows | line_starts
            is_boundary[1:-1] |= line_starts
            punctuation_indices = np.flatnonzero(
                (next_bytes == ord(".")) | (next_bytes == ord(","))
            )
            is_boundary[
                punctuation_indices[_LETTERS[prev_bytes[punctuation_indices]]] + 1
            ] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces as bytes. Lookups scan the cache, so it needs no index."""
        match_indices = pc.index_in(self._known["piece"], pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        uncached = pieces.take(miss_indices)
        encoded = self._encode_unseen(uncached)
        all_ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_indices.is_valid()).chunks, encoded]
        )
        self._remember(pa.table({"piece": uncached, "ids": encoded}))
        row_indices = np.empty(len(pieces), np.int64)
        row_indices[np.concatenate((hit_indices, miss_indices))] = np.arange(
            len(pieces)
        )
        return all_ids.take(row_indices)

    def _remember(self, entries: pa.Table) -> None:
        """Add entries to the cache. A full cache evicts its newest entries, since frequent pieces tend to appear early."""
        entries = entries.filter(
            pc.less_equal(pc.binary_length(entries["piece"]), MAX_CACHED_PIECE_BYTES)
        )[:CACHED_PIECES]
        cache = pa.concat_tables([self._known[: CACHED_PIECES - len(entries)], entries])
        self._known = (
            cache.combine_chunks()
            if cache["piece"].num_chunks > MAX_CACHED_CHUNKS
            else cache
        )

    def _encode_unseen(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.cast(pa.string())
        if not (self.cuts_words and _preserves_whole_words(self._tokenizer)):
            return self._encode_apart(texts)
        is_plain_word = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN)
        encoded = pc.replace_with_mask(
            pieces, is_plain_word, self._encode_words(texts.filter(is_plain_word))
        )
        return pc.replace_with_mask(
            encoded,
            pc.invert(is_plain_word),
            self._encode_apart(texts.filter(pc.invert(is_plain_word))),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the tokenizer's model, skipping preprocessing (about half the runtime)."""
        data, offsets = unpack(words)
        byte_level_text = _BYTE_CHARACTERS[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids, id_offsets = [], [0]
        for start, end in itertools.pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            id_offsets.append(len(ids))
        return to_binary_array(np.array(ids, self._id_type), np.array(id_offsets)).cast(
            pa.binary()
        )

    def _encode_apart(self, texts: pa.Array) -> pa.Array:
        """Encode texts independently, batching them to amortize the per-call overhead.

        Each batch is joined with a special separator token, so no token can span two texts.
        """
        ids = []
        for batch in itertools.batched(
            texts.to_numpy(zero_copy_only=False),
            PIECES_PER_CALL if self.cuts_words else 1,
        ):
            joined = self._separator.join((*batch, ""))
            ids += self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(self._separator)
        )
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        return to_binary_array(
            np.delete(ids, separator_indices).astype(self._id_type), offsets
        ).cast(pa.binary())


def _preserves_whole_words(tokenizer: Tokenizer) -> bool:
    """Return whether a run of letters and its leading space reach the model as a single byte-level word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and not pre_tokenizer.add_prefix_space
    )
    return is_byte_level and not any(
        f"{token.content}a".removeprefix(" ").isalpha() for token in added_tokens
    )


@cached_for_step
def _get_worker_tokenizer(definition: bytes, end_id: int) -> PieceTokenizer:
    """Return the worker's tokenizer, which is reused across tasks along with its cache.

    Tokenizer parallelism is disabled by default so that it only uses the core Spark allocated to the task.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceTokenizer(definition, end_id)
