"""Track a table version's data files: one directory (load) per write, minus any files rewritten since.

File names are never recorded. Each file's path maps it to one of 262,144 slots in its load, and a set
of files is a bitmask over those slots. This limits commit records, read plans and the data a rewrite
collects to 4,096 64-bit words per load, regardless of file count. Files that share a slot are rewritten
together; in an unpartitioned table, slots only collide once a load has more files than slots.
"""

import functools
import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.errors import WriteConflict

LOAD_COLUMN = "_load"

MASK_WORDS = 4096

# SQL expression for a scanned file's URL-encoded path, starting at the load name.
FILE_PATH_SQL = f"substring_index(_metadata.file_path, '/{LOAD_COLUMN}=', -1)"


class Load(NamedTuple):
    """The files produced by one write. ``files`` and ``size`` exclude files in the ``replaced`` slots.

    ``clustered_by`` lists the Z-order columns, if the write was clustered.
    """

    name: str
    files: int
    size: int
    replaced: int = 0
    clustered_by: tuple[str, ...] = ()

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Load":
        replaced_mask = int(record["replaced"], 16)
        return cls(
            record["name"],
            record["files"],
            record["size"],
            replaced_mask,
            tuple(record["clustered_by"]),
        )

    def to_record(self) -> dict[str, Any]:
        return {**self._asdict(), "replaced": f"{self.replaced:x}"}


LOAD_TYPE = "struct<name: string, files: bigint, size: bigint, replaced: string, clustered_by: array<string>>"


class LoadSlice(NamedTuple):
    """The subset of a load's files selected by the ``slots`` bitmask."""

    load: str
    slots: int
    files: int
    size: int


def get_load_folder(load_name: str) -> str:
    """Return a load's directory, relative to the table's data directory."""
    return f"{LOAD_COLUMN}={load_name}"


def active_files_filter(loads: Iterable[Load]) -> Column | None:
    """Return a filter that excludes the loads' replaced files, or None if no files were replaced."""
    masks = {load.name: load.replaced for load in loads if load.replaced}
    return ~slot_mask_filter(masks) if masks else None


def _with_slots(files_df: DataFrame) -> DataFrame:
    """Add each file's ``load`` and the ``word`` and ``bit`` of its slot, derived from the ``path`` column."""
    word, bit = _slot_sql("substring_index(path, '/', -1)", "path")
    return files_df.selectExpr(
        "*", "substring_index(path, '/', 1) AS load", f"{word} AS word", f"{bit} AS bit"
    )


def get_load_slices(files_df: DataFrame, selected_df: DataFrame) -> list[LoadSlice]:
    """Return a slice per load covering the listed files that share a slot with a ``path`` in ``selected_df``."""
    slots_df = _with_slots(selected_df.select("path")).hint("merge")
    matched_df = _with_slots(files_df).join(
        slots_df, ["load", "word", "bit"], "left_semi"
    )
    words_df = matched_df.groupBy("load", "word").agg(
        F.expr("bit_or(shiftleft(1L, bit))"), F.count("*"), F.sum("size")
    )
    parts_by_load = defaultdict(list)
    for load_name, word, bits, file_count, size in words_df.collect():
        parts_by_load[load_name].append((bits % 2**64 << 64 * word, file_count, size))
    return [
        LoadSlice(load_name, *map(sum, zip(*parts)))
        for load_name, parts in sorted(parts_by_load.items())
    ]


def slot_mask_filter(masks: Mapping[str, int]) -> Column:
    """Return a filter for files whose slot is set in their load's mask.

    Spark uses it to prune files before opening them, but also evaluates it for every row it reads.
    To keep that cheap, the path is only parsed if some mask has a bit set in the file's word.
    """
    word, bit = _slot_sql("_metadata.file_name", FILE_PATH_SQL)
    mask_by_load = F.create_map(
        *(
            part
            for name, slots in masks.items()
            for part in (F.lit(name), _mask_literal(slots))
        )
    )
    mask = F.try_element_at(
        mask_by_load, F.expr(f"substring_index({FILE_PATH_SQL}, '/', 1)")
    )
    mask_byte = F.conv(
        F.hex(F.substring(mask, F.expr(f"8 * {word} + int({bit} div 8) + 1"), 1)),
        16,
        10,
    ).cast("int")
    combined_mask = _mask_literal(functools.reduce(operator.or_, masks.values()))
    may_match = F.substring(combined_mask, F.expr(f"8 * {word} + 1"), 8) > bytes(8)
    return F.coalesce(
        may_match & (F.bit_get(mask_byte, F.expr(f"{bit} % 8")) == 1), F.lit(False)
    )


def _mask_literal(mask: int) -> Column:
    return F.lit(mask.to_bytes(-(-mask.bit_length() // 64) * 8, "little"))


def _slot_sql(file_name_sql: str, path_sql: str) -> tuple[str, str]:
    """Return SQL for a file's slot: the word from its writer task ID, the bit from that ID and its directory."""
    task_id = (
        f"try_cast(substring_index(substring({file_name_sql}, 6, 11), '-', 1) AS int)"
    )
    partition_path = f"regexp_extract({path_sql}, '/.*/', 0)"
    return (
        f"({task_id} % {MASK_WORDS})",
        f"int(({task_id} div {MASK_WORDS} + crc32({partition_path})) % 64)",
    )


def remove_slices(loads: Iterable[Load], slices: Iterable[LoadSlice]) -> list[Load]:
    """Return the loads with ``slices`` removed. Raise ``WriteConflict`` if any of those files were already replaced."""
    slice_by_load = {load_slice.load: load_slice for load_slice in slices}
    remaining = []
    for load in loads:
        _, slots, file_count, size = slice_by_load.pop(
            load.name, LoadSlice(load.name, 0, 0, 0)
        )
        if slots & load.replaced:
            raise WriteConflict(f"another writer rewrote part of load {load.name}")
        if file_count < load.files:
            remaining.append(
                load._replace(
                    files=load.files - file_count,
                    size=load.size - size,
                    replaced=load.replaced | slots,
                )
            )
    if slice_by_load:
        raise WriteConflict(f"another writer rewrote load {min(slice_by_load)}")
    return remaining


def remove_loads(loads: Iterable[Load], replaced: Iterable[Load]) -> list[Load]:
    """Return the loads not in ``replaced``. Raise ``WriteConflict`` if a load to replace is missing or has changed."""
    loads, replaced = list(loads), set(replaced)
    if conflicts := replaced.difference(loads):
        raise WriteConflict(f"another writer rewrote load {min(conflicts).name}")
    return [load for load in loads if load not in replaced]


def get_loads_with_new_files(
    before: Iterable[Load], after: Iterable[Load]
) -> list[Load]:
    """Return the loads in ``after`` that contain files not present in ``before``."""
    previous_masks = {load.name: load.replaced for load in before}
    return [
        load
        for load in after
        if load.name not in previous_masks or previous_masks[load.name] & ~load.replaced
    ]
