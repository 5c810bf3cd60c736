"""Which hashes of a collection occur more than once, told to each owner that holds them.

Owners (documents, or sets) hold many 64-bit hashes each, so a row per hash, or per owner and
part of the hash space, would cost far more than the hashes.  Here rows are packed: one per
bucket for some megabytes of text.  Hashes meet in the bucket they belong to, and what was
found returns in buckets of owners.

A hash met repeatedly within those megabytes is known to recur: its owners are told at once and
only one entry goes on.  So a passage that a third of all documents share costs its bucket one
entry per batch, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from moodstream.llm.arrays import byte_slices, mix

#: A packed row: ``sizes`` hashes for each of ``owners``; ``counts`` is empty or has a number per hash.
#: ``told`` rows hold hashes that are known to recur, in a bucket of owners.  ``known`` needs no owner.
PACKED = "bucket int, told boolean, owners binary, sizes binary, hashes binary, counts binary, known binary"
_BINARY = ["owners", "sizes", "hashes", "counts", "known"]
_SCHEMA = pa.schema([("bucket", pa.int32()), ("told", pa.bool_()), *((x, pa.binary()) for x in _BINARY)])
_NONE = np.zeros(0, np.uint64)
_BUCKET_BYTES = 32 << 20
_SORTED_AT_ONCE = 1 << 18


def bucket_count(spark: SparkSession, hashes: int) -> int:
    """Buckets for about this many hashes, so that a task's share does not grow with the input.

    More buckets than that would cost disk, as each repeats the owners of its hashes.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * hashes // _BUCKET_BYTES + 1)


def hash_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def owner_buckets(owners: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each owner."""
    return hash_buckets(mix(mix(owners.astype(np.uint64) + np.uint64(1))), buckets)


def _parts(of: np.ndarray, buckets: int) -> list[slice]:
    """Where each bucket's entries lie, once they are ordered by bucket."""
    ends = np.cumsum(np.bincount(of, minlength=buckets)).tolist()
    return [slice(a, b) for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def pack(
    of: np.ndarray, owners: np.ndarray, hashes: np.ndarray, buckets: int, counts: np.ndarray | None = None, told: bool = False, known: np.ndarray = _NONE
) -> pa.RecordBatch:
    """One row for each bucket that any entry is ``of``, or that any ``known`` hash belongs to."""
    order = np.argsort(of, kind="stable")
    owners, hashes = owners[order], hashes[order]
    counts = None if counts is None else counts[order]
    known_of = hash_buckets(known, buckets)
    known = known[np.argsort(known_of, kind="stable")]
    rows = []
    for bucket, (part, more) in enumerate(zip(_parts(of, buckets), _parts(known_of, buckets), strict=True)):
        if part.start == part.stop and more.start == more.stop:
            continue
        own = owners[part]
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, len(own)]).astype("<u4")
        numbers = b"" if counts is None else counts[part].astype("<u4").tobytes()
        rows.append((bucket, told, own[starts].tobytes(), sizes.tobytes(), hashes[part].tobytes(), numbers, known[more].tobytes()))
    columns = zip(*rows, strict=True) if rows else [[]] * len(_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)


def _joined(batches: list[pa.RecordBatch], name: str, kind: str | type) -> np.ndarray:
    """All values of a binary column as one array, copied once."""
    parts = [np.zeros(0, np.uint8)]
    for column in (batch.column(name) for batch in batches):
        _, offsets, data = column.buffers()
        if len(column) and data is not None:
            ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
            parts.append(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]])
    return np.concatenate(parts).view(kind)


def unpack(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The owner of each hash, the hashes, their counts and the known hashes of packed rows."""
    kinds = (np.int64, "<u4", np.uint64, "<u4", np.uint64)
    owners, sizes, hashes, counts, known = (_joined(batches, name, kind) for name, kind in zip(_BINARY, kinds, strict=True))
    return np.repeat(owners, sizes), hashes, counts, known


def _recurs(owners: np.ndarray, hashes: np.ndarray, known: np.ndarray, by_owner: bool) -> np.ndarray:
    """True for each entry whose hash is known to recur, or stands at least twice.

    With ``by_owner``, entries of one owner count once."""
    if not len(hashes):
        return np.zeros(0, bool)
    if len(hashes) > _SORTED_AT_ONCE:  # part by part, by the hashes' last bits, to need less memory
        found, parts = np.zeros(len(hashes), bool), len(hashes) // _SORTED_AT_ONCE + 1
        part = (hashes & np.uint64(0xFFFF)).astype(np.uint16) % np.uint16(min(parts, 1 << 10))
        for i in range(min(parts, 1 << 10)):
            some = np.flatnonzero(part == i)
            found[some] = _recurs_in_part(owners[some], hashes[some], known, by_owner)
        return found
    return _recurs_in_part(owners, hashes, known, by_owner)


def _recurs_in_part(owners: np.ndarray, hashes: np.ndarray, known: np.ndarray, by_owner: bool) -> np.ndarray:
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.lexsort((owners, hashes)) if by_owner else np.argsort(hashes, kind="stable")
    h, o = hashes[order], owners[order]
    new = np.r_[True, h[1:] != h[:-1]]
    group = np.cumsum(new) - 1
    counted = new | np.r_[True, o[1:] != o[:-1]] if by_owner else np.ones(len(h), bool)
    several = np.bincount(group[counted]) > 1
    if len(known):
        several |= np.isin(h[new], known)
    found = np.zeros(len(h), bool)
    found[order] = several[group]
    return found


def entries(owners: np.ndarray, hashes: np.ndarray, buckets: int, by_owner: bool) -> Iterator[pa.RecordBatch]:
    """Packs one batch's hashes, with the owner of each, for ``recurring``."""
    recurs = _recurs(owners, hashes, _NONE, by_owner)
    yield pack(owner_buckets(owners[recurs], buckets), owners[recurs], hashes[recurs], buckets, told=True)
    alone = hashes[~recurs]
    yield pack(hash_buckets(alone, buckets), owners[~recurs], alone, buckets, known=np.unique(hashes[recurs]))


def by_owner_rows(packed: DataFrame, buckets: int) -> DataFrame:
    """One row per owner from rows in buckets of owners: owner, hashes and counts, as packed arrays."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, hashes, counts, _ = unpack(list(batches))
        order = np.argsort(owners, kind="stable")
        owners, hashes, counts = owners[order], hashes[order], counts[order] if len(counts) else counts
        starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]) if len(owners) else np.zeros(0, np.int64)
        limits = [*zip(starts.tolist(), [*starts[1:].tolist(), len(owners)], strict=False)]
        for first in range(0, len(limits), 1000):
            some = limits[first : first + 1000]
            columns = [owners[[a for a, _ in some]], [hashes[a:b].tobytes() for a, b in some], [counts[a:b].tobytes() for a, b in some]]
            kinds = (pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["owner", "hashes", "counts"])

    return packed.repartitionById(buckets, packed.bucket).mapInArrow(gather, "owner long, hashes binary, counts binary")


def recurring(packed: DataFrame, buckets: int, by_owner: bool) -> DataFrame:
    """One row per owner, with all its hashes that recur: owner, hashes (a packed array, in any order, perhaps with repeats).

    ``packed`` holds rows made by ``entries`` with the same ``buckets`` and ``by_owner``.
    Owners without a recurring hash have no row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            yield batch.filter(batch.column("told"))
            asked.append(batch.filter(pc.invert(batch.column("told"))))
        owners, hashes, _, known = unpack(asked)
        asked.clear()
        recurs = _recurs(owners, hashes, known, by_owner)
        told = pack(owner_buckets(owners[recurs], buckets), owners[recurs], hashes[recurs], buckets, told=True)
        yield from byte_slices(iter([told]), "hashes")  # Spark holds each batch whole outside its heap

    met = packed.repartitionById(buckets, packed.bucket).mapInArrow(find, PACKED)
    return by_owner_rows(met, buckets).select("owner", "hashes")
