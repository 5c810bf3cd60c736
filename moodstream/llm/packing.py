"""Packing tokenised documents into training sequences of fixed length.

Which lengths go together is planned from the number of pieces of each length alone, so the plan
is as small for a petabyte as for a page.  Large lengths are rounded up within groups of equal
size (linear grouping), the best fillings of a sequence are found for the few sizes that are
left, the true lengths take their places, and small pieces then fill what room remains, each
where it fits best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.arrays import byte_slices
from moodstream.llm.bpe import byte_bpe
from moodstream.llm.tokens import shared_file
from moodstream.session import cut_lineage


class SequencePlan:
    """Places for pieces, given how many there are of each length.

    Sequences that look alike are handled as one run, so the work depends on the number of
    different lengths only.  ``places`` lists (length, first, count, sequence, offset): the pieces
    of that length numbered first, first + 1, ... go to that sequence and those after it.
    With fewer large lengths than ``groups`` each is a group of its own and nothing is rounded.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 1_000):
        self.capacity = capacity
        self.places: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._used = dict.fromkeys(counts, 0)
        #: Runs of sequences with the same room left, by that room: (first sequence, how many).
        self._room: dict[int, list[tuple[int, int]]] = {}
        small = {n: k for n, k in counts.items() if n <= capacity // 4}
        self._place_large({n: k for n, k in counts.items() if n > capacity // 4 and k}, groups)
        for length in sorted(small, reverse=True):
            self._fill(length, small[length])

    def _take(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.places.append((length, self._used[length], count, sequence, offset))
        self._used[length] += count

    def _leave(self, sequence: int, count: int, room: int) -> None:
        if count and room:
            self._room.setdefault(room, []).append((sequence, count))

    def _place_large(self, counts: dict[int, int], groups: int) -> None:
        total, seen, members = sum(counts.values()), 0, {}
        for length in sorted(counts, reverse=True):  # longest first; a group is named by its longest
            group = seen * groups // total
            members.setdefault(group, []).append([length, counts[length]])
            seen += counts[length]
        waiting = {x[0][0]: x for x in members.values()}
        left = {size: sum(n for _, n in x) for size, x in waiting.items()}
        while left:
            filling = self._best_filling(left)
            repeats = min(left[size] // n for size, n in filling.items())
            self._substitute([waiting[size] for size, n in filling.items() for _ in range(n)], repeats)
            left = {size: n - repeats * filling.get(size, 0) for size, n in left.items() if n > repeats * filling.get(size, 0)}

    def _best_filling(self, left: dict[int, int]) -> dict[int, int]:
        """The sizes, and how many of each, that fill a sequence best; the largest size is always among them."""
        largest = max(left)
        room = self.capacity - largest
        last = {0: None}  # sum -> (size, sum before)
        for size in sorted(left, reverse=True):
            n = left[size] - (size == largest)
            for start in sorted(last):
                total = start
                for _ in range(min(n, (room - start) // size)):
                    if total + size in last:
                        break
                    last[total + size] = (size, total)
                    total += size
        filling, total = {largest: 1}, max(last)
        while last[total]:
            size, total = last[total]
            filling[size] = filling.get(size, 0) + 1
        return filling

    def _substitute(self, slots: list[list[list[int]]], repeats: int) -> None:
        """Fills ``repeats`` sequences, one piece from each slot's group, in runs of equal true lengths."""
        while repeats:
            chosen = []
            for slot in slots:  # two slots of one group take turns at its lengths
                while not slot[0][1]:
                    slot.pop(0)
                chosen.append(slot[0])
            share = {id(x): sum(y is x for y in chosen) for x in chosen}
            run = min([repeats, *(x[1] // share[id(x)] for x in chosen)])
            if not run:  # fewer are left of a length than slots want it: fill one sequence piece by piece
                run = 1
                chosen = []
                for slot in slots:
                    while not slot[0][1]:
                        slot.pop(0)
                    slot[0][1] -= 1
                    chosen.append(slot[0])
            else:
                for x in chosen:
                    x[1] -= run
            offset = 0
            for length, _ in chosen:
                self._take(length, run, self.sequences, offset)
                offset += length
            self._leave(self.sequences, run, self.capacity - offset)
            self.sequences += run
            repeats -= run

    def _fill(self, length: int, count: int) -> None:
        """Puts small pieces where the least room stays, opening sequences when none has room."""
        while count:
            fitting = [room for room, runs in self._room.items() if room >= length and runs]
            if fitting:
                room = min(fitting)
                sequence, run = self._room[room].pop()
            else:
                room, sequence = self.capacity, self.sequences
                run = -(-count // (self.capacity // length))
                self.sequences += run
            each = max(1, min(room // length, count // run))
            taken = min(run, count)
            for i in range(each):
                self._take(length, taken, sequence, self.capacity - room + i * length)
            count -= each * taken
            self._leave(sequence, taken, room - each * length)
            self._leave(sequence + taken, run - taken, room)


def best_plan(counts: dict[int, int], capacity: int, groups: tuple[int, ...] = (50, 200, 1_000)) -> SequencePlan:
    """The plan with the fewest sequences among those with these numbers of groups; of equal ones the one with fewer groups.

    Few groups make large numbers of equal fillings, which suits many pieces of similar lengths; many groups round less.
    """
    return min((SequencePlan(counts, capacity, n) for n in groups), key=lambda plan: plan.sequences)


def token_pieces(docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids and the end id after them, cut into pieces: doc_id, piece, start, length, ids_crc32.

    Only documents longer than ``capacity`` are cut; all their pieces but the first are full.
    """
    vocabulary = shared_file(docs.sparkSession, vocabulary_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe(vocabulary.value)
        for batch in byte_slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array([*codec.encode(text), end_id], "<u4").tobytes()
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [
                    (doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                ]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Packs all documents into few sequences of at most ``capacity`` tokens.

    One row per piece of a document: doc_id, piece (from 0), start (the document's ids before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id and offset (its
    place there; pieces of a sequence follow each other without a gap).

    A null or empty text is one piece that holds the end id alone.  Repeated rows and rows with a null
    doc_id are packed like others.  Only doc_id and text are read.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(token_pieces(docs, vocabulary_file, end_id, capacity), spark, "pack_documents", "pieces")
    # Pieces of one length are numbered in slices, so that a frequent length is not one task's work.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)).cast("int"))
    counts = sliced.groupBy("length", "_slice").agg(F.count("*").alias("_count"))
    by_length = {x["length"]: x["n"] for x in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``capacity`` rows
    places = pd.DataFrame(best_plan(by_length, capacity).places, columns=["length", "_from", "_count", "_sequence", "offset"], dtype="int64")
    places["_to"] = places.pop("_count") + places["_from"]

    earlier = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_slice", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", "start")) - 1
    numbered = sliced.withColumn("_within", within).join(before, ["length", "_slice"]).withColumn("_number", F.col("_before") + F.col("_within"))
    table = pa.Table.from_pandas(places, preserve_index=False)  # read without Python workers, unlike a list of rows
    plan = F.broadcast(spark.createDataFrame(table, "length long, _from long, _sequence long, offset long, _to long"))
    placed = numbered.join(plan, (numbered.length == plan.length) & F.col("_number").between(F.col("_from"), F.col("_to") - 1))
    sequence = F.col("_sequence") + F.col("_number") - F.col("_from")
    return placed.select("doc_id", "piece", "start", numbered.length, "ids_crc32", sequence.alias("sequence_id"), "offset")
