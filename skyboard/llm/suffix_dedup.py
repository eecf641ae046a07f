"""Remove every byte of a long string that occurs more than once.

A string of ``length`` bytes is looked at around its anchor: of all K-byte
grams in it the one with the least hash, which every copy shares. Anchors
whose gram is unique are done with, and so are those whose whole surroundings
recur. The rest, mostly at the ends of repeated passages, meet by gram: the
suffixes that start at the anchors are sorted, and their common prefixes,
combined with how far the bytes before the anchors agree, tell exactly which
strings recur. Around a gram that is too common for one task to compare, every
string is counted on its own instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.llm.common import may_be_in, only_possible, read, staged, text_chunks
from skyboard.llm.deep_shallow import common_prefixes, sort_suffixes
from skyboard.llm.substring_dedup import BASE, CHUNK, _mix

#: Bits of a position in the packed minimum; the others hold the start of a gram's hash.
PLACE_BITS = 36
#: Anchors of one gram that a task sorts together.
TOGETHER = 50_000


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as were asked for."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            steps = [np.full(count, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.cumprod(s, dtype=np.uint64) for s in steps)
        return cls.up[:count], cls.down[:count]


def anchors(texts: list[str], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Per anchor: text number, place, first and last start of the strings it stands for, hashes of gram and surroundings."""
    raw = [t.encode() for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    up, down = _Powers.get(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64)]
    grams = _mix((sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1])
    least = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
    wide, reach = 1, length - gram + 1
    while wide < reach:
        step = min(wide, reach - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    chosen = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    begins = np.r_[0, np.cumsum(sizes)]
    text = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    shift = np.r_[0, np.cumsum(np.maximum(sizes - length + 1, 0))][:-1]
    starts = begins[text] + np.arange(len(text)) - shift[text]
    chosen = chosen[starts]
    first = np.flatnonzero(np.r_[True, (np.diff(chosen) > 0) | (np.diff(text) > 0)]) if len(text) else text
    last = np.r_[first[1:], len(text)][: len(first)] - 1
    place, low, high, own = chosen[first], starts[first], starts[last], text[first]
    around = _mix((sums[high + length] - sums[low]) * down[low] + ((high - low) * 1024 + (place - low)).astype(np.uint64) * np.uint64(BASE))
    base = begins[own]
    return own, place - base, low - base, high - base, grams[place], around


def recurring(groups: np.ndarray, before: np.ndarray, after: np.ndarray, least: np.ndarray, most: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Shortest and longest start before each anchor from which a string recurs in its group; -1 and -1 for none.

    ``after`` holds the suffixes from the anchors on, ``before`` the bytes
    ahead of them, nearest first. Strings may start between ``least`` and
    ``most`` bytes before the anchor.
    """
    order = sort_suffixes(groups, after)
    shared = np.where(np.r_[False, groups[order][1:] == groups[order][:-1]], common_prefixes(after[order]), 0).astype(np.int16)
    table = [shared]  # minima of 2**k neighbours
    while 2 << len(table) - 1 <= len(shared):
        step = 1 << len(table) - 1
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    low, high = np.full(len(groups), -1), np.full(len(groups), -1)
    live, classes = np.arange(len(order)), groups[order]  # places in the suffix order, and who agrees so far
    for back in range(int(most.max(initial=-1)) + 1):
        if back:
            keep = most[order[live]] >= back
            live, classes = live[keep], classes[keep]
            letters = before[order[live], back - 1]
            now = np.lexsort((live, letters, classes))
            live, letters, classes = live[now], letters[now], classes[now]
            classes = np.cumsum(np.r_[False, (np.diff(classes) != 0) | (np.diff(letters.astype(int)) != 0)]) if len(live) else classes
        same = np.r_[False, classes[1:] == classes[:-1]]
        alone = ~(same | np.r_[same[1:], False]) if len(live) else same[:0]
        live, classes, same = live[~alone], classes[~alone], same[: len(live)][~alone]
        if not len(live):
            break
        a, b = live[:-1] + 1, live[1:]  # the common prefix of two suffixes is the least between them
        span = np.where(same[1:], b - a + 1, 1)
        level = np.log2(span).astype(int)
        common = np.zeros(len(a), int)
        for k in np.unique(level):
            at = np.flatnonzero((level == k) & same[1:])
            common[at] = np.minimum(table[k][a[at]], table[k][b[at] - (1 << k) + 1])
        enough = common >= length - back
        found = np.r_[False, enough] | np.r_[enough, False]
        rows = order[live[found]]
        rows = rows[least[rows] <= back]
        high[rows] = back
        low[rows] = np.where(low[rows] < 0, back, low[rows])
    return low, high


def _zones(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """Anchors whose gram recurs: where they lie, whether all around them recurs too, and whether their bytes are needed."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches, CHUNK):
            own, place, low, high, grams, around = anchors(texts, length, gram)
            yield pa.RecordBatch.from_pydict({
                "gram": grams.view(np.int64), "around": around.view(np.int64), "id": np.array(ids, np.int64)[own],
                "place": place, "low": (place - low).astype(np.int16), "high": (place - high).astype(np.int16),
            })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted, so a row's neighbours tell whether gram and surroundings recur."""
        held = None
        previous = None  # gram and surroundings of the row before the held ones
        for batch in batches:
            held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if held.num_rows > 1:
                yield judge(held, previous, held.num_rows - 1)
                previous = (held["gram"][-2].as_py(), held["around"][-2].as_py())
                held = held.slice(held.num_rows - 1)
        if held is not None and held.num_rows:
            yield judge(held, previous, held.num_rows)

    def judge(rows: pa.RecordBatch, previous: tuple | None, count: int) -> pa.RecordBatch:
        grams, around = rows["gram"].to_numpy(), rows["around"].to_numpy()
        gram_before = np.r_[previous is not None and previous[0] == grams[0], grams[1:] == grams[:-1]]
        all_before = gram_before & np.r_[previous is not None and previous[1] == around[0], around[1:] == around[:-1]]
        gram_after, all_after = np.r_[gram_before[1:], False], np.r_[all_before[1:], False]
        whole = all_before | all_after
        # One or two of each kind of surroundings stand for the others where a gram has several kinds.
        needed = (gram_before & ~all_before) | (gram_after & ~all_after)
        keep = np.flatnonzero((whole | needed)[:count])
        out = rows.take(pa.array(keep))
        return pa.RecordBatch.from_arrays(
            [out["id"], out["place"], out["low"], out["high"], out["gram"], pa.array(whole[keep]), pa.array(needed[keep])],
            ["id", "place", "low", "high", "gram", "whole", "needed"],
        )

    found = docs.mapInArrow(find, "gram bigint, around bigint, id bigint, place bigint, low smallint, high smallint")
    met = found.repartition("gram").sortWithinPartitions("gram", "around")
    return met.mapInArrow(compare, "id bigint, place bigint, low smallint, high smallint, gram bigint, whole boolean, needed boolean")


def _compared(zones: DataFrame, length: int, gram: int) -> DataFrame:
    """(id, start, end) of what recurs around anchors whose surroundings differ; ``zones`` has their bytes."""
    back, width = length - gram, -(-length // 8) * 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            grams = held["gram"].to_numpy()
            cut = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
            if cut > TOGETHER:
                yield work(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield work(held)

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        place, most, least = (rows[c].to_numpy().astype(np.int64) for c in ("place", "low", "high"))
        before, after = np.zeros((len(place), back), np.uint8), np.zeros((len(place), width), np.uint8)
        for row, text, ahead in zip(range(len(place)), rows["bytes"].to_pylist(), most.tolist(), strict=True):
            near, rest = np.frombuffer(text, np.uint8, ahead)[::-1], np.frombuffer(text, np.uint8, -1, ahead)[:length]
            before[row, : len(near)], after[row, : len(rest)] = near, rest
        low, high = recurring(rows["gram"].to_numpy(), before, after, least, most, length)
        at = np.flatnonzero(high >= 0)
        return pa.RecordBatch.from_pydict({"id": rows["id"].to_numpy()[at], "start": place[at] - high[at], "end": place[at] - low[at] + length})

    met = zones.repartition("gram").sortWithinPartitions("gram")
    return met.mapInArrow(run, "id bigint, start bigint, end bigint")


def _counted(zones: DataFrame, length: int) -> DataFrame:
    """What ``_compared`` finds, by counting each string: no task holds the anchors of a gram or the places of a string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                yield strings(batch.slice(start, 2_000))

    def strings(rows: pa.RecordBatch) -> pa.RecordBatch:
        place, most, least = (rows[c].to_numpy().astype(np.int64) for c in ("place", "low", "high"))
        data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
        count = most - least + 1
        row = np.repeat(np.arange(len(place)), count)
        ahead = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = np.cumsum(np.r_[0, count + length - 1])[row] + ahead
        up, down = _Powers.get(len(data) + 1)
        sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64)]
        hashes = _mix((sums[at + length] - sums[at]) * down[at])
        return pa.RecordBatch.from_pydict({
            "string": hashes.view(np.int64), "id": rows["id"].to_numpy()[row], "place": place[row], "start": (place - most)[row] + ahead,
        })

    found = zones.mapInArrow(run, "string bigint, id bigint, place bigint, start bigint")
    recurring_strings = found.groupBy("string").count().filter("count > 1").select("string")
    # The strings of an anchor overlap, so the first and the last that recur tell what they cover.
    spans = found.join(recurring_strings, "string").groupBy("id", "place").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end"))
    return spans.select("id", "start", "end")


def repeated_spans(docs: DataFrame, length: int, gram: int, together: int = TOGETHER) -> DataFrame:
    """(id, spans): start and end of the bytes covered by strings of ``length`` bytes that occur more than once."""
    zones = staged(_zones(docs, length, gram), "suffix-anchors")
    needed = zones.filter("needed")
    common = may_be_in(docs.sparkSession, "gram", needed.groupBy("gram").count().filter(F.col("count") > together))
    place = F.struct("gram", "place", "low", "high", "common")
    wanted = staged(needed.withColumn("common", common).groupBy("id").agg(F.collect_list(place).alias("zones")), "suffix-wanted")
    raw = F.col("text").cast("binary")
    cut = F.transform("zones", lambda z: F.struct(
        *(z[c].alias(c) for c in ("gram", "place", "low", "high", "common")),
        F.substring(raw, (z["place"] - z["low"] + 1).cast("int"), (z["low"] - z["high"] + length).cast("int")).alias("bytes"),
    ))
    texts = only_possible(docs, "id", wanted).join(wanted, "id").select("id", F.explode(cut).alias("z")).select("id", "z.*")
    whole = zones.filter("whole").select("id", (F.col("place") - F.col("low")).alias("start"), (F.col("place") - F.col("high") + length).alias("end"))
    compared, counted = _compared(texts.filter("not common"), length, gram), _counted(texts.filter("common"), length)
    return whole.union(compared).union(counted).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_recurring(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", together: int = TOGETHER
) -> DataFrame:
    """Every row's UTF-8 bytes without those of strings that occur more than once.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another, overlaps included; strings
    are judged on the texts as given and never cross texts. Returns the id
    (a unique integer), ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken
    runs removed) and ``kept``, the other bytes. Null texts are empty. Other
    columns are ignored; an empty table gives an empty one. ``together`` bounds
    the places with a common gram that one task compares; it doesn't change the
    result.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = staged(repeated_spans(rows, length, gram=length * 9 // 25, together=together), "suffix-spans")
    touched = may_be_in(docs.sparkSession, "id", spans)
    both = rows.filter(touched).join(spans, "id", "left").select("id", "text", F.col("spans.start").alias("start"), F.col("spans.end").alias("end"))
    none = F.lit(None).cast("array<bigint>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, ends in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                raw, count = (text or "").encode(), 0
                size = len(raw)
                if starts.is_valid:
                    change = np.zeros(size + 1, np.int64)
                    np.add.at(change, starts.values.to_numpy(), 1)
                    np.add.at(change, ends.values.to_numpy(), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    count = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
                    raw = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                out.append((size, size - len(raw), count, raw))
            columns = zip(*out, strict=True) if out else ([], [], [], [])
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    done = both.union(rows.filter(~touched).select("id", "text", none, none)).mapInArrow(cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return done.withColumnRenamed("id", id_col)


def documents_without_recurring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents after removing strings of 200 bytes that recur, each with a digest of what stays."""
    cleaned = remove_recurring(read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
