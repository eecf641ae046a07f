"""Remove passages that an earlier document already has.

Two copies of a passage rarely start at the same place of their documents,
so sampled windows need not coincide. Difference covers make them: of the
positions modulo 7 take 0, 1 and 3, and any two shifts have a common place
within 7 words. Hashes of 7-word windows at these anchor positions are
exchanged first. Only where an anchor occurs twice are all windows of full
length compared, and what they cover goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.llm import golomb
from skyboard.llm.common import may_be_in, read, return_memory, staged, text_chunks

PERIOD, COVER = 7, (0, 1, 3)
#: Bits of the filter of repeated anchors, 32 MB; each owner of a hash range fills its own part.
ANCHOR_BITS = 28
#: Anchors that a task holds before it sends them.
HELD = 1_000_000
#: Bytes of text hashed at a time; the arrays for it take some fifty times as much.
CHUNK = 250_000
BASE = 0x9E3779B97F4A7C15
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(h: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of some texts: a hash of each, its text's number and its place there.

    A word's hash adds up its bytes, each times an unrelated odd number for
    its place in the word. Powers of one number would do for that too, but
    long words of a regular build could then collide.
    """

    factors = np.ones(0, np.uint64)

    def __init__(self, texts: list[str]) -> None:
        raw = [t.encode() for t in texts]
        data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
        blank = BLANK[data]
        edge = np.flatnonzero(np.diff(np.r_[True, blank].astype(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        sizes = ends - starts
        if len(sizes) and sizes.max() > len(Words.factors):
            Words.factors = _mix(np.arange(1, 2 * sizes.max() + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
        firsts = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
        values = (data[~blank].astype(np.uint64) + np.uint64(1)) * Words.factors[inside]
        sums = np.add.reduceat(values, firsts) if len(sizes) else values
        self.hashes = _mix(sums + sizes.astype(np.uint64))
        begins = np.cumsum([0, *(len(r) + 1 for r in raw)])
        self.text = np.searchsorted(begins, starts, "right") - 1
        self.first = np.searchsorted(self.text, np.arange(len(texts)))
        self.place = np.arange(len(starts)) - self.first[self.text] if len(starts) else starts

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words, and which lie in one text."""
        count = max(0, len(self.hashes) - size + 1)
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total = total * np.uint64(BASE) + self.hashes[k : k + count]
        return _mix(total), self.text[:count] == self.text[size - 1 : size - 1 + count]


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` and hashes of the anchors: windows of ``size`` words at cover positions."""
    hashes, good = words.windows(size)
    at = np.flatnonzero(good & np.isin(words.place[: len(hashes)] % PERIOD, COVER))
    return at, hashes[at]


def repeated_anchors(docs: DataFrame, size: int) -> np.ndarray:
    """A filter of all anchor hashes that occur more than once; ``docs`` has id and text.

    Tasks send sorted, Golomb-coded hashes to the owners of their ranges. Few
    hashes that occur once pass as well. The filter's size is fixed.
    """
    owner_bits = min(12, max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            rows = []
            for part, twice in ((values, False), (values[counts > 1], True)):
                owners = (part >> np.uint64(64 - owner_bits)).astype(np.int64)
                borders = np.flatnonzero(np.r_[True, np.diff(owners) > 0, True]) if len(part) else []
                rows += [(int(owners[a]), golomb.encode(part[a:b]), twice) for a, b in zip(borders[:-1], borders[1:], strict=True)]
            owner, coded, again = zip(*rows, strict=True) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(coded, pa.binary()), pa.array(again, pa.bool_())], ["owner", "coded", "twice"])

        for _, texts in text_chunks(batches, CHUNK):
            held.append(_anchors(Words(texts), size)[1] >> np.uint64(16) << np.uint64(16))
            if sum(map(len, held)) > HELD:
                yield flush()
        if held:
            yield flush()

    def answer(table: pa.Table) -> pa.Table:
        owner = table["owner"][0].as_py()
        found = np.sort(np.concatenate([golomb.decode(c) for c in table["coded"].to_pylist()]))
        found = found[1:][found[1:] == found[:-1]]
        bits = np.zeros(1 << (ANCHOR_BITS - owner_bits), np.uint8)
        bits[(found >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64) & (len(bits) - 1)] = 1
        return pa.table({"owner": [owner], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    parts = docs.select("id", "text").mapInArrow(send, "owner bigint, coded binary, twice boolean")
    out = np.zeros((1 << owner_bits, 1 << (ANCHOR_BITS - owner_bits - 3)), np.uint8)
    for owner, bits in parts.groupBy("owner").applyInArrow(answer, "owner bigint, bits binary").toLocalIterator():
        out[owner] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _grouped(hashes: np.ndarray, ids: np.ndarray, versions: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row per hash with its smallest id; ``same`` lists all windows where there are several.

    A passage that thousands of texts share so sends one row for each chunk
    of text, not one for each copy.
    """
    order = np.lexsort((ids, hashes))
    hashes, ids, versions, places = (x[order] for x in (hashes, ids, versions, places.astype(np.int32)))
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else order
    sizes = np.diff(np.r_[starts, len(hashes)])
    kept = np.repeat(sizes > 1, sizes)
    items = pa.StructArray.from_arrays([pa.array(x[kept]) for x in (ids, versions, places)], ["id", "version", "place"])
    ends = np.cumsum(np.r_[0, np.where(sizes > 1, sizes, 0)]).astype(np.int32)
    same = pa.ListArray.from_arrays(pa.array(ends, mask=np.r_[sizes == 1, False]), items)
    columns = [hashes[starts], ids[starts], versions[starts], places[starts]]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), same], ["hash", "id", "version", "place", "same"])


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(id, version, places): starts of the windows of ``window`` words that also start in a text with a smaller id.

    ``version`` tells different texts with one id apart.
    """
    size = window - PERIOD + 1
    shared = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches, CHUNK):
            ids, versions = (np.array([k[c] for k in keys], np.int64) for c in ("id", "version"))
            words = Words(texts)
            at, hashes = _anchors(words, size)
            bit = (hashes >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64)
            at = at[(shared.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
            whole, good = words.windows(window)
            near = np.zeros(len(words.hashes) + window, bool)
            for k in range(PERIOD):
                near[np.maximum(at - k, 0)] = True
            chosen = np.flatnonzero(good & near[: len(whole)])
            yield _grouped(whole[chosen].view(np.int64), ids[words.text[chosen]], versions[words.text[chosen]], words.place[chosen])

    start = "id bigint, version bigint, place int"
    found = docs.select(F.struct("id", "version").alias("key"), "text").mapInArrow(run, f"hash bigint, {start}, same array<struct<{start}>>")
    seen = found.groupBy("hash").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("same").alias("several"))
    first = seen.filter("most > least or several > 0").select("hash", "least")
    each = F.coalesce("same", F.array(F.struct("id", "version", "place")))
    again = found.join(first, "hash").select("least", F.explode(each).alias("start")).filter("start.id > least")
    return again.groupBy("start.id", "start.version").agg(F.collect_set("start.place").alias("places"))


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text without the words that an earlier document already has.

    A word goes if a window of ``window`` words that covers it also starts in
    a row with a smaller id; windows are judged on the texts as given. Words
    are runs without ASCII white space. Returns the id (an integer, not
    null), ``n_words``, ``n_removed`` and ``kept_text``: the remaining words
    joined by one space. Null texts have no words. Rows that repeat an id
    don't count as earlier than one another; each keeps its own text. Other columns are ignored; an
    empty table gives an empty one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    # Hashes of the texts would only take room in the shuffles where every id has one row.
    unique = rows.groupBy("id").count().filter("count > 1").isEmpty()
    rows = rows.withColumn("version", F.lit(0).cast("bigint") if unique else F.xxhash64("text"))
    windows = staged(repeated_windows(rows, window), "repeated-windows")
    flagged = may_be_in(spark, "id", windows)
    with_places = rows.filter(flagged).join(windows, ["id", "version"], "left").unionByName(
        rows.filter(~flagged).withColumn("places", F.lit(None).cast("array<int>"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few rows at a time: their words take several times the room of the texts.
        for batch in (b.slice(k, 250) for b in batches for k in range(0, b.num_rows, 250)):
            out = []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                words = (text or "").encode().split()
                total = len(words)
                if places.is_valid:
                    at = places.values.to_numpy()
                    change = np.zeros(total + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((total, total - len(words), b" ".join(words).decode()))
            columns = zip(*out, strict=True) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True))],
                ["id", "n_words", "n_removed", "kept_text"],
            )
        return_memory()

    done = with_places.select("id", "text", "places").mapInArrow(cut, "id bigint, n_words bigint, n_removed bigint, kept_text string")
    return done.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents after removing 13-word passages of earlier ones, each with a digest of what stays."""
    cleaned = remove_repeats(read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
