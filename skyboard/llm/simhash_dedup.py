"""Group documents whose SimHash fingerprints differ in a few bits.

Two fingerprints within distance d meet half-way: each sends out every
variant of itself within d // 2 flipped bits, and equal variants come
together in the shuffle. For an odd d one difference is left over; it is
absorbed by leaving out one of four blocks of bits in turn. Pairs that meet
are compared bit by bit, and links join into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.llm.common import map_texts, read, staged
from skyboard.llm.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """SimHash over word shingles, signed: a bit is set if more than half the shingle hashes have it.

    Words are runs without ASCII white space, A-Z lower-cased. A shorter text
    is one shingle, and a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(0, len(words) - shingle)]]
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :], strict=True)], "<u8")
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def ball(distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per variant: the bits kept, the bits flipped, and a mark in the bits left out."""
    blocks = [sum(1 << b for b in range(k, k + BITS // 4)) for k in range(0, BITS, BITS // 4)] if distance % 2 else [0]
    rows = []
    for number, out in enumerate(blocks):
        kept = [b for b in range(BITS) if not out >> b & 1]
        mark = (number << number * (BITS // 4)) & out
        for size in range(distance // 2 + 1):
            rows += [((1 << BITS) - 1 - out, sum(1 << b for b in flips), mark) for flips in combinations(kept, size)]
    return tuple(np.array(c, np.uint64) for c in zip(*rows, strict=True))


def _variants(prints: DataFrame, distance: int) -> DataFrame:
    keep, flip, mark = ball(distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), max(1, 500_000 // len(keep))):
                part = values[at : at + max(1, 500_000 // len(keep)), None]
                keys = ((part & keep) ^ flip) | mark
                yield pa.RecordBatch.from_pydict({"key": keys.ravel().view(np.int64), "print": np.repeat(part.ravel(), len(keep)).view(np.int64)})

    return prints.select("print").mapInArrow(run, "key bigint, print bigint")


def links_within(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between different fingerprints of equal key; ``keys`` are sorted.

    Of more than 64 fingerprints under one key, those of a spanning forest
    are returned: they connect the same fingerprints as all links would.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    found = [(np.empty(0, np.uint64),) * 2]
    size = np.repeat(sizes, sizes)
    small = np.flatnonzero((size > 1) & (size <= 64))
    for step in range(1, 64):
        small = small[small + step < len(keys)]
        small = small[keys[small + step] == keys[small]]
        if not len(small):
            break
        near = small[np.bitwise_count(prints[small] ^ prints[small + step]) <= distance]
        found.append((prints[near], prints[near + step]))
    for start, count in zip(starts[sizes > 64], sizes[sizes > 64], strict=True):
        rest = np.unique(prints[start : start + count])
        reached: list = []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            found.append((np.full(near.sum(), at), rest[near]))
            reached += list(rest[near])
            rest = rest[~near]
    a, b = (np.concatenate(c) for c in zip(*found, strict=True))
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[a != b], axis=0)
    return pairs[:, 0], pairs[:, 1]


def print_links(prints: DataFrame, distance: int) -> DataFrame:
    """(``a``, ``b``): links that connect all fingerprints within ``distance`` bits of each other; ``prints`` are distinct."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy().view(np.uint64)]
            if len(keys) and (cut := np.searchsorted(keys, keys[-1])):  # the last key may go on in the next batch
                a, b = links_within(keys[:cut], prints[:cut], distance)
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})
                keys, prints = keys[cut:], prints[cut:]
        if len(keys):
            a, b = links_within(keys, prints, distance)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    met = _variants(prints, distance).repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(run, "a bigint, b bigint").distinct()


def near_groups(
    docs: DataFrame, shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's fingerprint and component of fingerprints linked at up to ``distance`` differing bits.

    Returns its id (an integer, not null), ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id that can be reached over links,
    its own included. Null texts and texts without words have fingerprint
    zero, linked like any other. Repeated rows are all returned; other
    columns are ignored; an empty table gives an empty one.
    """

    def compute(ids: list, texts: list[str]) -> dict[str, list]:
        return {"id": ids, "print": [fingerprint(t, shingle) for t in texts]}

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = staged(map_texts(rows, ["id", "text"], compute, "id bigint, print bigint"), "prints")
    classes = staged(prints.groupBy("print").agg(F.min("id").alias("first")), "print-classes")
    one, other = (classes.select(F.col("print").alias(c), F.col("first").alias(n)) for c, n in (("a", "u"), ("b", "v")))
    links = print_links(classes, distance).join(one, "a").join(other, "b").select("u", "v")
    roots = connected_components(links)
    named = classes.join(roots, classes["first"] == roots["node"], "left").select("print", F.coalesce("root", "first").alias("component_id"))
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents by 3-word shingles, linked at up to 3 differing bits."""
    return near_groups(read(spark, tables_dir, "documents"), shingle=3, distance=3)
