"""Pack tokenised documents into training sequences of a fixed window.

A document fills as many whole windows as it can; its remainder shares a
window with others. Short combinations of remainder lengths that fill a
window exactly are listed, non-negative least squares finds how often to
repeat each so that together they use up the histogram of lengths, and the
rounded repeats are carried out. What is left over is packed greedily,
cutting a piece where a window would stay short. The very last tokens of a
block go into sequences whose lengths are powers of two, which trainers take
without padding.

Each task packs the documents of its own partition, some thousands at a
time, so packing needs no shuffle and its memory doesn't grow with the corpus.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.llm.common import read, text_chunks

#: Remainders packed together; more fit better but take more memory (about 2 KB each).
BLOCK_DOCS = 16_384


def combinations(counts: np.ndarray) -> np.ndarray:
    """Pairs and triples of lengths present in ``counts`` that add up to the window, 0 for no third."""
    window = len(counts)
    there = np.flatnonzero(counts)
    first = np.repeat(there, len(there))
    second = np.tile(there, len(there))
    third = window - first - second
    good = (first >= second) & (second >= third) & (third >= 0)
    first, second, third = first[good], second[good], third[good]
    good = (third == 0) | (counts[third] > 0)
    return np.stack([first[good], second[good], third[good]], 1)


def repeats(combos: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that lengths are used as counted.

    Multiplicative updates keep every repeat count at or above zero.
    """
    wanted = np.where(np.arange(len(counts)) > 0, counts, 0).astype(float)
    pull = wanted[combos].sum(1)
    x = np.full(len(combos), wanted.sum() / max(1, 2 * len(combos)))
    for _ in range(rounds):
        used = np.bincount(combos.ravel(), np.repeat(x, 3), len(counts))
        used[0] = 0
        x *= pull / np.maximum(used[combos].sum(1), 1e-9)
    return x


def pack_remainders(lengths: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Rows (item, start, length, sequence, offset) that hold every token of every item once; the sequences used.

    Lengths lie between 1 and ``window`` - 1. All sequences are full or have a power of two as length.
    """
    counts = np.bincount(lengths, minlength=window)
    by_length = np.argsort(lengths, kind="stable")
    end = np.cumsum(counts)  # items of one length are taken from the end of their run
    left = counts.tolist()
    rows, sequences = [np.empty((0, 5), np.int64)], 0
    combos = combinations(counts)
    x = repeats(combos, counts)
    order = np.argsort(-x, kind="stable")
    for (a, b, c), times in zip(combos[order].tolist(), np.ceil(x[order]).astype(int).tolist(), strict=True):
        if not (left[a] and left[b] and (left[c] or not c)):
            continue
        parts = [a, b, c] if c else [a, b]
        times = min(times, *(left[p] // parts.count(p) for p in parts))
        offset = 0
        for p in parts if times else ():
            at = end[p] - counts[p] + left[p]
            items = by_length[at - times : at]
            left[p] -= times
            rows.append(np.stack(np.broadcast_arrays(items, 0, p, sequences + np.arange(times), offset), 1))
            offset += p
        sequences += times
    rest = [(p, int(i), 0) for p in range(1, window) for i in by_length[end[p] - counts[p] :][: left[p]]]
    greedy, more = _pack_greedily(rest, window, sequences)
    return np.concatenate([*rows, np.array(greedy, np.int64).reshape(-1, 5)]), more


def _pack_greedily(rest: list[tuple[int, int, int]], window: int, sequence: int) -> tuple[list, int]:
    """Fill windows with the longest (length, item, start) that fits, or a cut one; ``rest`` is sorted."""
    rows: list[tuple] = []
    while rest:
        free, held = window, []
        while free and rest:
            at = bisect_right(rest, (free, float("inf"))) - 1
            length, item, start = rest.pop(at if at >= 0 else 0)
            if length > free:
                insort(rest, (length - free, item, start + free))
                length = free
            held.append((item, start, length))
            free -= length
        sizes = [window] if not free else [1 << k for k in reversed(range(window.bit_length())) if (window - free) >> k & 1]
        offset = 0
        for item, start, length in held:
            while length:
                part = min(length, sizes[0] - offset)
                rows.append((item, start, part, sequence, offset))
                start, length, offset = start + part, length - part, offset + part
                if offset == sizes[0]:
                    sizes, sequence, offset = sizes[1:], sequence + 1, 0
    return rows, sequence


def byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Byte strings by token id of a plain byte-level BPE whose ids follow its merges, else None."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
        and not split.get("add_prefix_space") and not spec.get("normalizer") and not model.get("ignore_merges")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )
    if not plain:
        return None
    # Byte-level vocabularies write printable bytes as themselves and the others from code point 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    ids = [model["vocab"][a + b] for a, b in merges]
    special = {t["content"] for t in spec["added_tokens"]}
    if ids != sorted(ids) or any(model["vocab"][c] >= ids[0] for c in byte_of):
        return None
    return {bytes(map(byte_of.__getitem__, t)): k for t, k in model["vocab"].items() if t not in special}


class TokenIds:
    """Token ids of whole texts by a ``tokenizers`` file, as little-endian unsigned 32-bit bytes.

    ``tiktoken`` reads plain byte-level vocabularies too and gives the same
    ids in a fraction of the time; the ``tokenizers`` library does the rest.
    """

    #: How byte-level BPE vocabularies cut a text before they merge.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, spec: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        self.fast = None
        if ranks := byte_ranks(parts):
            special = {t["content"]: t["id"] for t in parts["added_tokens"]}
            self.fast = tiktoken.Encoding("spec", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        if self.fast and not LONG_SPACE(text):
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


#: Finds runs of white space long enough to exhaust the backtracking of tiktoken's pattern.
LONG_SPACE = re.compile(r"\s{10000}").search


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text", block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Pieces of documents laid into sequences of at most ``window`` tokens.

    Returns one row per piece: the document's id, ``start`` (its tokens
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit
    token ids), ``doc_tokens`` (with the closing ``end_id``), ``sequence_id``
    and ``offset`` in the sequence. Every token of every row lies in exactly
    one piece. Null and empty texts are one ``end_id``; repeated rows are
    packed as often as they occur; an empty table gives no pieces; other
    columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint"
    )
    end = np.array([end_id], "<u4").tobytes()
    state: dict = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not state:
            state["tokens"] = TokenIds(spec)
        encode = state["tokens"].encode
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple] = []  # (id, start, ids of the remainder, tokens of the document)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            laid, used = pack_remainders(np.array([len(h[2]) // 4 for h in held]), window)
            rows = []
            for item, start, length, number, offset in laid.tolist():
                doc, before, ids, total = held[item]
                rows.append((doc, before + start, length, ids[4 * start : 4 * (start + length)], total, sequence + number, offset))
            sequence += used
            held.clear()
            return batch(rows)

        id_type = None
        for ids, texts in text_chunks(_typed(batches, types := [])):
            id_type = types[0]
            rows = []
            for doc, text in zip(ids, texts, strict=True):
                encoded = encode(text) + end
                total = len(encoded) // 4
                whole = total // window * window
                for at in range(0, whole, window):
                    rows.append((doc, at, window, encoded[4 * at : 4 * (at + window)], total, sequence, 0))
                    sequence += 1
                if whole < total:
                    held.append((doc, whole, encoded[4 * whole :], total))
            yield batch(rows)
            if len(held) >= block_docs:
                yield flush()
        if held:
            yield flush()

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _typed(batches: Iterator[pa.RecordBatch], types: list) -> Iterator[pa.RecordBatch]:
    for b in batches:
        types[:] = [b.schema.field(0).type]
        yield b


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read(spark, tables_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
