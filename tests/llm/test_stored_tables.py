"""The corpus jobs over stored tables, compared with plain versions that look at every pair or window."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from skyboard.llm import exact_dedup, packing, simhash_dedup, substring_dedup, suffix_dedup, topk_search, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(folder) -> dict:
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return {i: t or "" for i, t in zip(*(c.to_pylist() for c in table.columns), strict=True)}


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def _rows(df, *columns) -> list:
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_equal_texts(spark, folder, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t)].append(i)
    want = sorted((i, min(g), len(g), i == min(g), _sha(t)) for t, g in groups.items() for i in g)
    assert _rows(exact_dedup.exact_document_groups(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def test_passages_of_earlier_documents(spark, folder, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    want = []
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        want.append((i, len(w), len(gone), _sha(" ".join(x for k, x in enumerate(w) if k not in gone))))
    assert _rows(substring_dedup.documents_without_repeats(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(want)


def test_recurring_byte_strings(spark, folder, texts):
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(hash(b[k : k + 200]) for b in data.values() for k in range(len(b) - 199))
    want = []
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[hash(b[k : k + 200])] > 1:
                gone[k : k + 200] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.append((i, len(b), int(gone.sum()), spans, _sha(np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes())))
    found = suffix_dedup.documents_without_recurring(spark, folder)
    assert _rows(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want)


def _fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(1 << b for b in range(64) if 2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) > len(hashes))


def test_groups_of_near_copies(spark, folder, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= least < root[a]
            root[a] = least
    want = sorted((i, f"{p:016x}", root[i]) for i, p in prints.items())
    assert _rows(simhash_dedup.near_document_groups(spark, folder), "doc_id", "fingerprint", "component_id") == want


def test_packed_pieces(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    rows = packing.packed_documents(spark, folder).collect()
    ends = dict.fromkeys(ids, 0)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : ends[r.doc_id]].tobytes())
    assert ends == {i: len(x) for i, x in ids.items()}
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024


def test_nearest_vectors(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet", columns=["vec_id", "embedding"])
    good = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in zip(*(c.to_pylist() for c in table.columns), strict=True)
            if v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    want = []
    for q, x in good:
        if q % 50 == 0:
            best = sorted((-int(x @ v), i) for i, v in good if i != q)[:5]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert _rows(topk_search.nearest_vectors(spark, folder), "query_id", "rank", "vec_id", "score") == sorted(want)


def test_toxicity_of_every_document(spark, folder, texts):
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
