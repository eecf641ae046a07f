"""Deduplication against brute force, on small texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from skyboard.llm import golomb
from skyboard.llm.components import connected_components
from skyboard.llm.deep_shallow import common_prefixes, sort_suffixes
from skyboard.llm.exact_dedup import exact_groups
from skyboard.llm.simhash_dedup import near_groups, print_links
from skyboard.llm.substring_dedup import remove_repeats
from skyboard.llm.suffix_dedup import remove_recurring

RANDOM = random.Random(11)
SCHEMA = "doc_id long, text string, id long, hash string"


def _texts() -> list[tuple]:
    def word():
        return "".join(RANDOM.choice("abcde") for _ in range(RANDOM.randrange(1, 7)))

    passages = [" ".join(word() for _ in range(RANDOM.choice([12, 13, 14, 40, 90]))) for _ in range(10)]
    texts = [
        "  ".join(RANDOM.choice([passages[RANDOM.randrange(10)], " ".join(word() for _ in range(RANDOM.randrange(30)))]) for _ in range(RANDOM.randrange(5)))
        for _ in range(150)
    ]
    texts += [*texts[:20], *(t.replace(" ", "\t\n") for t in texts[20:30]), None, "", " ", "=" * 900, "ab" * 300, "é" * 250, "a b " * 3000]
    return [(k * 3 - 60, t, 1, "x") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return _texts()


def test_golomb_round_trip():
    for values in ([], [0], [7, 7, 2**64 - 1], list(range(50)), np.random.default_rng(0).integers(0, 2**64, 999, np.uint64)):
        values = np.sort(np.array(values, np.uint64))
        assert (golomb.decode(golomb.encode(values)) == values).all()


def test_exact_groups(spark, rows):
    norm = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t, *_ in rows}
    size, first = Counter(norm.values()), {}
    for k in sorted(norm):
        first.setdefault(norm[k], k)
    got = exact_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {(k, first[t], size[t], first[t] == k, hashlib.sha256(t.encode()).hexdigest()) for k, t in norm.items()}
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_links_find_every_near_pair(spark):
    base = [RANDOM.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << p for p in RANDOM.sample(range(64), RANDOM.randrange(5))) for b in base for _ in range(6)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    got = {frozenset((a % 2**64, b % 2**64)) for a, b in print_links(spark.createDataFrame([(p,) for p in signed], "print long"), 3).collect()}
    assert got == {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 3}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(300, 340)] + [(5, 5)]
    got = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert got == {k: 100 for k in range(101, 161)} | {k: 7 for k in range(300, 340)}


def test_fingerprints_and_groups(spark, rows):
    def wanted(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return format(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)), "016x")

    got = near_groups(spark.createDataFrame(rows, SCHEMA), shingle=3, distance=3).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {k: wanted(t) for k, t, *_ in rows}
    same: dict = {}
    for r in got:
        same.setdefault(r.fingerprint, set()).add(r.component_id)
    assert all(len(c) == 1 for c in same.values())


def test_words_of_earlier_passages_go(spark, rows):
    seen: set = set()
    want = {}
    for k, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(13)}
        seen |= set(windows)
        want[k] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_texts_with_one_id_lose_their_own_words(spark):
    passage = " ".join(f"p{k}" for k in range(13))
    rows = [(1, passage), (2, f"a b c {passage} d"), (2, " ".join(f"q{k}" for k in range(20))), (2, "short")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept_text) for r in got) == sorted([rows[0], (2, "a b c d"), *rows[2:]])


def test_long_words_of_regular_build_differ(spark):
    # Made up so that sums of powers modulo 2**64 are equal for both words.
    word = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    opening = " ".join(f"w{k}" for k in range(12))
    rows = [(1, f"{opening} {word}"), (2, f"{opening} {word.translate({97: 98, 98: 97})}"), (3, f"{opening} {word}")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {1: 0, 2: 0, 3: 13}


def test_suffix_order_and_prefixes():
    rng = np.random.default_rng(3)
    rows = np.repeat(rng.integers(97, 99, (200, 40)).astype(np.uint8), 2, 0)
    rows[:, :20] = 97
    groups = rng.integers(0, 3, len(rows))
    order = sort_suffixes(groups, rows, shallow=8)
    keys = [(groups[k], rows[k].tobytes()) for k in order]
    assert keys == sorted(keys)
    shared = common_prefixes(rows[order])
    assert all(rows[a][:n].tobytes() == rows[b][:n].tobytes() for a, b, n in zip(order, order[1:], shared[1:], strict=False))


@pytest.mark.parametrize("together", [50_000, 5])
def test_bytes_of_recurring_strings_go(spark, rows, together):
    raw = {k: (t or "").encode() for k, t, *_ in rows}
    count = Counter(r[i : i + 200] for r in raw.values() for i in range(len(r) - 199))
    want = {}
    for k, r in raw.items():
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - 199):
            if count[r[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        want[k] = (len(r), int(gone.sum()), runs, np.frombuffer(r, np.uint8)[~gone[:-1]].tobytes())
    got = remove_recurring(spark.createDataFrame(rows, SCHEMA), together=together).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in got} == want


@pytest.mark.parametrize("operator", [exact_groups, remove_repeats, remove_recurring, lambda d: near_groups(d, 3, 3)])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
