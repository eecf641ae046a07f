"""Draws of documents like a target, against a plain version, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyboard.llm.target_sampling import documents_like_benchmark, draw_like_target, kth_key

SCHEMA = "doc_id long, text string, rank string, score int"


def plain_draw(docs, target, percent, longest, buckets, min_words, seed):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    source, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    out, able = {}, []
    for key, text in docs:
        n_words, found = features(text)
        weight = sum(
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets))))
            for b in found
        )
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [len(found), weight, score, None]
        if n_words >= min_words:
            able.append((-score, key))
    for rank, (_, key) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        out[key][3] = rank
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (2, 35), (1, 100), (1, 0)])
def test_equals_plain_draw(spark, longest, percent):
    rng = random.Random(longest)
    parts = ["Apple", "pear", "Ärger", "ß", "x1", "-", "\x00", "日本", "the", "\n", "__"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(150)]
    docs = list(enumerate([*texts, None, "", " ", "pear " * 5000, *texts[:20]]))
    target = ["apple pear apple", None, "日本 x1 " * 9]
    settings = {"percent": percent, "longest": longest, "buckets": 50, "min_words": 20, "seed": 7}
    table = spark.createDataFrame([(k, t, "x", 1) for k, t in docs], SCHEMA).repartition(5)
    got = draw_like_target(table, spark.createDataFrame([(t,) for t in target], "text string"), **settings).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_draw(docs, target, **settings) and len(got) == len(docs)


def test_repeated_and_missing_ids(spark):
    rows = [(5, "one two three", "x", 1)] * 40 + [(None, "one two", "x", 1)] * 20
    target = spark.createDataFrame([], "text string")
    got = draw_like_target(spark.createDataFrame(rows, SCHEMA), target, percent=50, min_words=2).collect()
    assert sorted(r.rank for r in got if r.rank) == list(range(1, 31)) and len(got) == 60
    assert all(r.rank is None and r.score is None for r in got if r.doc_id is None)
    assert draw_like_target(spark.createDataFrame([], SCHEMA), target).collect() == []


def test_quickselect_finds_every_place(spark):
    rows = spark.range(300).select(F.struct((F.col("id") % 3).alias("a"), F.col("id").alias("b")).alias("key"))
    order = sorted((k % 3, k) for k in range(300))
    for k in (1, 2, 150, 299, 300):
        assert tuple(kth_key(rows, k, pivots=4)) == order[k - 1]
    assert kth_key(rows, 301) is None and kth_key(rows, 0) is None


def test_every_document_is_returned(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in documents_like_benchmark(spark, sf001).collect()}
    assert got == plain_draw([tuple(r) for r in docs], target, 10, 1, 10000, 20, 2024)
