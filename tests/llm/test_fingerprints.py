"""Fingerprints of word shingles against exact set likeness, on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from skyboard.llm.fingerprints import BINS, fingerprint, fingerprint_text, likeness, shingle_hashes, with_fingerprints

SCHEMA = "a string, b string"


def _shingles(text, size=5):
    words = (text or "").split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))}


def _likeness(spark, pairs):
    table = spark.createDataFrame(pairs, SCHEMA)
    return [r[0] for r in table.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]


def test_likeness_is_near_the_exact_one(spark):
    rng = random.Random(4)
    pairs, exact = [], []
    for n in [1, 3, 6, 12, 40, 300, 3000] * 25:
        kept = rng.randrange(n + 1)
        one = [str(rng.random()) for _ in range(n)]
        other = one[:kept] + [str(rng.random()) for _ in range(n - kept)]
        pairs.append((" ".join(one), "\n ".join(other)))
        a, b = map(_shingles, pairs[-1])
        exact.append(len(a & b) / len(a | b))
    errors = [got - want for got, want in zip(_likeness(spark, pairs), exact, strict=True)]
    assert max(map(abs, errors)) < 0.2
    assert abs(sum(errors)) / len(errors) < 0.01  # no bias
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.05


def test_texts_without_words(spark):
    assert _likeness(spark, [(None, ""), ("", " \t\n"), ("a b", "a  b\n"), ("", "a"), ("é", "e")]) == [1, 1, 1, 0, 0]


def test_shingles_are_hashed_once_each(spark):
    text = "a b c d e a b c d e a"
    hashes = spark.createDataFrame([(text,), ("x y",)], "a string").select(shingle_hashes(F.col("a"), 5).alias("h")).collect()
    assert len(hashes[0].h) == 7 and len(set(hashes[0].h)) == 5 and len(hashes[1].h) == 1


def test_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "old"), (1, "a b", None), (None, None, "x")], "id int, text string, fingerprint string")
    out = with_fingerprints(docs)
    rows = out.select("id", fingerprint_text(F.col("fingerprint")).alias("f")).collect()
    assert out.columns == docs.columns and len(rows) == 3 and rows[0].f == rows[1].f != rows[2].f
    assert all(len(r.f) == BINS for r in rows)
    assert with_fingerprints(docs.limit(0)).collect() == []


def test_no_python_in_the_plan(spark):
    plan = with_fingerprints(spark.createDataFrame([("a b",)], "text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
