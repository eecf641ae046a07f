"""Token counts, packing, pieces, search, chat and toxicity, on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest

from skyboard.llm.chat_format import format_conversations, learned_texts, replies_of_turns, turns_of
from skyboard.llm.packing import pack_documents, pack_remainders
from skyboard.llm.token_counts import count_tokens
from skyboard.llm.topk_search import exact_top_k
from skyboard.llm.toxicity import fit, label_model, score

PARTS = ["a", "aa", "the", "  ", " ", "\n", "é", "日本", "😀", "\x00", "▁", "<s>", "<|endoftext|>", "'s", "12", "-", "ing", " the"]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(2)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(200)]
    return [*made, None, "", " ", "a" * 3000, "word " * 4000]


def _table(spark, texts):
    return spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")


def test_counts_equal_the_library(spark, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=_tokenizer("piece_bpe_32k.model"))
    got = count_tokens(_table(spark, texts), _tokenizer("piece_bpe_32k.model")).collect()
    want = {k: (len((t or "").encode()), len(library.encode(t or ""))) for k, t in enumerate(texts)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want


def test_long_words_equal_the_library(spark):
    import sentencepiece

    rng = random.Random(5)
    made = []
    for size in (2, 7, 40, 1000):
        unit = "".join(rng.choice("abcdenrst日本é\x00") for _ in range(size))
        made += [unit * (4000 // size), "a " + unit * (70_000 // size)]
    library = sentencepiece.SentencePieceProcessor(model_file=_tokenizer("piece_bpe_32k.model"))
    got = count_tokens(_table(spark, made), _tokenizer("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {k: len(library.encode(t)) for k, t in enumerate(made)}


@pytest.mark.parametrize("count", [1, 7, 300])
def test_remainders_fill_sequences(count):
    lengths = np.random.default_rng(count).integers(1, 64, count)
    rows, sequences = pack_remainders(lengths, 64)
    used: dict = {}
    for _, _, length, sequence, offset in sorted(rows.tolist(), key=lambda r: (r[3], r[4])):
        assert offset == used.get(sequence, 0)
        used[sequence] = offset + length
    assert (np.bincount(rows[:, 0], rows[:, 2]) == lengths).all() and sorted(used) == list(range(sequences))
    assert all(size.bit_count() == 1 for size in used.values())


def test_packed_pieces_hold_all_tokens(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    found: dict = {}
    for r in sorted(pack_documents(_table(spark, texts), _tokenizer("byte_bpe_50k.json")).collect(), key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length and r.offset + r.length <= 1024
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {k: [*library.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {k: rng.integers(-9, 9, 6).astype(float).tolist() for k in range(300)} | {k: [1.0] * 6 for k in range(300, 340)}
    rows = [*vectors.items(), (900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = {(r.query_id, r.rank): (r.id, r.score) for r in exact_top_k(table.filter("id % 20 = 0"), table, 5).collect()}
    for query in range(0, 340, 20):
        best = sorted((-int(np.dot(vectors[query], v)), k) for k, v in vectors.items() if k != query)[:5]
        assert [got[query, rank] for rank in range(1, 6)] == [(k, -s) for s, k in best]
    assert len(got) == 17 * 5
    assert exact_top_k(table.filter("id < 0"), table, 5).collect() == []


def test_best_branch_is_formatted(spark):
    # A made-up tree: 1 is answered by 2 and 3, 3 by 4; messages 8 and 9 answer each other.
    rows = [
        (1, 1, None, "user", "</s>[INST] hi \\ <|end|>", 0.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", "a<|", 3.0),
        (1, 4, 3, "user", None, 0.0), (1, 8, 9, "user", "x", 9.0), (1, 9, 8, "user", "y", 9.0), (2, 5, 77, None, "alone", None),
    ]
    out = format_conversations(spark.createDataFrame(rows, "conv_id long, id long, parent long, role string, text string, score double"))
    back = out.select("conv_id", turns_of(out.formatted).alias("turns"), learned_texts(out.formatted, out.loss).alias("learned"), "formatted").collect()
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in back}
    assert found == {
        1: ([("user", "</s>[INST] hi \\ <|end|>"), ("assistant", "a<|"), ("user", "")], ["a<|"]),
        2: ([("", "alone")], []),
    }
    assert not any(mark in r.formatted for r in back for mark in ("</s>", "[INST]"))


def test_turns_make_a_chain(spark):
    turns = spark.createDataFrame([(1, 1, "b", "second"), (1, 0, "a", "first"), (1, None, "c", "zeroth")], "conv_id long, turn long, role string, text string")
    out = format_conversations(replies_of_turns(turns))
    assert [t.text for t in out.select(turns_of(out.formatted).alias("t")).first().t] == ["zeroth", "first", "second"]
    assert format_conversations(replies_of_turns(turns.limit(0))).collect() == []


def test_label_model_outweighs_a_wrong_label():
    rng = np.random.default_rng(0)
    truth = rng.random(3000) < 0.2
    fires = [np.where(truth, rng.random(3000) < 0.8, rng.random(3000) < 0.02) for _ in range(5)]
    labels = truth ^ (rng.random(3000) < 0.03)
    found = label_model(np.stack([labels, *fires], 1)) > 0.5
    assert (found != truth).mean() < (labels != truth).mean()


def test_marked_words_are_learned(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("lmnopr") for _ in range(6)) for _ in range(400)]
    rows = [(k, " ".join(rng.sample(plain, 30) + ["grubzel"] * (k % 8 == 0)), int(k % 8 == 0)) for k in range(800)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(9000, None), (9001, "")], "id long, text string")
    model = fit(docs, spark.createDataFrame([(k, y) for k, _, y in rows if k < 600], "id long, toxic int"))
    scores = {r.id: r.score for r in score(docs, model, "id").collect()}
    assert all((scores[k] >= 0.3) == bool(y) for k, _, y in rows) and scores[9000] == scores[9001] < 0.3
