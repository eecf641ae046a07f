"""The whole preparation of a corpus on small documents made up for the test."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from skyboard.llm.common import read, staged


def _words(name, count):
    return " ".join(f"{name}{k}" for k in range(count))


def test_each_stage_does_its_part(spark, out_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.toxicity, "score", lambda docs, model: docs.selectExpr("doc_id", "if(text like 'vile%', 0.9, 0.0) as score"))
    passage = _words("shared", 60)
    texts = {
        1: _words("a", 300), 2: _words("a", 300).replace(" ", "  "), 3: _words("A", 300), 4: f"{_words('b', 40)} {passage}",
        5: f"{passage} {_words('c', 40)}", 6: "vile " + _words("d", 30), 7: _words("e", 50) + "\n", 8: None, 9: passage,
    }
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k == 6)) for k in texts], "doc_id long, quality long, toxic long").write.parquet(f"{out_dir}/labels.parquet")
    docs, kept = read(spark, out_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, out_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == set(texts) - {6}
    assert set(kept[1]) == set(kept[0]) - {2}
    assert set(kept[2]) == set(kept[1]) - {3}
    assert kept[3] == {**{k: texts[k] for k in (1, 4, 7, 8)}, 5: _words("c", 40)}
    assert all(r.n_chars == len(r.text or "") for r in docs.collect())
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    pieces = sorted(corpus_pipeline.STAGES[-1][1](spark, docs, out_dir).collect(), key=lambda r: (r.doc_id, r.start))
    for doc, text in kept[3].items():
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces if r.doc_id == doc]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
