"""Count the tokens of texts under a SentencePiece BPE model.

Words recur, so each Python worker counts a word once. New words are encoded
together: their symbols lie in one ragged array, and every round merges the
lowest-ranked pair of each word at once until no word has a pair left. What
survives is the word's token count.

A long word would take many rounds, so it is merged as overlapping parts, all
at once. Whether two neighbouring tokens stay apart depends on these two
alone: where two parts have one token in common, the tokens of the first up
to there and those of the second from there on are the tokens of the whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.llm.common import WordCache, map_texts, read

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Parts of a long word merged together.
PARTS = 2000


class PairMerger:
    """The merges of a SentencePiece BPE model, as arrays.

    A pair of symbols may merge when their joined text is a piece; a piece
    with a higher score merges first, the leftmost on a tie. A character
    that no piece covers counts one token per UTF-8 byte if the model falls
    back to bytes, else one.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        norm, train = spec.normalizer_spec, spec.trainer_spec
        kinds = proto.ModelProto.SentencePiece
        if train.model_type != proto.TrainerSpec.BPE or norm.precompiled_charsmap or norm.remove_extra_whitespaces:
            raise ValueError("only BPE models that leave texts as they are can be counted")
        if any(p.type == kinds.USER_DEFINED for p in spec.pieces) or train.treat_whitespace_as_suffix:
            raise ValueError("models with user-defined symbols or trailing word marks are not supported")
        scores = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.prefix = norm.add_dummy_prefix
        self.longest = max(map(len, scores))
        #: Whether no piece reaches over the start of a word, so that words can be counted on their own.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in scores)
        symbols = {s: k for k, s in enumerate(dict.fromkeys([*scores, *(c for p in scores for c in p)]))}
        levels = {s: k for k, s in enumerate(sorted(set(scores.values()), reverse=True))}
        merges = sorted(
            (symbols[p[:k]] * len(symbols) + symbols[p[k:]], levels[scores[p]], symbols[p])
            for p in scores for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols
        )
        self.size = len(symbols)
        self.keys, self.ranks, self.made = (np.array(c, np.int64) for c in zip(*merges, strict=True))
        # Merging everywhere at once is safe unless what a merge makes could merge earlier than the rest.
        rank_of = np.full(self.size, -1)
        rank_of[self.made] = self.ranks
        self.once = np.bincount(rank_of[np.unique(self.made)], minlength=len(levels)) > 1
        for part in (self.keys // self.size, self.keys % self.size):
            self.once[rank_of[part[self.ranks <= rank_of[part]]]] = True
        #: Symbol of each code point; those without one stand behind the others, by their UTF-8 length.
        self.chars = np.full(0x110000, self.size + 4)
        for length, end in ((3, 0x10000), (2, 0x800), (1, 0x80)):
            self.chars[:end] = self.size + length
        for c, k in symbols.items():
            if len(c) == 1:
                self.chars[ord(c)] = k
        self.plain = np.zeros(self.size + 5, np.int64)  # tokens of a symbol that never merged
        for s, k in symbols.items():
            self.plain[k] = 1 if s in scores or not train.byte_fallback else len(s.encode())
        self.plain[self.size + 1 :] = [1, 2, 3, 4] if train.byte_fallback else 1

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = (self.keys[at] == key) & (left < self.size) & (right < self.size)
        return np.where(hit, self.ranks[at], NO_PAIR), self.made[at]

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The symbols left of each word: the word's number, the symbol's first character there, and the symbol."""
        sizes = np.array([len(w) for w in words], np.int64)
        sym = self.chars[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), sizes)
        begin = np.arange(len(sym)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left = [(word[:0], begin[:0], sym[:0])]
        rank, made = np.full(len(sym), NO_PAIR), np.zeros(len(sym), np.int64)
        if len(sym):
            rank[:-1], made[:-1] = self._rank(sym[:-1], sym[1:])
            rank[:-1][word[1:] != word[:-1]] = NO_PAIR
        while len(sym):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(sym)])
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            if (done := best == NO_PAIR).any():
                left.append((word[done], begin[done], sym[done]))
                sym, word, begin, rank, made, best = (x[~done] for x in (sym, word, begin, rank, made, best))
                if not len(sym):
                    break
            at = np.flatnonzero(rank == best)
            # Of overlapping pairs every other one merges; of some merges only the word's first.
            fresh = np.r_[True, (np.diff(at) > 1) | (np.diff(word[at]) > 0)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            first = np.r_[True, np.diff(word[at]) > 0]
            at = at[np.where(self.once[best[at]], first, (np.arange(len(at)) - run) % 2 == 0)]
            sym[at] = made[at]
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            now = np.cumsum(keep)[at] - 1
            sym, word, begin, rank, made = (x[keep] for x in (sym, word, begin, rank, made))
            changed = np.zeros(len(sym), bool)
            changed[now] = changed[np.maximum(now, 1) - 1] = True
            touched = np.flatnonzero(changed)
            rank[touched] = NO_PAIR
            touched = touched[touched < len(sym) - 1]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched], made[touched] = self._rank(sym[touched], sym[touched + 1])
        word, begin, sym = (np.concatenate(c) for c in zip(*left, strict=True))
        order = np.argsort(word, kind="stable")
        return word[order], begin[order], sym[order]

    def _count_long(self, word: str, part: int) -> int:
        """Tokens of a word from parts of ``part`` characters, a third of which the next part has too."""
        overlap = part // 3
        places = range(0, max(1, len(word) - overlap), part - overlap)
        total, before = 0, None
        for k in range(0, len(places), PARTS):
            some = places[k : k + PARTS]
            owner, begin, sym = self._merge([word[s : s + part] for s in some])
            ends = np.searchsorted(owner, np.arange(len(some) + 1))
            for s, a, b in zip(some, ends[:-1], ends[1:], strict=True):
                tokens, own = begin[a:b] + s, self.plain[sym[a:b]]
                spans = tokens * (part + 1) + np.diff(np.r_[tokens, min(s + part, len(word))])
                if before:
                    common = np.intersect1d(before[0], spans, assume_unique=True)
                    if not len(common):
                        return self._count_long(word, 4 * part)
                    total += before[1][before[0] < common[0]].sum()
                    own, spans = own[spans >= common[0]], spans[spans >= common[0]]
                before = spans, own
        return int(total + before[1].sum())

    def count(self, words: list[str]) -> list[int]:
        """Tokens of each word, which holds its word marks."""
        part = 9 * self.longest
        word, _, sym = self._merge([w if len(w) <= part else "" for w in words])
        out = np.bincount(word, self.plain[sym], len(words)).astype(np.int64).tolist()
        return [n if len(w) <= part else self._count_long(w, part) for n, w in zip(out, words, strict=True)]


def _split(text: str) -> list[str]:
    """Words of a text, each without the one space before it; further spaces stay at its start."""
    text = text.replace(SPACE, " ")
    if text[:1] != " " and "  " not in text and text[-1:] != " ":
        return text.split(" ")
    return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    Counts equal the SentencePiece library's, without begin and end tokens.
    Null and empty texts have no bytes and no tokens; repeated rows and ids
    are kept; other columns are neither read nor returned; an empty table
    gives an empty one. The model (about half a megabyte, whatever the
    corpus) travels with the tasks.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    state: dict = {}

    def count(ids: list, texts: list[str]) -> dict[str, list]:
        if not state:
            state.update(merger=PairMerger(model), cache=WordCache())
        merger, cache = state["merger"], state["cache"]
        if merger.by_word and merger.prefix:
            lists = [_split(t) if t else [] for t in texts]
        else:
            lists = [[t] if t else [] for t in texts]
        lead = SPACE if merger.prefix else ""
        cache.learn(lists, lambda new: merger.count([lead + w.replace(" ", SPACE) for w in new]))
        return {
            id_col: ids,
            "n_bytes": [len(t.encode()) for t in texts],
            "n_tokens": [sum(map(cache.__getitem__, words)) for words in lists],
        }

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, [id_col, text_col], count, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read(spark, tables_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
