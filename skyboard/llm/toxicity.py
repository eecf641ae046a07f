"""Score texts for toxicity from weak supervision.

Many voters each look for one thing: words of a lexicon, patterns of abuse,
or word beginnings that stand out in texts people marked. None is right
alone. A generative label model estimates how often each voter fires on
toxic and on clean texts and how far voters repeat one another, and gives
every text of the sample a probability of being toxic. A linear classifier
trained on these probabilities then scores all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyboard.llm.common import map_texts, only_possible, read, staged

#: Labelled texts that the model is fitted on, at most; chosen by a hash of their ids.
SAMPLE = 20_000
#: Word beginnings taken from marked texts, at most.
STEMS = 384

#: Words that insult, demean or threaten, by language and kind.
LEXICONS = {
    "insults_en": "idiot moron stupid loser scum trash worthless pathetic disgusting clown dumb imbecile fool jerk creep vermin",
    "profanity_en": "bastard bitch asshole fuck fucking shit crap bullshit motherfucker",
    "threats_en": "kill murder strangle die hurt",
    "insults_de": "idiot trottel dumm arschloch abschaum versager wertlos widerlich dummkopf",
    "insults_fr": "idiot imbécile connard salaud ordure minable dégoûtant raclure stupide",
    "insults_es": "idiota imbécil estúpido basura escoria inútil asqueroso payaso cabrón",
}

#: Patterns of abuse: an address followed by a slur-like outcry, shouting, letters set apart or masked.
PATTERNS = {
    "outcry": re.compile(r"!{3,}"),
    "shouting": re.compile(r"\b[A-Z]{4,} [A-Z]{3,} [A-Z]{3,}\b"),
    "masked": re.compile(r"\b[a-zA-Z][*@#$]{2,}[a-zA-Z]*"),
    "addressed": re.compile(r"\b(?:you|du|tu|eres|vous) (?:are |bist |es |êtes )?(?:a |an |ein |un |une )?(?:such |so )?(?:idiot|moron|loser|fool)", re.IGNORECASE),
}
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    """Word beginnings, and the weight of each voter's finding."""

    stems: list[str]
    weights: np.ndarray  # stems, lexicons, patterns, in this order
    bias: float


class Voters:
    """What each voter finds in a text."""

    def __init__(self, stems: list[str]) -> None:
        import ahocorasick

        self.finder = ahocorasick.Automaton()
        terms: dict[str, list[tuple[int, bool]]] = {}
        for number, stem in enumerate(stems):
            terms.setdefault(stem, []).append((number, False))
        for number, words in enumerate(LEXICONS.values(), len(stems)):
            for word in words.split():
                terms.setdefault(word, []).append((number, True))
        for term, uses in terms.items():
            self.finder.add_word(term, (len(term), uses))
        self.finder.make_automaton()
        self.patterns = list(enumerate(PATTERNS.values(), len(stems) + len(LEXICONS)))
        self.count = len(stems) + len(LEXICONS) + len(PATTERNS)

    def find(self, text: str) -> list[int]:
        """Numbers of the voters that find something: a stem at a word's start, a lexicon's whole word, a pattern."""
        low, found = text.lower(), set()
        for end, (size, uses) in self.finder.iter(low):
            start = end - size + 1
            if start and low[start - 1].isalpha():
                continue
            whole = end + 1 == len(low) or not low[end + 1].isalpha()
            found.update(number for number, exact in uses if whole or not exact)
        found.update(number for number, pattern in self.patterns if pattern.search(text))
        return sorted(found)


def choose_stems(docs: DataFrame, most: int = STEMS) -> list[str]:
    """Word beginnings of 4 to 10 letters that occur almost only in texts marked toxic, widest use first.

    ``docs`` has id, text and toxic. Of beginnings that continue one another and
    occur in as many texts, the longest is taken.
    """

    def parts(ids: list, texts: list[str]) -> dict[str, list]:
        rows = []
        for key, text in zip(ids, texts, strict=True):
            words = {w.lower() for w in WORD.findall(text)}
            rows += [(key, s) for s in {w[:k] for w in words for k in range(4, 11) if len(w) >= k}]
        return {"id": [r[0] for r in rows], "stem": [r[1] for r in rows]}

    def stems_of(some: DataFrame) -> DataFrame:
        # A text has many more word beginnings than words, so few texts are taken at a time.
        return map_texts(some, ["id", "text"], parts, "id bigint, stem string", max_bytes=100_000)

    marked = docs.filter("toxic = 1")
    seen = staged(stems_of(marked).groupBy("stem").agg(F.count("*").alias("hits")).filter("hits >= 3"), "stems")
    # Only what marked texts share is counted in the clean ones.
    clean = stems_of(docs.filter("toxic = 0"))
    misses = clean.groupBy("stem").agg(F.count("*").alias("misses"))
    sizes = docs.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    odds = F.col("hits") / int(sizes.get(1, 1)) / ((F.coalesce("misses", F.lit(0)) + 0.5) / int(sizes.get(0, 1) or 1))
    pure = F.col("hits") - 4 * F.coalesce("misses", F.lit(0))
    best = (
        seen.join(misses, "stem", "left").filter(odds >= 20)
        .orderBy(F.desc(pure), F.desc(F.length("stem")), "stem").limit(most * 20).toPandas()
    )
    chosen: dict[str, list] = {}
    for stem, *counts in best[["stem", "hits", "misses"]].fillna(0).itertuples(index=False):
        same = any(c == counts and (stem.startswith(s) or s.startswith(stem)) for s, c in chosen.items())
        if len(chosen) < most and not same:
            chosen[stem] = counts
    return list(chosen)


def label_model(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each row is toxic, from 0/1 ``votes`` by column; the first column is the most trusted.

    Expectation-maximisation over how often every voter fires on toxic and
    on clean rows. Voters that still agree once the label is known are
    correlated: each then counts for less, so that copies of one opinion
    don't add up.
    """
    votes = votes.astype(float)
    toxic = np.clip(0.9 * votes[:, 0] + 0.05, 0.05, 0.95)
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 1e-4, 1 - 1e-4)
        on_toxic = (toxic @ votes + 0.5) / (toxic.sum() + 1)
        on_clean = ((1 - toxic) @ votes + 0.5 * share) / ((1 - toxic).sum() + 1)
        rest = votes - np.outer(toxic, on_toxic) - np.outer(1 - toxic, on_clean)
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        shared = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, shared.sum(0))
        weight[0] = 1
        fires = (np.log(on_toxic) - np.log(on_clean)) * weight
        silent = (np.log1p(-on_toxic) - np.log1p(-on_clean)) * weight
        toxic = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + votes @ fires + (1 - votes) @ silent, -30, 30)))
    return toxic


def linear_classifier(found: np.ndarray, toxic: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as labels, by Newton's method."""
    x = np.c_[found.astype(float), np.ones(len(found))]
    w, penalty = np.zeros(x.shape[1]), np.r_[np.full(found.shape[1], ridge), 1e-3]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), x.T @ (toxic - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on the texts of ``docs`` (id, text) that ``labels`` (id, toxic 0 or 1) covers, ``sample`` of them at most."""
    chosen = staged(
        labels.filter("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(sample), "toxicity-labels"
    )
    marked = staged(only_possible(docs.select("id", "text"), "id", chosen).join(chosen, "id"), "toxicity-sample")
    stems = choose_stems(marked)
    voters = Voters(stems)
    state: dict = {}

    def vote(ids: list, texts: list[str]) -> dict[str, list]:
        if not state:
            state["find"] = Voters(stems).find
        return {"id": ids, "found": [state["find"](t) for t in texts]}

    found = map_texts(marked, ["id", "text"], vote, "id bigint, found array<int>").join(chosen, "id").toPandas()
    votes = np.zeros((len(found), voters.count + 1), np.int8)
    votes[:, 0] = found["toxic"]
    for row, numbers in zip(votes, found["found"], strict=True):
        row[np.asarray(numbers, int) + 1] = 1
    if not len(votes):
        return Model(stems, np.ones(voters.count), -3.0)
    weights, bias = linear_classifier(votes[:, 1:], label_model(votes))
    return Model(stems, weights, bias)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, from 0 (clean) to 1 (toxic), of every row's whole text.

    Null and empty texts get the score of a text in which no voter finds
    anything. Repeated rows are all scored; other columns are ignored; an
    empty table gives an empty one.
    """
    state: dict = {}

    def run(ids: list, texts: list[str]) -> dict[str, list]:
        if not state:
            state["find"] = Voters(model.stems).find
        sums = np.array([model.weights[state["find"](t)].sum() for t in texts]) + model.bias
        return {id_col: ids, "score": 1 / (1 + np.exp(-np.clip(sums, -30, 30)))}

    return map_texts(docs, [id_col, text_col], run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def held_out(id_col: str):
    """Whether a row is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").filter(~held_out("doc_id")).select(F.col("doc_id").alias("id"), "toxic")
    model = fit(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
