"""Score texts for abuse by a lexicon that tolerates misspellings.

Terms come from a short stated list and from labelled texts, where beginnings
of words stand out that toxic texts share. A trie holds them all. A word is
looked up by running its Levenshtein automaton along the trie, so a term with
one wrong, missing or extra letter is still found. Around each find a window
of words tells abuse from quotation: words in quotation marks or after a
reporting verb count apart from words aimed at somebody. A logistic model over
these counts gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

INSULTS = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting",
    "imbecile", "dumbass", "asshole", "bastard", "bitch", "retard", "faggot", "whore", "slut", "fuck",
)
REPORTING = frozenset("said says wrote quote quoted called calls word term dit sagte dijo".split())
AIMED = frozenset("you your youre are du dein ihr tu ton vous eres tus".split())

_WORD = re.compile(r"[^\W\d_]+(?:[0-9@$!]+[^\W\d_]+)*")
_QUOTES = re.compile(r"[\"“”«»„]")
_WORDS_HELD = 500_000
_WINDOW = 5
_PRIOR = np.array([-4.0, 4.0, 0.5, 2.0, 0.0, 0.5])  # what each feature weighs before any label is seen


class Lexicon:
    """Terms in a trie: whole words, and stems that any ending may follow."""

    def __init__(self, words: tuple[str, ...], stems: tuple[str, ...] = (), least_fuzzy: int = 5) -> None:
        self.trie: dict = {}  # "" ends a word, " " a stem
        self.stems = frozenset(stems)
        self.stem_sizes = sorted({len(s) for s in stems})
        self.words = frozenset(words)
        for word in words:
            node = self.trie
            for letter in word:
                node = node.setdefault(letter, {})
            node[""] = word
        long_stems = [s for s in stems if len(s) >= least_fuzzy]
        for stem in long_stems:
            node = self.trie
            for letter in stem:
                node = node.setdefault(letter, {})
            node[" "] = stem
        self.stem_heads = frozenset(s[: len(s) // 2] for s in long_stems)
        self.stem_tails = frozenset((len(s) // 2, s[len(s) // 2 :]) for s in long_stems)
        self.stem_halves = sorted({(len(s) // 2, len(s) - len(s) // 2) for s in long_stems})
        # One edit leaves either the first or the second half of a term as it is.
        fuzzy = [w for w in words if len(w) >= least_fuzzy]
        self.heads = frozenset(w[: len(w) // 2] for w in fuzzy)
        self.tails = frozenset(w[len(w) // 2 :] for w in fuzzy)
        self.halves = sorted({len(h) for h in self.heads}), sorted({len(t) for t in self.tails})
        self.least_fuzzy = least_fuzzy
        self.sizes = frozenset(len(w) + d for w in fuzzy for d in (-1, 0, 1))

    def find(self, word: str) -> int:
        """2 for a term, 1 for a term with one edit, 0 for any other word.

        A stem is found at the beginning of a word, whatever follows.
        """
        if word in self.words or any(word[:n] in self.stems for n in self.stem_sizes):
            return 2
        for head, tail in self.stem_halves:
            if word[:head] in self.stem_heads or any((head, word[head + d : head + d + tail]) in self.stem_tails for d in (-1, 0, 1)):
                return int(self._within_one_edit(word))
        if len(word) not in self.sizes:
            return 0
        heads, tails = self.halves
        if any(word[:n] in self.heads for n in heads) or any(word[-n:] in self.tails for n in tails):
            return int(self._within_one_edit(word))
        return 0

    def _within_one_edit(self, word: str) -> bool:
        """Walk the trie with the states of the word's automaton: letters read, edits made."""
        paths = [(self.trie, frozenset({(0, 0), (1, 1)}))]
        while paths:
            node, states = paths.pop()
            term = node.get("")
            if term and len(term) >= self.least_fuzzy and any(len(word) - i + e <= 1 for i, e in states):
                return True
            if " " in node:
                return True
            for letter, below in node.items():
                if not letter:
                    continue
                after = set()
                for i, edits in states:
                    if i < len(word) and word[i] == letter:
                        after.add((i + 1, edits))
                        if not edits:
                            after.add((i + 2, 1))
                    if not edits:
                        after |= {(i, 1), (i + 1, 1)}
                after = {(i, e) for i, e in after if i <= len(word)}
                if after:
                    paths.append((below, frozenset(after)))
        return False


@dataclass
class Model:
    lexicon: Lexicon
    weights: np.ndarray = field(default_factory=_PRIOR.copy)
    held: dict[str, int] = field(default_factory=dict)

    def features(self, text: str | None) -> list[float]:
        """1, and logarithmic counts of terms: plain, quoted, misspelled, misspelled in quotes, aimed at somebody."""
        text = (text or "").lower()
        held = self.held
        if len(held) > _WORDS_HELD:
            held.clear()
        found = set()
        for word in set(_WORD.findall(text)):
            kind = held.get(word)
            if kind is None:
                kind = held[word] = self.lexicon.find(word)
            if kind:
                found.add(word)
        if not found:
            return [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
        counts = [0] * 5
        before: list[str] = []
        quotes, at = 0, 0
        words = list(_WORD.finditer(text))
        for number, match in enumerate(words):
            quotes += len(_QUOTES.findall(text, at, match.start()))
            if "\n" in text[at : match.start()]:
                quotes = 0  # a quotation that nobody closed ends with its line
            at = match.end()
            word = match[0]
            if word in found:
                around = {*before, *(m[0] for m in words[number + 1 : number + 1 + _WINDOW])}
                quoted = quotes % 2 == 1 or not REPORTING.isdisjoint(before)
                counts[(0 if held[word] == 2 else 2) + quoted] += 1
                counts[4] += not quoted and not AIMED.isdisjoint(around)
            before = [*before[1 - _WINDOW :], word]
        return [1.0, *map(math.log1p, counts)]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def fit_weights(features: np.ndarray, labels: np.ndarray, pull: float = 0.5) -> np.ndarray:
    """Logistic weights by Newton's method, pulled towards the prior where labels are few."""
    weights = _PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) + pull * (weights - _PRIOR)
        bend = (features * (p * (1 - p))[:, None]).T @ features + pull * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights - step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _with_model(model: Model, all_features: bool):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([model.features(t.as_py()) for t in batch.column(0)]).reshape(-1, len(_PRIOR))
            made = pa.array(features.tolist(), pa.list_(pa.float64())) if all_features else pa.array(model.scores(features))
            columns = [*batch.columns[1:], made]
            yield pa.RecordBatch.from_arrays(columns, [str(i) for i in range(len(columns))])

    return each


def learn(docs: DataFrame, labels: DataFrame, sample: int = 10_000, longest_stem: int = 40) -> Model:
    """Fit a model to documents (`doc_id`, `text`) whose `labels` say `toxic` 0 or 1.

    At most `sample` labelled documents are used, drawn by a hash of their id;
    the score itself covers every text. Labels of null or of documents that are
    not there are left out. Without labels the stated terms and prior weights
    stand alone. Learnt terms have 4 to `longest_stem` letters, room for any
    dictionary word; their number is limited by the sample alone.
    """
    drawn = (
        labels.where("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    totals = texts.groupBy().agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic, clean = totals[0], totals[1] - totals[0]
    stems: list[str] = []
    if toxic and clean:
        # Beginnings of words that many toxic texts share and clean ones hardly have.
        starts = (
            texts.select("toxic", F.explode(F.expr(r"array_distinct(split(lower(text), r'[^\p{L}]+'))")).alias("word"))
            .where("length(word) >= 4")
            .select("toxic", F.explode(F.expr(f"transform(sequence(4, least(length(word), {longest_stem})), n -> left(word, n))")).alias("stem"))
            .groupBy("stem")
            .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
            .where(f"bad >= greatest(4, {toxic} / 40) and bad / {toxic} > 30 * (n - bad + 0.2) / {clean}")
        )
        good = {r.stem for r in starts.collect()}
        stems = sorted(s for s in good if s[:-1] not in good)
    model = Model(Lexicon(INSULTS, tuple(stems)))
    if totals[1]:
        rows = texts.mapInArrow(_with_model(model, True), "toxic int, features array<double>").groupBy("toxic", "features").count().collect()
        features = np.repeat(np.array([r["features"] for r in rows]), [r["count"] for r in rows], axis=0)
        model.weights = fit_weights(features, np.repeat([r["toxic"] for r in rows], [r["count"] for r in rows]))
    return model


def with_toxicity(docs: DataFrame, model: Model, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """`docs` with one more column: the chance, from 0 to 1, that a text is toxic.

    All other columns and rows stay as they are. Null and empty texts get the
    score of a text without any term. The new column must not exist yet.
    """
    if name in docs.columns:
        raise ValueError(f"there is a column {name} already")
    kinds = StructType([*docs.schema, StructField(name, DoubleType())])
    return docs.select(F.col(text_col).alias("text to score"), *docs.columns).mapInArrow(_with_model(model, False), kinds)
