"""Toxicity of texts, from abusive terms that are also found when they are misspelled.

The terms are learned: words, and beginnings of words with many endings, that occur in toxic
texts far more often than in others.  They form a trie.  A Levenshtein automaton runs over it: its states are
the trie nodes that a word can have reached so far with few enough edits, so one walk
along the word compares it with the whole lexicon.  Whether a text is abusive depends on the
surroundings of the terms found: a term counts little inside quotation marks, and it takes more
than one within a window of words to condemn a text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.llm.common import WIDE_ROWS, saved

#: At most this many labelled texts of each class are used to learn the terms.
TOXIC_SAMPLE, CLEAN_SAMPLE = 4_000, 16_000

#: At most this many terms are kept, those with the most evidence first.
LEXICON_SIZE = 5_000

#: Share of a term's uses that must be beyond what its use in clean texts explains, and the uses it needs: this
#: many, and this share of the toxic texts.
LEAST_PURITY, LEAST_USES, LEAST_SHARE = 0.8, 3, 0.01

#: Chance that a text is abusive that one term adds: for terms used hardly anywhere else, and for those that clean texts use as well.
PURE_TERM, MIXED_TERM = 0.65, 0.42

#: Letters of the shortest beginning that may stand for all its endings, and the endings it needs.
STEM_LETTERS, STEM_ENDINGS = 3, 5

#: Factors for each edit and for a quoted term, and the words on each side that count together.
EDITED, QUOTED, WINDOW = 0.6, 0.25, 150

#: Words whose verdict a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

_WORD = re.compile(r"[^\W_]+")
_QUOTE = re.compile(r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|«[^»\n]{1,400}»|„[^“”\n]{1,400}[“”]')


@dataclass(frozen=True)
class Lexicon:
    """Abusive words and beginnings of words with their weights, and harmless words that are spelled much like them."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()


def allowed_edits(term: str) -> int:
    """Edits within which a word still counts as ``term``."""
    return (len(term) >= 5) + (len(term) >= 9)


class LexiconAutomaton(dict):
    """Weight of each word against a lexicon, worked out on first use; 0 for words that match nothing."""

    def __init__(self, lexicon: Lexicon):
        super().__init__(dict.fromkeys(lexicon.harmless, 0.0))
        # Node 0 is the root.  `reach` is the most edits that any term below a node allows.
        self.children: list[dict[str, int]] = [{}]
        self.reach, self.ends, self.stems = [0], {}, {}
        for term, weight in lexicon.words.items():
            self.ends[self._add(term, allowed_edits(term))] = (weight, allowed_edits(term))
        for stem, weight in lexicon.stems.items():
            self.stems[self._add(stem, 0)] = weight
        self.steps: list[dict[str, int]] = []
        self.states: dict[tuple, int] = {}
        self.members: list[tuple] = []
        self.start = self._state({0: 0})

    def _add(self, term: str, edits: int) -> int:
        node = 0
        self.reach[0] = max(self.reach[0], edits)
        for char in term:
            if char not in self.children[node]:
                self.children[node][char] = len(self.children)
                self.children.append({})
                self.reach.append(0)
            node = self.children[node][char]
            self.reach[node] = max(self.reach[node], edits)
        return node

    def _state(self, found: dict[int, int]) -> int:
        """Number of the state with these nodes and their edits, and what skipping letters of a term adds."""
        open_nodes = list(found)
        while open_nodes:
            node = open_nodes.pop()
            for child in self.children[node].values():
                if found[node] + 1 <= self.reach[child] and found[node] + 1 < found.get(child, 99):
                    found[child] = found[node] + 1
                    open_nodes.append(child)
        key = tuple(sorted(found.items()))
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, char: str) -> int:
        found: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.reach[node] and edits < found.get(node, 99):
                found[node] = edits

        for node, edits in self.members[state]:
            reach(node, edits + 1)  # a letter too many
            for other, child in self.children[node].items():
                reach(child, edits + (other != char))
        following = self.steps[state][char] = self._state(found)
        return following

    def __missing__(self, word: str) -> float:
        state, best = self.start, 0.0
        for char in word:
            following = self.steps[state].get(char)
            state = self._step(state, char) if following is None else following
            if not self.members[state]:
                break
            for node, edits in self.members[state] if self.stems else ():
                if not edits and node in self.stems:
                    best = max(best, self.stems[node])
        for node, edits in self.members[state]:
            weight, allowed = self.ends.get(node, (0.0, -1))
            if edits <= allowed:
                best = max(best, weight * EDITED**edits)
        self[word] = best
        return best


def toxicity_score(text: str, weights: LexiconAutomaton) -> float:
    """Between 0 and 1; the highest score of any window of words in the text."""
    lowered = text.lower()
    if not any(map(weights.__getitem__, set(_WORD.findall(lowered)))):
        return 0.0
    quotes = [match.span() for match in _QUOTE.finditer(lowered)]
    places, doubts = [], []
    for place, match in enumerate(_WORD.finditer(lowered)):
        if weight := weights[match[0]]:
            quoted = any(start < match.start() < stop for start, stop in quotes)
            places.append(place)
            doubts.append(np.log1p(-weight * (QUOTED if quoted else 1.0)))
    at, total = np.array(places), np.concatenate([[0.0], np.cumsum(doubts)])
    around = total[np.searchsorted(at, at + WINDOW, "right")] - total[np.searchsorted(at, at - WINDOW)]
    return float(1 - np.exp(around.min()))


def _uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first use of each word in a text: the word and the word before it."""
    for batch in batches:
        found = set()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = _WORD.findall(text.lower())
            first = dict(zip(reversed(words), reversed(["", *words[:-1]])))
            found.update((word, before, toxic) for word, before in first.items() if not word.isdigit())
        yield pd.DataFrame(list(found), columns=["word", "before", "toxic"])


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Abusive terms of ``labelled`` (``text``, ``toxic`` 1 or 0; rows with nulls are ignored).

    A text has one use of each of its words.  Uses are told apart by the word before them, so that copies of a text count once.  A word's purity is the
    share of its uses in toxic texts that is beyond chance, given its uses in clean ones with a margin for small numbers.
    Without toxic or clean texts the lexicon is empty.
    """
    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    uses = rows.mapInPandas(_uses, "word string, before string, toxic int").distinct()
    toxic, clean = (F.coalesce(F.sum(F.when(F.col("toxic") == value, 1)), F.lit(0)) for value in (1, 0))
    counts = saved(uses.groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean")), "toxicity", WIDE_ROWS)
    total, texts = counts.agg(F.sum("toxic"), F.sum("clean")).first(), rows.where("toxic = 1").count()
    if not total[0] or not total[1]:
        return Lexicon()
    scale = total[1] / total[0]
    lengths = F.sequence(F.lit(STEM_LETTERS), F.length("word"))
    beginnings = (
        counts.where(F.length("word") >= STEM_LETTERS)
        .select("*", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("endings"))
        .where(F.col("endings") >= STEM_ENDINGS)
    )
    found = counts.select("word", "toxic", "clean", F.lit(0).alias("endings")).union(beginnings)
    pure = found.where(F.col("toxic") >= max(LEAST_USES, LEAST_SHARE * texts)).where(
        1 - (F.col("clean") + 3) / (F.col("toxic") * scale) >= LEAST_PURITY
    )
    best = pure.orderBy(F.desc("toxic"), "word", "endings").limit(LEXICON_SIZE).collect()
    weight = {(row.word, row.endings > 0): MIXED_TERM if 200 * row.clean > scale * row.toxic else PURE_TERM for row in best}
    # A beginning needs many endings in use, not one word and its rare relatives.  Of nested ones, that with the
    # most evidence, and of equals the longest, stands for the others.
    single = {row.word: row.toxic for row in best if not row.endings}
    evidence = {
        row.word: row.toxic * math.log(scale * row.toxic / (row.clean + 3))
        for row in best
        if row.endings and 2 * max([0, *(uses for word, uses in single.items() if word.startswith(row.word))]) < row.toxic
    }
    stems: dict[str, float] = {}
    for stem in sorted(evidence, key=lambda stem: (-evidence[stem], -len(stem), stem)):
        if not any(stem.startswith(other) or other.startswith(stem) for other in stems):
            stems[stem] = weight[stem, True]
    words = {word: value for (word, stem), value in weight.items() if not stem and not word.startswith(tuple(stems))}
    lexicon = Lexicon(words, stems)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = LexiconAutomaton(lexicon)
        for batch in batches:
            yield batch[[word not in words and not word.startswith(tuple(stems)) and weights[word] > 0 for word in batch["word"]]]

    harmless = counts.where("clean > 0").select("word").mapInPandas(near, "word string")
    # All of them: they are some of the words of the labelled texts, of which there is a bounded number.
    return Lexicon(words, stems, frozenset(row.word for row in harmless.collect()))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of a bounded sample of the labelled documents, picked by a hash of ``doc_id``."""
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    toxic = marked.where("_toxic = 1").orderBy(*order).limit(TOXIC_SAMPLE)
    clean = marked.where("_toxic = 0").orderBy(*order).limit(CLEAN_SAMPLE)
    # No more rows than the two limits allow, a few hundred KB.
    picked = F.broadcast(toxic.union(clean).withColumnRenamed("doc_id", "_id"))
    return docs.select("doc_id", "text").join(picked, F.col("doc_id") == F.col("_id")).select("text", F.col("_toxic").alias("toxic"))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with a column ``score``, from 0 to 1, higher for texts that are likelier toxic.

    Null and empty texts score 0.  A column ``score`` of ``docs`` is replaced; the others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = LexiconAutomaton(shared.value)
        for texts in batches:
            if len(weights) > REMEMBERED_WORDS + len(shared.value.harmless):
                weights = LexiconAutomaton(shared.value)
            yield pd.Series([toxicity_score(text or "", weights) for text in texts], dtype="float64")

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("score", F.pandas_udf(run, "double")("text"))
