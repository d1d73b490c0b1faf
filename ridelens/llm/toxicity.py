"""Toxicity scored by a weighted finite-state grammar over clauses.

Single words don't make a text toxic: it matters whether an insult is aimed at
somebody, denied or only reported. So small transducers run over each clause,
composed into one: the lexicon marks insults and threats, and the others
follow whether a target, a negation or a verb of reporting came before. A
match leaves with a kind, such as "insult, aimed" or "threat, reported".

The lexicon starts from a list of English words and learns the rest from
labelled documents, in any language: words and word beginnings that toxic
documents have far more often than others. What each kind of match weighs is
learned from the same documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.checkpoints import scratch_path
from ridelens.llm.quality import in_fold
from ridelens.llm.texts import text_pieces

#: English words to start from; others are learned.
INSULTS = ("idiot moron stupid dumb loser scum trash garbage worthless pathetic disgusting clown fool imbecile "
           "coward pig rat vermin filth freak creep jerk").split()
THREATS = "kill hurt destroy beat burn shoot stab smash hang punish die".split()

#: Words that steer the states, in English, German, French and Spanish.
TARGETS = ("you your yours he she they them him her his their "
           "du dich dir dein ihr euch er sie ihn tu toi vous vos il elle ils elles eux usted tú ti él ella ellos").split()
NEGATIONS = "not no never nobody isn aren wasn don doesn nicht kein keine nie ne pas jamais nunca jamás ningún".split()
REPORTS = ("said says called claims claimed wrote reported quoted sagte nannte schrieb meldete "
           "disait appelé écrit dijo llamó escribió").split()

#: Characters of a word beginning that may stand for all words that share it.
STEMS = (5, 6, 7, 8)

#: A clause ends here; states don't reach over it.
_CLAUSE = re.compile(r"[.;:!?\n]+")
_WORDS = re.compile(r"[^\W\d_]+")

#: What a match may be: insult, threat or learned word, times the states it came in.
PLAIN, AIMED, DENIED, REPORTED = range(4)
KINDS = 3 * 4


@dataclass(frozen=True)
class Grammar:
    """The composed transducer: a weight per lexicon entry and the words that steer it."""

    insults: dict[str, float]
    threats: dict[str, float]
    learned: dict[str, float]

    def entry(self, word: str) -> tuple[int, float] | None:
        """Which part of the lexicon a word matches, and with what weight; the longest beginning counts."""
        for part, words in enumerate((self.insults, self.threats, self.learned)):
            if word in words:
                return part, words[word]
        for size in reversed(STEMS):
            if len(word) > size and (weight := self.learned.get(word[:size] + "*")):
                return 2, weight
        return None

    def matches(self, text: str, known: dict[str, tuple[int, float] | None]) -> np.ndarray:
        """The summed weight of each kind of match, the best clause's sum, and the share of clauses with one."""
        out = np.zeros(KINDS + 2)
        clauses = hit = 0
        for clause in _CLAUSE.split(text.lower()):
            words = _WORDS.findall(clause)
            if not words:
                continue
            clauses += 1
            entries = [known[w] if w in known else known.setdefault(w, self.entry(w)) for w in words]
            if not any(entries):
                continue
            state, total = PLAIN, 0.0
            for word, found in zip(words, entries, strict=True):
                if word in _STEERS:
                    # Reported speech and negation hold for the rest of the clause; a target doesn't undo them.
                    state = max(state, _STEERS[word])
                elif found:
                    out[found[0] * 4 + state] += found[1]
                    total += found[1]
            out[KINDS] = max(out[KINDS], total)
            hit += total > 0
        out[KINDS + 1] = hit / clauses if clauses else 0
        return out


_STEERS = {w: s for words, s in ((TARGETS, AIMED), (NEGATIONS, DENIED), (REPORTS, REPORTED)) for w in words}


def learn_lexicon(documents: DataFrame, label: str, *, least_documents: int = 3, least_odds: float = 8.0,
                  most: int = 20_000) -> dict[str, float]:
    """Words, and word beginnings marked with ``*``, that toxic documents have far more often.

    ``documents`` has ``text`` and ``label``. An entry is in at least
    ``least_documents`` toxic documents, and its odds there are at least
    ``least_odds`` times those elsewhere. At most the ``most`` best are kept.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, value in zip(batch.column("text").to_pylist(), batch.column(label).to_pylist(), strict=True):
                words = set(_WORDS.findall((text or "").lower()))
                words |= {w[:size] + "*" for w in words for size in STEMS if len(w) > size}
                for word in words:
                    counts.setdefault(word, [0, 0])[value] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array([c[0] for c in counts.values()], pa.int64()),
                 pa.array([c[1] for c in counts.values()], pa.int64())], ["entry", "clean", "toxic"])

    totals = {row[label]: row["count"] for row in documents.groupBy(label).count().collect()}
    if not totals.get(0) or not totals.get(1):
        return {}
    counts = (documents.mapInArrow(entries, "entry string, clean long, toxic long")
              .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    odds = ((F.col("toxic") + 0.1) / totals[1]) / ((F.col("clean") + 0.5) / totals[0])
    best = (counts.where(F.col("toxic") >= least_documents).withColumn("odds", odds)
            .where(F.col("odds") >= least_odds)
            .orderBy(F.desc(F.log("odds") * F.sqrt("toxic")), "entry").limit(most).collect())
    return {row["entry"]: min(3.0, math.log(row["odds"]) / 2) for row in best}


def fit_logistic(features: np.ndarray, labels: np.ndarray, *, steps: int = 60, shrink: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, the constant last, by Newton's method; equal input gives equal weights."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], shrink)
    penalty[-1] = 1e-3
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - penalty * weights
        curve = (x.T * (chance * (1 - chance))) @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _matched(texts: DataFrame, grammar: Grammar, keep: str) -> DataFrame:
    """Each row's ``keep`` column and the compressed sums of its matches."""
    shared = texts.sparkSession.sparkContext.broadcast(grammar)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, float] | None] = {}
        for batch in batches:
            for piece in text_pieces(batch):
                if len(known) > 1_000_000:
                    known.clear()
                rows = np.array([shared.value.matches(t or "", known) for t in piece.column("text").to_pylist()])
                rows = np.log1p(rows)
                places = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [piece.column(keep), pa.ListArray.from_arrays(places, pa.array(rows.ravel()))], [keep, "matches"])

    kind = dict(texts.dtypes)[keep]
    return texts.select(keep, "text").mapInArrow(match, f"{keep} {kind}, matches array<double>")


def score_toxicity(documents: DataFrame, labels: DataFrame, *, threshold: float = 0.5,
                   training_documents: int = 20_000) -> DataFrame:
    """Score every document's toxicity by the grammar and what labelled documents show.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``toxic`` (0 or 1; rows with other values are ignored). Lexicon and
    weights are learned from at most ``training_documents`` labelled
    documents, none from the held-out fold: those with the smallest hash of
    their id. Half of them teach the lexicon and the other half the weights,
    so that the weights know how far the lexicon carries.

    Returns a row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1,
    higher is more toxic) and ``predicted``, 1 from ``threshold`` on. A null
    text counts as an empty one, which scores as a text without matches; equal
    texts have equal scores.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "toxicity")
    chosen = (labels.where(~in_fold() & F.col("toxic").isin(0, 1))
              .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(training_documents))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    (texts.join(chosen, F.col("doc_id") == F.col("labelled"))
     .select("doc_id", "text", "toxic", (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)) == 0).alias("half"))
     .write.parquet(path))
    training = spark.read.parquet(path)
    insults, threats = dict.fromkeys(INSULTS, 1.0), dict.fromkeys(THREATS, 0.5)

    features, values = [], []
    for half in (True, False):
        grammar = Grammar(insults, threats, learn_lexicon(training.where(F.col("half") == half), "toxic"))
        other = training.where(F.col("half") != half).withColumn("label", F.struct("doc_id", "toxic").cast("string"))
        rows = sorted(_matched(other, grammar, "label").collect())
        features += [row.matches for row in rows]
        values += [int(row.label.rstrip("}")[-1]) for row in rows]
    weights = fit_logistic(np.array(features).reshape(-1, KINDS + 2), np.array(values, float))

    grammar = Grammar(insults, threats, learn_lexicon(training, "toxic"))
    total = F.lit(float(weights[-1]))
    for place, weight in enumerate(weights[:-1].tolist()):
        total = total + F.col("matches")[place] * weight
    return (_matched(texts, grammar, "doc_id")
            .withColumn("score", 1 / (1 + F.exp(-total)))
            .select("doc_id", F.coalesce(in_fold(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
