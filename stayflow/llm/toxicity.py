"""Scoring toxicity with a linear classifier taught by many weak voters.

Lexicon and pattern voters each fire on some texts. A generative model estimates how
often each fires on toxic and on clean texts and which of them repeat one another, and so
gives every labelled text a probability of being toxic that outweighs single wrong labels.
A logistic regression on words learns these probabilities and scores any text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.frames import bounded_sample, fold_of
from stayflow.llm.words import ALPHANUMERIC, hash_words, text_slices
from stayflow.sources.tables import read_table

#: The classifier learns from at most so many labelled texts, with so many words as features.
FIT_TEXTS, FEATURES, MINED_VOTERS = 6_000, 300, 40
#: What a lexicon word weighs before any example is seen.
PRIOR_WEIGHT = 2.5
#: Correlations of voters below this are taken for chance.
NOISE = 0.15

#: Abusive words by theme and language; each theme is one voter.
LEXICONS = {
    "stupidity": "idiot idiots moron morons imbecile stupid dumb retarded brainless",
    "contempt": "pathetic worthless loser losers clown scum trash garbage vermin filth",
    "disgust": "disgusting repulsive revolting sickening vile",
    "german": "idioten dumm dummkopf abschaum ekelhaft widerlich wertlos versager arschloch",
    "french": "idiote stupide imbécile crétin ordure dégoûtant minable connard salope",
    "spanish": "idiota estúpido imbécil basura asqueroso patético inútil cabrón puta",
}
PATTERNS = {
    "addressed": r"(?i)\b(?:you|you're|u) (?:are |r )?(?:an? |such |so )?(?:idiot|moron|loser|stupid|pathetic|worthless)",
    "threat": r"(?i)\b(?:kill|hurt|hang) (?:yourself|you|them all)\b|\bgo die\b",
    "dismissal": r"(?i)\bshut (?:the \w+ )?up\b|\b(?:i|we) (?:hate|despise) you\b",
    "shouting": r"(?:\b[A-Z]{4,}\b[ ,]*){4,}",
    "exclaiming": r"!{3,}",
}


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([hash_words(t, ALPHANUMERIC).hashes for t in text_slices(pa.array([text]))])


def _words_and_votes(column: pa.Array) -> pa.Array:
    lexicons = [set(words.split()) for words in LEXICONS.values()]
    patterns = [re.compile(p) for p in PATTERNS.values()]
    words = []
    for texts in text_slices(column):
        hashed = hash_words(texts, ALPHANUMERIC)
        words += [np.unique(w).view(np.int64) for w in np.split(hashed.hashes, hashed.bounds[1:-1])]
    votes = []
    for text in column.to_pylist():
        held = set(re.findall(r"\w+", (text or "").lower()))
        votes.append([not held.isdisjoint(x) for x in lexicons] + [bool(p.search(text or "")) for p in patterns])
    kind = [("words", pa.list_(pa.int64())), ("votes", pa.list_(pa.bool_()))]
    return pa.array([{"words": w, "votes": v} for w, v in zip(words, votes)], pa.struct(kind))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each text is toxic, given which voters fired and its label.

    The label is one more voter that may err. Voters that fire together more often than the two
    classes explain are taken to repeat each other, and their votes are weighed down.
    """
    votes = np.column_stack([votes, labels]).astype(float)
    belief = np.where(labels > 0, 0.95, 0.05)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        toxic, clean = belief.sum(), (1 - belief).sum()
        fires = np.stack([(1 - belief) @ votes + 0.1, belief @ votes + 0.1]) / (np.array([[clean], [toxic]]) + 1)
        expected = np.outer(1 - belief, fires[0]) + np.outer(belief, fires[1])
        odd = votes - expected
        spread = np.sqrt((odd**2).mean(axis=0)) + 1e-9
        shared = (odd.T @ odd) / len(votes) / np.outer(spread, spread)
        np.fill_diagonal(shared, 0)
        shared[-1] = 0  # the label isn't derived from the words that other voters look for
        shared[:, -1] = 0
        shared[shared < NOISE] = 0
        weight = 1 / (1 + shared.sum(axis=0))
        gain = np.log(fires[1] / fires[0]), np.log((1 - fires[1]) / (1 - fires[0]))
        odds = np.log((toxic + 1) / (clean + 1)) + votes @ (weight * gain[0]) + (1 - votes) @ (weight * gain[1])
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


@dataclass
class ToxicityModel:
    """Hashes of the words that matter in ascending order, their weights, and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float


def _regress(x: np.ndarray, y: np.ndarray, prior: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on probabilities by Newton's method; the last weight is the intercept.

    Weights are drawn towards ``prior``, which counts when there are few examples.
    """
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    prior = np.append(prior, 0.0)
    w = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * (w - prior)
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str, text: str, label: str) -> ToxicityModel:
    """Learn from at most ``FIT_TEXTS`` labelled texts, drawn by a hash of their id.

    Rows of ``labels`` without a label don't count. Without toxic and clean examples every text scores 0.
    """
    drawn = bounded_sample(labels.where(F.col(label).isNotNull()).select(id, label), id, FIT_TEXTS)
    fitted = docs.select(id, text).join(F.broadcast(drawn), id)
    rows = fitted.select(F.arrow_udf(_words_and_votes, "words array<long>, votes array<boolean>")(text).alias("f"), label)
    rows = rows.select("f.words", "f.votes", F.col(label).cast("double").alias("label")).toArrow()
    y = (rows["label"].to_numpy() > 0.5).astype(float)
    if len(np.unique(y)) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    words = rows["words"].combine_chunks()
    owners = np.repeat(np.arange(len(y)), np.diff(words.offsets.to_numpy()))
    known, codes = np.unique(words.flatten().to_numpy().view(np.uint64), return_inverse=True)

    def gains(belief: np.ndarray) -> np.ndarray:
        """How many standard errors each word's share of toxic texts is above (or below) the mean."""
        n = np.bincount(codes, minlength=len(known))
        mean = belief.mean()
        return (np.bincount(codes, belief[owners], len(known)) - n * mean) / np.sqrt(n * mean * (1 - mean) + 1)

    def presence(chosen: np.ndarray) -> np.ndarray:
        """One column per chosen word, 1 where a text holds it."""
        place = np.full(len(known), -1)
        place[chosen] = np.arange(len(chosen))
        held = place[codes] >= 0
        x = np.zeros((len(y), len(chosen)), np.float64)
        x[owners[held], place[codes[held]]] = 1
        return x

    # The words most tied to the labels vote too, beside the fixed lexicons and patterns.
    mined = np.argsort(-gains(y), kind="stable")[:MINED_VOTERS]
    fixed = np.array(rows["votes"].to_pylist(), bool)
    belief = posterior_labels(np.column_stack([fixed, presence(mined)]), y)
    strength = gains(belief)
    chosen = np.argsort(-np.abs(strength), kind="stable")[:FEATURES]
    chosen = np.sort(chosen[np.abs(strength[chosen]) > 4])
    abusive = np.unique(_hashes(" ".join(LEXICONS.values())))
    unseen = np.setdiff1d(abusive, known)
    chosen = np.union1d(chosen, np.flatnonzero(np.isin(known, abusive)))
    weights = _regress(presence(chosen), belief, np.where(np.isin(known[chosen], abusive), PRIOR_WEIGHT, 0.0))
    words = np.concatenate([known[chosen], unseen])
    order = np.argsort(words)
    values = np.concatenate([weights[:-1], np.full(len(unseen), PRIOR_WEIGHT)])
    return ToxicityModel(words[order], values[order], float(weights[-1]))


def toxicity_of(model: ToxicityModel, docs: DataFrame, text: str) -> Column:
    """Column of a text's probability of being toxic; null and empty texts get that of a text without known words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        model, scores = shared.value, []
        for texts in text_slices(column):
            odds = np.full(len(texts), model.intercept)
            if len(model.words):
                words = hash_words(texts, ALPHANUMERIC)
                at = np.searchsorted(model.words, words.hashes)
                at[at == len(model.words)] = 0
                held = model.words[at] == words.hashes
                # A word counts once per text.
                pairs = np.unique(words.owners()[held] * len(model.words) + at[held])
                odds += np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], len(texts))
            scores.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        return pa.array(np.concatenate(scores or [np.zeros(0)]))

    return F.arrow_udf(score, "double")(text)


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, told by their id, is held out of the fit."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold_of("doc_id", 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out), "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(model, docs, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
