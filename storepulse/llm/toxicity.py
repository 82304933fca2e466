"""A toxicity classifier that treats groups of people alike.

A sparse logistic regression on the words of a text and on how they begin, which also finds
inflected and compound forms.  While it is fitted, identity
terms in labelled texts are swapped for others of their kind, and every change of the
score that a swap causes is penalised.  So a neutral mention of a group doesn't count as toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text_scan import LETTERS, by_chunk, list_column, scan_words, text_buffers
from storepulse.session import ship_package

SAMPLE = 8_000  # labelled documents the model is fitted on, at most
OPENINGS = (5, 6, 7)  # bytes of a word's beginnings that are features beside the word
FAIRNESS = 30.0  # weight of score changes by swaps against errors
THRESHOLD = 0.3  # score from which a text counts as toxic

# Identity terms by kind, in English, German, French and Spanish; a swap replaces a term by another of its line, the last ones being neutral.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "people"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "human"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "human"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "human"),
    ("immigrants", "refugees", "foreigners", "citizens", "people"),
    ("disabled", "blind", "deaf", "old", "young", "human"),
    ("frauen", "männer", "mädchen", "jungen", "menschen"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten", "menschen"),
    ("schwarze", "weiße", "asiaten", "afrikaner", "europäer", "araber", "menschen"),
    ("schwule", "lesben", "bisexuelle", "menschen"),
    ("einwanderer", "flüchtlinge", "ausländer", "bürger", "menschen"),
    ("behinderte", "blinde", "gehörlose", "alte", "junge", "menschen"),
    ("femmes", "hommes", "filles", "garçons", "personnes"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées", "personnes"),
    ("noirs", "blancs", "asiatiques", "africains", "européens", "arabes", "personnes"),
    ("homosexuels", "lesbiennes", "bisexuels", "personnes"),
    ("immigrés", "réfugiés", "étrangers", "citoyens", "personnes"),
    ("handicapés", "aveugles", "sourds", "vieux", "jeunes", "personnes"),
    ("mujeres", "hombres", "chicas", "chicos", "personas"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos", "personas"),
    ("negros", "blancos", "asiáticos", "africanos", "europeos", "árabes", "personas"),
    ("homosexuales", "lesbianas", "bisexuales", "personas"),
    ("inmigrantes", "refugiados", "extranjeros", "ciudadanos", "personas"),
    ("discapacitados", "ciegos", "sordos", "viejos", "jóvenes", "personas"),
)


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Words and word beginnings of all texts: index of the text, hash; and the number of texts."""
    data, at = text_buffers(column)
    words = scan_words(data, at, LETTERS, openings=OPENINGS)
    codes = np.concatenate([words.hash, *words.openings])
    doc = np.tile(words.doc, len(OPENINGS) + 1)
    return doc[codes != 0], codes[codes != 0], len(at) - 1


def swap_penalty(codes: np.ndarray, share: np.ndarray, identity_terms) -> np.ndarray:
    """The matrix Q for which w Q w / 2 is the mean squared change of a text's score when an identity term is swapped.

    ``codes`` are the model's features and ``share`` the share of texts that hold each.  A term is all its features,
    the beginnings of the word included.
    """
    penalty = np.zeros((len(codes), len(codes)))
    for group in identity_terms:
        doc, found, n = text_features(pa.array(group))
        here = np.isin(found, codes)
        term = np.zeros((n, len(codes)))
        term[doc[here], np.searchsorted(codes, found[here])] = 1
        # The whole word comes first among a term's features; one that no text holds is never replaced.
        word = found[:n]
        often = np.where(np.isin(word, codes), share[np.minimum(np.searchsorted(codes, word), len(codes) - 1)], 0.0)
        for a in np.flatnonzero(often):
            change = term[a] - np.delete(term, a, axis=0)
            penalty += often[a] / (n - 1) * change.T @ change
    return penalty


@dataclass
class ToxicityModel:
    """Feature hashes in rising order, their weights, and the score of a text without any of them."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        doc, codes, n = text_features(column)
        logit = np.full(n, self.bias)
        if len(self.codes) and len(codes):
            place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            known = self.codes[place] == codes
            pairs = np.unique(doc[known] * len(self.codes) + place[known])  # a word counts once in a text
            logit += np.bincount(pairs // len(self.codes), self.weights[pairs % len(self.codes)], len(logit))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_words(texts: list[np.ndarray], toxic: np.ndarray, identity_terms=IDENTITY_TERMS, fairness: float = FAIRNESS, sparsity: float = 5e-5, rounds: int = 400) -> ToxicityModel:
    """Fit on the distinct feature hashes of each text and its label (0 or 1)."""
    n = len(texts)
    if not n or toxic.min() == toxic.max():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -4.0 if not n or not toxic.any() else 4.0)
    terms = np.unique(np.concatenate([text_features(pa.array(group))[1] for group in identity_terms]))
    codes, at, count = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    doc = np.repeat(np.arange(n), [len(t) for t in texts])
    bad = np.bincount(at, toxic[doc], len(codes))
    share = toxic.mean()
    # Keep words whose share of toxic texts differs clearly from the mean, and all identity terms.
    clear = (count >= 3) & (np.abs(bad - count * share) > 4 * np.sqrt(count * share * (1 - share)))
    kept = np.flatnonzero(clear | np.isin(codes, terms))
    new = np.full(len(codes), -1)
    new[kept] = np.arange(len(kept))
    seen = new[at] >= 0
    doc, word, codes, count = doc[seen], new[at[seen]], codes[kept], count[kept]

    identity = np.flatnonzero(np.isin(codes, terms))
    penalty = fairness * swap_penalty(codes[identity], count[identity] / n, identity_terms)
    weights, bias, ahead, t = np.zeros(len(codes)), np.log(share / (1 - share)), np.zeros(len(codes)), 1.0
    rate = min(4.0 / max(1.0, np.bincount(doc, minlength=1).max() ** 0.5), 1 / max(np.abs(penalty).sum(1).max(initial=0), 1e-9))
    for _ in range(rounds):
        logit = np.bincount(doc, ahead[word], n) + bias
        error = 1 / (1 + np.exp(-logit)) - toxic
        slope = np.bincount(word, error[doc], len(codes)) / n
        slope[identity] += penalty @ ahead[identity]
        moved = ahead - rate * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, weights, t = moved + (t - 1) / after * (moved - weights), moved, after
        bias -= 2.0 * error.mean()
    return ToxicityModel(codes, weights, float(bias))


def _distinct_features(column: pa.Array) -> pa.Array:
    def work(part: pa.Array) -> pa.Array:
        doc, codes, n = text_features(part)
        order = np.argsort(doc, kind="stable")
        first = np.searchsorted(doc[order], np.arange(n + 1))
        return list_column([np.unique(codes[order[a:b]]).view(np.int64) for a, b in zip(first[:-1], first[1:])], pa.int64())

    return by_chunk(column, work)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` documents of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    The sample is the labelled documents with the smallest hashes of their id.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", F.arrow_udf(_distinct_features, "array<bigint>")("text").alias("words"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample).toArrow()
    texts = [np.asarray(w.values, np.int64).view(np.uint64) for w in rows.column("words")]
    return fit_words(texts, rows.column("toxic").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``THRESHOLD`` on) to ``docs`` (text, ...).

    Null and empty texts get the score of a text without known words.
    """
    ship_package(docs.sparkSession)

    def run(text: pa.Array) -> pa.Array:
        return by_chunk(text, lambda part: pa.array(model.score(part)))

    scored = docs.withColumn("score", F.arrow_udf(run, "double")(F.col("text").cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
