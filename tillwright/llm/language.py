"""Language identification for documents that may mix languages.

Each document is a mixture of languages. Hashed character trigrams give every word a likelihood under every learned
language; expectation-maximisation estimates the proportions, and a penalised likelihood chooses which languages the
document has at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.texts import blocks

BUCKETS = 1 << 16
#: Labelled documents that train one language at most, chosen by a hash of their text.
TRAINING_DOCUMENTS = 20_000
#: A further language has to raise the log-likelihood by this many times the logarithm of the number of words.
PENALTY = 3.0
ROUNDS = 12
UNDETERMINED = "und"

RESULT = "lang string, score double, share double, langs array<string>, shares array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """log_likelihood[language, bucket] of a trigram."""

    languages: list[str]
    log_likelihood: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram around each letter, where each word begins among them, and the first word of each text."""
    texts = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = codes * letter
    at = np.flatnonzero(letter)
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77) + codes[at + 1] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    buckets = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    words = np.flatnonzero(~letter[at - 1])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return buckets, words, np.concatenate([[0], np.searchsorted(at[words], ends, side="right")])


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn the languages of labelled rows (text, lang).

    Rows without text or language teach nothing. A language with more than `documents` rows is learned from about that
    many, so training costs the same for any corpus; rare languages use all they have.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    part = F.lit(0.0)
    for lang, size in sizes.items():
        part = F.when(F.col("lang") == lang, min(1.0, documents / size)).otherwise(part)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < part * (1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = np.zeros(BUCKETS, np.int64)
                for _, texts in blocks(rows["text"]):
                    total += np.bincount(_trigrams(texts)[0], minlength=BUCKETS)
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counts = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.full((len(languages), BUCKETS), 0.5)
    np.add.at(table, (np.searchsorted(languages, counts["lang"].to_numpy(str)), counts["bucket"].to_numpy(int)),
              counts["n"].to_numpy(float))
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def language_of(model: LanguageModel, spark) -> Callable[[Column | str], Column]:
    """A column function: text to (lang, score, share, langs, shares).

    lang has the largest share of the words; score is that share times the probability that this language, and no
    other, wrote the text. langs lists the chosen languages, largest share first. A null text, one without a letter
    and any text under an empty model are `und` with a score of 0. Ties go to the first language in text order.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def identify(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            yield pd.DataFrame([row for _, block in blocks(texts) for row in _identify(shared.value, block)],
                               columns=["lang", "score", "share", "langs", "shares"])

    return identify


def _identify(model: LanguageModel, texts: list[str]) -> list[tuple]:
    buckets, words, offsets = _trigrams(texts)
    sizes = np.diff(offsets)
    out: list[tuple] = [(UNDETERMINED, 0.0, 0.0, [], [])] * len(texts)
    full = np.flatnonzero(sizes)
    if not len(full) or not model.languages:
        return out
    scores = np.stack([np.add.reduceat(row[buckets], words) for row in model.log_likelihood], axis=1)
    best = scores.max(axis=1, keepdims=True)
    likely, firsts, sizes = np.exp(scores - best), offsets[full], sizes[full]
    alone = np.add.reduceat(scores - best, firsts, axis=0).astype(float)
    chosen, shares = _choose(likely, firsts, sizes, alone)
    posterior = np.exp(alone - alone.max(axis=1, keepdims=True))
    posterior /= posterior.sum(axis=1, keepdims=True)
    for k, i in enumerate(full):
        order = sorted(np.flatnonzero(chosen[k]), key=lambda j: -shares[k, j])
        top = order[0]
        sure = posterior[k, top] if len(order) == 1 else 1.0
        out[i] = (model.languages[top], float(min(1.0, shares[k, top] * sure)), float(min(1.0, shares[k, top])),
                  [model.languages[j] for j in order], [float(shares[k, j]) for j in order])
    return out


def _choose(likely: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which languages each text has, and their shares."""
    n, known = alone.shape
    rows = np.arange(n)
    chosen = np.zeros((n, known), bool)
    chosen[rows, alone.argmax(axis=1)] = True
    shares, fit = chosen.astype(float), alone.max(axis=1)
    price = PENALTY * np.log(sizes + 1.0)
    if known == 1:
        return chosen, shares
    mixed, upper = _mixture(likely, firsts, sizes, np.ones((n, known), bool))[::2]
    # No set of languages fits better than `upper`, so most texts are settled without trying a second language.
    open_ = np.flatnonzero(upper - fit > price)
    while len(open_):
        candidate = np.where(chosen[open_], -1.0, mixed[open_]).argmax(axis=1)
        wider = chosen[open_].copy()
        wider[np.arange(len(open_)), candidate] = True
        picked = np.concatenate([np.arange(firsts[i], firsts[i] + sizes[i]) for i in open_])
        begins = np.concatenate([[0], np.cumsum(sizes[open_])[:-1]])
        new_shares, new_fit, _ = _mixture(likely[picked], begins, sizes[open_], wider)
        better = new_fit - fit[open_] > price[open_]
        kept = open_[better]
        chosen[kept], shares[kept], fit[kept] = wider[better], new_shares[better], new_fit[better]
        open_ = kept[(~chosen[kept]).any(axis=1) & (upper[kept] - fit[kept] > price[kept])]
    return chosen, shares


def _mixture(likely: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Shares of the allowed languages by expectation-maximisation, their log-likelihood, and its upper bound: no
    shares reach more than the present value plus the words' number times the log of the largest mean ratio."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    likely = np.maximum(likely, 1e-30)
    for step in range(ROUNDS + 1):
        total = np.einsum("ij,ij->i", likely, np.repeat(shares, sizes, axis=0).astype(likely.dtype))
        total = np.maximum(total, 1e-30)
        ratio = np.stack([np.add.reduceat(likely[:, j] / total, firsts) for j in range(likely.shape[1])], axis=1) / sizes[:, None]
        if step < ROUNDS:
            shares = shares * ratio
            shares /= shares.sum(axis=1, keepdims=True)
    fit = np.add.reduceat(np.log(total), firsts).astype(float)
    return shares, fit, fit + sizes * np.log(np.maximum(1.0, np.where(allowed, ratio, 0).max(axis=1)))
