"""A hidden Markov language model over whole texts.

Latent states emit symbols: each frequent word is one, the others share a symbol with the words that end alike. Within
such a class, words are drawn by their corpus counts. Baum-Welch statistics are summed over Spark partitions; the
scaled forward recursion gives the exact likelihood of a whole text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.texts import blocks
from tillwright.session import checkpoint_root

STATES = 8
#: A word is frequent if it makes up at least one in so many training tokens, so there are no more frequent words.
FREQUENT = 500_000
CLASSES = 1024
#: Rounds of training at most, each over all training documents. Training ends when a round has improved their
#: log-likelihood by less than this part.
ROUNDS, TOLERANCE = 13, 1e-3
#: Distinct words that a task counts before it hands them on.
COUNTED = 300_000
#: Symbols whose texts advance together in training.
TOGETHER = 500_000


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split()


class Symbols(dict):
    """Word (bytes) to symbol: 0 ends a text, then frequent words, then classes of words with the same last bytes."""

    def __init__(self, frequent: list[bytes]):
        super().__init__((w, i + 1) for i, w in enumerate(frequent))
        self.first_class = len(frequent) + 1
        self.size = self.first_class + CLASSES

    def __missing__(self, word: bytes) -> int:
        return self.first_class + zlib.crc32(word[-3:]) % CLASSES

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@dataclass
class States:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # [symbol, state]
    fit: float = 0.0  # Of expected counts: log-likelihood of the texts under the model that counted.


def _by_time(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, each followed by 0, ordered by their place in the text; how many texts reach each place;
    the order of the texts, longest first; and where each place begins."""
    sizes = np.array([len(t) + 1 for t in texts])
    order = np.argsort(-sizes, kind="stable")
    alive = np.bincount(sizes)[::-1].cumsum()[::-1][1:]
    begins = np.concatenate([[0], np.cumsum(alive)])
    out = np.zeros(begins[-1], np.int32)
    for rank, i in enumerate(order):
        out[begins[:len(texts[i])] + rank] = texts[i]
    return out, alive, order, begins


def log_likelihood(model: States, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log of the probability of each text's symbols and its end, by the scaled forward recursion."""
    symbols, alive, order, begins = _by_time(texts)
    total, ones = np.zeros(len(texts)), np.ones(len(model.start))
    state = np.broadcast_to(model.start, (len(texts), len(model.start)))
    for t, n in enumerate(alive):
        state = (state[:n] @ model.moves if t else state[:n]) * model.emits[symbols[begins[t]:begins[t] + n]]
        scale = state @ ones
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


def expected_counts(model: States, texts: list[np.ndarray]) -> States:
    """Expected starts, moves and emissions of the texts: the E step of Baum-Welch, in single precision with sums in
    double. Both passes work in place on one row for each symbol."""
    symbols, alive, _, begins = _by_time(texts)
    k = len(model.start)
    start, moves, emits = (x.astype(np.float32) for x in (model.start, model.moves, model.emits))
    seen, forward = emits[symbols], np.empty((len(symbols), k), np.float32)
    scales, ones = np.empty((len(symbols), 1), np.float32), np.ones((k, 1), np.float32)
    state = np.broadcast_to(start, (len(texts), k))
    for t, n in enumerate(alive):
        here = slice(begins[t], begins[t] + n)
        state = np.multiply(state[:n] @ moves if t else state[:n], seen[here], out=forward[here])
        state /= np.matmul(state, ones, out=scales[here])
    seen /= scales
    sums, back, later = np.zeros((k, k)), np.ascontiguousarray(moves.T), seen[:0]
    for t in range(len(alive) - 1, -1, -1):
        # Texts that go on at the next place stand first; for the others nothing follows.
        onward, ahead = slice(begins[t], begins[t] + len(later)), later @ back
        forward[onward] *= ahead
        seen[onward] *= ahead
        later = seen[begins[t]:begins[t] + alive[t]]
        if t:
            sums += forward[begins[t - 1]:begins[t - 1] + alive[t]].T @ later
    counts = np.zeros(len(emits) * k)
    for first in range(0, len(symbols), TOGETHER):
        part = slice(first, first + TOGETHER)
        cells = symbols[part].astype(np.int64)[:, None] * k + np.arange(k)
        counts += np.bincount(cells.ravel(), forward[part].ravel(), len(counts))
    return States(forward[:alive[0]].sum(axis=0, dtype=float), sums * model.moves, counts.reshape(-1, k), float(np.log(scales.astype(float)).sum()))


def converged(before: float, now: float) -> bool:
    """Whether a round of training has brought less than `TOLERANCE`."""
    return now - before < TOLERANCE * abs(now)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = Counter()
    for batch in batches:
        for _, texts in blocks(batch["text"]):
            counts.update(words_of("\n".join(texts)))
            if len(counts) > COUNTED:
                yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})


def _encoded(docs: DataFrame, symbols: Symbols) -> DataFrame:
    """(doc_id, training, copy, symbols, rare) for docs (doc_id, training, text); copy is a hash of the text, rare has the
    words that share symbols. Texts of about the same length stand together."""
    words = docs.sparkSession.sparkContext.broadcast(list(symbols))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(words.value)
        for batch in batches:
            texts = [words_of(t) for t in batch["text"].to_pylist()]
            order = np.argsort([len(words) for words in texts], kind="stable")
            found = [symbols.of(texts[i]) for i in order]
            rare = [[texts[i][at] for at in np.flatnonzero(f >= symbols.first_class)] for i, f in zip(order, found, strict=True)]
            yield pa.RecordBatch.from_arrays([
                *(batch[c].take(pa.array(order)) for c in ("doc_id", "training", "copy")),
                _lists(np.concatenate([np.empty(0, np.int32), *found]), found, pa.int32()),
                _lists([w for words in rare for w in words], rare, pa.binary())], ["doc_id", "training", "copy", "symbols", "rare"])

    return docs.select("doc_id", "training", F.xxhash64("text").alias("copy"), "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, training boolean, copy long, symbols array<int>, rare array<binary>")


def _lists(values: np.ndarray | list, parts: list, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)], dtype=np.int32)), pa.array(values, kind))


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text of docs (doc_id, text, ...), learned from the rows where `training` holds.

    Returns doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens, base_score (a smoothed
    unigram model) and score (this model). Every text ends with a token of its own; a null text has only that. Unseen
    words have the probability that their class leaves for unseen ones. Without training rows both models are uniform.

    Word counts cover all training rows. Frequent words, whose number is bounded, are broadcast; only the others are
    joined with the vocabulary, so no word is so common that it makes a hot key.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = docs.where("training")
    counts = learned.select("text").mapInPandas(_count_words, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")).checkpoint()
    ends = learned.count()
    total, kinds = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    total, kinds = total + ends, kinds + (ends > 0)
    rare = F.col("c") * FREQUENT < total
    frequent = counts.where(~rare).orderBy("word").toPandas()
    symbols = Symbols([bytes(w) for w in frequent["word"]])
    of_class = F.pmod(F.crc32(F.substring("word", -3, 3)), F.lit(CLASSES)).cast("int")
    classes = np.zeros((2, CLASSES))
    for r in counts.where(rare).groupBy(of_class.alias("k")).agg(F.sum("c"), F.count("*")).collect():
        classes[:, r[0]] = r[1:]
    known = np.concatenate([[ends], frequent["c"].to_numpy(float), classes[0]])
    encoded = _encoded(docs, symbols).checkpoint()
    model = _fit(encoded.where("training").select("symbols"), symbols, known) if ends else first_model(_smoothed(known))

    unigram = np.log10((known + 0.5) / (total + 0.5 * (kinds + 1)))
    shared = spark.sparkContext.broadcast((symbols.first_class, model, unigram))

    @F.pandas_udf("n_tokens long, n_rare long, base double, states double")
    def of_text(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        first_class, model, unigram = shared.value
        for part in parts:
            texts = [np.asarray(t) for t in part]
            common = [t[t < first_class] for t in texts]
            yield pd.DataFrame({
                "n_tokens": [len(t) + 1 for t in texts], "n_rare": [len(t) - len(c) for t, c in zip(texts, common, strict=True)],
                "base": [unigram[c].sum() + unigram[0] for c in common],
                "states": log_likelihood(model, texts) / np.log(10) if texts else []})

    whole = encoded.select("doc_id", "training", "copy", of_text("symbols").alias("t")).select(
        "doc_id", "training", "copy", "t.*")

    others = encoded.select("doc_id", "copy", F.explode("rare").alias("word"))
    in_class = F.array(*(F.lit(float(x)) for x in np.log10(classes[0] + 0.5 * (classes[1] + 1))))
    seen = F.coalesce("c", F.lit(0))
    summed = others.join(counts.where(rare), "word", "left").select(
        "doc_id", "copy", seen.alias("c"), (F.log10(seen + 0.5) - in_class[of_class]).alias("within")).groupBy("doc_id", "copy").agg(
        F.count("*").alias("n"), F.sum((F.col("c") > 0).cast("int")).alias("known"),
        F.sum(F.log10(F.col("c") + 0.5)).alias("base_rare"), F.sum("within").alias("within"))
    # Rows that share doc_id and text have been summed together.
    part = F.col("n_rare") / F.col("n")
    both = whole.join(summed.withColumnRenamed("doc_id", "id").withColumnRenamed("copy", "id_copy"),
                      F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("id_copy")), "left")
    rest = lambda c: F.coalesce(F.col(c) * part, F.lit(0.0))
    return both.select(
        "doc_id", "training", "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") - F.lit(int(ends == 0)) + F.round(rest("known"))).cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + rest("base_rare") - F.col("n_rare") * float(np.log10(total + 0.5 * (kinds + 1)))).alias("base_score"),
        (F.col("states") + rest("within")).alias("score"))


def first_model(overall: np.ndarray) -> States:
    """A seeded start with states that tend to stay; `overall` is the probability of each symbol in the corpus."""
    emits = overall[:, None] * np.random.default_rng(7).uniform(0.5, 1.5, (len(overall), STATES))
    return States(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1)),
                  emits / emits.sum(axis=0))


def next_model(n: States, overall: np.ndarray) -> States:
    """The model that fits expected counts best: the M step of Baum-Welch."""
    # Smoothing towards the corpus keeps every symbol possible in every state.
    emits = n.emits + overall[:, None] * (0.05 * n.emits.sum(axis=0) + 1)
    return States((n.start + 1) / (n.start + 1).sum(), (n.moves + 0.1) / (n.moves + 0.1).sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _smoothed(known: np.ndarray) -> np.ndarray:
    return (known + 0.5) / (known + 0.5).sum()


def _fit(documents: DataFrame, symbols: Symbols, known: np.ndarray) -> States:
    """Baum-Welch over documents (symbols), all of them in every round."""
    spark, overall = documents.sparkSession, _smoothed(known)
    model = first_model(overall)
    before = -np.inf
    for _ in range(ROUNDS):
        now = spark.sparkContext.broadcast(model)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                texts, held = [], 0
                for i, text in enumerate(batch["symbols"]):
                    texts.append(np.asarray(text))
                    held += len(text)
                    if held > TOGETHER or i == len(batch) - 1:
                        found = expected_counts(now.value, texts)
                        fit = np.full((1, STATES), found.fit / STATES)
                        found = np.concatenate([fit, found.start[None], found.moves, found.emits])
                        total = found if total is None else total + found
                        texts, held = [], 0
            if total is not None:
                seen = np.flatnonzero(total.any(axis=1))
                yield pd.DataFrame({"row": seen, "n": list(total[seen])})

        sums = documents.mapInPandas(count, "row int, n array<double>").groupBy("row").agg(
            F.array(*(F.sum(F.col("n")[j]) for j in range(STATES))).alias("n")).toPandas()
        n = np.zeros((2 + STATES + symbols.size, STATES))
        n[sums["row"]] = np.stack(sums["n"])
        model = next_model(States(n[1], n[2:STATES + 2], n[STATES + 2:]), overall)
        if converged(before, n[0].sum()):
            break
        before = n[0].sum()
    return model
