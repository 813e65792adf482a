"""Find benchmark passages in documents, also paraphrased ones, by latent semantic retrieval.

A randomised singular value decomposition of the benchmark's TF-IDF passages spans a latent space. Overlapping windows
of every document are compared there with all benchmark passages by cosine; the longest common subsequence of the words
and a check of the passage's answer confirm what is close.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.texts import blocks, word_hashes

RANK, OVERSAMPLING, POWERS = 64, 16, 2
#: A window spans so many steps of so many words; the next begins one step later.
STEP, STEPS = 12, 4
#: Steps of a narrower window, in which a short passage is not outweighed by the words around it.
NARROW = 2
COSINE = 0.7
#: Part of a passage's words, and of its answer's, that a document has to hold in order.
COVERED, ANSWERED = 0.6, 0.5
#: Benchmark passages that are searched for at once; larger benchmarks take further rounds over the documents.
PASSAGES = 10_000
#: Windows that are compared with them at once.
SLICE = 2_000


class Vocabulary:
    """Sorted word hashes, entered by their first bits."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(np.unique(hashes), np.uint64(0xFFFFFFFFFFFFFFFF))
        self.size = len(self.hashes) - 1
        edges = np.arange(1 << 16, dtype=np.uint64) << np.uint64(48)
        self.starts = np.searchsorted(self.hashes[:-1], edges)
        self.depth = int(np.diff(np.append(self.starts, self.size)).max())

    def places(self, words: np.ndarray) -> np.ndarray:
        """Place of each word, or the size for other words."""
        at = self.starts[(words >> np.uint64(48)).astype(np.int64)]
        for _ in range(self.depth):
            at += self.hashes[at] < words
        return np.where(self.hashes[at] == words, at, self.size)


@dataclass(frozen=True)
class Index:
    """What tasks need to search for one block of benchmark passages."""

    vocabulary: Vocabulary
    terms: np.ndarray       # latent vector of each word, weighted by its rarity; the last is zero
    passages: np.ndarray    # latent unit vectors
    words: list[np.ndarray]  # places of each passage's words in the vocabulary
    answers: list[int]      # words of the last sentence
    item_ids: np.ndarray


def _right_vectors(passages: DataFrame, terms: int) -> np.ndarray:
    """The leading right singular vectors of the sparse rows (places, weights), by random projection and power
    iterations: each sums weight times projected row over Spark partitions."""
    width = min(RANK + OVERSAMPLING, terms)
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(terms, width)))[0]
    for _ in range(POWERS + 1):
        shared = passages.sparkSession.sparkContext.broadcast(basis)

        def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for places, weights in zip(batch["places"], batch["weights"], strict=True):
                    total[places] += np.outer(weights, weights @ shared.value[places])
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame({"term": used, "v": pd.Series(list(total[used]), dtype=object)})

        sums = passages.mapInPandas(project, "term int, v array<double>").groupBy("term").agg(
            F.array(*(F.sum(F.col("v")[i]) for i in range(width))).alias("v")).toPandas()
        image = np.zeros((terms, width))
        if len(sums):
            image[sums["term"]] = np.stack(sums["v"])
        basis, sizes, _ = np.linalg.svd(image, full_matrices=False)
    return basis[:, :RANK] * (sizes[:RANK] > 1e-9)


def build_index(spark: SparkSession, benchmark: pd.DataFrame) -> Index | None:
    """Index one block of benchmark rows (item_id, text). None without words.

    Rarity is counted over the passages: over the documents, a passage that many of them hold would make its own words
    common, and its neighbours in a window would outweigh it.
    """
    texts = [t if isinstance(t, str) else "" for t in benchmark["text"]]
    hashes, offsets = word_hashes(texts)
    if not len(hashes):
        return None
    vocabulary = Vocabulary(hashes)
    words = np.split(vocabulary.places(hashes), offsets[1:-1])
    counts = np.bincount(np.concatenate([np.unique(w) for w in words]), minlength=vocabulary.size)
    rarity = np.log((len(words) + 1) / (counts + 1)) + 0.01
    rows = []
    for passage in words:
        places, n = np.unique(passage, return_counts=True)
        weights = n * rarity[places]
        rows.append((places.tolist(), (weights / max(1e-9, np.linalg.norm(weights))).tolist()))
    matrix = spark.createDataFrame(rows, "places array<int>, weights array<double>")
    # Squared rarity keeps frequent words from making unrelated passages look alike.
    terms = np.vstack([_right_vectors(matrix, vocabulary.size) * rarity[:, None]**2, np.zeros(min(RANK, vocabulary.size))])
    vectors = np.stack([terms[w].sum(axis=0) for w in words])
    vectors /= np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))
    answers = [len([s for s in t.rstrip(" .!?\n").replace("?", ".").replace("!", ".").split(".")][-1].split()) for t in texts]
    return Index(vocabulary, terms.astype(np.float32), vectors.astype(np.float32), words, answers, benchmark["item_id"].to_numpy())


def common_subsequence(first: np.ndarray, second: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of `first`."""
    bits: dict[int, int] = {}
    for i, w in enumerate(first.tolist()):
        bits[w] = bits.get(w, 0) | 1 << i
    full = (1 << len(first)) - 1
    row = full
    for w in second.tolist():
        match = row & bits.get(w, 0)
        row = ((row + match) | (row - match)) & full
    return len(first) - row.bit_count()


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))


def _close(index: Index, wide: np.ndarray, narrow: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(window, passage, cosine) of all close pairs. Short passages meet the narrow windows too. The windows are taken in
    slices, so that a very long text needs no more memory than others."""
    short = np.flatnonzero([len(w) <= (NARROW + 1) * STEP for w in index.words])
    for first in range(0, len(wide), SLICE):
        close = wide[first:first + SLICE] @ index.passages.T
        close[:, short] = np.maximum(close[:, short], narrow[first:first + SLICE] @ index.passages[short].T)
        for w, p in np.argwhere(close >= COSINE):
            yield first + w, p, float(close[w, p])


def _search(index: Index, texts: list[str]) -> Iterator[tuple[int, int, float, float, int]]:
    """(text, passage, cosine, covered, first word) for each window close to a passage that holds it."""
    hashes, offsets = word_hashes(texts)
    words = index.vocabulary.places(hashes)
    sizes = np.diff(offsets)
    steps = (sizes + STEP - 1) // STEP
    if not steps.sum():
        return
    text = np.repeat(np.arange(len(texts)), steps)
    within = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
    starts = offsets[text] + within * STEP
    padded = np.full(len(text) * STEP, index.vocabulary.size)
    first_steps = np.cumsum(steps) - steps
    padded[np.arange(len(words)) + np.repeat(first_steps * STEP - offsets[:-1], sizes)] = words
    sums = np.zeros((len(text), index.terms.shape[1]), np.float32)
    vectors = np.empty_like(sums)
    for column in np.ascontiguousarray(padded.reshape(-1, STEP).T):
        sums += np.take(index.terms, column, axis=0, out=vectors, mode="clip")
    wide, narrow = sums.copy(), None
    for i in range(1, STEPS):
        same = text[i:] == text[:-i]
        wide[:-i][same] += sums[i:][same]
        if i + 1 == NARROW:
            narrow = _units(wide)
    wide = _units(wide)
    held = np.zeros(index.vocabulary.size + 1, bool)
    for w, p, cosine in _close(index, wide, narrow):
        passage = index.words[p]
        # A longer passage reaches beyond the window, and either may begin a step early.
        begin = max(offsets[text[w]], starts[w] - STEP)
        region = words[begin:min(offsets[text[w] + 1], begin + max(STEP * (STEPS + 2), len(passage) + 2 * STEP))]
        held[region] = True
        common = np.count_nonzero(held[passage])
        held[region] = False
        if common < COVERED * len(passage):
            continue
        shared = common_subsequence(passage, region) / len(passage)
        if shared >= COVERED:
            answer = passage[len(passage) - index.answers[p]:]
            if not len(answer) or common_subsequence(answer, region) >= ANSWERED * len(answer):
                yield text[w], p, cosine, shared, int(starts[w] - offsets[text[w]])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered, cosine, first_word) for each benchmark passage that a document holds.

    docs has doc_id and text, benchmark item_id and text; other columns are not read. covered is the part of the
    passage's words that the document has in the same order, first_word where the best window begins. Documents without
    text and passages without words match nothing; repeated rows give repeated results. Every document is read whole
    and by itself. A benchmark of any size is searched for in blocks of bounded size.
    """
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, covered double, cosine double, first_word int")
    for i, index in enumerate(_indexes(benchmark)):
        found = found.unionByName(_matches(docs, index)) if i else _matches(docs, index)
    return found


def passage_detector(benchmark: DataFrame) -> Callable[[Column | str], Column]:
    """A function that tells of a text column whether each text holds a passage of benchmark (item_id, text)."""
    shared = [benchmark.sparkSession.sparkContext.broadcast(index) for index in _indexes(benchmark)]

    def holds(column: pd.Series) -> pd.Series:
        found = np.zeros(len(column), bool)
        for first, texts in blocks(column):
            for index in shared:
                found[[first + i for i, *_ in _search(index.value, texts)]] = True
        return pd.Series(found)

    return F.pandas_udf(holds, "boolean")


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    number = -(-benchmark.count() // PASSAGES)
    for part in range(number):
        rows = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == part)
        index = build_index(benchmark.sparkSession, rows.toPandas().sort_values(["item_id", "text"]))
        if index is not None:
            yield index


def _matches(docs: DataFrame, index: Index) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            best: dict[tuple, tuple] = {}
            for first, texts in blocks(batch["text"]):
                for i, p, cosine, covered, at in _search(index, texts):
                    best[first + i, p] = max(best.get((first + i, p), (0.0, 0.0, 0)), (covered, cosine, -at))
            ids = batch["doc_id"].array
            yield pd.DataFrame([(ids[i], index.item_ids[p], covered, cosine, -at) for (i, p), (covered, cosine, at) in best.items()],
                               columns=["doc_id", "item_id", "covered", "cosine", "first_word"])

    return docs.mapInPandas(search, "doc_id long, item_id long, covered double, cosine double, first_word int")
