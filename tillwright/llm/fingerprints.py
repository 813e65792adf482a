"""MinHash fingerprints of documents, and the search for similar ones by signature bands."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.near_duplicates import similar_components
from tillwright.llm.texts import blocks, distinct, mix, shingles, word_hashes
from tillwright.session import checkpoint_root

SHINGLE = 5
PERMUTATIONS = 64
#: Rows of a band. 16 bands of 4 find a pair with a similarity of 0.8 with a probability of 0.9998.
BAND = 4
#: Neighbouring documents that are compared at once.
AT_ONCE = 1000

_random = np.random.default_rng(20_240)
#: Universal hashing by multiply, add and shift: h(x) = (a x + b) mod 2^64 div 2^32, with odd a.
_A = _random.integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_B = _random.integers(0, 1 << 63, PERMUTATIONS, np.uint64)


def signatures(texts: list[str]) -> np.ndarray:
    """uint32[text, permutation]: the smallest value of each permutation over a text's shingles.

    Shingles are the runs of five words that end at each word; the first four reach back before the text, so short
    texts have shingles too. A text without words has the largest value everywhere.
    """
    words, offsets = word_hashes(texts)
    out = np.full((len(texts), PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    if not len(full):
        return out
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    runs = words.copy()
    for i in range(1, SHINGLE):
        runs[i:] = runs[i:] * np.uint64(0x9E3779B97F4A7C15) + np.where(place[i:] >= i, words[:-i], np.uint64(i))
        runs[:i] = runs[:i] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
    runs ^= runs >> np.uint64(31)
    out[full] = _minima(runs, offsets[full])
    return out


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """uint32[start, permutation]: the smallest value of each permutation from each start to the next."""
    out = np.empty((len(starts), PERMUTATIONS), np.uint32)
    for p in range(PERMUTATIONS):
        out[:, p] = np.minimum.reduceat(((values * _A[p] + _B[p]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def likeness(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of two arrays of signatures; 1 for two texts without words."""
    return (first == second).mean(axis=1)


def text_fingerprints(texts: Sequence[str]) -> np.ndarray:
    parts = [signatures(block) for _, block in blocks(texts)]
    return np.concatenate([np.empty((0, PERMUTATIONS), np.uint32), *parts])


def as_hex(found: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in found.astype(">u4")]


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text as 8 hexadecimal digits for each permutation; a null text counts as empty."""
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series(as_hex(text_fingerprints(texts)), dtype=object)

    return F.pandas_udf(found, "string")(text)


def similar_documents(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, component_id) of every doc_id of docs (doc_id, text, ...) that has words.

    Documents are linked if a band of their MinHash signatures is equal and the exact Jaccard similarity of their sets
    of five-word shingles is at least `similarity`. All documents of a band are compared, in blocks of bounded size.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = docs.mapInPandas(_banded, "doc_id long, n_shingles int, digest binary, bands array<long>").checkpoint()
    components = similar_components(docs, sketches, lambda sets: sets.select(
        F.explode("bands").alias("key"), "doc_id", F.col("n_shingles").alias("n")), SHINGLE, similarity)
    return sketches.where("n_shingles > 0").select("doc_id").distinct().join(
        components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component_id"))


def _banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size and digest of each document's set of shingles, and a key for each band of the set's signature.

    Only shingles within the text count here, as in the exact similarity: those that reach back before it would keep
    short texts with different first words apart.
    """
    for batch in batches:
        sizes, digests, bands = [], [], []
        for _, texts in blocks(batch["text"]):
            sets = [distinct(s) for s in shingles(texts, SHINGLE)]
            here = np.array([len(s) for s in sets])
            full = np.flatnonzero(here)
            keys = np.zeros((len(sets), PERMUTATIONS // BAND), np.uint64)
            if len(full):
                found = _minima(np.concatenate(sets).view(np.uint64), (np.cumsum(here) - here)[full]).astype(np.uint64)
                held = np.broadcast_to(np.arange(PERMUTATIONS // BAND, dtype=np.uint64), (len(full), PERMUTATIONS // BAND))
                for i in range(BAND):
                    held = mix(held * np.uint64(0x9E3779B97F4A7C15) + found[:, i::BAND])
                keys[full] = held
            sizes += here.tolist()
            digests += [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            bands += list(keys.view(np.int64))
        yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_shingles": sizes, "digest": digests, "bands": bands})


def map_with_next(docs: DataFrame, labels: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What `function` makes of rows (doc_id, text, next_text, label), a bounded number at a time, for docs (doc_id,
    text, ...).

    next_text is the text of the document next in descending doc_id order, and after the last one that of the first.
    Rows that share a doc_id follow one another by text; those without one come last. Null texts count as empty. labels
    (doc_id, label) has one number for some doc_ids; others get their doc_id, and rows without one the least number.

    Only the boundaries between ranges of ids reach Spark's driver. Every document moves once, to its range, and labels
    travel the same way; the first document of a range is also sent to the range before it, as a guest.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 4 * tasks
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = np.unique(docs.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts) or [0]).astype(np.int64)

    @F.pandas_udf("long")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids))

    heads = docs.groupBy(range_of("id").alias("part")).agg(F.max("id").alias("head")).toPandas().sort_values("head")
    head, visited = heads["head"].to_numpy(np.int64), np.roll(heads["part"].to_numpy(np.int64), -1)

    @F.pandas_udf("array<long>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        """The range of an id, then the one that it visits."""
        at = np.minimum(np.searchsorted(head, ids), len(head) - 1)
        own = np.searchsorted(cuts, ids)
        return pd.Series([[o, visited[a]] if head[a] == i else [o] for o, a, i in zip(own, at, ids, strict=True)])

    placed = docs.select("*", F.col("id").alias("label"), F.posexplode(ranges_of("id")).alias("guest", "part"))
    notes = labels.where("doc_id is not null").select(
        "doc_id", F.col("doc_id").alias("id"), F.lit(None).cast("string").alias("text"), "label", F.lit(0).alias("guest"),
        range_of("doc_id").alias("part"))
    ordered = placed.unionByName(notes).repartition(tasks, "part").sortWithinPartitions(
        "part", "guest", F.desc("id"), F.desc_nulls_first("text"))
    return ordered.mapInPandas(lambda batches: (
        function(rows[i:i + AT_ONCE]) for rows in _pair_up(batches) for i in range(0, len(rows), AT_ONCE)), schema)


def _pair_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each document the label that stands before it, and the text of the document after it in its range."""
    noted, label, held = None, None, None
    for batch in batches:
        ids, labels, note = batch["id"].to_numpy(), batch["label"].to_numpy().copy(), batch["text"].isna().to_numpy()
        last = np.maximum.accumulate(np.where(note, np.arange(len(batch)), -1))
        labels = np.where((last >= 0) & (ids[last] == ids), labels[last], labels)
        if noted is not None:
            labels[(last < 0) & (ids == noted)] = label
        if note.any():
            noted, label = ids[last[-1]], labels[last[-1]]
        rows = batch.assign(label=labels)[~note]
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        after = rows.shift(-1)
        real = (rows["guest"] == 0) & (after["part"] == rows["part"])
        yield pd.DataFrame({"doc_id": rows["doc_id"], "text": rows["text"], "next_text": after["text"], "label": rows["label"]})[real]
        held = rows.iloc[-1:]


def compare(texts: Sequence[str], edited: Sequence[str], others: Sequence[str]) -> dict[str, Sequence]:
    """Fingerprints of texts and of their edited forms, and the likeness of each text to that form and to another text."""
    own, changed, other = map(text_fingerprints, (texts, edited, others))
    return {"fingerprint": as_hex(own), "edited_fingerprint": as_hex(changed),
            "near_edited": likeness(own, changed), "near_next": likeness(own, other)}
