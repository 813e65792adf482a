"""Near-duplicate documents by bottom-k sketches.

One hash function orders all word shingles. A document keeps the smallest hashes of its shingle set as a sketch.
Inverted lists over runs of consecutive retained hashes find documents that overlap, the sketch of their union
estimates how much, and the exact Jaccard similarity of the full sets decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.components import connected_components
from tillwright.llm.texts import blocks, distinct, mix, shingles
from tillwright.session import checkpoint_root

#: Hashes that a document retains, how many of them feed the inverted lists, and how many in a row make a key. Two sets
#: at a similarity of 0.85 share no run of 3 among 40 with a probability of about 5e-9, at 0.8 of 4e-7.
RETAINED, LISTED, RUN = 64, 40, 3
#: A group is compared in blocks of about so many shingles (2 MB of hashes); each document counts for some more.
BLOCK_SHINGLES, PER_DOCUMENT = 250_000, 50
#: Up to so many rows (about 50 MB) a table of document ids is broadcast to a join with texts; beyond, both are shuffled.
BROADCAST_DOCUMENTS = 1_000_000


def near_duplicates(docs: DataFrame, *, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of docs (doc_id, text, ...).

    Documents whose sets of distinct shingles have at least this Jaccard similarity are linked; component_id is the
    smallest doc_id reachable over links, kept marks the document that bears it. Only A-Z is lower-cased; words are
    what stands between ASCII white space. A text of fewer words than a shingle is one shingle. Null, empty and blank
    texts have an empty set and are linked with nothing. Rows that share a doc_id are one document. A row without
    doc_id is kept and has no component. Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", "text")
    sketches = docs.mapInPandas(lambda batches: _sketch(batches, shingle),
                                "doc_id long, n_shingles int, digest binary, retained array<long>").checkpoint()
    components = similar_components(
        docs, sketches, lambda sets: sets.mapInPandas(_list_keys, "key long, doc_id long, n int"), shingle, similarity)
    return sketches.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles")).join(
        components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def similar_components(docs: DataFrame, sketches: DataFrame, list_keys: Callable[[DataFrame], DataFrame], shingle: int,
                       similarity: float) -> DataFrame:
    """(id, component) of the documents linked with others: those that share a key and are similar enough.

    sketches has doc_id, n_shingles and a digest of the shingle set for each row of docs (doc_id, text), and what
    list_keys needs to turn its rows into (key, doc_id, n), n being the number of shingles.

    Equal sets are first folded into one representative, so groups of exact copies never meet in a list. Lists with the
    same smallest member make one group, whose members are all compared, in blocks of bounded size. Pairs never leave a
    task, only the links that join components do. Most members of a large group are joined within their block; those
    that are not then meet all other blocks.
    """
    members = sketches.where("n_shingles > 0 and doc_id is not null").select("doc_id", "digest")
    classes = members.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    same_set = members.join(classes, "digest").where("doc_id <> class_id").select(
        F.col("doc_id").alias("a"), F.col("class_id").alias("b"), "digest").distinct().checkpoint()
    sets = pick(sketches.where("n_shingles > 0 and doc_id is not null"),
                   same_set.select(F.col("a").alias("doc_id"), "digest"), "left_anti")
    lists = list_keys(sets)

    heads = lists.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("size")).where("size > 1").drop("size")
    groups = lists.join(heads, "key").select("head", "doc_id", "n").distinct().checkpoint()
    blocks_of = groups.groupBy("head").agg(F.ceil(F.sum(F.col("n") + PER_DOCUMENT) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    groups = groups.join(blocks_of, "head").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).checkpoint()
    texts = pick(docs, groups.select("doc_id").distinct().checkpoint())

    # The head stands in every block, so that the components of the blocks can meet.
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    within = groups.withColumn("part", F.explode(F.when(F.col("doc_id") == F.col("head"), every).otherwise(F.array("block"))))
    links = _links(within.select("head", "part", "doc_id", F.col("doc_id").alias("component"), F.col("head").alias("largest"),
                                 F.lit(True).alias("asks")), texts, shingle, similarity)
    across = _across_blocks(groups.where("blocks > 1"), connected_components(links))
    links = links.unionByName(_links(across, texts, shingle, similarity))

    return connected_components(links.unionByName(same_set.select("a", "b")))


def _sketch(batches: Iterator[pd.DataFrame], shingle: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for _, texts in blocks(batch["text"]):
            for found in shingles(texts, shingle):
                found = distinct(found)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), found[:RETAINED]))
        yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_shingles": [r[0] for r in rows],
                            "digest": [r[1] for r in rows], "retained": [r[2] for r in rows]})


def _list_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A key for each run of retained hashes. In small sets a difference can break every run, so they list shorter
    runs as well."""
    for batch in batches:
        keys = []
        for n, retained in zip(batch["n_shingles"], batch["retained"], strict=True):
            values = np.asarray(retained[:LISTED]).view(np.uint64)
            keys.append(np.concatenate([_runs(values, run) for run in ((2, RUN) if n <= 4 * RUN else (RUN,))]))
        sizes = [len(k) for k in keys]
        yield pd.DataFrame({"key": np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64),
                            "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
                            "n": np.repeat(batch["n_shingles"].to_numpy(), sizes)})


def _runs(values: np.ndarray, size: int) -> np.ndarray:
    n = max(0, len(values) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out + values[i:i + n])
    return out


def _across_blocks(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Members outside their group's largest component, in blocks, beside each block of the whole group."""
    placed = groups.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    largest = placed.groupBy("head", "component").count().groupBy("head").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("members"),
        F.max("count").alias("most"))
    placed = placed.join(largest.where("most < members"), "head").withColumn(
        # As many blocks of asking members as their part of the group fills.
        "askers", F.ceil(F.col("blocks") * (1 - F.col("most") / F.col("members"))).cast("int")).checkpoint()
    pair = lambda asker, block: F.struct(asker.cast("int").alias("asker"), block.cast("int").alias("block"))
    asking = placed.where("component <> largest").select("head", "doc_id", "component", "largest", F.lit(True).alias("asks"), F.explode(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: pair(F.pmod(F.xxhash64("doc_id", F.lit(1)), "askers"), b))).alias("part"))
    asked = placed.select("head", "doc_id", "component", "largest", F.lit(False).alias("asks"), F.explode(
        F.transform(F.sequence(F.lit(0), F.col("askers") - 1), lambda a: pair(a, F.col("block")))).alias("part"))
    return asking.unionByName(asked)


def _links(parts: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links (a, b) between members of each part of a group, fewer than it has members, checkpointed."""
    return parts.join(texts, "doc_id").groupBy("head", "part").applyInPandas(
        lambda rows: _join_components(rows, shingle, similarity), "a long, b long").distinct().checkpoint()


def _join_components(rows: pd.DataFrame, shingle: int, similarity: float) -> pd.DataFrame:
    """Compare each asking row with all others; return one similar pair for each two components that it joins.
    Every member outside the largest component asks, here or in another part."""
    sets = [distinct(s) for _, texts in blocks(rows["text"]) for s in shingles(texts, shingle)]
    full = np.flatnonzero([len(s) > 0 for s in sets])
    ids, components, asks = (rows[c].to_numpy()[full] for c in ("doc_id", "component", "asks"))
    links = []
    if len(np.unique(components)) > 1:
        names, components = np.unique(components, return_inverse=True)
        main = np.searchsorted(names, rows["largest"].iloc[0]) if rows["largest"].iloc[0] in names else -1
        sizes = np.array([len(sets[i]) for i in full])
        # Numbers in the order of the hashes, so the first ones of a set are its sketch.
        values = np.unique(np.concatenate([sets[i] for i in full]), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        kept = np.minimum(sizes, RETAINED)
        sketch_starts = np.cumsum(kept) - kept
        sketches = values[np.repeat(starts - sketch_starts, kept) + np.arange(kept.sum())]
        # Up to its limit a sketch knows every member of its set.
        limits = np.where(sizes > RETAINED, values[starts + kept - 1], len(values))
        marks = np.zeros(len(values), np.uint8)
        count = lambda found, at: np.add.reduceat(found, at, dtype=np.int64)
        for i in np.flatnonzero(asks):
            if components[i] == main:
                continue  # The others ask for themselves.
            sketch, whole = sketches[sketch_starts[i]:][:kept[i]], values[starts[i]:][:sizes[i]]
            marks[sketch] = 1
            shared = count(marks[sketches], sketch_starts)
            union = count(sketches <= limits[i], sketch_starts) + np.searchsorted(sketch, limits, side="right") - shared
            # Five standard deviations below the threshold.
            least = similarity * union - 5 * np.sqrt(similarity * (1 - similarity) * union)
            likely = (components != components[i]) & (shared >= least)
            if likely.any():
                marks[whole] = 1
                shared = count(marks[values], starts)
                similar = likely & (shared > 0) & (shared >= similarity * (sizes[i] + sizes - shared) - 1e-9)
                others, first = np.unique(components[similar], return_index=True)
                links += [(ids[i], ids[j]) for j in np.flatnonzero(similar)[first]]
                joined = main if main in others else components[i]
                components[np.isin(components, [*others, components[i]])] = joined
            marks[whole] = 0
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def pick(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose doc_id (and further columns of ids) stands in the checkpointed table ids, or does not."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_DOCUMENTS else ids, ids.columns, how)
