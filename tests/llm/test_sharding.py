"""Shards of made-up documents: equal sizes, few moves, gapless places."""

import tempfile
import zlib
from collections import defaultdict

from tillwright.llm import sharding

SCHEMA = "doc_id long, text string, shard int, size string, rank int"


def documents(spark, rows):
    """The further columns have names that sharding uses itself."""
    return spark.createDataFrame([(i, t, 7, "s", 7) for i, t in rows], SCHEMA)


def test_documents_get_places_in_shards_of_equal_size(spark):
    rows = [(i, "é" * (i * 37 % 500)) for i in range(3000)] + [(None, None), (None, ""), (5000, None), (5001, "long " * 3000), (7, "é" * 259)]
    got = sharding.shard_documents(documents(spark, rows), 10).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert shards.keys() == set(range(10)) and max(sizes) - min(sizes) < 600
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    assert len({r.shard for r in got if r.doc_id == 7}) == 1  # A repeated row.
    assert sharding.shard_documents(documents(spark, []), 10).count() == 0


def test_maps_are_edited_in_versions(spark):
    path = tempfile.mkdtemp(prefix="shards-", dir="/tmp")
    docs = documents(spark, [(i, "x" * (i % 100)) for i in range(5000)])
    first = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 8, path).collect()}
    again = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 8, path).collect()}
    grown = sharding.shard_documents(docs, 9, path).collect()
    assert {r.map_version for r in grown} == {4} and sharding.latest_version(spark, path) == 4
    assert sum(first[i] != again[i] for i in first) < 500
    moved = sum(again[r.doc_id] != r.shard for r in grown)
    assert 400 < moved < 1500  # A ninth of all rows fills the new shard.
    fewer = sharding.shard_documents(docs, 5, path)
    assert {r.shard for r in fewer.collect()} == set(range(5))
