"""Find secrets in texts with DataFrame expressions only.

Three patterns find assigned passwords, access keys and long hexadecimal digests. Further candidates are long unbroken
strings; two character Markov models, one of random strings and one of ordinary identifiers, decide by their
log-likelihood ratio.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Strings that the Markov models judge.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "random")
#: Labelled strings that train each model at most.
TRAINING_SAMPLES = 20_000
#: Nats by which each character of a random string has to be likelier, on average, than in an identifier.
MARGIN = 0.5
MASK = "[SECRET]"

#: Characters that the models tell apart; digits and letters in their order, then all others as one.
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"
_SIZE = len(_ALPHABET) + 1


def random_samples(seeds: DataFrame) -> DataFrame:
    """(sample, random) with a random string for each row of seeds (id): base64, upper-case hexadecimal or a mix of letters
    and digits, drawn from digests of the id."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    text = F.when(F.col("id") % 3 == 0, F.upper(F.substring(digest, 1, 40))).when(
        F.col("id") % 3 == 1, F.substring(coded, 1, 40)).otherwise(F.substring(F.regexp_replace(coded, "[+/=]", ""), 1, 32))
    return seeds.select(text.alias("sample"), F.lit(True).alias("random"))


def identifier_samples(docs: DataFrame, limit: int = TRAINING_SAMPLES) -> DataFrame:
    """(sample, random) with ordinary words of docs (text, ...): letters only, of six or more, in lower case and
    capitalised and joined as in identifiers. The rows come from a hashed sample of about `limit` / 20 documents."""
    part = min(1.0, limit / 20 / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= part * (1 << 30))
    words = some.select(F.slice(F.regexp_extract_all("text", F.lit(r"(?<![^\s])([A-Za-z]{6,})(?![^\s.,])"), 1), 1, 60).alias("w"))
    joint = lambda i: F.element_at(F.array(*map(F.lit, "_-/")), (i % 3 + 1).cast("int"))
    pairs = words.where(F.size("w") > 1).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - 1),
        lambda i: F.concat(F.element_at("w", i), joint(i), F.element_at("w", i + 1)))).alias("sample"))
    return pairs.withColumn("random", F.lit(False))


def _code(char: Column) -> Column:
    """Place of a character in the alphabet, from 0."""
    return F.pmod(F.instr(F.lit(_ALPHABET), char) - 1, F.lit(_SIZE))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, random over ordinary, from labelled strings (sample, random)."""
    pairs = samples.select("random", "sample", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("sample") - 1))).alias("i"))
    codes = [_code(F.expr(f"substring(sample, i + {j}, 1)")) for j in (0, 1)]
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.where("length(sample) > i").groupBy(
        "random", (codes[0] * _SIZE + codes[1]).alias("pair")).agg(F.count("*").alias("n")).collect()}
    ratios = []
    for first in range(_SIZE):
        row = range(first * _SIZE, (first + 1) * _SIZE)
        sums = {kind: sum(counts.get((kind, p), 0) for p in row) for kind in (True, False)}
        logs = {kind: [math.log((counts.get((kind, p), 0) + 0.2) / (sums[kind] + 0.2 * _SIZE)) for p in row] for kind in sums}
        ratios += [a - b for a, b in zip(logs[True], logs[False], strict=True)]
    return ratios


def ratio(text: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's pairs of characters."""
    table = F.array(*map(F.lit, ratios))
    codes = F.transform(F.split(text, ""), _code)
    steps = F.zip_with(F.slice(codes, 1, F.length(text) - 1), F.slice(codes, 2, F.length(text) - 1),
                       lambda a, b: table[a * _SIZE + b])
    return F.aggregate(steps, F.lit(0.0), lambda s, x: s + x) / (F.length(text) - 1)


def _found(text: Column, pattern: str, kind: str, keep) -> Column:
    """Spans of a pattern's matches, from left to right without overlaps, that `keep` accepts.

    What lies between the matches and their own lengths give their places in code points.
    """
    no_spans = F.array().cast("array<struct<start:int,end:int,kind:int>>")
    whole = F.lit(f"({pattern})")
    hits, gaps = F.regexp_extract_all(text, whole, 1), F.split(text, pattern, -1)
    inner = F.regexp_extract_all(text, whole, 3) if kind == "assign" else hits
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"), inner.alias("inner"))
    start = F.struct(F.lit(0).alias("end"), no_spans.alias("spans"))

    def step(so_far: Column, part: Column) -> Column:
        begin = so_far["end"] + F.length(part["gap"])
        end = begin + F.length(part["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"))
        spans = F.when(keep(part["inner"]), F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(parts, start, step, lambda done: done["spans"])).otherwise(no_spans)


def base_spans(text: Column) -> Column:
    """array<struct<start, end, kind>> of what the three patterns find, by start, then kind."""
    anything = lambda _: F.lit(True)
    return F.array_sort(F.concat(_found(text, ASSIGN, "assign", lambda s: F.length(s) >= 8),
                                 _found(text, ACCESS, "access", anything), _found(text, HEX, "hex", anything)), _in_order)


def _in_order(a: Column, b: Column) -> Column:
    place = lambda s: s["start"].cast("long") * len(KINDS) + s["kind"]
    return (place(a) - place(b)).cast("int")


def with_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """docs with the columns base_spans and spans: array<struct<start, end, kind>>, places in code points, ends exclusive.

    spans has all base spans, and the random strings in what lies between them. A null text counts as empty and has no
    spans. Every text is read whole and by itself; nothing is shuffled. Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("base_spans", base_spans(whole))
    # With blanks in place of the base spans, the remaining characters keep their places.
    rest = masked(whole, F.col("base_spans"), lambda length, _: F.repeat(F.lit(" "), length))
    random = _found(rest, CANDIDATE, "random", lambda s: ratio(s, ratios) >= MARGIN)
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", random), _in_order))


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def _one_mask(length: Column, overlaps: Column) -> Column:
    return F.when(overlaps, "").otherwise(MASK)


def masked(text: Column, spans: Column, mask: Callable[[Column, Column], Column] = _one_mask) -> Column:
    """The text with spans replaced: `mask` turns the length of what a span covers anew, and whether it overlaps an
    earlier one, into text. By default a run of overlapping spans becomes one mask."""
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        gap = text.substr(done["end"] + 1, F.greatest(F.lit(0), span["start"] - done["end"]))
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), F.concat(done["text"], gap, mask(fresh, span["start"] < done["end"])).alias("text"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda done: F.concat(done["text"], text.substr(done["end"] + 1, F.length(text)))))
