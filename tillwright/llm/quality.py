"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded by how its characters follow one another and how much it
repeats itself; gated attention, learned from labels of whole documents, weighs the passages, and the weighted mean of
their representations gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.texts import blocks

PASSAGE_BYTES = 600
#: Labelled documents that train the model at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8_000
HIDDEN, GATE, EPOCHS, BATCH = 24, 12, 40, 64
_BUCKETS = 1024

#: Kinds of bytes: 0 other, 1 lower-case, 2 upper-case, 3 beyond ASCII, 4 digit, 5 space, 6 line end, then single marks.
_KIND = np.zeros(256, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[128:], _KIND[48:58], _KIND[32], _KIND[10] = 1, 2, 3, 4, 5, 6
for _i, _marks in enumerate((b".", b",", b"!?", b"|", b"#$%&*", b"<>{}[]()", b":;", b"'\"-"), 7):
    _KIND[list(_marks)] = _i
_KINDS = 16
FEATURES = _KINDS * _KINDS + 2


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """float32[passage, feature] and the first passage of each text; an empty text is one empty passage."""
    raws = [t.encode("utf-8", "surrogatepass") or b"\n" for t in texts]
    raw = np.frombuffer(b"".join(raws) + b"\n\n\n", np.uint8)
    sizes = np.array([len(r) for r in raws])
    counts = (sizes + PASSAGE_BYTES - 1) // PASSAGE_BYTES
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    # Passages of a text are equally long, to one byte.
    within = np.arange(counts.sum()) - np.repeat(firsts, counts)
    starts = np.repeat(begins, counts) + within * np.repeat(sizes, counts) // np.repeat(counts, counts)
    lengths = np.diff(np.append(starts, sizes.sum()))
    passage = np.repeat(np.arange(len(starts)), lengths)
    kind = _KIND[raw]
    n = len(raw) - 3
    # A text ends like a line; nothing is read across into the next one.
    ends = np.cumsum(sizes) - 1
    after = kind[1:n + 1].copy()
    after[ends] = _KIND[10]
    pairs = np.bincount((passage * _KINDS + kind[:n]) * _KINDS + after, minlength=len(starts) * _KINDS**2)
    wide = raw.astype(np.uint32)
    grams = (wide[:n] | wide[1:n + 1] << np.uint32(8) | wide[2:n + 2] << np.uint32(16) | wide[3:] << np.uint32(24)) * np.uint32(0x9E3779B1)
    for back in range(3):
        grams[np.maximum(ends - back, begins)] = 0
    used = np.zeros(len(starts) * _BUCKETS, bool)
    used[passage * _BUCKETS + (grams >> np.uint32(22))] = True
    # Distinct four-byte runs against those expected if all differed.
    fresh = used.reshape(-1, _BUCKETS).sum(axis=1) / (_BUCKETS * (1 - np.exp(-lengths / _BUCKETS)))
    features = np.empty((len(starts), FEATURES), np.float32)
    features[:, :-2] = np.sqrt(pairs.reshape(-1, _KINDS**2) / lengths[:, None]) * 3
    features[:, -2], features[:, -1] = fresh * 3, np.log1p(lengths) / 6
    return features, firsts


@dataclass
class QualityModel:
    encode_w: np.ndarray
    encode_b: np.ndarray
    tanh_w: np.ndarray
    gate_w: np.ndarray
    attend_w: np.ndarray
    score_w: np.ndarray
    score_b: np.ndarray

    def forward(self, x: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
        sizes = np.diff(np.append(firsts, len(x)))
        hidden = np.tanh(x @ self.encode_w + self.encode_b)
        tanh, gate = np.tanh(hidden @ self.tanh_w), 1 / (1 + np.exp(-hidden @ self.gate_w))
        energy = (tanh * gate) @ self.attend_w
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, firsts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, firsts), sizes)
        bag = np.add.reduceat(hidden * weight[:, None], firsts, axis=0)
        score = 1 / (1 + np.exp(-np.clip(bag @ self.score_w + self.score_b, -30, 30)))
        return score, bag, weight, hidden, tanh, gate

    def gradient(self, x: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, in the order of the fields."""
        sizes = np.diff(np.append(firsts, len(x)))
        score, bag, weight, hidden, tanh, gate = self.forward(x, firsts)
        error = (score - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * self.score_w, sizes, axis=0)
        gain = (hidden * to_bag).sum(axis=1)
        to_energy = weight * (gain - np.repeat(np.add.reduceat(weight * gain, firsts), sizes))
        to_product = to_energy[:, None] * self.attend_w
        to_tanh, to_gate = to_product * gate * (1 - tanh**2), to_product * tanh * gate * (1 - gate)
        to_hidden = to_bag * weight[:, None] + to_tanh @ self.tanh_w.T + to_gate @ self.gate_w.T
        to_hidden *= 1 - hidden**2
        return [x.T @ to_hidden, to_hidden.sum(axis=0), hidden.T @ to_tanh, hidden.T @ to_gate,
                (tanh * gate).T @ to_energy, bag.T @ error, error.sum(keepdims=True)]


def fit(bags: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Adam with a fixed seed. Without bags, or with one label only, the model gives that label's share or 0.5."""
    rng = np.random.default_rng(11)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = QualityModel(draw(FEATURES, HIDDEN), np.zeros(HIDDEN), draw(HIDDEN, GATE), draw(HIDDEN, GATE), draw(GATE),
                         np.zeros(HIDDEN), np.zeros(1))
    if not bags:
        return model
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.score_b[:] = np.log(share / (1 - share))
    names = [f.name for f in fields(model)]
    first, second = ([np.zeros_like(getattr(model, n)) for n in names] for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        rate = 0.004 * (1 - epoch / EPOCHS) + 1e-4
        order = rng.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            some = [bags[i] for i in order[at:at + BATCH]]
            firsts = np.concatenate([[0], np.cumsum([len(b) for b in some])[:-1]])
            step += 1
            for i, g in enumerate(model.gradient(np.concatenate(some), firsts, labels[order[at:at + BATCH]])):
                value = getattr(model, names[i])
                g = g + 1e-4 * value
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                value -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from docs (doc_id, text) and labels (doc_id, quality), 1 for good and 0 for bad.

    At most about `documents` labels are used, so they are broadcast and the texts stay where they are; passages of
    those documents alone reach Spark's driver. Labels without a document or a value teach nothing.
    """
    labels = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    part = min(1.0, documents / max(1, labels.count()))
    some = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= part * (1 << 30)).limit(2 * documents)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                features, firsts = encode(texts)
                rows = batch.iloc[first:first + len(texts)]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "quality": rows["quality"], "bag": [
                    b.astype(np.float16).tobytes() for b in np.split(features, firsts[1:])]})

    found = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").mapInPandas(
        bags, "doc_id long, quality int, bag binary").toPandas().sort_values(["doc_id", "bag"])
    return fit([np.frombuffer(b, np.float16).reshape(-1, FEATURES).astype(np.float64) for b in found["bag"]],
               found["quality"].to_numpy(float))


def quality_of(model: QualityModel, spark) -> Callable[[Column | str], Column]:
    """A column function: text to the probability that a reader would call it good. Null and empty texts have a score
    like any other, that of a single empty passage."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            found = [shared.value.forward(*encode(block))[0] for _, block in blocks(texts)]
            yield pd.Series(np.concatenate([np.empty(0), *found]))

    return score
