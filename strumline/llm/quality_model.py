"""Score the quality of texts with a small byte-level convolutional network in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Learned filters slide
over each chunk, each filter keeps its strongest response, and a weighted sum of these gives the
chunk's evidence. The chunks' mean evidence becomes one probability.

The network is fitted on the driver from a sample of at most ``TRAIN_DOCS`` labelled documents of
each class. Their whole texts are read, in the chunks that scoring uses. The sample is picked by a hash of the key, so the same tables give the same model.

Defined results: null and empty texts are scored as a text of no content; repeated rows are scored
each; an empty table gives an empty result; without labels of both classes every score is the
share of good labels, or 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strumline.llm.words import texts
from strumline.session import ship_package

TRAIN_DOCS = 2_500
#: Bytes of the short pieces that training also reads, from the text's middle and end. They teach the network
#: not to take a short text's few responses for a lack of variety.
SHORT_PIECES = (250, 60)

WIDTH = 6  # bytes that a filter sees
FILTERS = 16
CHUNK = 1024
OVERLAP = 64
#: Scores from here on count as good. Training weighs the classes so that at this score both
#: labels are equally likely.
THRESHOLD = 0.3

_PAD = np.zeros(WIDTH, dtype=np.uint8)


@dataclass
class ByteNetwork:
    """Filter responses by byte and place (WIDTH, 256, FILTERS), and how they are combined."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        # Two neighbouring bytes are looked up at once.
        f = self.filters
        self._pairs = [(f[k][:, None, :] + f[k + 1][None, :, :]).reshape(65536, -1) for k in range(0, WIDTH, 2)]

    def score(self, raw: np.ndarray) -> float:
        evidence = []
        # Blocks of chunks bound the memory that a long text takes.
        step = CHUNK - OVERLAP
        for at in range(0, max(1, len(raw) - OVERLAP), 64 * step):
            evidence.append(self._evidence(raw[at : at + 64 * step + OVERLAP]))
        return float(1 / (1 + np.exp(-np.clip(np.concatenate(evidence).mean(), -30, 30))))

    def _evidence(self, raw: np.ndarray) -> np.ndarray:
        data = np.concatenate([raw, _PAD])
        codes = data[:-1].astype(np.int32) * 256 + data[1:]
        n = len(data) - WIDTH + 1
        response = self._pairs[0].take(codes[:n], axis=0)
        for k, table in enumerate(self._pairs[1:], 1):
            response += table.take(codes[2 * k : 2 * k + n], axis=0)
        starts = np.arange(0, max(1, len(raw) - OVERLAP), CHUNK - OVERLAP)
        peaks = np.stack([response[a : a + CHUNK].max(axis=0) for a in starts])
        return np.maximum(peaks, 0) @ self.weights + self.bias


def train(pieces: list[bytes], good: np.ndarray, share: np.ndarray, epochs: int = 10, rate: float = 0.01, batch: int = 64) -> ByteNetwork:
    """Fit the network to text pieces by Adam; only each filter's strongest place gets a gradient.

    ``share`` weighs the pieces: a document counts the same whatever its length.
    """
    rng = np.random.default_rng(7)
    filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    weights = rng.normal(0, 0.3, FILTERS).astype(np.float32)
    bias = np.zeros(1, dtype=np.float32)
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (filters, weights, bias)]
    odds = THRESHOLD / (1 - THRESHOLD)
    prior = float(np.average(good, weights=share))
    # The sample holds as many of each class as there are; weigh it as if they came 1 to 1.
    cost = np.where(good == 1, odds / prior, 1 / (1 - prior)).astype(np.float32) * share
    cost /= cost.mean()
    length = max(WIDTH, min(CHUNK, max(map(len, pieces))))
    data = np.zeros((len(pieces), length + WIDTH), dtype=np.uint8)
    for row, piece in zip(data, pieces):
        row[: min(len(piece), length)] = np.frombuffer(piece, dtype=np.uint8)[:length]
    sizes = np.minimum([len(p) for p in pieces], length)
    turn = 0
    for epoch in range(epochs):
        order = rng.permutation(len(pieces))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            x, turn = data[rows], turn + 1
            response = sum(filters[k].take(x[:, k : k + length], axis=0) for k in range(WIDTH))
            response[np.arange(length)[None, :] > sizes[rows][:, None]] = -np.inf  # past the end
            peak = response.argmax(axis=1)
            top = np.take_along_axis(response, peak[:, None, :], axis=1)[:, 0]
            active = np.maximum(top, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ weights + bias, -30, 30)))
            error = ((chance - good[rows]) * cost[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * weights[None, :] * (top > 0)
            grad = np.zeros_like(filters)
            every = np.arange(FILTERS)[None, :]
            for k in range(WIDTH):
                np.add.at(grad[k], (np.take_along_axis(x, peak + k, axis=1), every), back)
            pace = rate * (1 - epoch / epochs)
            for (value, mean, square), g in zip(state, (grad, active.T @ error, error.sum(keepdims=True))):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                value -= pace * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return ByteNetwork(filters, weights, float(bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> ByteNetwork:
    """Fit a network on a bounded sample of the labelled documents, as many good as bad ones."""
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_good")).where("_key is not null")
    pick = lambda value: known.where(F.col("_good") == value).orderBy(F.xxhash64("_key"), "_key").limit(TRAIN_DOCS)
    sample = F.broadcast(pick(0).unionByName(pick(1)))
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "utf-8")
    size = F.length(body)
    starts = F.sequence(F.lit(0), F.greatest(size - OVERLAP - 1, F.lit(0)), F.lit(CHUNK - OVERLAP))
    piece = lambda start, length, share: F.struct(F.substring(body, start.cast("int") + 1, F.lit(length)).alias("piece"), share.alias("share"))
    chunks = F.transform(starts, lambda at: piece(at, CHUNK, 2 / F.size(starts)))
    short = [piece(F.greatest(size - length, F.lit(0)) / (2 - k), length, F.lit(1.0)) for k, length in enumerate(SHORT_PIECES)]
    cut = F.inline(F.concat(chunks, F.array(*short)))
    rows = docs.join(sample, F.col(key) == F.col("_key")).select("_key", "_good", cut).collect()
    rows.sort(key=lambda r: (str(r["_key"]), r["piece"], r["share"]))
    good, share = (np.array([r[c] for r in rows], dtype=np.float32) for c in ("_good", "share"))
    if len(set(good.tolist())) < 2:
        chance = np.clip(good.mean() if len(good) else 0.5, 0.001, 0.999)
        flat = np.zeros((WIDTH, 256, FILTERS), dtype=np.float32)
        return ByteNetwork(flat, np.zeros(FILTERS, dtype=np.float32), float(np.log(chance / (1 - chance))))
    return train([bytes(r["piece"]) for r in rows], good, share)


def score_quality(docs: DataFrame, model: ByteNetwork, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``, the probability that a text is good."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((model.filters, model.weights, model.bias))  # of fixed size

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        network = getattr(shared, "network", None)
        if network is None:
            network = shared.network = ByteNetwork(*shared.value)
        return pa.array([network.score(raw) for raw in texts(column)], pa.float64())

    return docs.withColumn(name, score(F.col(text)))
