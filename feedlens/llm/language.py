"""Language identification with a small convolutional network over bytes.

The network reads windows of fixed length: filters that span two, three and four bytes slide over
a window, each keeps its strongest response, and a softmax layer turns the responses into
languages. It is trained with numpy on a bounded sample of labelled texts and applied by Spark to
all windows of every text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm import words as W

WINDOW = 256
WIDTHS = (2, 3, 4)
AT_ONCE = 64
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Filters per width as lookup tables [position in the filter, byte, filter], and the softmax layer.

    Byte 0 pads short windows and always contributes nothing.
    """

    languages: list[str]
    filters: int = 8
    seed: int = 7
    tables: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.tables = [rng.normal(0, 0.3, (w, 256, self.filters)).astype(np.float32) for w in WIDTHS]
        for t in self.tables:
            t[:, 0] = 0
        self.weights = rng.normal(0, 0.1, (len(WIDTHS) * self.filters, len(self.languages))).astype(np.float32)
        self.bias = np.zeros(len(self.languages), np.float32)

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter per window, and for each width the responses [position, window, filter]."""
        codes, maps = windows.T.astype(np.intp), []
        for table in self.tables:
            span = len(codes) - len(table) + 1
            out = table[0].take(codes[:span], axis=0)
            for k in range(1, len(table)):
                out += table[k].take(codes[k : k + span], axis=0)
            maps.append(out)
        return np.maximum(np.concatenate([m.max(axis=0) for m in maps], axis=1), 0), maps

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.weights + self.bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.probabilities(self.responses(windows[i : i + AT_ONCE])[0]) for i in range(0, len(windows), AT_ONCE)]
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)), np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.01) -> ByteNetwork:
        """Adam on the cross-entropy; through the pooling only the strongest position learns."""
        rng, params = np.random.default_rng(self.seed), [*self.tables, self.weights, self.bias]
        moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in params], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), AT_ONCE):
                x, y = windows[order[at : at + AT_ONCE]], labels[order[at : at + AT_ONCE]]
                pooled, maps = self.responses(x)
                wrong = self.probabilities(pooled)
                wrong[np.arange(len(y)), y] -= 1
                wrong /= len(y)
                back = (wrong @ self.weights.T) * (pooled > 0)
                grads = []
                for i, (table, m) in enumerate(zip(self.tables, maps)):
                    best, part = m.argmax(axis=0), back[:, i * self.filters : (i + 1) * self.filters]
                    g = np.zeros_like(table)
                    for k in range(len(table)):
                        byte = np.take_along_axis(x, best + k, axis=1)
                        cell = byte.astype(np.int64) * self.filters + np.arange(self.filters)
                        g[k] = np.bincount(cell.ravel(), part.ravel(), 256 * self.filters).reshape(256, -1)
                    g[:, 0] = 0
                    grads.append(g)
                step += 1
                for p, g, (m1, m2) in zip(params, [*grads, pooled.T @ wrong, wrong.sum(axis=0)], moments):
                    m1 += 0.1 * (g - m1)
                    m2 += 0.001 * (g * g - m2)
                    p -= rate * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.999**step)) + 1e-8)
        return self


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of all texts as rows of WINDOW bytes; the text of each row and its share of bytes."""
    size = np.diff(offsets)
    rows = -(-size // WINDOW)
    doc = np.repeat(np.arange(len(size)), rows)
    start = offsets[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(rows) - rows, rows)) * WINDOW
    length = np.minimum(offsets[doc + 1] - start, WINDOW)
    at = np.arange(WINDOW)
    padded = np.concatenate((data, np.zeros(WINDOW, np.uint8)))
    return np.where(at < length[:, None], padded[start[:, None] + at], 0).astype(np.uint8), doc, length / np.maximum(size, 1)[doc]


def labelled_windows(docs: DataFrame, per_language: int = 3000, seed: int = 5) -> list[tuple[str, str]]:
    """(language, piece of text) pairs: about ``per_language`` different texts of each language, by a hash of the text.

    A piece has up to WINDOW characters from a hashed place in its text, a quarter of the pieces
    fewer, since short texts are to be recognized as well. A repeated text counts once. Only this sample
    reaches the driver.
    """
    docs = docs.where("lang is not null and text rlike '\\\\p{L}'")
    counts = docs.select("lang", F.xxhash64("text").alias("text")).distinct().groupBy("lang").count()
    h = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30))
    room = F.greatest(F.length("text") - WINDOW, F.lit(0))
    size = F.when(h % 4 == 0, 8 + h % 90).otherwise(WINDOW)
    sampled = docs.join(F.broadcast(counts), "lang").where(h < F.lit(float(1 << 30)) * per_language / F.col("count"))
    pieces = sampled.select("lang", F.substring("text", (h % (room + 1) + 1).cast("int"), size.cast("int")).alias("piece")).distinct()
    return [(r.lang, r.piece) for r in pieces.collect()]


def train(pairs: list[tuple[str, str]], **options) -> ByteNetwork | None:
    """A network for the languages in ``pairs``; none when there is nothing to learn from."""
    if not pairs:
        return None
    pairs = sorted(pairs)
    languages = sorted({lang for lang, _ in pairs})
    pieces = [piece.encode()[:WINDOW].ljust(WINDOW, b"\0") for _, piece in pairs]
    windows = np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork(languages, **options).fit(windows, np.array([languages.index(lang) for lang, _ in pairs]))


def identify(text: Column, network: ByteNetwork | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column: every window of the whole text votes by its length.

    A null text, or one without a letter, is ``und`` with score 0, as is every text without a network.
    """
    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return nothing

    @F.arrow_udf(schema)
    def vote(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for data, offsets in W.slices(texts):
            windows, doc, share = cut_windows(data, offsets)
            chances = network.predict(windows) * share[:, None]
            total = np.stack([np.bincount(doc, c, len(offsets) - 1) for c in chances.T], axis=1)
            langs.append(total.argmax(axis=1))
            scores.append(np.clip(total.max(axis=1), 0, 1))
        names = pa.array(network.languages).take(pa.array(np.concatenate(langs))) if langs else pa.array([], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang_pred", "score"])

    return F.when(text.rlike(r"\p{L}"), vote(text)).otherwise(nothing)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    Which documents are held out follows from a checksum of their id. Rows without an id are never
    learned from and count as not held out.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    network = train(labelled_windows(docs.where(part != 2).select("text", "lang")))
    return docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), identify(F.col("text"), network).alias("p")).select("doc_id", "held_out", "p.*")
