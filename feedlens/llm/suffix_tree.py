"""Language-model scores from a probabilistic suffix tree over the bytes of a text's words.

A text is read as its lower-cased words with one blank between them and an end mark. Spark counts all
runs of ORDER bytes of the training texts; the counts of shorter runs follow from these. A context is
a state of the model if it makes up at least ``least_share`` of all contexts of its length, so there
are at most 1 / least_share states of a length, whatever the size of the corpus. A state has a
next-byte distribution of its own if that diverges enough from its suffix's, and else uses the
suffix's. Scoring walks from longest suffix state to longest suffix state.

Beside it, a word-frequency score of the same texts serves as the baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm import words as W
from feedlens.session import materialize

ORDER = 7
START, END, BLANK = 0xFF, 0xFE, 0x20  # the first two never occur in UTF-8
END_WORD = 1
BUFFER = 3_000_000
STRIDE = 192
WORD_SHARE = 2.5e-7


def normalized(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts (ORDER - 1 start marks, words and blanks, end mark), their offsets, word hashes and word bounds."""
    data = W.LOWER[data]
    starts, ends, bounds = W.word_spans(data, offsets)
    inside = ~W.IS_BLANK[data]
    n_words = np.diff(bounds)
    doc = np.repeat(np.arange(len(n_words)), n_words)
    total = np.concatenate(([0], np.cumsum(inside)))
    size = total[offsets[1:]] - total[offsets[:-1]] + np.maximum(n_words - 1, 0) + ORDER
    to = np.concatenate(([0], np.cumsum(size)))
    out = np.full(to[-1], BLANK, np.uint8)
    for k in range(ORDER - 1):
        out[to[:-1] + k] = START
    out[to[1:] - 1] = END
    # Every word moves by the blanks dropped before it within its text, and by the marks.
    place = np.arange(len(starts)) - bounds[doc]
    new = to[doc] + ORDER - 1 + total[starts] - total[offsets[doc]] + place
    where = np.flatnonzero(inside)
    word = np.repeat(np.arange(len(starts)), ends - starts)
    out[new[word] + where - starts[word]] = data[where]
    return out, to, W.span_hashes(data, starts, ends).view(np.int64), bounds


def _grams(symbols: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Every run of ORDER symbols within a text, packed with the last one lowest."""
    g = np.zeros(len(symbols), np.int64)
    for k in range(ORDER):
        g[ORDER - 1 :] = (g[ORDER - 1 :] << 8) | symbols[k : len(symbols) - ORDER + 1 + k]
    first = np.zeros(len(symbols), bool)
    for k in range(ORDER - 1):
        first[to[:-1] + k] = True
    return g[~first]


def count_symbols(docs: DataFrame) -> DataFrame:
    """(kind, key, n): counts of words (kind 0, by hash) and of byte runs (kind 1) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {0: [], 1: []}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate([k for k, _ in held[kind]])
            order = np.argsort(keys)
            keys, counts = keys[order], np.concatenate([n for _, n in held[kind]])[order]
            at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            return keys[at], np.add.reduceat(counts, at)

        def flush(kind: int) -> Iterator[pa.RecordBatch]:
            if held[kind]:
                keys, n = merged(kind)
                held[kind] = []
                for i in range(0, len(keys), 100_000):
                    part = keys[i : i + 100_000]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind, np.int8)), pa.array(part), pa.array(n[i : i + 100_000])], ["kind", "key", "n"])

        for batch in batches:
            for data, offsets in W.slices(batch.column(0)):
                symbols, to, hashes, _ = normalized(data, offsets)
                ends = np.full(len(offsets) - 1, END_WORD, np.int64)
                for kind, keys in ((0, np.concatenate((hashes, ends))), (1, _grams(symbols, to))):
                    keys, n = np.unique(keys, return_counts=True)
                    held[kind].append((keys, n))
                    if sum(len(k) for k, _ in held[kind]) > BUFFER:
                        held[kind] = [merged(kind)]
                        if len(held[kind][0][0]) > BUFFER // 2:
                            yield from flush(kind)
        yield from flush(0)
        yield from flush(1)

    return docs.select("text").mapInArrow(count, "kind byte, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


@dataclass
class SuffixTree:
    """States 0 (no context) and up: next state and log10 probability by state and symbol column."""

    columns: np.ndarray
    next_state: np.ndarray
    log_p: np.ndarray
    n_contexts: int


def grow_tree(levels: list[tuple[np.ndarray, np.ndarray]], own_weight: float = 10.0, divergence: float = 10.0) -> SuffixTree:
    """The tree from run counts; ``levels[d]`` holds (packed runs of d context symbols and the next one, counts).

    A context keeps its own distribution if the counts prefer it to its suffix's by ``divergence`` nats.
    Distributions are smoothed with ``own_weight`` observations of the suffix's; the shortest one with a
    single observation of each of the 256 byte values, so every text has a probability above 0.
    """
    seen = np.unique(levels[0][0])
    columns = np.full(256, len(seen), np.int64)
    columns[seen] = np.arange(len(seen))
    width, rest = len(seen) + 1, max(1, 256 - len(seen))
    p = np.ones(width)
    p[:-1] += levels[0][1]
    p /= levels[0][1].sum() + 256  # the last column: any one byte never seen
    chances, jumps, kept = [p[None]], [np.zeros((1, width), np.int64)], 1
    contexts, first = [np.zeros(1, np.int64)], [0]
    for depth in range(1, len(levels)):
        grams, n = levels[depth]
        if not len(grams):
            break
        order = np.argsort(grams)
        grams, n = grams[order], n[order]
        own, row = np.unique(grams >> 8, return_inverse=True)
        counts = np.zeros((len(own), width))
        counts[row, columns[grams & 255]] = n
        suffix = np.searchsorted(contexts[-1], own & ((1 << 8 * (depth - 1)) - 1))
        prefix = np.searchsorted(contexts[-1], own >> 8)
        base, total = chances[-1][suffix], counts.sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(counts > 0, counts * np.log(counts / total / base), 0).sum(axis=1)
        keep = gain >= divergence
        chances.append(np.where(keep[:, None], (counts + own_weight * base) / (total + own_weight), base))
        first.append(first[-1] + len(contexts[-1]))
        jumps[-1][prefix, columns[own & 255]] = first[-1] + np.arange(len(own))
        jumps.append(jumps[-1][suffix])
        contexts.append(own)
        kept += int(keep.sum())
    return SuffixTree(columns, np.concatenate(jumps).astype(np.int32), np.log10(np.concatenate(chances)).astype(np.float32), kept)


def tree_scores(tree: SuffixTree, symbols: np.ndarray, to: np.ndarray) -> np.ndarray:
    """log10 probability of each text. Texts are walked in stretches side by side, each led in by the
    ORDER - 1 symbols before it, which settle its first state."""
    lead, size = ORDER - 1, np.diff(to) - (ORDER - 1)
    rows = -(-size // STRIDE)
    doc = np.repeat(np.arange(len(size)), rows)
    begin = to[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(rows) - rows, rows)) * STRIDE
    length = np.minimum(to[doc + 1] - begin, STRIDE + lead)
    order = np.argsort(-length)
    begin, length, doc = begin[order], length[order], doc[order]
    codes, width = tree.columns[symbols], tree.log_p.shape[1]
    log_p, jumps = tree.log_p.ravel(), tree.next_state.ravel()
    state, score = np.zeros(len(doc), np.int64), np.zeros(len(doc))
    live = np.searchsorted(-length, -np.arange(STRIDE + lead), "left")
    for k in range(STRIDE + lead):
        m = live[k]
        if not m:
            break
        cell = state[:m] * width + codes[begin[:m] + k]
        if k >= lead:
            score[:m] += log_p[cell]
        state[:m] = jumps[cell]
    return np.bincount(doc, score, len(size))


def learn_tree(counts: DataFrame, least_share: float, **options) -> SuffixTree:
    """The tree of all contexts that reach ``least_share``; Spark sums and filters, the driver gets the states."""
    runs = counts.where("kind = 1").select(F.col("key").alias("run"), "n")
    total = runs.agg(F.sum("n")).first()[0] or 0
    levels = []
    for depth in range(ORDER - 1, -1, -1):
        if depth < ORDER - 1:
            runs = materialize(runs.groupBy(F.col("run").bitwiseAND((1 << 8 * (depth + 1)) - 1).alias("run")).agg(F.sum("n").alias("n")))
        context = F.shiftright("run", 8)
        frequent = runs.groupBy(context.alias("context")).agg(F.sum("n").alias("c")).where(F.col("c") >= least_share * total).select("context")
        table = (runs if depth == 0 else runs.join(frequent, context == F.col("context"), "left_semi")).toArrow()
        levels.append((table["run"].to_numpy(), table["n"].to_numpy()))
    return grow_tree(levels[::-1], **options)


def score_texts(docs: DataFrame, training: Column, least_share: float = 5e-6) -> DataFrame:
    """Per row of ``docs`` (its columns but the text): n_tokens, n_known, train_tokens, base_score, score.

    Rows where ``training`` is true are learned from. Tokens are the lower-cased words and one end mark
    per text; a null or empty text has the end mark alone. ``base_score`` adds up
    log10((c + 1) / (N + V + 1)) for tokens seen c times among N, of V kinds; ``score`` is the tree's
    log10 probability of the text. Without any training row the tree is uniform over bytes. Counts of
    frequent words (a share of WORD_SHARE or more, hence at most 4 million) travel with the tasks;
    rarer words are looked up by a join.
    """
    counts = materialize(count_symbols(docs.where(training)))
    vocabulary = counts.where("kind = 0").select("key", "n")
    n_all, n_kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = vocabulary.where(F.col("n") >= max(2, WORD_SHARE * n_all)).toArrow()
    keys, known = frequent["key"].to_numpy(), frequent["n"].to_numpy()
    order = np.argsort(keys)
    model = docs.sparkSession.sparkContext.broadcast((keys[order], known[order], learn_tree(counts, least_share)))

    fields = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("logs", T.DoubleType()), ("score", T.DoubleType()), ("rare", T.ArrayType(T.LongType()))]

    @F.arrow_udf(T.StructType([T.StructField(n, t) for n, t in fields]))
    def measure(texts: pa.Array) -> pa.Array:
        keys, known, tree = model.value
        out = {n: [np.zeros(0, np.float64 if n in ("logs", "score") else np.int64)] for n, _ in fields}
        sizes = [np.zeros(1, np.int64)]
        for data, offsets in W.slices(texts):
            symbols, to, hashes, bounds = normalized(data, offsets)
            n = len(offsets) - 1
            doc = np.concatenate((np.repeat(np.arange(n), np.diff(bounds)), np.arange(n)))
            tokens = np.concatenate((hashes, np.full(n, END_WORD, np.int64)))
            kinds, which = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(keys, kinds), max(len(keys) - 1, 0))
            found = keys[at] == kinds if len(keys) else np.zeros(len(kinds), bool)
            c = np.where(found, known[at], 0) if len(keys) else np.zeros(len(kinds), np.int64)
            rare = np.flatnonzero(~found[which])
            rare = rare[np.argsort(doc[rare], kind="stable")]
            out["n_tokens"].append(np.diff(bounds) + 1)
            out["n_known"].append(np.bincount(doc, found[which], n).astype(np.int64))
            out["logs"].append(np.bincount(doc, np.log10(c + 1.0)[which], n))
            out["score"].append(tree_scores(tree, symbols, to))
            out["rare"].append(tokens[rare])
            sizes.append(np.bincount(doc[rare], minlength=n))
        columns = [pa.array(np.concatenate(out[n])) for n, _ in fields[:-1]]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(out["rare"])))
        return pa.StructArray.from_arrays([*columns, lists], [n for n, _ in fields])

    own = [c for c in docs.columns if c != "text"]
    measured = docs.select(F.struct(*own).alias("own"), measure("text").alias("m"))
    measured = materialize(measured.withColumn("row", F.monotonically_increasing_id()))
    rare = measured.select("row", F.explode("m.rare").alias("key")).join(vocabulary, "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    joined = measured.join(rare, "row", "left")
    return joined.select(
        "own.*",
        "m.n_tokens",
        (F.col("m.n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("m.logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("m.n_tokens") * F.log10(F.lit(float(n_all + n_kinds + 1)))).alias("base_score"),
        "m.score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model and baseline scores of every document; six sevenths, by a checksum of the id, are learned from.

    Rows without an id are scored but not learned from, and do not count as held out.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "text"), part != 2)
