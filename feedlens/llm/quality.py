"""Quality rules per document, sharpened by what is known about the host a document comes from.

Each text is measured once (word, symbol and repetition counts). Some measures fail a document
outright; others are only signs of trouble. The share of troubled documents per host, shrunk
towards the share that is usual across hosts, decides how much a single sign weighs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm import words as W
from feedlens.llm.joins import join_measured

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _line_counts(data, offsets, starts, word_bounds) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those among them that equal an earlier line of their text."""
    n = len(offsets) - 1
    breaks = np.flatnonzero(data == 0x0A)
    begins = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    begins = begins[begins < max(len(data), 1)]
    ends = np.minimum(np.concatenate((begins[1:], [len(data)])), len(data))
    ends = np.where((ends > begins) & (data[np.maximum(ends, 1) - 1] == 0x0A), ends - 1, ends) if len(data) else ends
    used = np.unique(np.searchsorted(begins, starts, "right") - 1)
    doc = np.searchsorted(offsets, begins[used], "right") - 1
    key = W.mix(W.span_hashes(data, begins[used], ends[used]) + W.mix(doc.astype(np.uint64)))
    _, first = np.unique(key, return_index=True)
    lines = np.bincount(doc, minlength=n)
    return lines, lines - np.bincount(doc[first], minlength=n)


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words covered by a window of three words that occurs at least twice in its text."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        whole = np.flatnonzero(doc[:-2] == doc[2:])
        a, b, c = hashes[:-2][whole], hashes[1:-1][whole], hashes[2:][whole]
        key = W.mix(W.mix(W.mix(a + W.mix(doc[whole].astype(np.uint64))) + b) + c)
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(key), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        for k in range(3):
            covered[whole[again] + k] = True
    return _per_text(covered, bounds)


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measure(text: pa.Array) -> pa.Array:
    parts = []
    for data, offsets in W.slices(text):
        starts, ends, bounds = W.word_spans(data, offsets)
        points = ~W.IS_BLANK[data] & ((data & 0xC0) != 0x80)
        lines, repeated = _line_counts(data, offsets, starts, bounds)
        covered = _repeated_words(W.span_hashes(data, starts, ends), bounds)
        parts.append(np.stack([np.diff(bounds), _per_text(points, offsets), _per_text(_SYMBOL[data], offsets), lines, repeated, covered]))
    rows = np.concatenate(parts, axis=1) if parts else np.empty((6, 0))
    return pa.StructArray.from_arrays([pa.array(r.astype(np.int64)) for r in rows], MEASURES)


def measure_texts(docs: DataFrame, name: str = "measures") -> DataFrame:
    """``docs`` with a struct column of counts for each text; a null text counts as empty.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier line;
    ``n_repeat_words``: words inside 3-word windows found at least twice in the text.
    """
    return docs.withColumn(name, _measure("text"))


def fails_outright(m: Column, min_words: int = 50, max_repeat_pct: int = 50) -> Column:
    return (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeat_pct * m.n_words)


def signs_of_trouble(m: Column) -> Column:
    """How many milder rules a text breaks: symbols per word (over 0.1, and again over 0.3), repeated lines, word length."""
    return (
        (10 * m.n_symbols > m.n_words).cast("int")
        + (10 * m.n_symbols > 3 * m.n_words).cast("int")
        + (10 * m.n_dup_lines > 3 * m.n_lines).cast("int")
        + (~m.word_chars.between(2 * m.n_words, 12 * m.n_words)).cast("int")
    )


def host_rates(judged: DataFrame, host: str) -> DataFrame:
    """Per host the share of troubled documents, shrunk with a beta prior fitted to all hosts.

    The prior has the mean of the hosts' own shares and their variance beyond what chance alone gives hosts
    of their sizes (method of moments), so a host with few documents stays near the usual share and a
    large one keeps its own. A null host is a host of its own. When hosts differ by no more than chance the
    prior counts as 100 documents.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n"), F.sum(F.col("troubled").cast("long")).alias("bad"))
    share = F.col("bad") / F.col("n")
    usual = hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"), F.var_pop(share).alias("var"), F.avg(1 / F.col("n")).alias("chance"))
    spread = F.col("mean") * (1 - F.col("mean"))
    between = F.try_divide(F.col("var") - spread * F.col("chance"), 1 - F.col("chance"))
    weight = F.when(between > 0, F.greatest(F.lit(1.0), F.least(F.lit(100.0), spread / between - 1))).otherwise(100.0)
    return hosts.join(F.broadcast(usual)).select("host", ((F.col("bad") + F.col("mean") * weight) / (F.col("n") + weight)).alias("host_rate"))


def judge_documents(docs: DataFrame, host: str = "source", poor_rate: float = 0.3) -> DataFrame:
    """Every row of ``docs`` with ``quality``: struct of the measures, ``base_failed``, ``host_rate`` and ``kept``.

    A text that fails outright goes. One with two signs of trouble goes too; one sign is enough on a
    host whose shrunk rate of troubled documents exceeds ``poor_rate``. A text without any sign
    stays, whatever its host. Null and empty texts have no words and fail. Repeated rows are judged
    alike and all returned; a column already named ``quality`` is replaced; an empty table gives none.
    """
    judged = measure_texts(docs, "quality")
    m = F.col("quality")
    judged = judged.withColumn("quality", m.withField("base_failed", fails_outright(m)).withField("signs", signs_of_trouble(m)))
    narrow = measure_texts(docs.select(host, "text"), "m").select(host, (fails_outright(F.col("m")) | (signs_of_trouble(F.col("m")) > 0)).alias("troubled"))
    rates = host_rates(narrow, host)
    allowed = F.when(F.col("_host.host_rate") > poor_rate, 0).otherwise(1)
    return (
        join_measured(judged, rates.select(F.struct("host", "host_rate").alias("_host")), F.col(host).eqNullSafe(F.col("_host.host")), "left")
        .withColumn("quality", m.withField("host_rate", F.col("_host.host_rate")).withField("kept", ~m.base_failed & (m.signs <= allowed)))
        .drop("_host")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures, outright failures and the final verdict for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return judge_documents(docs).select("doc_id", "quality.*")
