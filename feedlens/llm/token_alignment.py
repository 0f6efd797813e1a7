"""Which tokens of one tokenizer cover the same text as which tokens of another, and how usual each pairing is.

Both tokenizers cut the same bytes. A group ends wherever a token of each ends at the same byte. No token
reaches from one word into the next, so every word has groups of its own. They are found once for each
different word, for all new words of many texts together, and a text takes over those of its words.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlens.llm.text_parts import CUT, PART, part_groups
from feedlens.session import run_dir, stored

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
HELD, WIDE, COMMON = 500_000, 10_000, 500_000
ALIGNMENT = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,links:array<struct<a:int,b:int,times:bigint>>>"


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the rising arrays ``a`` and ``b`` of the values that both have; their last values are equal."""
    in_a, in_b = np.zeros((2, a[-1] + 1), bool)
    in_a[a], in_b[b] = True, True
    return np.flatnonzero(in_b[a]), np.flatnonzero(in_a[b])


def _byte_table() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(0x100)) - set(plain)))}


class Aligner:
    """Encodes texts with a byte-level tokenizer (a) and a SentencePiece model with byte fallback (b), and aligns them."""

    def __init__(self, tokenizer: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor already share its cores
        self.a, self.b = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        byte, pieces = _byte_table(), [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        names = sorted(self.a.get_vocab().items(), key=lambda item: item[1])
        self.bytes_a = [bytes(byte[c] for c in name) for name, _ in names]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("\u2581", " ").encode() for p in pieces]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        self.listed = [f"{i}{end}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for end in (",", "|", ";", ";\n")]
        self.apart = not any("\u2581" in p.lstrip("\u2581") for p in pieces)  # no piece reaches into the next word
        self._forget()

    def _forget(self) -> None:
        """Words by number; their groups as text; their numbers of tokens a and b, groups, links, misfits and pairs, and first pair; all pairs."""
        self.known, self.groups = {}, []
        self.words, self.pairs = np.zeros((0, 7), np.int64), np.zeros((0, 2), np.int64)

    def _learn(self, words: list[str]) -> None:
        """Align ``words``, which are encoded as one text."""
        text = " ".join(words)
        a, b = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids, self.b.encode(text)
        data = f" {text}".encode()
        if data != b"".join(map(self.bytes_a.__getitem__, a)) or data != b"".join(map(self.bytes_b.__getitem__, b)):
            if len(words) > 1:
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            else:  # a tokenizer does not give the word back
                self._keep(words, [""], np.array([[0, 0, 0, 0, 1, 0]]), self.pairs[:0])
            return
        a, b = np.array(a), np.array(b)
        to_a, to_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        end_a, end_b = common_ends(to_a, to_b)
        n_a, n_b = np.diff(end_a, prepend=-1), np.diff(end_b, prepend=-1)
        last = np.searchsorted(to_a[end_a], np.cumsum([len(w.encode()) + 1 for w in words]))  # group of each word
        group, x, y, times = linked_tokens(a, b, n_a, n_b)
        upto = [end_a[last] + 1, end_b[last] + 1, last + 1, np.cumsum(n_a * n_b)[last], np.zeros_like(last), np.searchsorted(group, last, "right")]
        self._keep(words, self._describe(a, b, end_a, end_b, last), np.diff(np.stack(upto, 1), axis=0, prepend=0), np.stack([x * len(self.bytes_b) + y, times], 1))

    def _keep(self, words: list[str], groups: list[str], numbers: np.ndarray, pairs: np.ndarray) -> None:
        first = len(self.pairs) + np.cumsum(numbers[:, -1:], axis=0) - numbers[:, -1:]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.groups += groups
        for held, more in ((self.words, np.hstack([numbers, first])), (self.pairs, pairs)):
            held.resize((len(held) + len(more), held.shape[1]), refcheck=False)
            held[len(held) - len(more) :] = more

    def _describe(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, last: np.ndarray) -> list[str]:
        """The groups of every word as ``a1,a2|b1;a3|b2,b3;``."""
        n_a, n_b = np.diff(end_a, prepend=-1), np.diff(end_b, prepend=-1)
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(end_b + 1 - n_b, n_a)] = 4 * a
        codes[np.arange(len(b)) + np.repeat(end_a + 1, n_b)] = 4 * b
        codes[end_a + end_b + 1 - n_b] += 1
        codes[end_a + end_b + 1] += 2
        codes[(end_a + end_b + 1)[last]] += 1
        return "".join("".join(map(self.listed.__getitem__, codes[i : i + PART].tolist())) for i in range(0, len(codes), PART)).split("\n")[:-1]

    def align(self, texts: list[str | None]) -> pa.Array:
        """A struct for every text, as ``align_texts`` describes it."""
        numbers, groups, found = np.zeros((len(texts), 5), np.int64), [[] for _ in texts], [np.zeros((2, 0), np.int64)]
        wide = len(self.bytes_a) * len(self.bytes_b)
        for parts in part_groups((f" {t}" if t else "" for t in texts), PART if self.apart else sys.maxsize):
            words = [CUT.split(part[1:]) if self.apart and part else [part[1:]] * bool(part) for _, part in parts]
            if len(self.known) > HELD or len(self.pairs) > 10 * HELD:
                self._forget()
            new = set(chain.from_iterable(words)).difference(self.known)
            alone = {w for w in new if not self.apart or not w or w[0].isspace() or w[-1].isspace()}
            for some in ([*(new - alone)], *([w] for w in alone)):
                if some:
                    self._learn(some)
            at = [[*map(self.known.__getitem__, some)] for some in words]
            for (row, _), some in zip(parts, at):
                groups[row].append("".join(map(self.groups.__getitem__, some)))
            rows = np.repeat([row for row, _ in parts], [len(some) for some in at])
            of = self.words[np.fromiter(chain.from_iterable(at), np.int64, len(rows))]
            upto = np.vstack([np.zeros((1, 5), np.int64), np.cumsum(of[:, :5], axis=0)])
            to = np.cumsum([0, *map(len, at)])
            np.add.at(numbers, [row for row, _ in parts], upto[to[1:]] - upto[to[:-1]])
            n, first = of[:, 5], of[:, 6]
            pairs = self.pairs[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
            found.append(summed(np.repeat(rows, n) * wide + pairs[:, 0], pairs[:, 1]))
        keys, times = summed(*np.concatenate(found, axis=1))
        fits = numbers[:, 4] == 0
        numbers[~fits] = 0
        kept = fits[keys // wide]
        keys, times = keys[kept], times[kept]
        x, y = np.divmod(keys % wide, len(self.bytes_b))
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)), pa.array(y.astype(np.int32)), pa.array(times)], ["a", "b", "times"])
        to = np.searchsorted(keys, np.arange(len(texts) + 1) * wide).astype(np.int32)
        described = pa.array(["".join(g)[:-1] if fit else "" for g, fit in zip(groups, fits)], pa.string())
        columns = [*(pa.array(numbers[:, k]) for k in range(4)), described, pa.ListArray.from_arrays(pa.array(to), links)]
        return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def linked_tokens(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, ids and number of times of the pairs of tokens that share a group, in the order of the groups."""
    n, to_a, to_b = n_a * n_b, np.cumsum(n_a), np.cumsum(n_b)
    wide, listed = np.flatnonzero(n > WIDE), np.where(n > WIDE, 0, n)
    group = np.repeat(np.arange(len(n)), listed)
    at = np.arange(len(group)) - np.repeat(np.cumsum(listed) - listed, listed)
    found = [(group, a[(to_a - n_a)[group] + at // n_b[group]], b[(to_b - n_b)[group] + at % n_b[group]], np.ones(len(group), np.int64))]
    for g in wide:  # few different ids, each many times: pairs are counted, not listed
        (x, many_x), (y, many_y) = (np.unique(ids[to[g] - size[g] : to[g]], return_counts=True) for ids, to, size in ((a, to_a, n_a), (b, to_b, n_b)))
        found.append((np.full(len(x) * len(y), g), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(many_x, many_y).ravel()))
    if not len(wide):
        return found[0]
    columns = [np.concatenate(column) for column in zip(*found)]
    order = np.argsort(columns[0], kind="stable")
    return tuple(column[order] for column in columns)


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``keys``, rising, with the sums of their ``times``."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def linked_ids(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids that share a group, and how often they do."""
    _, x, y, times = linked_tokens(a, b, n_a, n_b)
    keys, times = summed(x.astype(np.int64) << 32 | y, times)
    return keys >> 32, keys & 0xFFFFFFFF, times


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text", name: str = "alignment") -> DataFrame:
    """``docs`` with a struct column that aligns the tokens of two tokenizers on a blank and the text.

    ``n_a``, ``n_b``, ``n_groups``, ``n_links``: numbers of tokens, groups and pairs of tokens in a group;
    ``groups``: the ids of every group; ``links``: distinct pairs of ids that share a group, with the
    number of ``times``. A text that is null or empty, or that a tokenizer does not give back byte by byte,
    has no tokens. The column replaces one of its name. Both files are read where the job starts.
    """
    with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    docs = docs.drop(name)
    at = docs.columns.index(text)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(at)), 0).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < batch.num_rows:  # rows of about PART characters at a time
                before = sizes[begin - 1] if begin else 0
                some = batch.slice(begin, max(1, int(np.searchsorted(sizes, before + PART, "right")) - begin))
                yield pa.RecordBatch.from_arrays([*some.columns, aligner.align(some.column(at).to_pylist())], [*batch.schema.names, name])
                begin += some.num_rows

    return docs.mapInArrow(aligned, T.StructType([*docs.schema.fields, T.StructField(name, T._parse_datatype_string(ALIGNMENT))]))


def rate_links(rows: DataFrame, links: str, common: int = COMMON) -> DataFrame:
    """``rows`` without ``links``, with ``n_best`` and ``count_sum`` over them.

    A pair's count is the number of rows that hold it. ``count_sum`` adds up the counts of all links,
    ``n_best`` is the number of links whose count is the highest of their id a. The ``common`` pairs with
    the highest counts are sent to every executor; links with rarer pairs are joined by a shuffle.
    ``rows`` must differ in their columns other than ``links``.
    """
    spark, keys = rows.sparkSession, [c for c in rows.columns if c != links]
    single = rows.select(*keys, F.explode_outer(links).alias("_link")).select(*keys, F.struct("_link.a", "_link.b").alias("_pair"), F.col("_link.times").alias("_times"))
    counts = single.where("_times is not null").groupBy(F.col("_pair.a").alias("_a"), F.col("_pair.b").alias("_b")).agg(F.count("*").alias("_n"))
    counts = stored(counts.withColumn("_best", F.col("_n") == F.max("_n").over(Window.partitionBy("_a"))), run_dir(spark, "pair-counts"))
    usual = counts
    if counts.count() > common:
        usual = stored(counts.orderBy(F.desc("_n"), "_a", "_b").limit(common), run_dir(spark, "usual-pairs"))
    on = [F.col("_pair.a") == F.col("_a"), F.col("_pair.b") == F.col("_b")]
    rated = single.join(F.broadcast(usual), on, "left")
    if usual is not counts:
        left_out = F.col("_times").isNotNull() & F.col("_n").isNull()
        rare = counts.join(usual, ["_a", "_b"], "left_anti").hint("merge")
        rated = rated.where(~left_out).union(rated.where(left_out).select(single.columns).join(rare, on))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("long")
    return rated.groupBy(*keys).agg(total(F.when(F.col("_best"), F.col("_times"))).alias("n_best"), total(F.col("_times") * F.col("_n")).alias("count_sum"))


def document_alignments(spark: SparkSession, root: str, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Per document: tokens, groups and links of two tokenizers, a digest of the groups, and how usual the links are.

    The tokenizers are by default those of the folder TOKENIZER_DIR. ``groups_sha256`` is empty without tokens.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    docs = align_texts(docs, byte_path or os.path.join(folder, BYTE_FILE), piece_path or os.path.join(folder, PIECE_FILE))
    a = F.col("alignment")
    digest = F.when(a.n_groups > 0, F.sha2(a.groups, 256)).otherwise("").alias("groups_sha256")
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", a.n_a, a.n_b, a.n_groups, a.n_links, digest, a.links)
    rated = rate_links(stored(docs.toDF("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"), run_dir(spark, "alignments")), "links")
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
