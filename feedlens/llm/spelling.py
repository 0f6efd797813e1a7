"""Groups words of a corpus with the more usual spelling they are one edit away from.

Similar words are found by pivotal grams. The two-letter grams of all words are put in order, rare ones
first. A word's prefix is its PREFIX rarest grams (and those as rare as the last of them), and its
pivots are the two grams of the prefix that do not overlap and are rarest together. One edit cannot touch
both pivots, so of two words one edit apart the one whose prefix ends earlier in the order has a pivot
in the other's prefix, moved by at most one place. Pairs that share such a gram are compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.text_parts import text_parts
from feedlens.session import materialize

LETTER = "A-Za-zÀ-ÿ"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
PREFIX, HELD = 3, 200_000
MOVES = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]  # how much longer the other word is, and how far a kept gram moves
GRAMS = "struct<mask:bigint,last:int,prefix:array<struct<gram:int,at:int>>,pivots:array<struct<gram:int,at:int>>>"


def count_words(docs: DataFrame, text: str = "text", least_length: int = 6) -> DataFrame:
    """(word, n): runs of letters in the texts, A to Z in lower case, with their number of occurrences.

    Letters are A to Z and U+00C0 to U+00FF. Null texts have no words. Every task adds up its own counts first.
    """
    run = re.compile(f"[{LETTER}]{{{least_length},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        merged = Counter()
        for word, n in counts.items():
            merged[word.lower() if word.isascii() else word.translate(LOWER)] += n
        return pa.RecordBatch.from_arrays([pa.array(merged.keys(), pa.string()), pa.array(merged.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                for part in text_parts(value.as_py() or ""):
                    counts.update(run.findall(part))
                if len(counts) > HELD:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    return docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def cheapest_pair(grams: list[tuple[int, int]], cost: list[int]) -> list[tuple[int, int]]:
    """The two of ``grams`` (gram, place), in order of place, that do not overlap and cost least together.

    ``single`` holds the cheapest gram up to two places back, ``pair`` the cheapest pair up to here.
    """
    single = pair = None
    waiting = []
    for gram in grams:
        waiting.append(gram)
        while waiting[0][1] <= gram[1] - 2:
            if single is None or cost[waiting[0][0]] < cost[single[0]]:
                single = waiting[0]
            waiting.pop(0)
        if single is not None and (pair is None or cost[single[0]] + cost[gram[0]] < cost[pair[0][0]] + cost[pair[1][0]]):
            pair = (single, gram)
    return list(pair)


def word_grams(words: DataFrame) -> DataFrame:
    """``words`` with a struct ``grams``: prefix and pivots as (gram, place), the prefix's last gram, and a bitmap of all grams."""
    places = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    counts = words.select("word", places.alias("at")).groupBy(F.substring("word", F.col("at"), F.lit(2)).alias("gram")).agg(F.count("*").alias("n"))
    order = counts.orderBy("n", "gram").collect()  # at most the square of the number of letters
    known = words.sparkSession.sparkContext.broadcast(({r.gram: i for i, r in enumerate(order)}, [r.n for r in order]))
    kind = T._parse_datatype_string(GRAMS)

    @F.arrow_udf(kind)
    def measured(words: pa.Array) -> pa.Array:
        (rank, cost), rows = known.value, []
        for word in words.to_pylist():
            grams = [(rank[word[i : i + 2]], i) for i in range(len(word) - 1)]
            mask = 0
            for gram, _ in grams:
                mask |= 1 << gram % 63
            last = sorted(grams)[PREFIX - 1][0]
            prefix = [g for g in grams if g[0] <= last]
            listed = lambda some: [{"gram": g, "at": at} for g, at in some]
            rows.append({"mask": mask, "last": last, "prefix": listed(prefix), "pivots": listed(cheapest_pair(prefix, cost))})
        return pa.array(rows, pa.struct([("mask", pa.int64()), ("last", pa.int32()), *((k, pa.list_(pa.struct([("gram", pa.int32()), ("at", pa.int32())]))) for k in ("prefix", "pivots"))]))

    return words.withColumn("grams", measured("word"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near), both ways round, of different words one inserted, deleted or replaced character apart.

    ``words`` holds each ``word`` once, of four letters or more.
    """
    g = F.col("grams")
    words = materialize(word_grams(words.select("word")).select("word", F.length("word").alias("size"), g.mask.alias("mask"), g.last.alias("last"), g.prefix.alias("prefix"), g.pivots.alias("pivots")))
    moves = F.explode(F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(by).alias("by")) for longer, by in MOVES]))
    own = words.select("word", "size", "mask", "last", F.inline("pivots")).select("*", moves.alias("move"))
    own = own.select("word", "mask", "last", "gram", (F.col("at") + F.col("move.by")).alias("at"), (F.col("size") + F.col("move.longer")).alias("size"))
    other = words.select(F.col("word").alias("near"), "size", F.col("mask").alias("_mask"), F.col("last").alias("_last"), F.inline("prefix"))
    alike = F.bit_count(F.col("mask").bitwiseXOR(F.col("_mask"))) <= 4  # a replaced character takes two grams and adds two
    pairs = own.join(other, ["gram", "at", "size"]).where((F.col("last") <= F.col("_last")) & alike & (F.levenshtein("word", "near", 1) == 1))
    return pairs.select(F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for a table (word, form) without cycles: the end of the chain of forms that begins at each word."""
    roots, moved = materialize(forms.select("word", F.col("form").alias("root"))), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.drop("moved").join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
    return roots.drop("moved")


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """``words`` (word, n) with the spelling that each is probably a variant of.

    ``n_near``: number of words one edit away. ``form``: the most frequent of them (of equally frequent
    ones the first in code-point order), with its number ``form_n``, if it occurs at least ``times`` as often as
    the word; otherwise null. ``root``: where the chain of forms ends, the word itself if it has none.
    """
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(words).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first"))
    rated = words.join(near, "word", "left").withColumn("form_n", -F.col("first.less"))
    usual = F.col("form_n") >= times * F.col("n")
    rated = materialize(rated.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("first.near")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")))
    roots = last_forms(rated.where("form is not null"))
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_spellings(docs: DataFrame, least_n: int = 5) -> DataFrame:
    """``group_spellings`` of all words of six letters or more that occur ``least_n`` times in the texts of ``docs``."""
    return group_spellings(materialize(count_words(docs).where(F.col("n") >= least_n)))
