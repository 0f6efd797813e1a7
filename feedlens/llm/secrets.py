"""Secrets in texts: fixed patterns, and a character Markov model that tells random strings from words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import materialize

KEYWORDS = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = KEYWORDS + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
# A long run of key characters; whether it is random is for the model to say.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}+"
FIRST, SYMBOLS = ord("+"), ord("z") - ord("+") + 1


def found_spans(text: Column, kind: str, pattern: str) -> Column:
    """Array of (kind, start, end, value) for all matches, in code points with the end exclusive.

    The pieces between the matches give the positions: a match begins after all pieces and matches before it.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def add(s: Column, part: Column) -> Column:
        start = s["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(part["value"].isNull(), s["spans"]).otherwise(F.concat(s["spans"], F.array(span))).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def base_spans(text: Column) -> dict[str, Column]:
    """Spans by fixed pattern. An assignment counts if its value has at least six characters."""
    spans = {kind: found_spans(text, kind, pattern) for kind, pattern in PATTERNS.items()}
    spans["assign"] = F.filter(spans["assign"], lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6)
    return spans


def _codes(text: Column) -> Column:
    """The characters of a text as numbers below SYMBOLS; the text is cut up once, however long it is."""
    return F.transform(F.split(text, ""), lambda c: F.least(F.greatest(F.ascii(c) - FIRST, F.lit(0)), F.lit(SYMBOLS - 1)))


def labelled_samples(docs: DataFrame, rows: int = 4000, seed: int = 3) -> DataFrame:
    """(text, random): about ``rows`` ordinary words of the documents and as many strings that are random by construction.

    The random ones are digests of the sampled rows in three usual spellings. Ordinary names are words
    of letters, some joined, numbered or capitalised as identifiers and paths are, numbers, and the marks that rules are drawn with. ``rows`` bounds the sample at any corpus size.
    """
    total = docs.count()
    h = F.xxhash64(F.lit(seed), "text")
    drawn = docs.where(F.pmod(h, F.lit(1 << 30)) < F.lit(float(1 << 30)) * rows / 8 / max(total, 1)).select("text", h.alias("h"))
    digest = F.sha2(F.concat_ws(":", "h", F.lit(seed)), 256)
    letters = F.base64(F.unhex(digest))
    random = F.array(digest, letters, F.upper(F.translate(letters, "+/=", "")), F.translate(letters, "+/=", "-_"))
    names = F.slice(F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}"), F.lit(0)), 1, 24)

    def joined(i: Column) -> Column:
        three = F.slice(names, i * 3 - 2, 3)
        ways = [F.array_join(three, "-"), F.array_join(three, "_"), F.concat(F.array_join(three, "_"), F.lit("_"), (i * 7).cast("string"))]
        ways += [F.concat(F.lit("/"), F.array_join(three, "/")), F.upper(F.array_join(three, "_")), F.array_join(F.transform(three, F.initcap), "")]
        return F.get(F.array(*ways), (i - 1) % len(ways))

    rules = F.array(*[F.lit(c * 4) for c in "-=_+/"])
    names = F.concat(F.transform(F.sequence(F.lit(1), F.lit(8)), joined), names, rules, F.array(F.abs("h").cast("string")))
    return drawn.select(F.explode(random).alias("text"), F.lit(True).alias("random")).union(drawn.select(F.explode(names).alias("text"), F.lit(False).alias("random")))


def learn_ratios(samples: DataFrame) -> Column:
    """The log ratio of both models' transition chances for each pair of characters, as an array constant.

    Each model counts transitions in its samples, with one observation added for every pair. The table has
    one entry per pair of characters, whatever the size of the samples.
    """
    codes = samples.where("length(text) > 1").select("random", _codes(F.col("text")).alias("codes"))
    neighbours = F.arrays_zip(F.slice("codes", 1, F.size("codes") - 1).alias("a"), F.slice("codes", 2, F.size("codes") - 1).alias("b"))
    pairs = codes.select("random", F.inline(neighbours)).select("random", (F.col("a") * SYMBOLS + F.col("b")).alias("pair"))
    counts = pairs.groupBy("pair").pivot("random", [True, False]).count().toDF("pair", "r", "w").fillna(0)
    by_pair = {row.pair: (row.r, row.w) for row in counts.collect()}
    sums = [[1.0 * SYMBOLS, 1.0 * SYMBOLS] for _ in range(SYMBOLS)]
    for pair, both in by_pair.items():
        for k in (0, 1):
            sums[pair // SYMBOLS][k] += both[k]
    ratio = lambda pair, r, w: ((r + 1) / sums[pair // SYMBOLS][0]) / ((w + 1) / sums[pair // SYMBOLS][1])
    values = [ratio(pair, *by_pair.get(pair, (0, 0))) for pair in range(SYMBOLS * SYMBOLS)]
    return F.transform(F.from_json(F.lit(str(values)), "array<double>"), lambda v: F.log(v))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = 12.0, name: str = "secrets") -> DataFrame:
    """Every row of ``docs`` with an array ``name`` of (kind, start, end) in order of start, then kind.

    Kinds: ``assign``, ``access`` and ``hex`` by fixed pattern, and ``random`` for a long string whose log-likelihood
    under the model of random strings exceeds that under the model of ordinary names by ``least_ratio``, and
    which overlaps no other span. A null or empty text has none; a column called ``name`` is replaced.
    ``samples`` (text, random) defaults to a bounded sample of the documents' own words.
    """
    ratios = materialize(docs.sparkSession.range(1).select(learn_ratios(labelled_samples(docs.select("text")) if samples is None else samples).alias("r"))).first().r
    table = F.from_json(F.lit(str(ratios)), "array<double>")
    text = F.coalesce("text", F.lit(""))
    base = reduce(F.concat, base_spans(text).values())
    found = docs.withColumn(name, F.struct(base.alias("base"), found_spans(text, "random", TOKEN).alias("tokens")))

    def random(s: Column) -> Column:
        begin = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("total"))
        add = lambda so_far, code: F.struct(
            code.alias("last"), (so_far["total"] + F.coalesce(F.get(table, so_far["last"] * SYMBOLS + code), F.lit(0.0))).alias("total")
        )
        return F.aggregate(_codes(s["value"]), begin, add, lambda end: end["total"]) >= least_ratio

    known = F.col(f"{name}.base")
    free = lambda s: ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    spans = F.concat(known, F.filter(f"{name}.tokens", lambda s: free(s) & random(s)))
    order = F.array(*[F.lit(k) for k in (*PATTERNS, "random")])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.withColumn(name, F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first counts in full."""
    def step(s: Column, span: Column) -> Column:
        start = F.greatest(span["start"], s["at"])
        gap = F.substring(text, s["at"] + 1, start - s["at"])
        new = F.struct(span["end"].alias("at"), F.concat(s["out"], gap, F.lit("<"), span["kind"], F.lit(">")).alias("out"))
        return F.when(span["end"] <= s["at"], s).otherwise(new)

    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number of secrets by pattern, a digest of those spans, and all spans of every document."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = listed(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *[count(k) for k in PATTERNS], F.sha2(base, 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
