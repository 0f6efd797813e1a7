"""Benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, units after a number and names inside a sentence become typed
placeholders, the rest lower-case words without punctuation. Windows of WINDOW template words are
looked up among those of the benchmark; one of placeholders alone, as in a table of numbers, only with
its values. What stood in the placeholders must map consistently from
the question to the document: one value for each value. Where it does not, the words copied literally
still count. A document counts as contaminated by a question if it has at least ``least_share`` of the
question's words, or LONG of them in a row. A question shorter than a window must be there literally,
since its template alone says too little.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.joins import join_measured
from feedlens.session import materialize

WINDOW, LONG = 5, 13
UNITS = "mm|cm|m|km|in|ft|yd|mi|miles?|inch(?:es)?|feet|met(?:er|re)s?|g|mg|kg|lb|lbs|oz|ml|l|lit(?:er|re)s?|s|ms|min|minutes?|h|hours?|days?|weeks?|years?|dollars?|euros?|cents?|percent"
UNIT = rf"(?<=[0-9]\x20)(?:{UNITS})(?![A-Za-z])"
NUMBER = r"(?<![A-Za-z0-9])[0-9](?:[0-9.,:/]*[0-9])?(?![A-Za-z0-9])"
NAME = r"(?<=[a-z,;]\x20)[A-Z][a-z]+"
PUNCTUATION = "\"'`.,;:!?()[]{}<>|/\\*$%&^~_+-@"


def template(text: Column) -> Column:
    """The words of the template with single blanks between them; a placeholder reads ``#kind=value``."""
    text = F.translate(text, "#=", "")
    for kind, pattern in (("u", UNIT), ("n", NUMBER), ("p", NAME)):
        text = F.regexp_replace(text, pattern, f"#{kind}=$0")
    return F.trim(F.regexp_replace(F.lower(F.translate(text, PUNCTUATION, "")), r"\s+", " "))


def plain_words(template: Column) -> Column:
    """The words of a template without the values of its placeholders."""
    return F.split(F.regexp_replace(template, "=[^ ]*", ""), " ")


def window_hashes(words: Column, plain: Column, width: int = WINDOW) -> Column:
    """A hash of each run of ``width`` words; none for a shorter text.

    ``words`` are those of the template, ``plain`` the same without values. Both must be columns, not expressions to repeat per run.
    """
    at = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))

    def hashed(i: Column) -> Column:
        kinds, values = ([F.get(column, i + k) for k in range(width)] for column in (plain, words))
        return F.when(reduce(Column.__and__, [kind.startswith("#") for kind in kinds]), F.xxhash64(*values)).otherwise(F.xxhash64(*kinds))

    return F.when(F.size(words) >= width, F.transform(at, hashed)).otherwise(F.array().cast("array<bigint>"))


def _placed_windows(texts: DataFrame, key: str, widths: list[int]) -> DataFrame:
    """(key, at, hash, size, run) for every window of ``texts``; runs carry the values of their placeholders."""
    words = texts.select(key, template(F.col("text")).alias("template")).where("template != ''")
    words = words.select(key, F.split("template", " ").alias("words"), plain_words(F.col("template")).alias("plain"))
    placed = [words.select(key, "words", F.posexplode(window_hashes(F.col("words"), F.col("plain"), w)).alias("at", "hash"), F.lit(w).alias("width")) for w in widths]
    return reduce(DataFrame.union, placed).select(key, "at", "hash", F.size("words").alias("size"), F.slice("words", F.col("at") + 1, F.col("width")).alias("run"))


def _in_runs(words: DataFrame, where: list[str], flag: str, name: str) -> DataFrame:
    """``words`` with the length of the run of neighbouring places with ``flag`` that each is in, 0 without the flag."""
    order = F.row_number().over(Window.partitionBy(*where, flag).orderBy("place"))
    words = words.withColumn("_run", F.col("place") - order)
    return words.withColumn(name, F.when(F.col(flag), F.count("*").over(Window.partitionBy(*where, flag, "_run"))).otherwise(0)).drop("_run")


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """(text_key, item_id, share, changed): texts of ``docs``, by hash, that hold a question of ``benchmark``.

    ``changed`` tells whether a number, name or unit differs. Texts and questions that are null or empty
    match nothing. Copies of a text are examined once. Questions with equal text are all reported.
    """
    items = _placed_windows(benchmark.select("item_id", "text"), "item_id", list(range(1, WINDOW + 1)))
    items = materialize(items.where((F.size("run") == WINDOW) | (F.size("run") == F.col("size"))))
    widths = sorted({WINDOW, *(r[0] for r in items.select(F.size("run")).distinct().collect())})
    text_key = F.xxhash64("text").alias("text_key")
    plain = docs.select(text_key, template(F.col("text")).alias("template"))
    plain = plain.select("text_key", F.split("template", " ").alias("words"), plain_words(F.col("template")).alias("plain"))
    hashes = plain.select("text_key", F.explode(F.concat(*[window_hashes(F.col("words"), F.col("plain"), w) for w in widths])).alias("hash"))
    suspects = join_measured(hashes, items.select("hash").distinct(), "hash", "left_semi").select("text_key").distinct()
    texts = join_measured(docs.select("text", text_key), suspects, "text_key", "left_semi").dropDuplicates(["text_key"])

    asked = items.select("item_id", "hash", "size", F.col("at").alias("item_at"), F.col("run").alias("asked"))
    found = _placed_windows(texts, "text_key", widths).drop("size").join(asked, "hash").where((F.size("run") == WINDOW) | (F.col("asked") == F.col("run")))
    found = found.withColumn("shift", F.col("at") - F.col("item_at"))
    pairs = F.arrays_zip(F.sequence(F.col("item_at"), F.col("item_at") + F.size("run") - 1).alias("place"), "asked", "run")
    words = materialize(found.select("text_key", "item_id", "size", "shift", F.inline(pairs)).distinct())

    where = ["text_key", "item_id", "shift"]
    clashing = words.where(F.col("asked").startswith("#")).groupBy(*where, "asked").agg(F.countDistinct("run").alias("values")).where("values > 1")
    words = words.join(clashing, [*where, "asked"], "left").withColumn("literal", F.col("asked") == F.col("run"))
    words = words.withColumn("sound", F.col("values").isNull() | F.col("literal")).withColumn("clash", F.max("values").over(Window.partitionBy(*where)).isNotNull())
    words = _in_runs(_in_runs(words, where, "literal", "copied"), where, "sound", "in_row")
    counted = words.where(~F.col("clash") | (F.col("copied") >= WINDOW) | (F.col("in_row") >= LONG)).groupBy("text_key", "item_id", "size")
    counted = counted.agg(F.countDistinct("place").alias("n"), F.max(~F.col("literal")).alias("changed"), F.max("in_row").alias("in_row"))
    counted = counted.withColumn("share", F.col("n") / F.col("size")).where((F.col("share") >= least_share) | (F.col("in_row") >= LONG))
    return counted.select("text_key", "item_id", "share", "changed")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, least_words: int = 3) -> DataFrame:
    """The rows of ``docs`` whose text holds no question of ``benchmark``; all others are kept as they are.

    Questions of fewer than ``least_words`` words remove nothing, since a text may name the same thing by chance.
    """
    benchmark = benchmark.where(F.size(F.split(template(F.col("text")), " ")) >= least_words)
    held = contaminated_texts(docs.select("text"), benchmark, least_share).select(F.col("text_key").alias("_held")).distinct()
    return join_measured(docs, held, F.xxhash64("text") == F.col("_held"), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id, share, changed) for every document that holds a benchmark question."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held = contaminated_texts(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return join_measured(keyed, held, "text_key").select("doc_id", "item_id", "share", "changed")
