"""URL verdicts from host and path rules, and from a logistic regression where no rule applies."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import materialize

# (host and path prefix, verdict); a rule holds for its host and all hosts below it.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

# Labelled URLs, made up in the manner of unwanted and of ordinary sites.
UNWANTED = """
www.casino-royal.test/en/12 online-casino.test/play m.casino-bonus.test/en/8 win-casino.test/slots/4 best-win.test/casino
www.cheap-meds.test/buy/3 cheap-pills-shop.test/en/77 buy-pills.test/order m.diet-pills.test/fr/6 cheap-viagra.test/de/5
ads-server.test/en/9 track-ads.test/click/55 www.ads-network.test/pixel m.ad-track.test/es/31 tracking-ads.test/go
spam-links.test/en/4 www.link-farm.test/page/6 spam-pages.test/7 farm-spam.test/de/18 content-farm.test/en/90
free-betting.test/en/3 www.sports-bets.test/es/9 m.bets-now.test/de/41 free-bets-daily.test/fr/7 best-bet.test/join
adult-video.test/en/2 www.adult-chat.test/es/14 adult-x-cams.test/1 xxx-adult.test/watch m.adult-dating.test/fr/3
""".split()
ORDINARY = """
www.library.test/en/120 news.city-times.test/en/5541 blog.gardener.test/fr/88.html university.test/de/3321 m.weather.test/es/914
museum.test/en/7340?page=2 www.recipes.test/en/402/ therapy-centre.test/en/61 history.test/de/1187 shop.bookstore.test/fr/2290
docs.software.test/en/9001 www.football.test/es/6711.html m.railway.test/de/48 science-journal.test/en/7352 parliament.test/fr/15
blog.travel-notes.test/en/660 www.theatre.test/en/5005 hospital.test/de/272/ m.radio.test/es/8183 archive.letters.test/en/1999
music-school.test/fr/432 www.mountain-club.test/de/5288 forum.bicycle.test/en/3017 astronomy.test/en/64 www.harbour.test/es/7730
m.thornton.test/en/1496 other-things.test/en/2566 www.northern.test/en/883 blog.stations.test/en/9537 inland.test/fr/341
thethings.test/en/5000 www.thehand.test/en/730 m.thestation.test/de/1118 blog.nation.test/es/6992 thewhole.test/fr/1183
www.others.test/de/5366/ m.theatres.test/en/8398 www.thinking.test/en/4737?page=2 thoughts.test/es/4988/ healthy.test/en/29
blog.edition.test/de/7323/ notions.test/fr/4284/ m.thread.test/en/1700 www.ending.test/en/5402 thanks.test/de/1245/
""".split()
BUCKETS = 2048
GRAMS = (3, 4, 5)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://`` or for a null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits; null if none does."""
    found = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if found is None else found


def gram_text(host: Column, path: Column) -> Column:
    """Host and path between two marks; a run of digits counts as one."""
    return F.concat(F.lit("^"), F.regexp_replace(F.concat(host, path), "[0-9]+", "0"), F.lit("$"))


def gram_buckets(text: Column) -> Column:
    """Hash buckets of all character runs of GRAMS lengths in the column ``text``."""

    def runs(size: int) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        found = F.transform(at, lambda i: F.pmod(F.xxhash64(F.substring(text, i, F.lit(size))), F.lit(BUCKETS)).cast("int"))
        return F.when(F.length(text) >= size, found).otherwise(F.array().cast("array<int>"))

    return F.concat(*[runs(size) for size in GRAMS])


def learn_weights(labelled: DataFrame) -> list[float]:
    """Weight per bucket, fitted to ``labelled`` (url, unwanted 0 or 1).

    There is no intercept: a URL of which the model knows nothing gets an even chance, which does not block it.
    """
    host, path = url_parts(F.col("url"))
    buckets = materialize(labelled.coalesce(1).select("unwanted", gram_text(host, path).alias("t")).withColumn("b", gram_buckets(F.col("t"))))
    counts = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda i: F.when(F.array_contains("b", i), 1.0).otherwise(0.0))
    rows = buckets.select(F.col("unwanted").cast("double").alias("label"), array_to_vector(counts).alias("features"))
    model = LogisticRegression(fitIntercept=False, regParam=0.02, standardization=False, maxIter=60).fit(rows)
    return model.coefficients.toArray().tolist()


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, labelled: DataFrame | None = None, name: str = "url_check") -> DataFrame:
    """Every row of ``pages`` with struct ``name``: host, path, rule, verdict and the model's ``unwanted`` chance.

    The longest fitting rule decides; without one the page is blocked if the chance exceeds a half. A null
    or malformed URL has an empty host and path and is judged by the model, which lets it pass. A column
    called ``name`` is replaced. ``labelled`` (url, unwanted) defaults to the small table in this module.
    """
    if labelled is None:
        rows = [(f"http://{u}", flag) for flag, urls in ((1, UNWANTED), (0, ORDINARY)) for u in urls]
        labelled = pages.sparkSession.createDataFrame(rows, "url string, unwanted int")
    table = F.from_json(F.lit(str(learn_weights(labelled))), "array<double>")
    host, path = url_parts(F.col("url"))
    parts = pages.withColumn(name, F.struct(host.alias("host"), path.alias("path"), gram_text(host, path).alias("grams")))
    h, p = F.col(f"{name}.host"), F.col(f"{name}.path")
    total = F.aggregate(F.array_distinct(gram_buckets(F.col(f"{name}.grams"))), F.lit(0.0), lambda s, b: s + F.get(table, b))
    chance, rule = 1 / (1 + F.exp(-total)), matching_rule(h, p, rules)
    own = F.when(chance > 0.5, "block").otherwise("allow")
    return parts.withColumn(name, F.struct(h.alias("host"), p.alias("path"), rule.rule.alias("rule"), F.coalesce(rule.verdict, own).alias("verdict"), chance.alias("unwanted")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")).select("page_id", "url_check.*")
