"""Filtering of URLs by rules and by a classifier of their characters.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs. Rules name a host and a beginning of the
path; they hold for all subdomains, and the longest rule that fits decides before the classifier.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import read_table

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Labelled URLs. Host names are invented from words that blocked and other sites use.
BLOCKED_URLS = """
www.casino-royal.test/slots lucky-casino.test/bonus blog.online-casino.test/win grand-casino.test/play m.casino-jackpot.test/en/1
www.big-win.test/casino win-money.test/now blog.jackpot-win.test/free poker-stars.test/table m.poker-win.test/cash slots-city.test/spin
www.free-bets.test/today bets-online.test/odds blog.sports-bets.test/live best-bets.test/en/7 m.betting-tips.test/odds free-spins.test/casino
www.cheap-pills.test/order pills-online.test/buy blog.diet-pills.test/offer cheap-meds.test/pharmacy m.buy-pills.test/en/3 pharmacy-deals.test/pills
www.viagra-shop.test/buy cheap-loans.test/apply blog.payday-loans.test/fast fast-cash.test/loans m.replica-watches.test/cheap cheap-replica.test/bags
www.adult-video.test/watch adult-chat.test/live blog.adult-dating.test/meet free-adult.test/pics m.xxx-tube.test/video sex-cams.test/live
www.porn-hub.test/video hot-porn.test/free blog.x-rated.test/adult nude-pics.test/free m.escort-girls.test/city adult-x.test/en/5
www.ads-server.test/click track-ads.test/pixel blog.ads-network.test/banner ad-track.test/count m.click-track.test/redirect tracker-ads.test/en/9
www.spam-mail.test/list spam-links.test/page blog.link-farm.test/seo content-farm.test/top m.spam-blog.test/post seo-farm.test/links
www.malware-download.test/exe free-crack.test/keygen blog.warez-download.test/serial torrent-crack.test/free m.phishing-login.test/bank
""".split()
ALLOWED_URLS = """
city-library.test/catalogue national-museum.test/visit history-journal.test/article science-news.test/en/12 weather-report.test/today
university.test/research school-books.test/lessons garden-club.test/roses cooking-blog.test/recipes bread-baking.test/flour
mountain-trails.test/maps river-walks.test/en/4 train-times.test/station bus-routes.test/city open-source.test/project
python-docs.test/tutorial data-tables.test/reference math-notes.test/algebra physics-forum.test/thread chemistry.test/lab
local-news.test/politics morning-paper.test/sports evening-post.test/de/8 the-herald.test/culture daily-times.test/fr/3
orchestra.test/concerts theatre-guide.test/plays film-review.test/2020 art-gallery.test/paintings photo-album.test/landscapes
health-service.test/advice hospital.test/contact dental-care.test/tips running-club.test/training chess-club.test/openings
bird-watching.test/spring animal-rescue.test/dogs farmers-market.test/vegetables honey-bees.test/hives tree-atlas.test/oak
travel-notes.test/es/6 island-ferry.test/timetable hotel-lakeside.test/rooms camping-site.test/tents language-school.test/french
translation.test/dictionary poetry-archive.test/poems novel-readers.test/reviews letters-archive.test/1890 encyclopedia.test/en/77
blog.north-coast.test/en/20 www.old-bridge.test/about m.green-hill.test/fr/14 blog.stone-house.test/de/30 www.winter-light.test/es/41
engineering.test/bridges electric-motors.test/parts bicycle-repair.test/wheels woodworking.test/joints knitting.test/patterns
www.weather-station.test/en/31 m.railway-station.test/de/8 blog.thistle-and-heather.test/es/2 m.thatched-roof.test/fr/5 thunder-north.test/en/64
m.the-other-path.test/en/3 blog.threads.test/de/71 www.fathers-and-mothers.test/en/9 m.northern-thrush.test/es/15 shepherds.test/en/40
m.things-to-learn.test/fr/2 blog.education-nation.test/en/18 www.translation-theory.test/de/4 m.theatre-thursday.test/en/6 the-herring.test/fr/28
blog.relation.test/en/11 m.whether.test/de/52 www.thinking-on-paper.test/es/7 m.earth-and-ocean.test/en/23 anthem.test/de/90
community-centre.test/events town-council.test/minutes tax-office.test/forms court-records.test/search elections.test/results
""".split()


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a parent domain and whose path begins this one; else null.

    Rules are a short list and are checked in every row.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # later, longer rules are asked first
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of three to five characters, marked by the part they come from."""
    def grams(part: Column, mark: str, n: int) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        last = F.greatest(F.char_length(padded) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(n))))

    letters = F.regexp_replace(path, "[0-9]+", "0")
    return F.concat(*[grams(host, "h", n) for n in (3, 4, 5)], *[grams(letters, "p", n) for n in (3, 4, 5)])


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled URLs, ``(url, label)`` with label 1 for blocked."""
    rows = [(f"https://{u}", 1.0) for u in BLOCKED_URLS] + [(f"https://{u}", 0.0) for u in ALLOWED_URLS]
    return spark.createDataFrame(rows, "url string, label double").coalesce(1)


def trained_url_model(labelled: DataFrame, features: int = 1 << 18, penalty: float = 0.01) -> PipelineModel:
    """Fit the classifier on a small table ``(url, label)``."""
    grams = labelled.select("label", url_ngrams(host_of(F.col("url")), path_of(F.col("url"))).alias("_ngrams"))
    counts = HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=features, binary=True)
    regression = LogisticRegression(
        featuresCol="_features", labelCol="label", predictionCol="_blocked", rawPredictionCol="_raw",
        probabilityCol="_probability", regParam=penalty, standardization=False, maxIter=50,
    )
    return Pipeline(stages=[counts, regression]).fit(grams)


def judged_urls(pages: DataFrame, model: PipelineModel, rules: dict[str, str]) -> DataFrame:
    """Return ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``: ``allow`` or ``block``.

    A null URL or one without ``://`` has an empty host and path, fits no rule and is left to
    the classifier. Columns of ``pages`` named like the new ones are replaced.
    """
    rows = pages.select(F.struct(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]).alias("_row"))
    parts = rows.withColumn("host", host_of(F.col("_row.url"))).withColumn("path", path_of(F.col("_row.url")))
    scored = model.transform(parts.withColumn("_ngrams", url_ngrams(F.col("host"), F.col("path"))))
    given = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    return scored.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).select(
        "_row.*", "host", "path", "rule",
        F.coalesce(given, F.when(F.col("_blocked") == 1, "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    return judged_urls(pages, trained_url_model(labelled_urls(spark)), RULES).drop("url")
