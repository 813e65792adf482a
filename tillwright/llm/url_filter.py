"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams of host and path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAMS = (3, 4, 5)
FEATURES = 1 << 15

#: Made-up addresses of the kinds a text corpus leaves out (gambling, pills, adult, loans, counterfeits, downloads).
BLOCKED = """
casino-royal.example/en/1 online-casino.example/slots best-casino.example/win casino-bonus.example/free
casino-win.example/play bet-now.example/odds free-bets.example/today sports-bets.example/en bets-online.example/live
poker-room.example/join free-poker.example/chips lottery-win.example/prize jackpot-slots.example/spin
cheap-pills.example/order buy-pills.example/de pills-online.example/shop viagra-store.example/buy
cheap-meds.example/discount weight-loss-pills.example/fast porn-tube.example/video free-porn.example/watch
xxx-videos.example/hot adult-cams.example/live sex-chat.example/girls hot-singles.example/meet
payday-loans.example/apply fast-loans.example/cash easy-money.example/rich crypto-doubler.example/invest
replica-watches.example/sale fake-handbags.example/cheap free-download-crack.example/keygen warez-serials.example/full
""".split()

#: Made-up addresses of ordinary sites.
ALLOWED = """
city-library.example/catalogue/novels news.daily.example/world/election-results www.university.example/research/physics
forum.cycling.example/topic/331 www.weather.example/forecast/berlin hospital.example/contact school.example/lessons/math
wiki.history.example/roman-empire travel.example/guides/lisbon music.example/albums science.example/papers/2020 gov.example/forms
theatre.example/programme/autumn thornton-and-sons.example/about blog.stone-carving.example/2019/05/first-steps rivers.example/maps/north
www.carpentry.example/how-to observatory.example/tonight translation.example/de/woerter birds.example/species/heron
tenders.example/notices/201 law.example/cases/1998 tennis-club.example/results chess.example/openings
engineering.example/bridges www.farming.example/soil photo.example/gallery/7 radio.example/programme railway.example/timetable
shop.garden-tools.example/spades museum.example/en/visit insurance.example/help bakery.example/menu parliament.example/debates
literature.example/authors docs.database.example/manual/index.html dictionary.example/en/word health.example/advice charity.example/donate
""".split()


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty for null and for text without `://`."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    parts = [F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table (url, label): 1 for addresses to block."""
    rows = [("http://" + u, float(label)) for label, urls in ((1, BLOCKED), (0, ALLOWED)) for u in urls]
    return spark.createDataFrame(rows, "url string, label double")


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on a small table (url, label). It reads columns host and path of what it later judges."""
    grams = [NGram(n=n, inputCol="url_chars", outputCol=f"url_grams_{n}") for n in NGRAMS]
    # Case, digits and the top-level domain say nothing about a page's kind.
    chars = ("split(regexp_replace(regexp_replace(lower(concat('^', host, '/', path, '$')), '[0-9]+', '0'), "
             "'[.](com|net|org|example)(?=[./])', ''), '')")
    joined = " , ".join(g.getOutputCol() for g in grams)
    stages = [SQLTransformer(statement=f"SELECT *, {chars} AS url_chars FROM __THIS__"), *grams,
              SQLTransformer(statement=f"SELECT *, concat({joined}) AS url_grams FROM __THIS__"),
              HashingTF(numFeatures=FEATURES, binary=True, inputCol="url_grams", outputCol="url_features"),
              LogisticRegression(featuresCol="url_features", labelCol="label", probabilityCol="url_probability",
                                 regParam=0.01, maxIter=50, standardization=False)]
    host, path = host_and_path("url")
    return Pipeline(stages=stages).fit(labelled.select(host.alias("host"), path.alias("path"), "label").repartition(1))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) for every row of pages (page_id, url, ...).

    A rule is (`host/path`, `allow` or `block`). It fits its host and all subdomains if the path starts with its path;
    of several the longest wins, of equally long ones the first. A URL without a path fits none. Where no rule fits, the model blocks from a
    probability of 0.5. URLs without a host are judged by the model like any other. Other columns are not read.
    """
    host, path = host_and_path("url")
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0]), reverse=True)[::-1]:
        on, _, start = text.partition("/")
        fits = ((F.col("host") == on) | F.col("host").endswith("." + on)) & F.col("path").startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    score = vector_to_array("url_probability")[1]
    return model.transform(pages).select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("block_score"))
