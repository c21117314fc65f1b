"""URL filtering: listed rules first, then a classifier of hosts and paths.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled URLs.  It decides where no rule fits.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules as (verdict, host and path); a rule fits its host and every subdomain of it.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))

#: Words that hosts and paths of unwanted sites commonly hold: adult, gambling, advertising, pills, loans.
UNWANTED = ("adult", "porn", "xxx", "sex", "nude", "escort", "webcam-girls", "casino", "poker", "betting", "slots",
            "jackpot", "roulette", "ads", "adserver", "banner", "tracker", "track", "clickbait", "popup", "affiliate",
            "viagra", "pills", "payday-loan", "free-money", "warez", "crack-keygen")
#: Words that hosts and paths of wanted sites commonly hold.
WANTED = ("news", "wiki", "library", "school", "university", "museum", "science", "weather", "health", "garden",
          "recipes", "travel", "history", "music", "books", "journal", "research", "city", "sports", "forum", "docs",
          "archive", "garage", "energy", "theatre", "review", "language", "nature", "market", "notes", "photo",
          "cinema", "family", "village", "market-report", "blog", "standard", "mountain", "kitchen", "tradition")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``host``, ``path`` and ``label`` (1: unwanted)."""
    shapes = ("{0}.example.com", "www.{0}.example.net", "my-{0}.example.org", "{0}-online.example")
    paths = ("/", "/en/1204", "/de/77.html", "/fr/list/")
    rows = [(host.format(word), path, label) for label, words in ((1.0, UNWANTED), (0.0, WANTED))
            for word in words for host, path in zip(shapes, paths)]
    return spark.createDataFrame(rows, "host string, path string, label double")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL; both empty for a null URL or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)").cast("string"))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits; null if none does."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


class UrlClassifier:
    """Logistic regression on hashed character n-grams of host and path."""

    def __init__(self, *, sizes: tuple[int, ...] = (3, 4, 5), features: int = 1 << 16):
        self.sizes, self.hashing = sizes, HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features,
                                                    binary=True)
        self.model: LogisticRegressionModel | None = None

    def _features(self, urls: DataFrame) -> DataFrame:
        def pieces(text: Column, n: int, mark: str) -> Column:
            at = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
            return F.transform(at, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

        grams = []
        for part, mark in (("host", "h"), ("path", "p")):
            text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
            grams += [pieces(text, n, mark) for n in self.sizes]
        return self.hashing.transform(urls.withColumn("_grams", F.concat(*grams)))

    def fit(self, labelled: DataFrame) -> "UrlClassifier":
        """Learn from ``host``, ``path`` and ``label``."""
        learner = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=25,
                                     predictionCol="_unwanted", probabilityCol="_probability", rawPredictionCol="_raw")
        self.model = learner.fit(self._features(labelled.coalesce(1)))
        return self

    def transform(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``unwanted`` (boolean)."""
        return self.model.transform(self._features(urls)).withColumn("unwanted", F.col("_unwanted") == 1).drop(
            "_grams", "_features", "_unwanted", "_probability", "_raw")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``)."""
    host, path = host_and_path(F.col("url"))
    rows = UrlClassifier().fit(labelled).transform(pages.withColumns({"host": host, "path": path}))
    found = longest_rule(F.col("host"), F.col("path"), rules)
    return rows.withColumns({
        "rule": found["rule"],
        "verdict": F.coalesce(found["verdict"], F.when(F.col("unwanted"), "block").otherwise("allow")),
    }).drop("unwanted")
