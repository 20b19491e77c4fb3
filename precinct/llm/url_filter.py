"""Allowing and blocking URLs by rules and, beyond them, by a learnt model.

The model is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled URLs. Parsing, rules, features and scores are
Spark SQL and Spark ML expressions that run inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.tables import read

#: (host, path, verdict); the longest fitting rule decides.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: URLs to fit the model on, made up for this purpose: 1 is unwanted, 0 is fine. A URL is unwanted for
#: a word in its host or in its path. Both kinds of word come in the same surroundings, and names of
#: random letters are fine, so that only the words themselves speak against a URL.
LABELLED_URLS_SQL = """
WITH words AS (
  SELECT explode(array(
    'casino', 'poker', 'slots', 'betting', 'bets', 'jackpot', 'lottery', 'pills', 'viagra', 'steroids',
    'porn', 'xxx', 'adult', 'escorts', 'singles', 'spam', 'ads', 'adserver', 'clickbait', 'payday')) AS word, 1 AS label
  UNION ALL
  SELECT explode(array(
    'weather', 'garden', 'library', 'university', 'station', 'museum', 'theatre', 'history', 'science', 'recipes',
    'travel', 'school', 'council', 'hospital', 'market', 'football', 'music', 'archive', 'village', 'engineering',
    'bakery', 'railway', 'climate', 'painting', 'letters', 'forum', 'castle', 'river', 'software', 'health',
    'address', 'roads', 'shadow', 'besides', 'spaniel', 'pillar', 'better', 'alphabet', 'adults-education', 'lots')), 0
), shapes AS (
  SELECT explode(array('%', 'my-%', '%-online', 'best-%', '%-world', 'the%', '%24')) AS shape
), hosts AS (
  SELECT replace(shape, '%', word) AS name, label FROM words CROSS JOIN shapes
  UNION ALL
  SELECT translate(substr(md5(string(id)), 1, 5 + id % 6), '0123456789abcdef', 'etaoinshrdlucmfw'), 0 FROM range(600)
), places AS (
  SELECT explode(array('/', '/en/12', '/2023/7.html', '/a/301/')) AS path, 0 AS label
  UNION ALL
  SELECT replace(shape, '%', word), label FROM words
  CROSS JOIN (SELECT explode(array('/%', '/en/%/', '/%-online/12.html', '/my-%/3')) AS shape)
)
SELECT concat('https://', element_at(array('', 'www.', 'm.', 'blog.'), 1 + pmod(hash(name, path), 4)), name,
              element_at(array('.example.com', '.example.net', '.example.org'), 1 + pmod(hash(path, name), 3)), path) AS url,
       greatest(h.label, p.label) AS label
FROM hosts h JOIN places p ON pmod(xxhash64(name, path), 30) = 0 OR p.path IN ('/', '/en/12', '/2023/7.html', '/a/301/')
"""


def host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(text: Column, mark: str, sizes: tuple[int, ...]) -> Column:
    """The text's character n-grams with a mark in front; ``<`` and ``>`` stand for its ends."""
    text = F.concat(F.lit("<"), text, F.lit(">"))

    def of_size(n: int) -> Column:
        # The function passed to transform must take one argument; a second one would be the position.
        grams = F.transform(F.sequence(F.lit(1), F.length(text) - n + 1),
                            lambda start: F.concat(F.lit(mark), F.substring(text, start, F.lit(n))))
        return F.when(F.length(text) >= n, grams).otherwise(F.array().cast("array<string>"))

    return F.concat(*map(of_size, sizes))


def _featured(urls: DataFrame) -> DataFrame:
    grams = F.array_distinct(F.concat(_grams(F.col("host"), "h", (4, 5)), _grams(F.col("path"), "p", (4, 5))))
    return urls.withColumn("grams", grams)


def fit(labelled: DataFrame, buckets: int = 1 << 16, regularisation: float = 0.0001) -> PipelineModel:
    """Fit the model on (url, label 0 or 1); the table is meant to be small and is held in memory."""
    rows = _featured(labelled.where("label is not null").select(
        F.col("label").cast("double"), host("url").alias("host"), path("url").alias("path")))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True),
        LogisticRegression(maxIter=40, regParam=regularisation, standardization=False)]).fit(rows.coalesce(1))


def _rule(part: int, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule's name (0) or verdict (1)."""
    found = []
    for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(start))
        found.append(F.when(fits, (name + start, verdict)[part]))
    return F.coalesce(*found, F.lit(None).cast("string"))


def judged(urls: DataFrame, model: PipelineModel, rules: tuple[tuple[str, str, str], ...] = RULES,
           id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge each URL: the id column, host, path, rule, verdict and score.

    verdict is allow or block, from the longest rule that fits host and path or
    else from the model; score is the model's log-odds of unwanted. A null URL, or one
    without ``://``, has an empty host and path and is judged by the model.
    Repeated rows are judged each; other columns are ignored.
    """
    rows = _featured(urls.select(F.col(id_col), host(url_col).alias("host"), path(url_col).alias("path")))
    scored = model.transform(rows)
    verdict = F.coalesce(_rule(1, rules), F.when(F.col("prediction") > 0, "block").otherwise("allow"))
    return scored.select(id_col, "host", "path", _rule(0, rules).alias("rule"), verdict.alias("verdict"),
                         F.element_at(vector_to_array("rawPrediction"), 2).alias("score"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judged(read(spark, data_dir, "pages"), fit(spark.sql(LABELLED_URLS_SQL)))
