"""Block or allow URLs by rules, and by boosted trees on lexical features where no rule fits.

The trees learn from labelled URLs, by default those that a rule decides. Features: length, path
depth, share of digits, entropy of the characters, number of parameters, hyphens and labels of the
host, and how often URLs with the same last host label were blocked in the training sample.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "depth", "digits", "entropy", "params", "hyphens", "labels", "suffix_rate"]

#: (verdict, host and path prefix)
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add `host` (A-Z lower-cased) and `path` to a column `url`; both are empty without a `://`."""
    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def with_rule(urls: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Add the longest rule that fits `host` and `path`, and its verdict; null where none fits.

    A rule `host/path` fits its host and that host's subdomains if the URL's path starts with the
    rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, path = text.partition("/")
        fits = ((F.col("host") == domain) | F.endswith("host", F.lit("." + domain))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return urls.withColumns({"rule": rule, "verdict": verdict})


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features that need nothing but `url`, `host` and `path`, and the `suffix`."""
    count = lambda c, pattern: F.coalesce(F.regexp_count(c, F.lit(pattern)), F.lit(0)).cast("double")
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1)).cast("double")
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.withColumns(
        {
            "length": F.length(url).cast("double"), "depth": count(F.col("path"), "/[^/]"), "digits": count(url, "[0-9]") / length,
            "entropy": entropy, "params": count(url, "[?&][^=&#]+="), "hyphens": count(F.col("host"), "-"),
            "labels": count(F.col("host"), "[^.]+"), "suffix": F.substring_index("host", ".", -1),
        }
    )


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    rules: list[tuple[str, str]] = RULES,
    id_column: str = "page_id",
    url_column: str = "url",
    sample: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """One row per page: id, host, path, the rule that fits, and the verdict (block or allow).

    `labelled` has columns url and blocked (boolean); without it the pages that a rule decides are
    the labelled ones. Only training is limited: the trees see `sample` labelled URLs, picked by
    hash. If these are all blocked or all allowed, or there are none, URLs without a rule get the
    one label there is, or allow.

    - A null URL, or one without `://`, has an empty host and path and is judged by the trees too.
    - Repeated rows and null ids keep their rows. Other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    judged = with_rule(with_host_and_path(pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))), rules)
    if labelled is None:
        known = judged.where("verdict is not null").select("url", (F.col("verdict") == "block").alias("blocked"))
    else:
        known = labelled.select("url", "blocked").where("url is not null and blocked is not null")
    known = known.orderBy(F.xxhash64(F.lit(seed), "url"), "url", "blocked").limit(sample)
    known = scratch.save(with_features(with_host_and_path(known)).withColumn("label", F.col("blocked").cast("double")))
    seen = known.agg(F.min("label"), F.max("label")).first()
    if seen[0] == seen[1]:
        return judged.select(
            F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit("block" if seen[0] else "allow")).alias("verdict")
        )
    rates = scratch.save(known.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_rate")))

    def vectors(rows: DataFrame) -> DataFrame:
        rows = rows.join(F.broadcast(rates), "suffix", "left").fillna(0.5, ["suffix_rate"])  # no more rows than the sample
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=seed).fit(vectors(known))
    scored = trees.transform(vectors(with_features(judged)))
    guess = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"))
