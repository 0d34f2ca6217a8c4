"""Allow or block urls by rules and, where no rule fits, by the record of their path template.

A url's path becomes a template: segments that vary (numbers, codes, long titles) turn into
wildcards. A url is labelled unwanted if the main text of its page is judged bad or its own words say so.
Templates form a tree under each host. Going down from the host, a branch whose labelled
urls look like those of the branch above is merged with it; one that differs gets its own share of
unwanted urls, smoothed by the share above. A branch with the very urls of the one above says nothing
new and counts once, however long its path. A template is rejected when that share reaches a half.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import quality
from ticketlens.llm.common import read, stored
from ticketlens.llm.pages import main_text, train

#: Rule (host and path) and verdict. A rule fits its host and all subdomains; the longest that fits wins.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))

#: Words in a url that label it unwanted, whatever its page says.
UNWANTED = ("ads", "adult", "bets", "casino", "escort", "pills", "porn", "spam", "torrent", "viagra", "warez", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, and from there up to ``?``, ``#`` or the end."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``rule, verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | F.endswith(host, F.lit("." + rule[:at]))) & F.startswith(path, F.lit(rule[at:]))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def template(path: Column) -> Column:
    """The segments of a path, varying ones as ``*``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(F.regexp_like(s, F.lit("[0-9]")) | (F.length(s) > 40), "*").otherwise(F.lower(s)))


def template_shares(leaves: DataFrame, smoothing: float = 5.0, alike: float = 2.0) -> DataFrame:
    """Per ``host, template`` of ``leaves`` (with ``n`` urls, ``k`` of them unwanted): the smoothed share of unwanted urls.

    A branch counts as like the one above while its share lies within ``alike`` standard errors.
    """
    chain = F.transform(F.sequence(F.lit(0), F.size("template")), lambda d: F.xxhash64(F.slice("template", F.lit(1), d)))
    steps = leaves.select("host", "template", "n", "k", F.posexplode(chain).alias("depth", "branch"))  # a hash keeps long paths short
    branches = steps.groupBy("host", "depth", "branch").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    total = leaves.agg(F.sum("k"), F.sum("n")).first()
    first = ((total[0] or 0) + 1.0) / ((total[1] or 0) + 2.0)

    def descend(above: Column, branch: Column) -> Column:
        share = above["share"]
        differs = F.abs(branch["k"] / branch["n"] - share) > alike * F.sqrt(share * (1 - share) / branch["n"])
        own = F.when(differs & (branch["n"] != above["n"]), (branch["k"] + smoothing * share) / (branch["n"] + smoothing)).otherwise(share)
        return F.struct(own.alias("share"), branch["n"].alias("n"))

    path = F.sort_array(F.collect_list(F.struct("depth", "n", "k")))  # of one path, so bounded by its length
    start = F.struct(F.lit(first).alias("share"), F.lit(0).cast("long").alias("n"))
    return (steps.select("host", "template", "depth", "branch").join(branches, ["host", "depth", "branch"]).groupBy("host", "template")
            .agg(F.aggregate(path, start, descend)["share"].alias("share")))


def bad_text(pages: DataFrame, sample: int = 4_000, least: float = 0.5) -> Column:
    """Whether the main text of the ``html`` of a row of ``pages`` is judged bad; false for a page without text.

    The models of main texts and of their quality are fitted to about ``sample`` pages chosen by a hash.
    """
    share = min(1.0, sample / max(1, pages.count()))
    chosen = pages.where(F.shiftrightunsigned(F.xxhash64("url", "page_id"), 11) < F.lit(int(share * (1 << 53))))
    model = train(pages, sample)

    @F.pandas_udf("string")
    def text(found: pd.Series) -> pd.Series:
        return found.map(lambda page: main_text(page, model))

    scorer = quality.train(chosen.select(F.col("page_id").alias("doc_id"), text("html").alias("text")), sample)

    @F.pandas_udf("boolean")
    def bad(found: pd.Series) -> pd.Series:
        return found.map(lambda page: bool(said := main_text(page, model)) and scorer(said) < least).astype("bool")

    return bad("html")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, unwanted: Sequence[str] = UNWANTED,
               least: float = 0.5, bad: Column | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    ``bad`` is a condition on ``pages`` that labels a url unwanted by its page, such as ``bad_text(pages)``.
    A null url and one without ``://`` have an empty host and path. Repeated rows each keep a row; an
    empty table gives an empty one; columns other than ``page_id`` and ``url`` are not looked at.
    """
    host, path = host_and_path(F.col("url"))
    words = r"(^|[^a-z])(" + "|".join(unwanted) + r")([^a-z]|$)"
    rows = (pages.select("page_id", host.alias("host"), path.alias("path"), (F.lit(False) if bad is None else bad).alias("bad"))
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("template", template(F.col("path"))))
    named = F.regexp_like(F.lower(F.concat("host", "path")), F.lit(words))
    shares = template_shares(stored(rows.groupBy("host", "template").agg(F.count(F.lit(1)).alias("n"), F.count_if(named | F.col("bad")).alias("k")),
                                    "url-templates"))
    return rows.join(shares, ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("share") >= least, "block").otherwise("allow")).alias("verdict"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page of the folder."""
    pages = read(spark, folder, "pages")
    return judge_urls(pages, bad=bad_text(pages))
