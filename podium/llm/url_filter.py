"""Judges URLs: by a list of rules where one fits, and by how their characters follow each other elsewhere.

Two Markov models learn the characters of the URLs that rules allow and block. A
character is predicted from the two before it. Where these were seen seldom, the
prediction leans on the last one alone, and then on the character's share of the
text, so each context has the order that its counts can carry (Witten-Bell
smoothing). A URL's score is the difference of its log-likelihoods under the two
models, over its length. The cut between allowed and blocked is where the URLs
that have rules are told apart best.

Characters fall into a fixed alphabet, so a model has a known number of rows, which
all tasks are sent: a URL's symbols are looked up and summed where the URL is read.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import materialize

# Symbol 0 stands for all other characters, and for the edges of a URL.
ALPHABET = string.ascii_lowercase + string.digits + "./-_%~+,"
SYMBOLS = len(ALPHABET) + 1

# Scores are counted in steps of this size to find the cut; they are clipped to this many steps on either side of 0.
STEP, STEPS = 0.01, 1000

# Gains are whole numbers of this size, so that their sum is the same in any order.
UNIT = 1e-6


class Rule(NamedTuple):
    host: str
    path: str
    allow: bool


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without `://`."""
    found = lambda part: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found(1), string.ascii_uppercase, string.ascii_lowercase), found(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, allow) of the longest rule whose host is the URL's or a parent of it, and whose path begins the URL's.
    Null where none fits; of rules of equal length, the first counts."""
    chosen = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(chosen)
    return chosen


def _symbols(text: Column) -> Column:
    """The symbols of a text and, at the end, of its edge."""
    characters = F.filter(F.split(F.lower(text), ""), lambda c: c != "")
    return F.concat(F.transform(characters, lambda c: F.instr(F.lit(ALPHABET), c)), F.array(F.lit(0)))


def _with_places(urls: DataFrame) -> DataFrame:
    """`urls` (with `text`) and `places`: where a model holds the prediction of each symbol after the two before it."""
    before = lambda i, back: F.when(i >= back, F.get("symbols", i - back)).otherwise(0)
    places = F.transform("symbols", lambda symbol, i: (before(i, 2) * SYMBOLS + before(i, 1)) * SYMBOLS + symbol)
    return urls.withColumn("symbols", _symbols(F.coalesce("text", F.lit("")))).withColumn("places", places).drop("symbols")


def _chances(table: DataFrame, count: str) -> DataFrame:
    """Adds `chance`: the smoothed chance of `symbol` after `before` and `last`. The table has a row for every three symbols."""
    total = lambda value, *keys: F.sum(value).over(Window.partitionBy(*keys))
    seen = (F.col(count) > 0).cast("int")
    # A pair of `last` and `symbol` has a row for every symbol before it, and counts as seen with the first of them.
    table = table.withColumn("pair", total(count, "last", "symbol"))
    pair_seen = ((F.col("pair") > 0) & (F.col("before") == 0)).cast("int")
    table = table.withColumns({
        "single": total(count, "symbol"), "all": total(count), "one": total(count, "last"), "two": total(count, "before", "last"),
        "after_one": total(pair_seen, "last"), "after_two": total(seen, "before", "last")})
    # One more of each symbol, so that none is impossible.
    share = (F.col("single") + 1) / (F.col("all") + SYMBOLS)
    mixed = lambda found, context, followers, shorter: F.when(F.col(context) > 0, (F.col(found) + F.col(followers) * shorter) / (F.col(context) + F.col(followers))).otherwise(shorter)
    chance = mixed(count, "two", "after_two", mixed("pair", "one", "after_one", share))
    return table.withColumn("chance", chance).drop("pair", "single", "all", "one", "two", "after_one", "after_two")


def url_model(urls: DataFrame) -> DataFrame:
    """How much likelier each symbol is after two others in allowed URLs than in blocked ones: `place` and `gain`, a logarithm in UNITs.

    `urls` has `text` and `allow`; rows without `allow` are left out, and each other row counts. The model has
    SYMBOLS ** 3 rows, whatever the number of URLs. Without URLs of a kind, all symbols are equally likely there.
    """
    counts = (_with_places(urls.where("allow IS NOT NULL")).select("allow", F.explode("places").alias("place"))
              .groupBy("place").agg(F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked")))
    every = urls.sparkSession.range(SYMBOLS ** 3).select(F.col("id").cast("int").alias("place"))
    table = every.join(counts, "place", "left").na.fill(0).withColumns({
        "before": F.floor(F.col("place") / SYMBOLS ** 2), "last": F.floor(F.col("place") / SYMBOLS) % SYMBOLS, "symbol": F.col("place") % SYMBOLS})
    table = _chances(_chances(table, "allowed").withColumnRenamed("chance", "if_allowed"), "blocked")
    return table.select("place", F.round(F.log(F.col("if_allowed") / F.col("chance")) / UNIT).cast("long").alias("gain"))


def with_scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """`urls` (with `text`) and `score`: the mean gain of the text's symbols. Null counts as empty."""
    symbols = _with_places(urls).select(*urls.columns, F.posexplode("places").alias("at", "place"))
    # Equal rows are summed together, which leaves their mean as it is, and are parted again by the number of their first symbols.
    summed = symbols.join(F.broadcast(model), "place").groupBy(*urls.columns).agg(
        (F.avg("gain") * UNIT).alias("score"), F.count_if(F.col("at") == 0).cast("int").alias("rows"))
    return summed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("row", "rows")


def best_cut(scored: DataFrame) -> DataFrame:
    """One row, `cut`: the score from which on URLs are allowed, so that the shares of allowed and of blocked
    URLs that fall on the wrong side are smallest together. Of equal cuts, the one closest to 0. 0 unless there are URLs of both kinds."""
    step = F.greatest(F.lit(-STEPS), F.least(F.lit(STEPS), F.floor(F.col("score") / STEP))).cast("int").alias("step")
    counts = scored.where("allow IS NOT NULL").groupBy(step).agg(F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked"))
    every = scored.sparkSession.range(-STEPS, STEPS + 1).select(F.col("id").cast("int").alias("step"))
    below, all_steps = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    part = lambda kind: F.coalesce(F.sum(kind).over(below), F.lit(0)) / F.nullif(F.sum(kind).over(all_steps), F.lit(0))
    wrong = part("allowed") + 1 - part("blocked")
    steps = every.join(counts, "step", "left").na.fill(0).withColumn("wrong", wrong).where("wrong IS NOT NULL")
    return steps.agg(F.coalesce(F.min(F.struct("wrong", F.abs("step"), "step"))["step"] * STEP, F.lit(0.0)).alias("cut"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per row of `pages` (page_id, url): page_id, host, path, rule, verdict ("allow" or "block") and score.

    `rule` is the longest that fits, as host and path, and gives the verdict. Without one, the models that the
    URLs with rules teach do; `score` is theirs for every URL. They read host and path only. A URL that is null or has no
    `://` has neither, and is judged as an empty text. Repeated rows count each. Further columns of `pages` are left out.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    urls = found.select("page_id", "host", "path", "found.rule", "found.allow", F.concat("host", "path").alias("text"))
    scored = materialize(with_scores(urls, materialize(url_model(urls))))
    cut = materialize(best_cut(scored)).select("cut").scalar()
    allowed = F.coalesce("allow", F.col("score") >= cut)
    return scored.select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "score")
