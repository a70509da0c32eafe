"""URL filtering by association rules mined from labelled pages, under a fixed list of host rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import store

# A token set needs this many bad pages for a rule, however many are labelled; fewer say too little about it.
MIN_PAGES = 25
# Its pages must be bad this often.
MIN_CONFIDENCE = 0.6
# A rule must also beat the same rule with any one token less by this much.
MIN_GAIN = 0.05
_BAD = "label=bad"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.substring(url, at + 3, F.length(url))
    has = F.coalesce(at > 0, F.lit(False))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.when(has, host).otherwise(""), F.when(has, path).otherwise("")


def host_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, and its verdict; null if none does.

    A rule fits its host and all its subdomains where the path begins with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: its domain endings of every length, and its path segments but the numbers."""
    labels = F.split(host, r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: F.concat(F.lit("host="), F.array_join(F.slice(labels, -n, n), ".")))
    steps = F.transform(F.filter(F.split(path, "/"), lambda s: (s != "") & ~s.rlike(r"^\d+(\.\w+)?$")),
                        lambda s: F.concat(F.lit("path="), s))
    return F.array_distinct(F.concat(ends, steps))


def mine_rules(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Token sets that mark bad pages, from ``labelled`` (``tokens``, ``bad``).

    FP-growth finds the frequent sets; a rule keeps a set whose pages are bad often enough, and by a
    margin more often than without one of its tokens.  Returns the tokens (``token``, and ``item``, which
    stands for it) and the rules: ``rule_id``, ``items``, ``confidence`` and ``rarest``, the item on the fewest pages.

    Tokens with too few bad pages of their own are in no rule and are left out beforehand.  Others stay
    even if most of their pages are good, as two such tokens can mark bad pages together.  Tokens that
    stand on exactly the same pages say the same, so they are one item: else a long path that many pages
    share would give a frequent set for each choice of its segments.
    """
    labelled = store(labelled.select("tokens", "bad").withColumn("row", F.monotonically_increasing_id()), "labelled")
    single = labelled.select("row", "bad", F.explode("tokens").alias("token"))
    marks = [F.sum(F.xxhash64(F.lit(seed), "row").cast("decimal(38,0)")).alias(name) for seed, name in enumerate("ab")]
    telling = (single.groupBy("token").agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad_pages"), *marks)
               .where(F.col("bad_pages") >= MIN_PAGES))
    same = telling.groupBy("pages", "a", "b").agg(F.min("token").alias("item"))
    named = store(telling.join(same, ["pages", "a", "b"]).select("token", "item", "pages"), "tokens")
    baskets = (single.join(named.where("token = item").select("token"), "token")
               .groupBy("row", "bad").agg(F.collect_list("token").alias("items")))
    baskets = store(baskets.select(F.when(F.col("bad"), F.array_append("items", _BAD)).otherwise(F.col("items")).alias("items")), "baskets")
    # Half a page less, so that rounding never asks for one more than MIN_PAGES.
    support = min(1.0, (MIN_PAGES - 0.5) / max(1, baskets.count()))
    model = FPGrowth(minSupport=support, minConfidence=0.0, itemsCol="items").fit(baskets)
    sets = store(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("double").alias("freq")), "itemsets")
    bad = (sets.where(F.array_contains("items", _BAD) & (F.size("items") > 1))
           .select(F.array_remove("items", _BAD).alias("items"), F.col("freq").alias("bad")))
    rated = bad.join(sets, "items").select("items", (F.col("bad") / F.col("freq")).alias("confidence"))
    shorter = (rated.where(F.size("items") > 1)
               .select("items", F.explode("items").alias("item"))
               .select("items", F.array_remove("items", F.col("item")).alias("part"))
               .join(rated.select(F.col("items").alias("part"), F.col("confidence").alias("less")), "part")
               .groupBy("items").agg(F.max("less").alias("less")))
    rules = (rated.where(F.col("confidence") >= MIN_CONFIDENCE).join(shorter, "items", "left")
             .where(F.col("less").isNull() | (F.col("confidence") >= F.col("less") + MIN_GAIN))
             .select(F.xxhash64("items").alias("rule_id"), "items", "confidence"))
    rarest = (rules.select("rule_id", F.explode("items").alias("item")).join(named.where("token = item"), "item")
              .groupBy("rule_id").agg(F.min_by("item", F.struct("pages", "item")).alias("rarest")))
    return named.select("token", "item"), store(rules.join(rarest, "rule_id"), "rules")


def match_rules(pages: DataFrame, tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident rule that each row of ``pages`` (``page_id``, ``tokens``) fits, by an inverted index.

    ``tokens`` and ``rules`` come from ``mine_rules``.  The index holds each rule once, under its rarest item;
    the others are looked up in the page's own.  Token sets are matched once for all pages that share them.
    Returns ``page_id`` and ``matched`` (the page's tokens that the rule names); pages that fit no rule are
    left out.
    """
    keyed = pages.select("page_id", "tokens", F.xxhash64("tokens").alias("key"))
    used = tokens.join(rules.select(F.explode("items").alias("item")).distinct(), "item")
    found = (keyed.groupBy("key").agg(F.any_value("tokens").alias("tokens"))
             .select("key", F.explode("tokens").alias("token")).join(used, "token")
             .groupBy("key", "item").agg(F.min("token").alias("token"))
             .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("item", "token"))).alias("own")))
    hits = (found.select("key", "own", F.explode(F.map_keys("own")).alias("rarest")).join(rules, "rarest")
            .where(F.size(F.array_except("items", F.map_keys("own"))) == 0))
    best = (hits.select("key", "confidence", "rule_id", F.transform("items", lambda item: F.col("own")[item]).alias("matched"))
            .groupBy("key").agg(F.max_by("matched", F.struct("confidence", "rule_id")).alias("matched")))
    return keyed.join(best, "key").select("page_id", "matched")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block every URL of ``pages`` (``page_id``, ``url``).

    ``rules`` come first, the longest that fits; where none does, a URL is blocked if it fits an association
    rule mined from the pages that ``labels`` (``page_id``, ``bad``) covers, and allowed otherwise.  Returns
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``matched``, the tokens that a mined rule names.
    URLs that are null or lack ``://`` have no tokens but the empty host, fit no rule and are allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = host_rule(F.col("host"), F.col("path"), rules)
    parts = store(parts.select("*", rule.alias("rule"), verdict.alias("given"), url_tokens(F.col("host"), F.col("path")).alias("tokens")), "urls")
    tokens, mined = mine_rules(parts.join(labels.where("bad is not null"), "page_id").select("tokens", "bad"))
    open_pages = parts.where("rule is null and host != ''")
    matched = match_rules(open_pages, tokens, mined).groupBy("page_id").agg(F.any_value("matched").alias("matched"))
    return (parts.join(matched, "page_id", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("given", F.when(F.col("matched").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                    F.when(F.col("rule").isNull(), F.col("matched")).alias("matched")))
