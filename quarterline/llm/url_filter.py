"""Blocking of web pages by rules and by what is known of similar addresses.

Listed rules decide first.  For the other pages, the paths of every host form
a tree.  Path segments that vary from page to page are wildcards, so each leaf is
a template such as `/en/*`.  A segment varies if it has digits, or if it is one
of many under its branch that lead to few pages each, as user names do.

Every branch pools the labelled pages below it.  A branch whose share of bad
pages doesn't differ from that of its parent, by a two-proportion test, is
merged into the parent.  A page is judged by the lowest branch on its path
that stands for itself: it is blocked if the branch's share of bad pages,
smoothed towards that of all labelled pages, is over the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.tables import written

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIFFERENT = 2.58  # standard errors: one branch in a hundred by chance
SMOOTHING = 4.0
BAD_SHARE = 0.5
FEW_PAGES = 10  # below a segment that varies
MANY_SEGMENTS = 20  # of that kind under one branch


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and paths that start alike."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def address(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), "^[^?#]*", 0)
    return F.translate(host, CAPITALS, CAPITALS.lower()), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _ways(segments: str) -> Column:
    """The branches on the way to a template, from all hosts over the host down."""
    root = F.array(F.lit(0).cast("bigint"), F.xxhash64("host"))
    return F.aggregate(segments, root, lambda way, s: F.concat(way, F.array(F.xxhash64(F.element_at(way, -1), s))))


def _generalised(pages: DataFrame) -> DataFrame:
    """The segments of every path with wildcards for those that vary.

    Returns `host`, `path` and `segments`, one row for each address.  Pages are
    counted before they are exploded into branches.
    """
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    parts = F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    paths = written(pages.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn("parts", parts), "url-paths")
    counts = paths.groupBy("host", "parts").agg(F.sum("n").alias("n"))
    steps = counts.select("host", "parts", "n", F.posexplode("parts").alias("at", "part"), _ways("parts").alias("way")).select(
        "host", "parts", "n", "at", "part", F.get("way", F.col("at") + 1).alias("branch"))
    rare = steps.groupBy("branch", "part").agg(F.sum("n").alias("pages")).where((F.col("pages") < FEW_PAGES) & (F.col("part") != "*"))
    varied = written(rare.groupBy("branch").agg(F.count("*").alias("rare")).where(F.col("rare") >= MANY_SEGMENTS).select("branch"), "varied-branches")
    rare = written(rare.join(varied, "branch", "left_semi").select("branch", "part"), "varied-segments")
    places = steps.join(rare, ["branch", "part"]).groupBy("host", "parts").agg(F.collect_set("at").alias("places"))
    chosen = F.transform("parts", lambda s, at: F.when(F.array_contains("places", at), "*").otherwise(s))
    return paths.join(places, ["host", "parts"], "left").select(
        "host", "path", F.when(F.col("places").isNull(), F.col("parts")).otherwise(chosen).alias("segments"))


def judge(pages: DataFrame, labels: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """A verdict for every page.

    `labels` has the page ids that were reviewed and `bad` (boolean); null
    labels are left out.  Returns the id, `host`, `path`, `rule`, `verdict`
    (`allow` or `block`), `template` and `bad_share`, the smoothed share that
    the templates give, whether a rule decided or not.

    A null or malformed url has an empty host and path, and is judged like any
    other address.  Repeated rows stay.  Without labels nothing but the rules
    blocks.  Other columns are ignored.
    """
    host, path = address(F.coalesce(F.col(url_col), F.lit("")))
    pages = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    pages = pages.join(written(_generalised(pages), "url-segments"), ["host", "path"])
    pages = pages.withColumn("template", F.concat(F.lit("/"), F.array_join("segments", "/")))
    steps = _ways("segments")

    marked = pages.join(labels.select(F.col(id_col).alias("id"), F.col("bad")).dropna().distinct(), "id")
    counts = marked.groupBy("host", "template", "segments").agg(
        F.count("*").alias("n"), F.sum(F.col("bad").cast("bigint")).alias("bad"))
    ways = counts.select("n", "bad", steps.alias("way"))
    nodes = ways.select("n", "bad", "way", F.posexplode("way").alias("depth", "node"))
    nodes = nodes.groupBy("node", "depth", F.get("way", F.col("depth") - 1).alias("parent")).agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("n").alias("all_n"), F.col("bad").alias("all_bad"))
    total = nodes.where("depth = 0").agg(F.coalesce(F.sum("bad") / F.sum("n"), F.lit(0.0)).alias("overall"))
    # A branch against its siblings: what the parent holds besides it.
    rest_n, rate = F.col("all_n") - F.col("n"), F.col("all_bad") / F.col("all_n")
    error = F.sqrt(rate * (1 - rate) * (1 / F.col("n") + F.try_divide(F.lit(1.0), rest_n)))
    gap = F.abs(F.col("bad") / F.col("n") - F.try_divide(F.col("all_bad") - F.col("bad"), rest_n))
    stands = (F.col("depth") == 0) | F.coalesce(gap > DIFFERENT * error, F.lit(False))
    smoothed = (F.col("bad") + SMOOTHING * F.col("overall")) / (F.col("n") + SMOOTHING)
    standing = nodes.join(parents, "parent", "left").where(stands).join(F.broadcast(total)).select(
        "node", smoothed.alias("share"))

    templates = pages.select("host", "template", "segments").distinct()
    judged = templates.select("host", "template", F.posexplode(steps).alias("depth", "node")).join(standing, "node")
    judged = judged.groupBy("host", "template").agg(F.max_by("share", "depth").alias("bad_share"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    share = F.coalesce(F.col("bad_share"), F.lit(0.0))
    return pages.join(judged, ["host", "template"], "left").withColumn("found", rule).select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(share > BAD_SHARE, "block").otherwise("allow")).alias("verdict"),
        "template", share.alias("bad_share"))
