"""URL filtering by rules and by templates learned per host.

Rules name a host with a path prefix and block or allow it. For URLs without a
rule, the paths of each host form a tree of templates: segments that vary, such
as numbers, become wildcards, and so do those that few URLs have. Branches of a
node are merged if a statistical test tells neither their children nor their
blocked shares apart. A template is rejected when nearly all of its URLs that
have a rule are blocked, with the share of the whole corpus as prior, so that a
few bad URLs do not condemn a template. Templates without such URLs stay.

All of it is DataFrame expressions, and only counts per template are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import pages, stored

BLOCK, ALLOW = "block", "allow"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)

# A child of a node with fewer URLs than this is too rare for a branch of its own.
BRANCH_URLS = 20
# Branches are told apart at a significance of 1 %, the share of a normal distribution above this.
NORMAL_QUANTILE = 2.326
EXPECTED_URLS = 5
# The prior weighs as much as this many URLs with a rule.
PRIOR_URLS = 5.0
REJECTED_SHARE = 0.9
WILDCARD = "*"


def url_host(url: Column) -> Column:
    """The host of ``url``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of ``url`` after its host, up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule text and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """The segments of ``path`` with variable ones as wildcards."""
    parts = F.split(F.regexp_replace(path, "^/", ""), "/")
    return F.transform(parts, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 32), WILDCARD).otherwise(s))


def _alike() -> Column:
    """Whether a branch (urls, bad, kinds, overlap, shared) may come from the same template as its ``head``.

    Two chi-square tests of homogeneity, on the URLs per child and on the
    blocked ones. The second needs ``EXPECTED_URLS`` blocked URLs to be expected
    in the smaller branch, so that clean pages too few to tell are not counted
    with blocked ones.
    """
    own, other = F.col("urls").cast("double"), F.col("head.urls").cast("double")
    both, bad = own + other, F.col("bad") + F.col("head.bad")
    scale = both * both / (own * other)
    by_child = scale * (F.col("overlap") - own * own / both)
    freedom = F.greatest(F.col("kinds") + F.col("head.kinds") - F.col("shared") - 1, F.lit(1)).cast("double")
    # The quantile of the chi-square distribution by Wilson and Hilferty.
    spread = 2 / (9 * freedom)
    same_children = by_child <= freedom * F.pow(1 - spread + NORMAL_QUANTILE * F.sqrt(spread), F.lit(3.0))
    share = bad / both
    gap = F.col("bad") / own - F.col("head.bad") / other
    same_share = (gap * gap <= NORMAL_QUANTILE**2 * share * (1 - share) * (1 / own + 1 / other)) & (F.least(own, other) * share >= EXPECTED_URLS)
    return same_children & ((bad == 0) | same_share)


def _branches(paths: DataFrame, level: int) -> DataFrame:
    """The children of each node in ``paths`` (host, node, segments, urls, ruled, bad) and the branch each belongs to.

    A branch joins the largest one of the same node that has the same main child
    and, like it, no, some or mostly blocked URLs, unless a test tells the two apart.
    Columns: host, node, segment, name, and the branch's urls, ruled, bad and
    length, its longest path. Only counts are grouped and joined, so the paths
    of a large host are spread over all tasks.
    """

    def segment(at: int) -> Column:
        return F.coalesce(F.get("segments", F.lit(at)), F.lit(""))

    sums = [F.sum("urls").alias("urls"), F.sum("ruled").alias("ruled"), F.sum("bad").alias("bad"), F.max("length").alias("length")]
    pairs = paths.withColumns({"segment": segment(level), "below": segment(level + 1), "length": F.size("segments")})
    pairs = pairs.groupBy("host", "node", "segment", "below").agg(*sums)
    rare = (F.col("segment") != "") & (F.sum("urls") < BRANCH_URLS)
    children = pairs.groupBy("host", "node", "segment").agg(F.when(rare, WILDCARD).otherwise(F.col("segment")).alias("child"))
    key = ["host", "node", "child"]
    merged = pairs.join(children, ["host", "node", "segment"]).groupBy(*key, "below").agg(*sums)
    looks = merged.groupBy(*key).agg(*sums, F.max(F.struct("urls", "below")).alias("most"), F.count(F.lit(1)).alias("kinds"))
    main = F.when(2 * F.col("most.urls") > F.col("urls"), F.col("most.below"))
    blocked = F.when(F.col("bad") == 0, "none").when(2 * F.col("bad") > F.col("urls"), "most").otherwise("some")
    looks = looks.withColumn("like", F.struct((F.col("child") == "").alias("ends"), main.alias("main"), blocked.alias("blocked")))
    heads = looks.groupBy("host", "node", "like").agg(F.max(F.struct("urls", "child", "bad", "kinds")).alias("head"))
    looks = looks.join(heads, ["host", "node", "like"])
    # Only children that both have, or the branch alone, enter the statistic; those of the head alone follow from the totals.
    of_head = merged.select("host", "node", F.col("child").alias("head_child"), "below", F.col("urls").alias("head_urls"))
    apart = (
        merged.join(looks.select(*key, F.col("head.child").alias("head_child")), key)
        .join(of_head, ["host", "node", "head_child", "below"], "left")
        .groupBy(*key)
        .agg(F.sum(F.col("urls") * F.col("urls") / (F.col("urls") + F.coalesce("head_urls", F.lit(0)))).alias("overlap"), F.count("head_urls").alias("shared"))
    )
    looks = looks.join(apart, key).withColumn("branch", F.when(_alike(), F.col("head.child")).otherwise(F.col("child")))
    names = looks.groupBy("host", "node", "branch").agg(F.min("child").alias("name"), *sums)
    return children.join(looks.select(*key, "branch"), key).join(names, ["host", "node", "branch"]).select(
        "host", "node", "segment", "name", "urls", "ruled", "bad", "length"
    )


def _template_tree(urls: DataFrame) -> DataFrame:
    """For each host and segment list in ``urls`` (host, segments, ruled, bad): its template, with the template's ruled and bad URLs.

    Level by level, from the host down, a node's children get the names under
    which they are told apart. A node is split further only while it has both
    blocked URLs and some without a rule, as no other split changes a verdict.
    """
    counts = urls.groupBy("host", "segments").agg(F.count(F.lit(1)).alias("urls"), F.sum("ruled").alias("ruled"), F.sum("bad").alias("bad"))
    paths = stored(counts.withColumn("node", F.array().cast("array<string>")), "url-paths")
    done, level = [], 0
    while True:
        branches = _branches(paths, level).withColumnsRenamed({"urls": "all_urls", "ruled": "all_ruled", "bad": "all_bad"})
        split = paths.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit(""))).join(branches, ["host", "node", "segment"])
        more = (F.col("all_bad") > 0) & (F.col("all_ruled") < F.col("all_urls")) & (F.col("length") > level + 1)
        split = stored(split.withColumns({"node": F.concat("node", F.array("name")), "more": more}).drop("segment", "name", "length"), "url-paths")
        done.append(split.where("not more").select("host", "segments", F.col("node").alias("template"), F.col("all_ruled").alias("ruled"), F.col("all_bad").alias("bad")))
        paths = split.where("more").select("host", "node", "segments", "urls", "ruled", "bad")
        if paths.isEmpty():
            return reduce(DataFrame.union, done)
        level += 1


def judge_urls(urls: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row of ``urls`` (page_id, url): page_id, host, path, rule, verdict, template and bad_share.

    ``rule`` is the longest rule that fits, or null; then the verdict is that
    of the URL's template. URLs that rules block are the known bad ones the
    templates learn from. A null URL, or one without ``://``, has an empty host
    and path, fits no rule and is allowed. Repeated rows are judged alike, and
    an empty table gives an empty result.
    """
    split = urls.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = split.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", "found.verdict", _segments(F.col("path")).alias("segments")
    )
    ruled, bad = F.col("rule").isNotNull().cast("int"), F.when(F.col("verdict") == BLOCK, 1).otherwise(0)
    tree = _template_tree(found.where("host != ''").select("host", "segments", ruled.alias("ruled"), bad.alias("bad")))
    corpus = found.where("host != ''").agg((F.sum(bad) / F.count(F.lit(1))).alias("share")).first()["share"] or 0.0
    share = (F.col("bad") + PRIOR_URLS * corpus) / (F.col("ruled") + PRIOR_URLS)
    judged = tree.select("host", "segments", F.array_join("template", "/").alias("template"), share.alias("bad_share"), F.col("ruled").alias("known"))
    learned = F.when((F.col("known") > 0) & (F.col("bad_share") >= REJECTED_SHARE), BLOCK).otherwise(ALLOW)
    return found.join(judged, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template", "bad_share"
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return judge_urls(pages(spark, root).select("page_id", "url"))
