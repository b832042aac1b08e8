"""URL filtering by rules and by what a host is linked with.

Explicit rules decide first: a rule names a host and the start of a path, holds for
the host and its subdomains, and the longest one that fits wins.  All other pages are
judged by their host.  Trust spreads from hosts with allowed pages along links to the
hosts they point to; distrust spreads from hosts with blocked pages backwards, to those
that point at them.  Both are personalised PageRanks over host edges, and each is
compared with the PageRank that starts from all pages and takes the same way: the ratio
says which share of what reaches a host comes from allowed or blocked pages.  A host is
blocked if its distrusted share is at least ``DISTRUSTED`` and exceeds the trusted one, so
a few blocked pages do not condemn a large host.  One that neither reaches is allowed.

Host edges are the absolute links in pages, counted by host pair, and a link each way
between a host and its parent domain.  A URL that is NULL or has no ``://`` has an empty
host and path, fits no rule and is allowed.  NULL pages have no links.  Repeated rows
are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.session import materialize

DAMPING = 0.85
ROUNDS = 10
#: A host is blocked from this share of distrust on.
DISTRUSTED = 0.25
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: ``(verdict, host, path)``
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _matched(rules: list[Rule], value: int | None) -> Column:
    """The verdict (0) or text (None) of the longest rule that fits, else NULL."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        _, host, path = rule
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        out = F.when(fits, F.lit(host + path if value is None else rule[value])).otherwise(out)
    return out


def host_edges(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)`` between different hosts."""
    with_links = pages.where(F.col("html").contains("://"))
    urls = F.regexp_extract_all("html", F.lit(r"(?i)href\s*=\s*[\"']?([a-z]+://[^\"'\s>]+)"), 1)
    links = with_links.select(url_host(F.col("url")).alias("source"), F.explode(urls).alias("link")).select("source", url_host(F.col("link")).alias("target"))
    linked = links.where("source <> '' AND target <> '' AND source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct().unionByName(linked.select(F.col("target").alias("host"))).distinct()
    labels = F.split("host", r"\.")
    # a.b.example.org is tied to b.example.org, and that to example.org, but not to org.
    steps = F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda k: F.struct(_suffix(labels, k - 1).alias("child"), _suffix(labels, k).alias("parent")))
    tied = hosts.where(F.size(labels) > 2).select(F.explode(steps).alias("s")).select("s.*").distinct()
    up = tied.select(F.col("child").alias("source"), F.col("parent").alias("target"), F.lit(1.0).alias("weight"))
    down = tied.select(F.col("parent").alias("source"), F.col("child").alias("target"), F.lit(1.0).alias("weight"))
    return linked.unionByName(up).unionByName(down).groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _suffix(labels: Column, skip: Column) -> Column:
    return F.array_join(F.slice(labels, skip + 1, F.size(labels)), ".")


#: Each walk over the host edges: its name, whether it follows links forwards, and the pages it starts from.
WALKS = [("trust", True, "allow"), ("distrust", False, "block"), ("led_to", True, "pages"), ("leads_to", False, "pages")]


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, trust, distrust, led_to, leads_to)``: PageRanks from seeds ``(host, walk, mass)``.

    A walk returns to its seeds with probability ``1 - DAMPING`` at each step and ends at a host
    without a further link.  Hosts that nothing reaches are left out.
    """
    forward = edges.groupBy("source").agg(F.sum("weight").alias("all")).join(edges, "source")
    backward = edges.groupBy("target").agg(F.sum("weight").alias("all")).join(edges, "target")
    part = (F.col("weight") / F.col("all")).alias("part")
    steps = forward.select(F.lit(True).alias("forward"), "source", "target", part).unionByName(
        backward.select(F.lit(False).alias("forward"), F.col("target").alias("source"), F.col("source").alias("target"), part)
    )
    steps = materialize(steps, "host-steps")
    start = materialize(seeds.select("walk", "host", F.col("mass").cast("double").alias("score")), "host-seeds")
    forwards = F.col("walk").isin([name for name, forward, _ in WALKS if forward])
    now = start
    for _ in range(ROUNDS):
        moving = now.select("walk", forwards.alias("forward"), F.col("host").alias("source"), "score")
        moved = steps.join(moving, ["forward", "source"]).select(
            "walk", F.col("target").alias("host"), (F.col("score") * F.col("part") * DAMPING).alias("score")
        )
        kept = start.withColumn("score", F.col("score") * (1 - DAMPING))
        now = materialize(moved.unionByName(kept).groupBy("walk", "host").agg(F.sum("score").alias("score")), "host-scores")
    return now.groupBy("host").agg(*(F.coalesce(F.sum(F.when(F.col("walk") == name, F.col("score"))), F.lit(0.0)).alias(name) for name, _, _ in WALKS))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every page."""
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = materialize(urls.withColumns({"rule": _matched(rules, None), "ruled": _matched(rules, 0)}), "ruled-urls")
    by_host = judged.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), *(F.count_if(F.col("ruled") == v).alias(v) for v in ("allow", "block")))
    masses = F.create_map(*(c for name, _, pages in WALKS for c in (F.lit(name), F.col(pages))))
    seeds = by_host.select("host", F.explode(masses).alias("walk", "mass")).where("mass > 0")
    shares = {"trust": F.try_divide("trust", "led_to"), "distrust": F.try_divide("distrust", "leads_to")}
    scores = materialize(spread(host_edges(pages), seeds).select("host", *(share.alias(k) for k, share in shares.items())), "host-trust")
    found = judged.join(scores, "host", "left").withColumns({k: F.coalesce(k, F.lit(0.0)) for k in shares})
    of_host = F.when((F.col("distrust") >= DISTRUSTED) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", F.coalesce("ruled", of_host).alias("verdict"), "trust", "distrust")
