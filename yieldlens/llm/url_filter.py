"""URL filtering by rules and by the link graph.

Rules judge the urls they fit.  For the rest, trust and distrust spread over
the host graph: a personalised PageRank starts from hosts whose pages the
rules allow and follows links, another starts from hosts whose pages they
block and follows links backwards, because who links to bad hosts is suspect.
A host whose share of distrust passes a threshold is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.tables import other_columns, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str | Column) -> Column:
    """The text after the first `://` up to `/`, `?`, `#` or the end, with
    A-Z lower-cased; empty without `://`."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: str | Column) -> Column:
    """The text after the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, allow: Sequence[str], block: Sequence[str]) -> Column:
    """The longest rule (`host/path`) that fits, as (rule, verdict); NULL if
    none does.  A rule fits its host and all subdomains when the path starts
    with the rule's path.  If a rule is listed in both, it blocks."""
    verdicts = {r: "allow" for r in allow} | {r: "block" for r in block}
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(verdicts, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdicts[rule]).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, html_col: str) -> DataFrame:
    """`src`, `dst` and `links` (how many) between hosts.

    A link without a host leads to its own page's host.  A subdomain and the
    domain above it, if that has pages too, count as linking to each other.
    """
    targets = F.regexp_extract_all(F.col(html_col), F.lit(r"""(?i)href\s*=\s*["']?([^"'\s>]*)"""), 1)
    hosts = F.transform(targets, lambda t: F.when(t.rlike(r"\A([a-zA-Z][a-zA-Z0-9+.-]*:)?//"), host_of(F.concat(F.lit("x:"), F.regexp_replace(t, r"\A[^/]*", "")))).otherwise(F.col("host")))
    links = pages.select(F.col("host").alias("src"), F.explode(hosts).alias("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("links")
    )
    names = pages.select("host").distinct()
    above = names.select(F.col("host").alias("src"), F.regexp_extract("host", r"\A[^.]+\.(.+)", 1).alias("dst"))
    above = above.join(names.select(F.col("host").alias("dst")), "dst").select("src", "dst", F.lit(1).cast("long").alias("links"))
    return links.union(above).union(above.select("dst", "src", "links")).where("src != '' and dst != ''")


def spread(links: DataFrame, seeds: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """`host`, `trust` and `distrust` after `rounds` steps of both walks.

    `seeds` has `host`, `good` and `bad` (page counts).  A walk restarts at
    its seeds, in proportion to their pages, with probability 1 - damping.
    Mass that reaches a host without links restarts too, so each walk's mass
    stays 1; after n rounds it is within damping**n of where it settles.
    """
    links = links.groupBy("src", "dst").agg(F.sum("links").alias("links"))
    out = links.groupBy("src").agg(F.sum("links").alias("all")).join(links, "src")
    into = links.groupBy("dst").agg(F.sum("links").alias("all")).join(links, "dst")
    steps = out.select(F.lit("trust").alias("kind"), "src", "dst", (F.col("links") / F.col("all")).alias("share")).union(
        into.select(F.lit("distrust"), "dst", "src", F.col("links") / F.col("all"))
    )
    steps = stored(steps, "host-links")
    total = seeds.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    start = stored(
        seeds.select(F.lit("trust").alias("kind"), "host", (F.col("good") / F.lit(max(total.good or 0, 1))).alias("mass"))
        .union(seeds.select(F.lit("distrust"), "host", F.col("bad") / F.lit(max(total.bad or 0, 1))))
        .where("mass > 0"),
        "host-seeds",
    )
    now = start
    for _ in range(rounds):
        moved = now.join(steps, (now["kind"] == steps["kind"]) & (now["host"] == steps["src"]))
        moved = moved.select(now["kind"], F.col("dst").alias("host"), (F.col("mass") * F.col("share") * damping).alias("mass"))
        moved = stored(moved.groupBy("kind", "host").agg(F.sum("mass").alias("mass")), "host-moves")
        held = {r.kind: r.mass for r in moved.groupBy("kind").agg(F.sum("mass").alias("mass")).collect()}
        restart = F.when(F.col("kind") == "trust", 1 - held.get("trust", 0.0)).otherwise(1 - held.get("distrust", 0.0))
        back = start.select("kind", "host", (F.col("mass") * restart).alias("mass"))
        now = stored(moved.union(back).groupBy("kind", "host").agg(F.sum("mass").alias("mass")), "host-mass")
    part = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
    return now.groupBy("host").agg(part("trust"), part("distrust"))


def judge_urls(
    pages: DataFrame,
    allow: Sequence[str],
    block: Sequence[str],
    url_col: str = "url",
    html_col: str = "html",
    threshold: float = 0.5,
) -> DataFrame:
    """`pages` with `host`, `path`, `rule` (NULL if none fits), `verdict`
    (allow or block), and the host's `trust` and `distrust`.

    A url that no rule fits is blocked if distrust makes up more than
    `threshold` of its host's trust and distrust.  A host that neither walk
    reaches is allowed, and so is a url without a host.
    """
    rows = pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html")).select(
        host_of("url").alias("host"), path_of("url").alias("path"), "html"
    )
    ruled = rows.select("host", matching_rule(F.col("host"), F.col("path"), allow, block)["verdict"].alias("verdict"))
    seeds = ruled.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").alias("good"), F.count_if(F.col("verdict") == "block").alias("bad")
    )
    # Stored, so that Spark can split the pages of a very large host.
    scores = stored(spread(host_links(rows, "html"), seeds).withColumnRenamed("host", "scored_host"), "host-scores")
    host, path = host_of(pages[url_col]), path_of(pages[url_col])
    out = pages.join(scores, host == scores["scored_host"], "left")
    found = matching_rule(host, path, allow, block)
    suspect = F.coalesce(scores["distrust"] > threshold * (scores["trust"] + scores["distrust"]), F.lit(False))
    names = ["host", "path", "rule", "verdict", "trust", "distrust"]
    return out.select(
        *other_columns(pages, names),
        host.alias("host"),
        path.alias("path"),
        found["rule"].alias("rule"),
        F.coalesce(found["verdict"], F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        F.coalesce(scores["trust"], F.lit(0.0)).alias("trust"),
        F.coalesce(scores["distrust"], F.lit(0.0)).alias("distrust"),
    )
