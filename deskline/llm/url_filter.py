"""Allow or block page addresses by rules, and hosts without a rule by whom they are linked with."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.llm.tables import stored


class Rule(NamedTuple):
    """Applies to ``host`` and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(str(r)), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def link_edges(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between hosts, ``source, target, weight``, from the anchors of raw pages.

    A relative link stays on its host.  Counts are summed before they are
    shuffled, so a host with many pages is no burden to one task.
    """
    host, _ = host_and_path(F.col(url_col))
    links = F.regexp_extract_all(F.col(html_col), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""), F.lit(1))
    linked = pages.select(host.alias("source"), F.explode(links).alias("link"))
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    away, _ = host_and_path(absolute)
    is_web = absolute.rlike("(?i)^https?://")
    return (linked.select("source", F.when(is_web, away).otherwise(F.col("source")).alias("target"))
            .where("source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))


def propagated_scores(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Spread trust along links and distrust against them: ``host, trust, distrust``.

    ``seeds`` has ``host, trust, distrust``, the shares of the random jumps that
    lead to each host; these are two personalised PageRanks, computed together.
    Score that reaches a host without a further link returns to the seeds of its kind,
    which comes to dividing each kind by its total, so both kinds add up to one.

    A round joins the scores to the links between different hosts and sums them by host;
    what a host passes to itself is summed as a geometric series.  Scores only grow, and
    rounds go on until four of them together add less than ``tolerance`` of its total to
    either kind.  Every fourth is written to the shared folder.
    """
    def shares(source: str, target: str, kind: str) -> DataFrame:
        out = edges.groupBy(source).agg(F.sum("weight").alias("total"))
        return edges.join(out, source).select(F.lit(kind).alias("kind"), F.col(source).alias("host"),
                                              F.col(target).alias("to"), (F.col("weight") / F.col("total")).alias("share"))

    steps = stored(shares("source", "target", "trust").unionAll(shares("target", "source", "distrust")), "link-shares")
    # A visit to a host is followed by returns over its links to itself.
    visits = 1 / (1 - damping * F.coalesce("own_share", F.lit(0.0)))
    own = steps.where("host = to").select("kind", "host", F.col("share").alias("own_share"))
    moves = stored(steps.where("host <> to").join(own.withColumnRenamed("host", "to"), ["kind", "to"], "left")
                   .select("kind", "host", "to", (F.col("share") * damping * visits).alias("share")), "host-moves")
    start = seeds.unpivot("host", ["trust", "distrust"], "kind", "jump").where("jump > 0")
    jumps = stored(start.join(own, ["kind", "host"], "left")
                   .select("kind", "host", (F.col("jump") * (1 - damping) * visits).alias("score")), "seeds")

    def totals(scores: DataFrame) -> dict[str, float]:
        return {r.kind: r.total for r in scores.groupBy("kind").agg(F.sum("score").alias("total")).collect()}

    scores, total, before = jumps, totals(jumps), {}
    while any(total[k] - before.get(k, 0.0) > tolerance * total[k] for k in total):
        for _ in range(4):
            moved = (scores.join(moves, ["kind", "host"])
                     .select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score")))
            scores = moved.unionAll(jumps).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores, "host-scores")
        total, before = totals(scores), total
    score_of = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score") / total.get(k, 1.0))), F.lit(0.0)).alias(k)
                for k in ("trust", "distrust")]
    return scores.groupBy("host").agg(*score_of)


def judge_pages(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", max_distrust: float = 2 / 3) -> DataFrame:
    """A verdict for every page: its longest matching rule's, else its host's.

    Returns ``id_col, host, path, rule, verdict`` and the host's ``trust`` and
    ``distrust``.  Hosts of pages that a rule allows are trusted, those of pages
    that a rule blocks distrusted, in proportion to these pages.  A host without a
    rule for the page is blocked if distrust makes up more than ``max_distrust`` of
    both scores; a host that neither reaches is allowed, as are null and malformed
    addresses.  Repeated rows are judged alike; null pages have no links; an empty
    table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    judged = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
              .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)))
    counts = stored(judged.where("match is not null").groupBy("host").agg(
        F.count_if(F.col("match.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("match.verdict") == "block").alias("blocked")), "ruled-hosts")
    allowed, blocked = counts.agg(F.sum("allowed"), F.sum("blocked")).first()
    seeds = counts.select("host", (F.col("allowed") / F.lit(float(allowed or 1))).alias("trust"),
                          (F.col("blocked") / F.lit(float(blocked or 1))).alias("distrust"))
    scores = stored(propagated_scores(link_edges(pages, url_col, html_col), seeds), "hosts")
    both = F.col("trust") + F.col("distrust")
    by_host = F.when(F.col("distrust") > both * max_distrust, "block").otherwise("allow")
    return (judged.join(scores, "host", "left")
            .select(F.col("id").alias(id_col), "host", "path", "match.rule",
                    F.coalesce("match.verdict", by_host).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
