"""Connected components of a link table, by repeated hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Returns ``node, root``; nodes without a link are absent and an empty link
    table gives an empty result.  Each round hooks every current root onto the
    smallest root it touches and halves the remaining paths, so the number of
    rounds grows with the logarithm of the longest chain.  All tables stay on
    the cluster; a round shuffles links and labels once.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .select("node", F.col("node").alias("root")), "labels")
    open_links = links
    while True:
        hooks = stored(
            open_links.select(F.greatest("a", "b").alias("root"), F.least("a", "b").alias("lower"))
            .groupBy("root").agg(F.min("lower").alias("lower")), "hooks")
        if hooks.isEmpty():
            return labels
        further = hooks.select(F.col("root").alias("lower"), F.col("lower").alias("lowest"))
        hooks = stored(hooks.join(further, "lower", "left")
                       .select("root", F.coalesce("lowest", "lower").alias("lower")), "hooks")
        labels = stored(_follow(labels, hooks, "root"), "labels")
        open_links = stored(_follow(_follow(open_links, hooks, "a"), hooks, "b")
                            .where("a <> b").distinct(), "links")


def _follow(df: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by the root its present root was hooked onto, if any."""
    step = hooks.select(F.col("root").alias(column), F.col("lower").alias("_lower"))
    return (df.join(step, column, "left")
            .select(*[F.coalesce("_lower", column).alias(column) if c == column else F.col(c)
                      for c in df.columns]))
