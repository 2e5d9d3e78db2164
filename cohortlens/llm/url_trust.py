"""URL filter: rules for hosts and paths, and trust that spreads over links.

Pages that a rule fits are judged by it.  All others are judged by their host:
trust spreads from hosts with allowed pages along links, distrust from hosts
with blocked pages against them (who links to a blocked host is suspect), both
as a PageRank that keeps returning to its seeds.  A host with more distrust than
trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import saved
from cohortlens.sources.tables import read_table

#: Rules of the filter; a rule holds for a host with all its subdomains and for paths that start like its own.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
DAMPING = 0.85
STEPS = 12
#: Steps between two writes of the scores.
STEPS_SAVED = 4
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'>\s]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[F.Column, F.Column]:
    """Host and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` with the rules of itself and the domains above it, longest first."""
    names = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    own = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.struct(
            F.length("rule").alias("length"), "rule", "verdict",
            F.expr("substring(rule, instr(rule, '/'))").alias("path"),
        ).alias("rule"),
    )
    return (
        hosts.select("host", F.explode(domains).alias("domain"))
        .join(own, "domain")
        .groupBy("host")
        .agg(F.reverse(F.array_sort(F.collect_set("rule"))).alias("rules"))  # as many as rules name the host's domains
    )


def host_edges(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``weight``: pages of one host that link to another.

    A host and the domain it belongs to are linked both ways, like one page."""
    linked = pages.select(
        F.col("host").alias("src"),
        F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("dst"),
    ).withColumn("dst", F.translate("dst", UPPER, LOWER))
    above = (
        pages.where("host like '%.%.%'").select(F.col("host").alias("src")).distinct()
        .withColumn("dst", F.expr("substring(src, instr(src, '.') + 1)"))
    )
    return (
        linked.groupBy("src", "dst").agg(F.count("*").alias("weight"))
        .unionByName(above.withColumn("weight", F.lit(1).cast("long")))
        .unionByName(above.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).cast("long").alias("weight")))
        .where("src != dst and src != '' and dst != ''")
        .groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank: ``kind``, ``host``, ``score``.

    Scores start at and return to ``seeds`` (kind, host, score); ``edges`` (kind, src,
    dst, share) sum to 1 for each source.  What reaches a host without edges ends there."""
    scores = seeds
    for step in range(1, STEPS + 1):
        moved = (
            scores.withColumnRenamed("host", "src").join(edges, ["kind", "src"])
            .select("kind", F.col("dst").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        )
        kept = seeds.withColumn("score", (1 - DAMPING) * F.col("score"))
        scores = moved.unionByName(kept).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % STEPS_SAVED == 0:
            scores = saved(scores, "host-scores")
    return scores


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row.

    ``rules``: ``rule`` (domain, then a path from its first slash) and
    ``verdict`` (allow or block); the longest that fits decides.  Pages without
    a URL have an empty host and path, and are allowed like all hosts that
    distrust doesn't reach.  A null html has no links.  Repeated rows are judged
    alike; no rows give none."""
    host, path = url_parts("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = rules_by_host(urls.select("host").distinct(), rules)
    fitting = F.get(F.filter("rules", lambda r: F.col("path").startswith(r["path"])), F.lit(0))
    ruled = saved(
        urls.join(known, "host", "left").withColumn("fit", fitting)
        .select("page_id", "host", "path", "fit.rule", F.col("fit.verdict").alias("ruled")),
        "ruled-pages",
    )

    # Both kinds are counted in pages, so an allowed page weighs as much as a blocked one however many there are of each.
    kind = F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind")
    seeds = saved(ruled.where("ruled is not null").groupBy(kind, "host").agg(F.count("*").cast("double").alias("score")), "seed-hosts")
    links = saved(host_edges(pages.select(host.alias("host"), "html")), "host-links")
    both = links.withColumn("kind", F.lit("trust")).unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.lit("distrust").alias("kind"))
    )
    leaving = both.groupBy("kind", "src").agg(F.sum("weight").alias("leaving"))
    edges = saved(
        both.join(leaving, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("leaving")).alias("share")),
        "host-edges",
    )
    signed = F.when(F.col("kind") == "distrust", F.col("score")).otherwise(-F.col("score"))
    suspect = spread(seeds, edges).groupBy("host").agg(F.sum(signed).alias("doubt")).where("doubt > 0")
    return ruled.join(suspect, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("doubt").isNotNull(), "block").otherwise("allow")).alias("verdict"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    rules = spark.createDataFrame([(rule, verdict) for verdict, rule in RULES], "rule string, verdict string")
    return judge_pages(read_table(spark, folder, "pages"), rules)
