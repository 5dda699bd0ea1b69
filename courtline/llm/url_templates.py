"""URL filter: host and path rules first, then a tree of path templates.

Below each host, path segments that vary (ids, titles) become a wildcard. So
do branches whose share of bad pages doesn't differ from that of their parent
by more than chance; only branches that stand out keep their name. What is
left are a few templates a host, each judged by its share of labelled bad
pages, smoothed towards its host's and that towards the whole crawl's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import checkpointed

#: (verdict, host, start of the path); a rule holds for all subdomains.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda k: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), upper, upper.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; missing if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule = F.when(fits, F.lit(name + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _matched(left: DataFrame, right: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """Join by all names as one key. Spark would else keep a side that already
    lies by some of them, and move all rows of a large host to one task."""
    right = right.withColumn("key", F.struct(*names)).drop(*names)
    return left.withColumn("key", F.struct(*names)).join(right, "key", how).drop("key")


def path_templates(paths: DataFrame, least: int = 10, deviations: float = 2.0) -> DataFrame:
    """Add ``template`` to distinct paths (host, path, n, labelled, bad).

    A segment keeps its name if it has at least ``least`` labels and its bad
    share lies more than ``deviations`` standard errors from its parent's; the
    more segments are tested below one parent, the further it has to lie, so
    that chance names none. How many pages a segment has doesn't matter. The
    tree goes as deep as a parent has enough labels that differ."""
    tree = checkpointed(paths.withColumn("segments", F.filter(F.split("path", "/"), lambda x: x != ""))
                        .withColumn("template", F.lit("")))
    while True:
        here = tree.withColumn("segment", F.get("segments", F.lit(0)))
        branch = checkpointed(here.where("segment is not null").groupBy("host", "template", "segment").agg(
            *(F.sum(c).alias(c) for c in ("labelled", "bad"))))
        parent = branch.groupBy("host", "template").agg(
            F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"),
            F.count_if(F.col("labelled") >= least).alias("tested")).where(
            (F.col("tested") > 0) & (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_labelled")))
        if parent.isEmpty():
            break
        share = (F.col("all_bad") + 1) / (F.col("all_labelled") + 2)
        error = F.sqrt(share * (1 - share) * F.col("labelled"))
        far = F.sqrt(F.lit(deviations ** 2) + 2 * F.log("tested"))
        named = _matched(branch.where(F.col("labelled") >= least), parent, ["host", "template"]).where(
            F.abs(F.col("bad") - share * F.col("labelled")) > far * error) \
            .select("host", "template", "segment", F.col("segment").alias("name"))
        tree = checkpointed(_matched(here, named, ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(
                F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))))
            .withColumn("segments", F.slice("segments", 2, F.greatest(F.size("segments"), F.lit(1)))).drop("segment", "name"))
    return tree.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.size("segments")))).drop("segments")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple = RULES, weight: float = 5.0,
               threshold: float = 0.5) -> DataFrame:
    """Allow or block each page by its url.

    ``labels`` has (page_id, bad) with 0 or 1 for some pages. Where no rule
    fits, a page is blocked if its template's smoothed share of bad pages is
    over ``threshold``; ``weight`` is how many labels the share of the level
    above counts for. Returns a row for each row of ``pages``: page_id, host,
    path, rule, verdict, template and bad_share. A missing url has an empty
    host and path; a page_id with several labels counts their mean.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    found = pages.select("page_id", host.alias("host"), path.alias("path")) \
        .withColumn("rule", rule).withColumn("says", verdict)
    bad = labels.where("bad is not null").groupBy("page_id").agg(F.avg("bad").alias("bad"))
    paths = found.join(bad, "page_id", "left").groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"))
    tree = path_templates(paths)
    sums = [F.sum("labelled").alias("k"), F.sum("bad").alias("b")]
    overall = tree.agg(*sums).select(((F.col("b") + 1) / (F.col("k") + 2)).alias("share")).first()[0]
    smooth = lambda above: (F.col("b") + weight * above) / (F.col("k") + weight)
    hosts = tree.groupBy("host").agg(*sums).select("host", F.coalesce(smooth(F.lit(overall)), F.lit(0.0)).alias("host_share"))
    shares = tree.groupBy("host", "template").agg(*sums).join(hosts, "host") \
        .select("host", "template", smooth(F.col("host_share")).alias("bad_share"))
    by_path = _matched(tree.select("host", "path", "template"), shares, ["host", "template"])
    return _matched(found, by_path, ["host", "path"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("says", F.when(F.col("bad_share") > threshold, "block").otherwise("allow")).alias("verdict"),
        "template", "bad_share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page; low quality is what makes a page bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"),
                      labels.select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad")))
