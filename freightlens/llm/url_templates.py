"""Judge URLs by listed rules and by a tree of path templates per host.

URLs that a rule covers serve as labels. Each host's paths form a tree, to their
full depth. Numbers in segments count as one, and a segment whose URLs spread over
many values becomes a wildcard. Sibling branches are merged if what lies below them
is similarly distributed and their labels don't contradict each other, so labels of
one section also speak for sections built like it. A template is rejected if the
smoothed share of blocked URLs among its labelled ones is high.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from freightlens.llm.common import written

# (host and path, verdict): a rule covers the host and its subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# A segment is variable if its URLs spread as evenly as over this many values.
VARIABLE_VALUES = 16
# Standard errors by which a branch may differ from all siblings together and still be merged.
SIMILAR = 3.0
# Labels that smoothing adds, half of them blocked, and the share that rejects.
SMOOTHING = 4.0
REJECT_SHARE = 0.8


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that covers a URL and its verdict; both NULL if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, said in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = text.partition("/")
        covers = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule, verdict = F.when(covers, F.lit(text)).otherwise(rule), F.when(covers, F.lit(said)).otherwise(verdict)
    return rule, verdict


def path_nodes(paths: DataFrame) -> DataFrame:
    """One row per path and level with its segment's ``name``, in which each number is a 0."""
    steps = F.split(F.regexp_replace(F.regexp_replace("path", "^/", ""), "[0-9]+", "0"), "/")
    return paths.select("path_id", "host", "urls", "verdict", F.posexplode(steps).alias("level", "name"))


def combined(over: WindowSpec | None = None) -> Column:
    """A key of the names at some levels of a path; keys of separate levels combine by exclusive or."""
    key = F.bit_xor(F.xxhash64("level", "name"))
    return F.coalesce(key.over(over) if over else key, F.lit(0))


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent``, the key of the names above each node."""
    above = Window.partitionBy("path_id").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    return nodes.withColumn("parent", combined(above))


def generalised(nodes: DataFrame) -> DataFrame:
    """Name variable segments ``*``, from the top down until no more are found."""
    while True:
        nodes = written(with_parents(nodes), "url-nodes")
        values = nodes.groupBy("host", "parent", "name").agg(F.sum("urls").cast("double").alias("urls"))
        spread = F.pow(F.sum("urls"), F.lit(2)) / F.sum(F.pow("urls", F.lit(2)))
        variable = written(values.groupBy("host", "parent").agg(spread.alias("values"))
                           .where(F.col("values") >= VARIABLE_VALUES).select("host", "parent", F.lit("*").alias("any")),
                           "url-variable")
        if variable.isEmpty():
            return nodes
        nodes = (nodes.join(variable, ["host", "parent"], "left")
                 .withColumn("name", F.coalesce("any", "name")).drop("any", "parent"))


def beside(rows: DataFrame, keys: list[str], **sums: str) -> DataFrame:
    """Add sums over all rows with the same keys, by new name and column."""
    return rows.join(rows.groupBy(*keys).agg(*[F.sum(c).alias(name) for name, c in sums.items()]), keys)


def rejected_templates(shapes: DataFrame) -> DataFrame:
    """``host`` and ``template`` of the templates that are mostly blocked.

    ``shapes`` has, per branch (``host``, ``parent``, ``level``, ``name``) and key of what lies
    ``below`` it, the number of ``urls``, of those with ``labels`` and of ``blocked`` ones. Branches
    are compared with the siblings whose most frequent shape is the same: shares of each shape,
    and of blocked URLs among labelled ones, must be within ``SIMILAR`` standard errors of the
    shares in all of them together. A template is judged at the level that brings most labels.
    """
    branch, kind = ["host", "parent", "level", "name"], ["host", "parent", "level", "kind"]
    usual_shape = shapes.groupBy(*branch).agg(
        F.max(F.struct("urls", "below")).getField("below").alias("kind"), F.sum("urls").alias("branch"),
        F.sum("labels").alias("branch_labels"), F.sum("blocked").alias("branch_blocked"))
    compared = written(shapes.join(usual_shape, branch), "url-branches")
    compared = beside(compared, [*kind, "below"], alike="urls")
    compared = beside(compared, kind, all="urls", all_labels="labels", all_blocked="blocked")

    def close(part: str, of: str, usual_part: str, usual_of: str) -> Column:
        usual = F.try_divide(usual_part, usual_of)
        error = F.sqrt(usual * (1 - usual) / F.col(of))
        return (F.col(of) == 0) | (F.abs(F.try_divide(part, of) - usual) <= SIMILAR * error + 1e-9)

    similar = close("urls", "branch", "alike", "all") & close("branch_blocked", "branch_labels", "all_blocked", "all_labels")
    like = compared.groupBy(*branch).agg(F.bool_and(similar).alias("similar"))
    group = F.when(F.col("similar"), F.col("kind").cast("string")).otherwise(F.concat(F.lit("/"), "name"))
    grouped = written(compared.join(like, branch).select(*kind[:3], group.alias("group"), "below", "labels", "blocked",
                                                         template_key().alias("template")), "url-groups")
    judged = beside(grouped, ["host", "parent", "level", "group", "below"], group_labels="labels", group_blocked="blocked")
    purity = (F.col("group_blocked") + SMOOTHING / 2) / (F.col("group_labels") + SMOOTHING)
    best = judged.groupBy("host", "template").agg(F.max(F.struct("group_labels", purity.alias("purity"))).alias("best"))
    return best.where(F.col("best.purity") >= REJECT_SHARE).select("host", "template")


def template_key() -> Column:
    """Key of the whole path of a node."""
    return F.col("parent").bitwiseXOR(F.col("below")).bitwiseXOR(F.xxhash64("level", "name"))


def rejected_paths(paths: DataFrame) -> DataFrame:
    """``path_id`` of the paths without a rule whose template is mostly blocked.

    ``paths`` has a row per path: ``path_id``, ``host``, ``path``, the number of ``urls`` and the
    ``verdict`` of a rule or NULL.
    """
    nodes = generalised(path_nodes(paths))
    below = Window.partitionBy("path_id").orderBy("level").rowsBetween(1, Window.unboundedFollowing)

    def urls(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("urls")).otherwise(0))

    nodes = written(nodes.withColumn("below", combined(below)), "url-templates")
    shapes = written(nodes.groupBy("host", "parent", "level", "name", "below").agg(
        F.sum("urls").alias("urls"), urls(F.col("verdict").isNotNull()).alias("labels"),
        urls(F.col("verdict") == "block").alias("blocked")), "url-shapes")
    return (nodes.where("level = 0 and verdict is null").select("path_id", "host", template_key().alias("template"))
            .join(rejected_templates(shapes), ["host", "template"], "left_semi").select("path_id"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Verdict of every URL: that of the longest rule, else that of its path template.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns
    ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. A NULL URL or one
    without ``://`` has an empty host and path and is judged like any other;
    repeated rows stay and count as often; an empty table gives an empty result. A
    template without labelled URLs is allowed.
    """
    ruled = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    # A path starts with a slash or is empty, so host and path together stay unambiguous.
    ruled = ruled.select("*", rule.alias("rule"), verdict.alias("verdict"), F.md5(F.concat("host", "path")).alias("path_id"))
    paths = ruled.groupBy("path_id", "host", "path", "verdict").agg(F.count(F.lit(1)).alias("urls"))
    rejected = written(rejected_paths(paths), "url-rejected").withColumn("learnt", F.lit("block"))
    return ruled.join(rejected, "path_id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "learnt", F.lit("allow")).alias("verdict"))
