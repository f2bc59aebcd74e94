"""Judge URLs by rules and, beyond them, by their host's path templates.

Every host's paths form a tree of segments.  Variable segments become
wildcards, which leaves few templates per host.  URLs that a rule decides
label the templates; sections without such URLs get wildcards of their own, so
that no other section's labels decide them.  Sibling branches whose shares of blocked URLs don't
differ significantly are merged, and a template is rejected when its smoothed
share of blocked URLs is high.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.exchange import stored

# Segments of a path that take part in its template; deeper ones count as one.
DEPTH = 4


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null.

    A rule like ``example.com/en/`` fits its host and all subdomains when the
    path starts with the rule's path.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def _generalise(segment: Column) -> Column:
    """Numbers, dates, hashes and long mixed names vary from page to page."""
    stem = F.regexp_replace(segment, r"\.[A-Za-z]{1,5}$", "")
    return F.when(stem.rlike(r"^[\d_.,-]*\d[\d_.,-]*$|^[0-9a-fA-F-]{8,}$|\d{4,}|^.{40,}$"), F.lit("*")
                  ).otherwise(segment)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url",
               variable_share: float = 0.1, prior: float = 2.0, reject_at: float = 0.8,
               z: float = 2.0) -> DataFrame:
    """``pages`` plus ``host, path, rule, verdict, template, blocked_share``.

    ``verdict`` is the longest fitting rule's, else the template's: ``block``
    when its ``blocked_share``, smoothed by ``prior`` URLs of either kind,
    is at least ``reject_at``, and ``allow`` otherwise.  Segments below the same
    parent are variable when there are more than ``variable_share`` different
    ones per URL, so a host's fixed sections stay apart however many it has.
    First segments, and deeper ones with segments below them, are sections;
    the others are pages, and variable pages share their labels.  Branches merge when their shares differ by at most ``z``
    standard errors from that of all branches together; a branch without any
    labelled URL stands alone and is allowed.  Null URLs and URLs without
    ``://`` have empty host and path and fit no rule.  Input columns with the
    new names are replaced.
    """
    new = ("host", "path", "rule", "verdict", "template", "blocked_share")
    base = (pages.withColumn("_url", F.col(f"`{url}`")).drop(*new)
            .withColumn("_host", url_host(F.col("_url"))).withColumn("_path", url_path(F.col("_url"))))
    base = base.withColumn("_rule", rule_for(F.col("_host"), F.col("_path"), rules))
    pieces = F.split(F.col("_path"), "/", DEPTH + 1)
    for d in range(DEPTH):
        base = base.withColumn(f"_s{d}", _generalise(F.get(pieces, F.lit(d + 1))))

    # One row per host and raw template; everything below works on this table.
    levels = [f"_s{d}" for d in range(DEPTH)]
    tree = (base.groupBy("_host", *levels)
            .agg(F.count("*").alias("n"), F.count("_rule").alias("labelled"),
                 F.count(F.when(F.col("_rule.verdict") == "block", 1)).alias("blocked")))
    tree = stored(tree, "url-tree")
    for d, level in enumerate(levels):
        parent = ["_host", *[f"_t{i}" for i in range(d)]]
        below = F.col(levels[d + 1]) != "" if 0 < d < DEPTH - 1 else F.lit(d == 0)
        tree = tree.withColumn("_section", F.coalesce(below, F.lit(False)))
        values = (tree.where(F.col(level).isNotNull()).groupBy(*parent, "_section", level)
                  .agg(F.sum("n").alias("_urls"), F.sum("labelled").alias("_known")))
        shares = (values.groupBy(*parent, "_section")
                  .agg((F.count("*") > variable_share * F.sum("_urls")).alias("_variable")))
        tree = _join_tree(tree, values.drop("_urls"), [*parent, "_section", level])
        tree = _join_tree(tree, shares, [*parent, "_section"])
        # No segment of a path contains "?", so labelled URLs never come under that name.
        variable, unknown = F.col(level).isNotNull() & F.col("_variable"), F.col("_section") & (F.col("_known") == 0)
        tree = tree.withColumn(
            f"_t{d}", F.when(variable & unknown, F.lit("?")).when(variable & F.lit(d > 0), F.lit("*"))
            .otherwise(F.col(level))).drop("_section", "_known", "_variable")
        tree = stored(tree, "url-tree")  # each level reads the one above more than once

    # Shares by first segment, where sites part into sections.
    sections = (tree.groupBy("_host", "_t0")
                .agg(F.sum("labelled").alias("l"), F.sum("blocked").alias("b")))
    whole = sections.groupBy("_host").agg(F.sum("l").alias("_all"), F.sum("b").alias("_bad"))
    rate = F.try_divide(F.col("_bad"), F.col("_all"))
    error = F.sqrt(F.greatest(rate * (1 - rate), F.lit(1e-4)) / F.greatest("l", F.lit(1)))
    alike = (F.col("l") > 0) & (F.abs(F.try_divide(F.col("b"), F.col("l")) - rate) <= z * error)
    sections = (_join_tree(sections, whole, ["_host"])
                .select("_host", "_t0", F.coalesce(alike, F.lit(False)).alias("_alike")))
    tree = _join_tree(tree, sections, ["_host", "_t0"])
    branch = F.when(F.col("_alike"), F.lit("{merged}")).otherwise(F.col("_t0"))
    template = F.concat(F.col("_host"), *[
        F.coalesce(F.concat(F.lit("/"), branch if d == 0 else F.col(f"_t{d}")), F.lit(""))
        for d in range(DEPTH)])
    tree = stored(tree.withColumn("template", template), "url-templates")
    judged = (tree.groupBy("template").agg(F.sum("labelled").alias("l"), F.sum("blocked").alias("b"))
              .select("template", ((F.col("b") + prior / 2) / (F.col("l") + prior)).alias("_share")))
    templates = tree.select("_host", *levels, "template").join(judged, "template")
    keep = [c for c in pages.columns if c not in new]
    return (_join_tree(base, templates, ["_host", *levels])
            .select(*[F.col(f"`{c}`") for c in keep],
                    F.col("_host").alias("host"), F.col("_path").alias("path"),
                    F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("_share") >= reject_at, "block").otherwise("allow"))
                    .alias("verdict"), "template", F.col("_share").alias("blocked_share")))


def _join_tree(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which null keys are equal."""
    renamed = reduce(lambda df, k: df.withColumnRenamed(k, f"_r{k}"), keys, right)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r{k}")) for k in keys])
    return left.join(renamed, same, "left").drop(*[f"_r{k}" for k in keys])
