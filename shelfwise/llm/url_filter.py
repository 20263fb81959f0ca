"""URL verdicts: fixed rules first, then a tree of path templates learned from them.

The URLs that rules judge are the labelled ones. Each host has a tree whose branches are path
segments. A segment keeps a branch of its own only where its labelled URLs are blocked at a
clearly other rate than those of its siblings. All others, such as page numbers and sections
that fare alike, merge into one wildcard branch. A template is rejected if nearly all of its
labelled URLs are blocked; its parent's share is mixed in and stands for labels it lacks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources import storage

#: Segments that a template describes; what lies deeper counts with its template.
DEPTH = 4
#: Labelled URLs that a segment and its siblings need each to be told apart, and by how many
#: standard errors their shares must differ.
LEAST_LABELLED, ERRORS = 5, 3.0
#: The parent's share counts as so many labelled URLs; from this share on templates go.
PRIOR, REJECTED = 5.0, 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased, and from
    there up to `?` or `#`. Both are empty for null and where no `://` is."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_for(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits the columns `host` and `path`, and its verdict; else nulls.

    A rule is a verdict and a place like `example.org/es/`. It fits the host and its
    subdomains, if the path starts with the rule's. Of equally long ones the first counts.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, place in reversed(sorted(rules, key=lambda r: -len(r[1]))):
        host, slash, path = place.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, place).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _counts(rows: DataFrame, *by: str | Column) -> DataFrame:
    return rows.where("says is not null").groupBy(*by).agg(F.count("*").alias("labelled"), F.count_if(F.col("says") == "block").alias("blocked"))


def _smoothed(parent: str | Column) -> Column:
    return (F.col("blocked") + PRIOR * parent) / (F.col("labelled") + PRIOR)


def _apart() -> Column:
    """Whether a branch's share of blocked URLs differs from its siblings' beyond chance."""
    n, b = F.col("labelled"), F.col("blocked")
    rest, others = F.col("all_labelled") - n, F.col("all_blocked") - b
    share = F.col("all_blocked") / F.col("all_labelled")
    # Both sides times n * rest, so that nothing is divided by 0.
    gap, spread = F.abs(b * rest - others * n), F.sqrt(share * (1 - share) * n * rest * (n + rest))
    return (n >= LEAST_LABELLED) & (rest >= LEAST_LABELLED) & (gap > ERRORS * spread)


def _branches(rows: DataFrame) -> DataFrame:
    """The next branches of all templates: template, branch (`*` for the wildcard) and purity."""
    counts = _counts(rows.where("part is not null"), "template", "purity", "part")
    every = counts.groupBy("template").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    # A segment that is a star itself stays in the wildcard branch.
    branch = F.when(_apart(), F.col("part")).otherwise("*")
    merged = counts.join(every, "template").groupBy("template", "purity", branch.alias("branch"))
    merged = merged.agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    return merged.select("template", "branch", _smoothed(F.col("purity")).alias("own")).checkpoint()


def judged(pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """For each row of pages: page_id, host, path, the rule that fits or null, the verdict
    `allow` or `block`, and the template with its purity: the share blocked, smoothed.

    Where a rule fits, its verdict holds; elsewhere the template's. URLs without a host are
    one host's. Without any labelled URL all is allowed. Repeated rows each count, and an
    empty table gives no rows. Only ids and URLs are staged, in the checkpoint folder.
    """
    storage.shared_dir(pages.sparkSession)
    host, path = host_and_path(F.col(url))
    rule, says = rule_for(rules)
    parts = F.slice(F.filter(F.split("path", "/"), lambda s: s != ""), 1, DEPTH)
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.select("*", rule.alias("rule"), says.alias("says"), parts.alias("parts"), F.col("host").alias("template")).checkpoint()

    overall, deepest = rows.agg(F.avg(F.when(F.col("says").isNotNull(), (F.col("says") == "block").cast("double"))), F.max(F.size("parts"))).first()
    hosts = _counts(rows, "template").select("template", _smoothed(F.lit(overall)).alias("purity"))
    rows = rows.join(hosts, "template", "left").fillna(overall or 0.0, ["purity"])
    for depth in range(deepest or 0):
        rows = rows.withColumn("part", F.get("parts", F.lit(depth))).checkpoint()
        branches = _branches(rows)
        named = branches.where("branch <> '*'").select("template", F.col("branch").alias("part"), F.col("own").alias("named"))
        others = branches.where("branch = '*'").select("template", F.col("own").alias("others"))
        rows = rows.join(named, ["template", "part"], "left").join(others, "template", "left")
        below = F.concat_ws("/", "template", F.when(F.col("named").isNotNull(), F.col("part")).otherwise("*"))
        rows = rows.select(
            *("page_id", "host", "path", "rule", "says", "parts"),
            F.when(F.col("part").isNull(), F.col("template")).otherwise(below).alias("template"),
            F.when(F.col("part").isNull(), F.col("purity")).otherwise(F.coalesce("named", "others", "purity")).alias("purity"),
        )
    verdict = F.coalesce("says", F.when(F.col("purity") >= REJECTED, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")
