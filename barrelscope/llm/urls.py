"""URL filters: rules for a host, its subdomains and the beginning of a path.

Every URL is expanded into expressions, one per suffix of its host and leading folder of its
path. They meet the rules in a plain join on the first eight digits of their SHA-256, which
keeps the join key short however many rules there are; the full digest of the matched part
then confirms a rule, and the longest confirmed rule decides. Native functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _folder(path: Column, depth: Column) -> Column:
    """``path`` up to and with its slash number ``depth``; empty for 0."""
    return F.when(depth == 0, "").otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/")))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def _prepared(rules: DataFrame) -> DataFrame:
    """Each rule's join key, digest and shape. Of equal rules that disagree, the blocking one stays."""
    host, path = F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER), F.coalesce("path", F.lit(""))
    once = rules.where("verdict is not null").groupBy(host.alias("host"), path.alias("path")).agg(F.max("verdict").alias("verdict"))
    depth = _count(F.col("path"), "/")
    return once.select(
        F.substring(_digest(F.col("host"), _folder(F.col("path"), depth)), 1, PREFIX_DIGITS).alias("key"),
        _digest(F.col("host"), F.col("path")).alias("digest"), (_count(F.col("host"), ".") + 1).alias("labels"), depth.alias("depth"),
        F.length("host").alias("host_chars"), F.length("path").alias("path_chars"), F.concat("host", "path").alias("rule"), "verdict")


def _expressions(urls: DataFrame, labels: int, depth: int) -> DataFrame:
    """(host, path, suffix, key) per host suffix of at most ``labels`` labels and folder of at most ``depth`` slashes."""
    suffixes = F.sequence(F.lit(1), F.least(_count(F.col("host"), ".") + 1, F.lit(labels)))
    folders = F.sequence(F.lit(0), F.least(_count(F.col("path"), "/"), F.lit(depth)))
    hosts = urls.select("host", "path", F.explode(suffixes).alias("_n")).select("host", "path", F.expr("substring_index(host, '.', -_n)").alias("suffix"))
    return hosts.select("*", F.explode(folders).alias("_n")).select(
        "host", "path", "suffix", F.substring(_digest(F.col("suffix"), _folder(F.col("path"), F.col("_n"))), 1, PREFIX_DIGITS).alias("key"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(row, host, path, rule, verdict) per row of ``pages``; ``row`` is the row itself as a struct.

    ``pages`` has a column ``url``, ``rules`` the columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``). A rule fits its host and all subdomains where the URL's path begins with the
    rule's. The longest rule wins, counted over host and path together; of equally long ones
    that with the longer host. A URL that no rule fits, that has no ``://`` or is null gets no rule
    and the verdict ``default``. Repeated rows are all returned. Rules without a verdict are
    ignored; a null host or path of a rule is empty.

    URLs are judged once for each distinct host and path, so a site with a third of all pages
    costs no more than its distinct pages. No URL is expanded beyond the longest rule's number of
    labels and slashes, as nothing could match there.
    """
    rows = pages.select(F.struct("*").alias("row")).select("row", url_host(F.col("row.url")).alias("host"), url_path(F.col("row.url")).alias("path"))
    known = _prepared(rules)
    labels, depth = known.agg(F.coalesce(F.max("labels"), F.lit(1)), F.coalesce(F.max("depth"), F.lit(0))).first()
    matched = _expressions(rows.select("host", "path").distinct(), labels, depth).join(known.drop("labels", "depth"), "key") \
        .where(F.col("digest") == _digest(F.col("suffix"), F.expr("left(path, path_chars)")))
    best = matched.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("chars"), "host_chars", "rule", "verdict")).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(
        "row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rows of ``pages`` whose URL is not blocked."""
    return judge(pages, rules, default).where("verdict != 'block'").select("row.*")
