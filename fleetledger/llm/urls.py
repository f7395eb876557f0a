"""URL filter whose block decisions reach every address of a page.

Addresses that a redirect or a canonical link joins are one page.  Rules decide
the addresses that they fit; the decision then spreads over the connected
addresses, where an explicit allow goes before a block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.graph import components
from fleetledger.llm.tables import checkpointed, read_table


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring_index(F.substr(url, F.instr(url, "://") + 3), "#", 1)).otherwise("")


def url_host(url: Column) -> Column:
    """Host with its port, A-Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty where the host is missing or stands alone."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?]*([^?]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Longest rule (host and path together) that fits, as ``(rule, verdict)``;
    of equally long ones an allow goes first.  Null where none fits."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow", r.host + r.path))
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ranked
    ]
    return F.coalesce(*fits)


def resolved(link: Column, url: Column) -> Column:
    """Address that ``link`` means on the page ``url``, which it can leave parts
    of to: the scheme (``//host/x``), the host too (``/x``, ``?q``), or the folder
    (``x``).  Null for links to no page, such as ``#top`` or ``mailto:``."""
    scheme, host = F.substring_index(url, "://", 1), F.regexp_extract(url, r"^[^:/?#]*://[^/?#]*", 0)
    page = F.regexp_extract(url, r"^[^?#]*", 0)
    folder = F.when(page == host, F.concat(host, F.lit("/"))).otherwise(F.regexp_extract(page, r"^.*/", 0))
    return (
        F.when(link.rlike(r"^[A-Za-z][\w+.-]*://"), link)
        .when((host == "") | (link == "") | link.rlike(r"^(#|[A-Za-z][\w+.-]*:)"), None)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(host, link))
        .when(link.startswith("?"), F.concat(page, link))
        .otherwise(F.concat(folder, link))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``a, b``: addresses of one page, from canonical links and refresh
    redirects in the HTML, and from each address to its plain form (without
    scheme, ``www.`` or ``m.``, fragment, ``.html`` and closing slash), to which
    servers redirect such variants.  Addresses with different queries are
    different pages, unless a link joins them."""
    url = F.col("url")
    tag = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    canonical = F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract("html", r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    targets = pages.select(url.alias("a"), F.explode(F.array(resolved(canonical, url), resolved(refresh, url))).alias("b")).filter("a is not null and b is not null")
    address = targets.select(F.explode(F.array("a", "b")).alias("url")).unionByName(pages.select("url")).distinct()
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    plain = F.concat(host, F.regexp_replace(url_path(url), r"(\.html?|/)$", ""), query)
    return targets.unionByName(address.filter(host != "").select(url.alias("a"), plain.alias("b"))).distinct()


def judge_urls(pages: DataFrame, links: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, decided_by`` for every row of ``pages``.

    An address with a rule keeps its verdict.  Any other takes that of the
    addresses joined to it by ``links`` (``a``, ``b``): allow if one of them is
    explicitly allowed, else block if one is blocked, else allow.  Null urls and
    urls without ``://`` have an empty host and path, fit no rule and are allowed.
    """
    groups = checkpointed(components(links))
    own = fitting_rule(url_host(F.col("node")), url_path(F.col("node")), rules)
    decided = groups.withColumn("own", own).filter("own is not null").groupBy("component").agg(F.min("own.verdict").alias("group_verdict"))
    spread = groups.join(decided, "component").select(F.col("node").alias("url"), "group_verdict")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    return judged.join(spread, "url", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "group_verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("own").isNotNull(), "rule").when(F.col("group_verdict").isNotNull(), "alias").otherwise("default").alias("decided_by"),
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the address of every page."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, page_links(pages))
