"""Allow and block rules for pages, carried over to the other addresses of the same page.

Redirects, canonical links and spellings of one address tie URLs together. A block decision spreads over everything
that is tied to a blocked URL, unless one of these URLs is explicitly allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.components import connected_components


@dataclass(frozen=True)
class Rule:
    """Covers a host with all its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


_ASCII_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, with A to Z in lower case; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), *_ASCII_LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct of name and verdict of the longest rule that covers host and path, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "allow", r.name))
    cases = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                    F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*cases, F.lit(None).cast("struct<name:string,verdict:string>"))


#: Parameters that tell where a visitor came from, not which page is shown.
_TRACKING = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"


def plain_address(url: Column) -> Column:
    """The address without scheme, tracking parameters, fragment and final slash, under which spellings of one URL meet."""
    host, path = host_of(url), path_of(url)
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike(_TRACKING) & (p != "")), "&")
    return F.when(host != "", F.concat(host, F.regexp_replace(path, r"/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _without_dots(path: Column) -> Column:
    """The path with its . and .. steps taken."""
    start = F.array().cast("array<string>")
    steps = F.aggregate(F.split(path, "/"), start, lambda done, x: F.when(
        x == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).when(x == ".", done).otherwise(F.array_append(done, x)))
    return F.array_join(steps, "/")


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(a, b) for every page that names a canonical address or redirects at once; as plain_address gives them."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    tag = F.regexp_extract(html, r"(?i)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)", 1)
    refresh = F.regexp_extract(html, r"(?i)(<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>)", 1)
    targets = F.array(F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
                      F.regexp_extract(refresh, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    targets = F.transform(targets, lambda t: F.replace(t, F.lit("&amp;"), F.lit("&")))
    own = plain_address(F.col(url_col))

    def absolute(target: Column) -> Column:
        page = path_of(F.col(url_col))
        folder = F.concat(F.lit("/"), F.regexp_replace(page, r"^/|[^/]*$", ""))
        file, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
        path = F.when(file == "", page).otherwise(_without_dots(F.when(file.startswith("/"), file).otherwise(F.concat(folder, file))))
        whole = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
                 .when(target.startswith("//"), F.concat(F.lit("http:"), target))
                 .when(~target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") & (host_of(F.col(url_col)) != ""),
                       F.concat(F.lit("http://"), host_of(F.col(url_col)), path, rest)))
        return plain_address(whole)

    return (pages.select(own.alias("a"), F.explode(F.transform(F.filter(targets, lambda t: t != ""), absolute)).alias("b"))
            .where("a is not null and b is not null and a <> b"))


def judged_urls(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None, key_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Returns (key, host, path, rule, verdict) for every page.

    links: (a, b), addresses tied by redirects or canonical links, as plain_address gives them. A page's own longest
    rule decides. Without one, a page follows the addresses it is tied to, whether they are pages of the table or not:
    allowed if any of them is, else blocked if any of them is, else allowed. Pages with a null URL or one without :// have no ties and no rule, and are allowed.
    """
    url = F.col(url_col)
    judged = (pages.select(F.col(key_col).alias("key"), host_of(url).alias("host"), path_of(url).alias("path"),
                           # Pages without an address keep apart, so that they do not meet in one task.
                           F.coalesce(plain_address(url), F.concat(F.lit("#"), F.col(key_col)), F.lit("#")).alias("address"))
              .withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)))
    if links is None:
        ties = judged.select("key", "host", "path", "own", F.col("address").alias("tie"))
        ruled = ties.select("tie", "own")
    else:
        components = connected_components(links)
        ties = (judged.join(components, judged["address"] == components["node"], "left")
                .select("key", "host", "path", "own", F.coalesce("component", "address").alias("tie")))
        linked = F.concat(F.lit("http://"), F.col("node"))
        linked_path = F.when(path_of(linked) == "", F.lit("/")).otherwise(path_of(linked))
        ruled = ties.select("tie", "own").unionAll(components.select(
            F.col("component").alias("tie"), matching_rule(host_of(linked), linked_path, rules).alias("own")))
    # One row for each group of addresses that has a rule; the verdicts are reduced before they are dealt out.
    spread = (ruled.where("own is not null and tie is not null").groupBy("tie")
              .agg(F.min("own.verdict").alias("spread")))  # allow sorts before block
    return (ties.join(spread, "tie", "left")
            .select(F.col("key").alias(key_col), "host", "path", F.col("own.name").alias("rule"),
                    F.coalesce("own.verdict", "spread", F.lit("allow")).alias("verdict")))
