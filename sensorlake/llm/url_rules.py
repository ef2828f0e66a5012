"""Allow or block pages by URL rules and by the reputation of their host.

Reputation is an empirical-Bayes estimate of the share of bad pages.  Labelled
outcomes are counted per host; the counts shrink towards the host's registered
domain, that towards its public suffix, and that towards all pages, through
beta-binomial priors.  How strongly each level shrinks is estimated from how
much the groups of that level differ.  A host is blocked only if the lower
bound of its posterior lies above the tolerated share, so a host with few
labels is judged by its domain and a new host is not blocked by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.expressions import let

#: Second labels under which registrations are made, by country.
_SECOND_LABELS = {
    "ae": "ac co gov mil net org sch", "ar": "com edu gob gov int mil net org tur", "at": "ac co gv or",
    "au": "asn com edu gov id net org", "bd": "ac com edu gov mil net org", "bh": "com edu gov net org",
    "bo": "com edu gob int mil net org tv", "br": "adv art blog com eco edu eng gov ind inf jus leg mil net org tv",
    "cn": "ac com edu gov mil net org", "co": "com edu gov mil net nom org", "cr": "ac co ed fi go or sa",
    "cy": "ac com gov ltd net org", "do": "com edu gob gov mil net org web", "ec": "com edu fin gob gov med mil net org",
    "eg": "com edu gov mil net org sci", "es": "com edu gob nom org", "fj": "ac com gov net org", "fr": "asso com gouv",
    "gh": "com edu gov mil org", "gr": "com edu gov net org", "gt": "com edu gob ind mil net org",
    "hk": "com edu gov idv net org", "hu": "co info org", "id": "ac co desa go mil my net or sch web",
    "il": "ac co gov idf k12 muni net org", "in": "ac co edu firm gen gov ind mil net nic org res",
    "ir": "ac co gov id net org sch", "it": "edu gov", "jo": "com edu gov mil net org sch",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go info me mobi ne or sc", "kh": "com edu gov mil net org",
    "kr": "ac co es go hs kg mil ms ne or pe re sc", "kw": "com edu gov net org", "lb": "com edu gov net org",
    "lk": "ac com edu gov net org sch", "ma": "ac co gov net org press", "mm": "com edu gov net org", "mo": "com edu gov net org",
    "mt": "com edu net org", "mx": "com edu gob net org", "my": "com edu gov mil name net org", "mz": "ac co edu gov net org",
    "ng": "com edu gov mil net org sch", "ni": "ac co com edu gob net org", "np": "com edu gov mil net org",
    "nz": "ac co cri geek gen govt health iwi kiwi maori mil net org school", "om": "co com edu gov net org",
    "pa": "ac com edu gob net org", "pe": "com edu gob mil net nom org", "ph": "com edu gov mil net ngo org",
    "pk": "com edu fam gob gok gov net org web", "pl": "com edu gov info net org waw", "pr": "com edu gov net org",
    "pt": "com edu gov org", "py": "com coop edu gov mil net org", "qa": "com edu gov mil net org sch",
    "ro": "com info org", "rs": "ac co edu gov in org", "sa": "com edu gov med net org sch", "sg": "com edu gov net org per",
    "sv": "com edu gob org", "th": "ac co go in mi net or", "tn": "com gov ind net org",
    "tr": "av bel bbs biz com dr edu gen gov info k12 mil name net org pol tel tv web", "tw": "com edu gov idv mil net org",
    "tz": "ac co go mil ne or sc", "ua": "com edu gov in kiev kyiv lviv net odesa org", "ug": "ac co com go ne or org sc",
    "uk": "ac co gov ltd me net nhs org plc police", "uy": "com edu gub mil net org", "uz": "co com net org",
    "ve": "co com edu gob info mil net org web", "vn": "ac com edu gov health info int name net org", "ye": "com edu gov net org",
    "za": "ac co edu gov law mil net nom org school web", "zm": "ac co com edu gov net org", "zw": "ac co gov mil org",
}
#: Public suffixes of two labels.  Longer ones, those of cities and regions, and
#: those of hosting services are not among them.
TWO_LABEL_SUFFIXES = tuple(f"{label}.{country}" for country, labels in _SECOND_LABELS.items() for label in labels.split())


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Rules that hold whatever a host's reputation; the most specific one wins.
DEFAULT_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters lower-cased."""
    host = F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path: what follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column, two_label: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> Column:
    """Public suffix: the last label, or the last two where registrations are made below them."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*two_label), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column, two_label: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> Column:
    """Registered domain: the public suffix and one more label."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*two_label), F.substring_index(host, ".", -3)).otherwise(two)


def best_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct ``(size, rule, verdict)``; null if none fits."""
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(len(r.name)).alias("size"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _prior_strength(groups: DataFrame) -> float:
    """Pseudo-counts that a prior over ``groups (n, bad)`` is worth, by the method of moments.

    Groups that differ no more than chance explains give the largest value.
    """
    r = groups.where("n > 0").agg(
        F.count("*").alias("g"),
        F.sum("n").alias("n"),
        F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("nn"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("s"),
    ).first()
    weakest, strongest = 2.0, 1000.0
    if not r["n"] or r["g"] < 2:
        return strongest
    mean = r["bad"] / r["n"]
    within = mean * (1 - mean)
    spread = r["s"] - r["n"] * mean * mean
    between = (spread - (r["g"] - 1) * within) / max(r["n"] - r["nn"] / r["n"], 1e-9)
    if between <= 0 or within <= 0:
        return strongest
    return min(max(within / between - 1, weakest), strongest)


def host_reputation(
    outcomes: DataFrame, tolerated: float = 0.5, z: float = 1.64, two_label: tuple[str, ...] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """Posterior share of bad pages per host from rows ``(host, bad)``.

    ``bad`` is 1, 0 or null for an unlabelled page; hosts without labels get
    their domain's estimate.  Returns ``host``, ``bad_share`` (posterior mean),
    ``bad_share_low`` (lower bound, ``z`` deviations below) and ``blocked``.
    ``two_label`` are the public suffixes of two labels.
    Only sums per group are shuffled; three one-row sums reach the driver.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad")
    )
    hosts = hosts.withColumns({"domain": domain_of(F.col("host"), two_label), "suffix": suffix_of(F.col("host"), two_label)})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = total["bad"] / total["n"] if total["n"] else 0.0

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("bad") + strength * prior) / (F.col("n") + strength)

    suffixes = suffixes.select("suffix", shrunk(F.lit(overall), _prior_strength(suffixes)).alias("prior"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", shrunk(F.col("prior"), _prior_strength(domains)).alias("prior")
    )
    strength = _prior_strength(hosts)
    mean, weight = F.col("bad_share"), F.col("n") + strength
    return (
        hosts.join(domains, "domain")
        .withColumn("bad_share", shrunk(F.col("prior"), strength))
        .withColumn("bad_share_low", F.greatest(F.lit(0.0), mean - z * F.sqrt(mean * (1 - mean) / (weight + 1))))
        .select("host", "bad_share", "bad_share_low", (F.col("bad_share_low") > tolerated).alias("blocked"))
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: tuple[UrlRule, ...] = DEFAULT_RULES,
    tolerated: float = 0.5,
    two_label: tuple[str, ...] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Verdict per page of ``pages (page_id, url)``.

    ``outcomes`` holds ``url`` and ``bad`` (1 or 0) of labelled pages.  The
    longest fitting rule decides; without one the host's reputation does, for
    which ``two_label`` names the public suffixes of two labels.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` (``allow`` or ``block``) and ``bad_share``.  A null URL or one
    without ``://`` has an empty host and path and is judged like any other
    host; repeated rows stay.  A hot host is summed before the shuffle and its
    pages meet one reputation row in a join that Spark can split.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    seen = outcomes.select(host_of(url).alias("host"), F.col("bad").cast("double").alias("bad"))
    unlabelled = judged.select("host", F.lit(None).cast("double").alias("bad"))
    reputation = host_reputation(seen.unionByName(unlabelled), tolerated, two_label=two_label)
    best = best_rule(F.col("host"), F.col("path"), rules)
    return (
        judged.join(reputation, "host", "left")
        .withColumn("_best", let(best, lambda b: b))
        .select(
            "page_id",
            "host",
            "path",
            F.col("_best.rule").alias("rule"),
            F.coalesce(F.col("_best.verdict"), F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
            "bad_share",
        )
    )
