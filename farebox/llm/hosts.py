"""URL filtering by rules and by the reputation of hosts.

Few pages of a host are labelled, often none. The share of good pages of a host
is therefore drawn towards that of its registered domain, the domain's towards
that of its suffix, and the suffix's towards that of all pages, each the more
the fewer labels there are. A host is blocked only if even the upper bound of
its share is low. A page is labelled through the document that holds its text.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.spans import let
from farebox.llm.tables import stored

#: (verdict, host, start of the path); a rule holds for the host and all below it.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# Second-level names that belong to the suffix under a country's domain, as in co.uk.
SHARED_SECOND_LEVEL = "ac|co|com|edu|gov|net|org"

#: Labels that a parent's share is worth at most, so that a host's own labels outweigh it however alike the others are.
MOST_STRENGTH = 20.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, in lower case; empty for null or without it."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column) -> Column:
    return F.regexp_extract(host, rf"(?:^|\.)((?:(?:{SHARED_SECOND_LEVEL})\.[a-z]{{2}})|[^.]*)$", 1)


def domain_of(host: Column) -> Column:
    """The suffix and one more label."""
    return F.regexp_extract(host, rf"((?:[^.]*\.)?(?:(?:(?:{SHARED_SECOND_LEVEL})\.[a-z]{{2}})|[^.]*))$", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Text and verdict of the longest rule that fits, as a struct, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def article_text(html: Column) -> Column:
    """Text of a page's article without its heading; of the whole page if it marks no article."""
    article = F.regexp_extract(html, r"(?is)<article\b[^>]*>(.*?)(?:</article\b|\z)", 1)
    shown = let(article, lambda article: F.when(article == "", html).otherwise(article))
    # Each search ends at the next tag of the same kind, and what is never closed ends
    # with the text, so that no text is searched again from every tag in it.
    hidden = r"(?is)<!--.*?(?:-->|\z)|<(h1|head|script|style)\b[^>]*+>[^<]*+(?:<(?!/?\1\b)[^<]*+)*+</\1\s*>"
    return _without_references(F.regexp_replace(F.regexp_replace(shown, hidden, " "), r"<[!/?A-Za-z][^>]*+(?:>|\z)", " "))


def _without_references(text: Column) -> Column:
    """The text with character references such as ``&amp;`` or ``&#233;`` replaced by what they stand for."""
    names = F.create_map(*(F.lit(part) for name, code in name2codepoint.items() for part in (name, chr(code))))

    def coded(number: Column) -> Column:
        valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
        return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32"))

    def replaced(part: Column, name: Column) -> Column:
        number = F.when(F.rlike(name, F.lit("^#[xX]")), F.conv(F.substring(name, 3, 6), 16, 10)).otherwise(F.substring(name, 2, 7))
        letter = F.when(F.startswith(name, F.lit("#")), let(number.cast("int"), coded)).when(name != "", F.try_element_at(names, name))
        return F.coalesce(F.concat(letter, F.substring(part, F.length(name) + 2, F.length(part))), F.concat(F.lit("&"), part))

    def joined(parts: Column) -> Column:
        name = r"^(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);"
        rest = F.transform(F.slice(parts, 2, F.size(parts)), lambda part: let(F.regexp_extract(part, name, 1), lambda found: replaced(part, found)))
        return F.concat(F.get(parts, F.lit(0)), F.array_join(rest, ""))

    return let(F.split(text, "&", -1), joined)


def text_key(text: Column) -> Column:
    """Hash of a text that ignores case and white space; null for texts of nothing else."""
    plain = F.lower(F.regexp_replace(text, r"[\s\p{Z}]+", ""))
    return let(plain, lambda plain: F.when(plain != "", F.sha2(plain, 256)))


def _strength(groups: DataFrame, parent: str) -> float:
    """How many labels the parent's share is worth, from how far the groups' shares scatter around it.

    Method of moments for a beta-binomial, kept between 1 and ``MOST_STRENGTH``.
    """
    p, n = F.col(parent), F.col("n")
    spread = F.sum(n * F.pow(F.col("good") / n - p, 2))
    chance = F.sum(p * (1 - p))
    row = groups.where("n > 0").agg(spread.alias("spread"), chance.alias("chance"), F.sum(n * p * (1 - p)).alias("most")).first()
    if not row.most:
        return 1.0
    correlation = (row.spread - row.chance) / max(row.most - row.chance, 1e-9)
    return min(MOST_STRENGTH, max(1.0, 1 / correlation - 1 if correlation > 0 else MOST_STRENGTH))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of good pages of every host: host, n, good, share, low, high.

    ``outcomes`` has host and good (1, 0, or null if not labelled), one row per
    page, or per group of ``pages`` if it has that column. low and high bound the
    share with ``z`` standard deviations.
    """
    pages = F.col("pages") if "pages" in outcomes.columns else F.lit(1)
    labelled = F.sum(F.when(F.col("good").isNotNull(), pages))
    counts = outcomes.groupBy("host").agg(F.coalesce(labelled, F.lit(0)).alias("n"), F.coalesce(F.sum(F.col("good") * pages), F.lit(0)).alias("good"))
    # Each level reads the counts again, so they are kept.
    counts = stored(counts, "host-labels")
    hosts = counts.withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = suffixes.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()

    def shrink(groups: DataFrame, parent: str, name: str) -> tuple[DataFrame, float]:
        strength = _strength(groups, parent)
        return groups.withColumn(name, (F.col("good") + F.col(parent) * strength) / (F.col("n") + strength)), strength

    overall = F.lit((total.good + 1) / (total.n + 2) if total.n else 0.5)
    suffixes, _ = shrink(suffixes.withColumn("overall", overall), "overall", "suffix_share")
    domains, _ = shrink(domains.join(suffixes.select("suffix", "suffix_share"), "suffix"), "suffix_share", "domain_share")
    hosts, strength = shrink(hosts.join(domains.select("domain", "domain_share"), "domain"), "domain_share", "share")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1)) * z
    return hosts.select("host", "n", "good", "share", (F.col("share") - deviation).alias("low"), (F.col("share") + deviation).alias("high"))


def judge_urls(
    pages: DataFrame, documents: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]] | None = None, least: float = 0.5
) -> DataFrame:
    """Verdict on every page: page_id, host, path, rule, verdict (allow or block).

    The longest fitting rule decides; without one a page is blocked if the upper
    bound of its host's share of good pages is below ``least``. ``labels`` has
    doc_id, quality and toxic. A page takes the labels of all ``documents`` with
    the text of its article; it is good if all of them say quality 1 and toxic 0.
    """
    place = [host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")]
    urls = pages.select(F.col("page_id").cast("long"), *place)
    good = F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good")
    texts = documents.where("text IS NOT NULL").select("doc_id", text_key(F.col("text")).alias("key"))
    outcomes = texts.join(labels.select("doc_id", "quality", "toxic"), "doc_id").groupBy("key").agg(good)
    # A much copied article counts once per host before it meets its labels.
    shown = pages.select(place[0], text_key(article_text(F.col("html"))).alias("key")).groupBy("host", "key").agg(F.count("*").alias("pages"))
    hosts = host_reputation(shown.join(outcomes, "key", "left").select("host", "good", "pages"))
    blocked = hosts.where(F.col("high") < least).select("host", F.lit("block").alias("reputation"))
    found = longest_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    judged = urls.withColumn("found", found).join(blocked, "host", "left")
    verdict = F.coalesce("found.verdict", "reputation", F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
