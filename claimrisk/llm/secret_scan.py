"""Secrets in texts: single patterns, and multipart credentials whose parts lie close together."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimrisk.llm.storage import load, materialise

#: What each pattern finds: its role in a credential, the pattern, and the group whose length counts.
#: Order settles ties between spans with the same start.
PATTERNS = {
    "assign": ("secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": ("identifier", r"AKIA[A-Z0-9]+", 0),
    "hex": ("secret", r"[0-9a-f]{16,}", 0),
    "user": ("identifier", r"""(?i)(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@=-]+)""", 1),
    "key": ("secret", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0),
    "endpoint": (
        "endpoint",
        r"""(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?(?![0-9.])""",
        0,
    ),
}
#: Least characters that make a match a secret by itself; kinds not listed here are always weak.
STRONG = {"assign": 12, "access": 18, "hex": 16}
#: One of these is part of every match, and quick to look for.
SIGNS = {"assign": ("=", ":"), "access": ("AKIA",), "user": ("=", ":"), "endpoint": (".", "://")}
#: Least characters of a weak candidate.
WEAK = {"assign": 6, "access": 10, "user": 3, "key": 40, "endpoint": 7}


def _matches(text: Column, pattern: str, group: int, signs: tuple[str, ...]) -> Column:
    """Non-overlapping matches: characters since the last one, own length, and length of the counted group."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    hopeful = reduce(or_, (F.contains(text, F.lit(s)) for s in signs), F.lit(not signs))
    return F.when(
        hopeful & text.rlike(pattern),
        F.zip_with(
            F.transform(F.split(text, pattern, -1), F.length),
            F.arrays_zip(F.transform(found, F.length).alias("size"), F.transform(counted, F.length).alias("counted")),
            lambda gap, m: F.struct(gap.alias("gap"), m["size"].alias("size"), m["counted"].alias("counted")),
        ),
    )


def scan_text(text: Column) -> Column:
    """All matches in a text, by kind; kinds without a match are left out."""
    body = F.coalesce(text, F.lit(""))
    kinds = (
        F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), F.lit(role).alias("role"), _matches(body, pattern, group, SIGNS.get(kind, ())).alias("matches"))
        for rank, (kind, (role, pattern, group)) in enumerate(PATTERNS.items())
    )
    return F.filter(F.array(*kinds), lambda f: f["matches"].isNotNull())


def find_parts(scanned: DataFrame, row: str, found: str) -> DataFrame:
    """The matches in the column ``found`` that are long enough to be part of a credential.

    Gives (row, kind, rank, role, start, end, strong), in code points, end exclusive.
    """
    matches = (
        scanned.select(row, F.explode(found).alias("found"))
        .select(row, "found.kind", "found.rank", "found.role", F.posexplode("found.matches").alias("place", "match"))
        .filter("match.size IS NOT NULL")  # the text after the last match
    )
    before = Window.partitionBy(row, "kind").orderBy("place")
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(before)

    def least(lengths: dict[str, int]) -> Column:
        return F.coalesce(*(F.when(F.col("kind") == k, F.lit(n)) for k, n in lengths.items()))

    return (
        matches.withColumn("end", end)
        .withColumn("strong", F.coalesce(F.col("match.counted") >= least(STRONG), F.lit(False)))
        .filter(F.col("strong") | (F.col("match.counted") >= least(WEAK)))
        .select(row, "kind", "rank", "role", (F.col("end") - F.col("match.size")).alias("start"), "end", "strong")
    )


def link_parts(parts: DataFrame, row: str, scope: int = 200) -> DataFrame:
    """``parts`` plus ``linked``: whether the credential's other parts begin within ``scope`` characters.

    An identifier needs a secret near it, a secret an identifier, and an
    endpoint both. The interval join runs on cells of ``scope`` characters, each
    reduced to the first and last start of a role, so that a text full of
    candidates never yields their pairs.
    """
    cell = F.floor(F.col("start") / scope)
    edges = parts.groupBy(row, "role", cell.alias("cell")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    near = edges.select(
        row, F.col("role").alias("other"), "first", "last", F.explode(F.array(*(F.col("cell") + k for k in (-1, 0, 1)))).alias("cell")
    )
    within = (F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope)
    keys = [row, "kind", "rank", "role", "start", "end", "strong"]
    roles = parts.withColumn("cell", cell).join(near, [row, "cell"]).filter(within).groupBy(*keys).agg(F.collect_set("other").alias("roles"))

    def has(role: str) -> Column:
        return F.array_contains("roles", role)

    linked = (
        F.when(F.col("role") == "identifier", has("secret"))
        .when(F.col("role") == "secret", has("identifier"))
        .otherwise(has("identifier") & has("secret"))
    )
    return roles.select(*keys, linked.alias("linked"))


def find_secrets(docs: DataFrame, row_id: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """(row_id, spans) for every row of ``docs``: strong matches, and weak ones with the other parts near them.

    ``spans`` is an array of (start, rank, kind, end, strong, linked), ordered by
    start and then by the order of ``PATTERNS``. Null texts are empty and have
    none. Rows that repeat an id stay apart.
    """
    scanned = materialise(
        docs.select(F.col(row_id).alias("id"), scan_text(F.col(text)).alias("found"), F.monotonically_increasing_id().alias("row")),
        "pattern-matches",
    )
    parts = materialise(find_parts(scanned, "row", "found"), "credential-parts")
    span = F.struct("start", "rank", "kind", "end", "strong", "linked")
    spans = (
        link_parts(parts, "row", scope).filter("strong OR linked").groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return scanned.select("id", "row").join(spans, "row", "left").select(
        F.col("id").alias(row_id), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )


def _places(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, a digest of their places, and all spans."""
    found = find_secrets(load(spark, tables_dir, "documents"))

    def strong(kinds: Iterable[str]) -> Column:
        return F.filter("spans", lambda s: s["strong"] & s["kind"].isin(*kinds))

    counts = [F.size(strong([kind])).cast("long").alias(f"n_{kind}") for kind in STRONG]
    return found.select("doc_id", *counts, F.sha2(_places(strong(STRONG)), 256).alias("base_sha256"), _places(F.col("spans")).alias("spans"))
