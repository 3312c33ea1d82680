"""Secret scans that link the parts of a credential.

Key assignments, cloud access ids and long hex strings are secrets by their form alone.
Other parts mean little by themselves: a login name, an unnamed mixed-case token or a
service address. They count only where they complete a credential. Every identifier
(access id or login) opens a scope, the text within :data:`REACH` characters of it. An
interval join finds the secrets and endpoints that start inside, and the weak parts of a
scope are reported if it holds an identifier and a secret of which one is strong, or
which come with an endpoint.

Only column functions are used. Texts are searched where they are read; what is shuffled
are the positions found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.sources.files import read_table

REACH = 200
# Scopes and parts meet in stretches of this many characters, which hold a bounded number of parts.
STRETCH = 512

_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNED = r"(?i)(password|passwd|secret|token|api_?key)" + _GIVEN + r"([A-Za-z0-9+/_.=-]+)"


def _mixed(match: Column) -> Column:
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")


# Kind, role, whether it counts by itself, pattern, and a test of the matched text.
KINDS = (
    ("assign", "secret", True, _ASSIGNED, lambda m: F.length(F.regexp_extract(m, _ASSIGNED, 2)) >= 6),
    ("access", "identifier", True, r"AKIA[A-Z0-9]+", lambda m: F.length(m) >= 20),
    ("hex", "secret", True, r"[0-9a-f]{24,}", None),
    ("login", "identifier", False, r"(?i)\b(?:user(?:_?name)?|login|client_?id|account)" + _GIVEN + r"[A-Za-z0-9._@-]{3,}", None),
    ("blob", "secret", False, r"[A-Za-z0-9+/_-]{32,}", _mixed),
    ("endpoint", "endpoint", False, r"(?:https?|ftps?|postgres|postgresql|mysql|mongodb|redis|amqps?)://[^\x20\x09-\x0D\"'<>]+", None),
)
BASE = [kind for kind, _, strong, *_ in KINDS if strong]


def _matches(text: Column, number: int) -> Column:
    """One entry per match of a kind: its number, the length of the text since the match
    before it, its own length and whether it passes the kind's test."""
    pattern, test = KINDS[number][3:]
    both = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"), F.split(text, pattern, -1).alias("gap"))
    entries = F.transform(
        both,
        lambda z, i: F.struct(
            F.lit(number).alias("kind"),
            i.alias("i"),
            F.length(z["gap"]).alias("gap"),
            F.length(z["m"]).alias("len"),
            (z["m"].isNotNull() if test is None else F.coalesce(test(z["m"]), F.lit(False))).alias("ok"),
        ),
    )
    return F.when(text.rlike(pattern), entries).otherwise(F.array().cast("array<struct<kind:int,i:int,gap:int,len:int,ok:boolean>>"))


def find_parts(docs: DataFrame) -> DataFrame:
    """``row, doc_id, kind, start, end``: every part of a credential in every text, weak ones
    included, and for each document one row with kind -1. Positions count code points."""
    text = F.coalesce("text", F.lit(""))
    document = F.array(F.struct(F.lit(-1).alias("kind"), *[F.lit(0).alias(c) for c in ("i", "gap", "len")], F.lit(True).alias("ok")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text"))
    matches = F.concat(document, *[_matches(F.col("text"), k) for k in range(len(KINDS))])
    found = rows.select("row", "doc_id", F.explode(matches).alias("at")).select("row", "doc_id", "at.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    return (
        found.repartition("row")
        .withColumn("end", F.sum(F.col("gap").cast("long") + F.coalesce("len", F.lit(0))).over(so_far))
        .where("ok")
        .select("row", "doc_id", "kind", (F.col("end") - F.col("len")).alias("start"), "end")
    )


def link_parts(parts: DataFrame) -> DataFrame:
    """The weak parts of ``parts`` that complete a credential, once each."""
    kinds = lambda role: [k for k, kind in enumerate(KINDS) if kind[1] == role]
    strong = lambda kind: kind.isin([k for k, entry in enumerate(KINDS) if entry[2]])
    stretches = F.sequence(
        F.floor((F.greatest(F.col("start") - REACH, F.lit(0))) / STRETCH), F.floor((F.col("end") + REACH) / STRETCH)
    )
    scopes = parts.where(F.col("kind").isin(kinds("identifier"))).select(
        "row", F.struct("kind", "start", "end").alias("owner"), F.explode(stretches).alias("stretch")
    )
    others = parts.where(F.col("kind").isin(kinds("secret") + kinds("endpoint"))).withColumn(
        "stretch", F.floor(F.col("start") / STRETCH)
    )
    inside = scopes.join(others, ["row", "stretch"]).where(
        F.col("start").between(F.col("owner.start") - REACH, F.col("owner.end") + REACH)
    )
    scope = Window.partitionBy("row", "owner")
    secret = F.col("kind").isin(kinds("secret"))
    has = lambda test: F.bool_or(test).over(scope)
    complete = has(secret) & (strong(F.col("owner.kind")) | has(secret & strong(F.col("kind"))) | has(~secret))
    linked = inside.withColumn("complete", complete).where("complete")
    members = linked.select("row", "doc_id", F.explode(F.array("owner", F.struct("kind", "start", "end"))).alias("part"))
    return members.select("row", "doc_id", "part.*").where(~strong(F.col("kind"))).distinct()


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: where its text holds secrets.

    ``spans`` lists ``start, kind, name, end`` by start, then kind in the order of
    :data:`KINDS`; positions count code points and ends are exclusive. Spans of different
    kinds may overlap. A null or empty text has no spans. Repeated rows and null ids are kept.
    """
    parts = find_parts(docs).checkpoint()
    alone = parts.where((F.col("kind") < 0) | F.col("kind").isin([k for k, entry in enumerate(KINDS) if entry[2]]))
    name = F.element_at(F.array(*[F.lit(kind[0]) for kind in KINDS]), F.col("kind") + 1)
    span = F.when(F.col("kind") >= 0, F.struct("start", "kind", name.alias("name"), "end"))
    return (
        alone.unionByName(link_parts(parts))
        .withColumn("span", F.when(F.col("kind") >= 0, span))
        .groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list("span")).alias("spans"))
        .select("doc_id", "spans")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of the whole ``documents`` table: counts of the kinds that count by themselves,
    a digest of their spans, and all spans as ``kind:start:end``, comma-joined."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["name"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[count(kind) for kind in BASE],
        F.sha2(listed(F.filter("spans", lambda s: s["name"].isin(BASE))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
