"""Leaked credentials, and the weaker signs that count only beside their counterparts.

An access identifier, a secret and the endpoint they open are often written near each other.  Labelled
secrets, access identifiers and long hexadecimal runs are reported wherever they stand.  A user name, a
bare key-like string, an address, a short labelled secret or a login inside an address is a weak
candidate: it is reported only if an interval join finds a complementary part within its scope,
``SCOPE`` characters on either side.  A login always has its own address to complete it.
Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import settled, small_side, text_key, whole_text
from marquee.llm.spans import matches, placed

SCOPE = 200
LABEL = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Kinds reported anywhere, in the order in which equal starts are listed.
STRONG = {
    "assign": LABEL + r"[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}",
}
#: Kinds reported only beside a part that completes them.  The last two are read off the matches of others.
WEAK = {
    "user": r"""\b(?i:user(?:name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"\b(?:https?|s?ftps?|postgres(?:ql)?|mysql|mariadb|mongodb|rediss?|amqps?|s3)(?:\+[a-z0-9]+)?://[^\s\"'<>]+",
    "short": None,
    "login": None,
}
#: The part that each kind plays, and the parts that complete each weak kind.
ROLE = {
    "assign": "secret",
    "hex": "secret",
    "access": "identifier",
    "user": "name",
    "key": "bare key",
    "endpoint": "endpoint",
    "short": "weak secret",
    "login": "weak secret",
}
COMPLETED_BY = {
    "user": ["secret", "bare key", "weak secret"],
    "key": ["identifier", "name"],
    "endpoint": ["identifier", "secret", "weak secret"],
    "short": ["name", "endpoint"],
    "login": ["name", "endpoint"],
}
#: Labelled values of fewer characters are of the kind short.
SHORTEST_VALUE = 12
#: The scheme of an address, and the user (may be empty) and password behind it.
LOGIN = r"^([a-z0-9+]+://)([^\s/?#:@]*:[^\s/?#]+)@"


def _choice(values: dict[str, str], column: str) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col(column))


def linked(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak spans of ``spans`` (row, kind, start, end) with a complementary part within ``scope`` characters.

    Both sides are cut into stretches of text of twice the scope's length, so that spans in reach of each
    other share a stretch; the join is on stretches, and compares distances only within one.
    Names complete bare keys and weak secrets, and these complete names; endpoints and weak secrets complete
    each other; all else needs a strong part.
    """
    stretch = 2 * scope
    over = lambda margin: F.explode(F.sequence(F.floor((F.col("start") - margin) / stretch), F.floor((F.col("end") + margin) / stretch)))
    weak = spans.where(F.col("kind").isin(*WEAK)).withColumn("stretch", over(0))
    needs = F.explode(
        F.element_at(F.create_map(*[x for k, v in COMPLETED_BY.items() for x in (F.lit(k), F.array(*map(F.lit, v)))]), F.col("kind"))
    )
    weak = weak.withColumn("role", needs)
    parts = spans.select("row", _choice(ROLE, "kind").alias("role"), over(scope).alias("stretch"), F.col("start").alias("from"), F.col("end").alias("to"))
    near = (weak["start"] - scope <= parts["to"]) & (parts["from"] <= weak["end"] + scope)
    same = (weak.row == parts.row) & (weak.role == parts.role) & (weak.stretch == parts.stretch)
    return weak.join(parts, same & near, "left_semi").select("row", "kind", "start", "end").distinct()


def _told_apart(found: DataFrame) -> DataFrame:
    """``found`` (row, kind, start, end, found) with short labelled values and logins inside addresses as kinds of their own."""
    value = F.regexp_replace("found", "^" + LABEL, "")
    short = (F.col("kind") == "assign") & (F.length(value) < SHORTEST_VALUE)
    # a label before an address ("token: https://...") has no value of its own
    found = found.where(~(short & value.isin("http", "https"))).withColumn("kind", F.when(short, "short").otherwise(F.col("kind")))
    scheme, login = (F.length(F.regexp_extract("found", LOGIN, group)).cast("long") for group in (1, 2))
    inside = F.struct(F.lit("login").alias("kind"), (F.col("start") + scheme).alias("start"), (F.col("start") + scheme + login).alias("end"))
    spans = F.array(F.struct("kind", "start", "end"), F.when((F.col("kind") == "endpoint") & (login > 0), inside))
    return found.select("row", F.explode(F.array_compact(spans)).alias("span")).select("row", "span.*")


def credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per document: doc_id, text_key and ``spans``, an array of (start, rank, end, kind) in order.

    ``rank`` is the place of the kind in STRONG, then WEAK; starts and ends count characters, the end
    is exclusive.  Null and empty texts have no spans; repeated rows are reported one by one; other
    columns are ignored.
    """
    kinds = {**STRONG, **WEAK}
    patterns = {kind: pattern for kind, pattern in kinds.items() if pattern}
    text = whole_text()
    rows = docs.select("doc_id", text_key().alias("text_key"), *[matches(text, p).alias(k) for k, p in patterns.items()])
    rows = settled(rows.withColumn("row", F.monotonically_increasing_id()))
    found = settled(_told_apart(placed(rows, {k: k for k in patterns}, "row")))
    reported = found.where(F.col("kind").isin(*STRONG)).unionByName(linked(found, scope))
    rank = _choice({k: str(i) for i, k in enumerate(kinds)}, "kind").cast("int")
    spans = reported.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))
    empty = F.expr("slice(array(named_struct('start', 0L, 'rank', 0, 'end', 0L, 'kind', '')), 1, 0)")
    return rows.select("row", "doc_id", "text_key").join(spans, "row", "left").select("doc_id", "text_key", F.coalesce("spans", empty).alias("spans"))


def masked(docs: DataFrame, mask: str = "[secret]", scope: int = SCOPE) -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by ``mask``; overlapping spans become one.

    ``n_chars``, where present, is counted anew in the texts that change.
    """
    found = settled(credentials(docs, scope).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"]))
    own = "found"
    while any(column.lower().startswith(own) for column in docs.columns):
        own += "_"  # a name that no column of the documents has
    found_id, found_key, spans = (f"{own}{part}" for part in ("id", "key", "spans"))
    found = found.select(F.col("doc_id").alias(found_id), F.col("text_key").alias(found_key), F.col("spans").alias(spans))
    same = F.col("doc_id").eqNullSafe(F.col(found_id)) & (text_key() == F.col(found_key))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate(
        spans,
        start,
        lambda so_far, s: F.struct(
            F.greatest(so_far.end, s.end).alias("end"),
            F.when(s.start < so_far.end, so_far.parts)
            .otherwise(F.concat(so_far.parts, F.array(F.col("text").substr((so_far.end + 1).cast("int"), (s.start - so_far.end).cast("int")), F.lit(mask))))
            .alias("parts"),
        ),
        lambda so_far: F.concat(F.array_join(so_far.parts, ""), F.col("text").substr((so_far.end + 1).cast("int"), F.length("text"))),
    )
    changed = docs.join(small_side(found), same, "left").withColumn("text", F.when(F.col(spans).isNotNull(), joined).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col(spans).isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)
