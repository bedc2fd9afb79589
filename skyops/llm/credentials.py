"""Find credentials in texts, also those whose parts only mean something together.

Assignments to names like ``password``, access identifiers and long hexadecimal strings are reported
wherever they stand. Weaker parts are a login name, a bare string of the length of a secret key and the
address of a service. Each part is an interval of its text; a weak one is reported only if the parts that
complete it lie within ``scope`` characters: a login needs a secret, a bare secret an identifier, and an
address both. Intervals meet in one sorted pass over the parts of a text, so a text full of parts makes no
pairs.

DataFrame functions only. Offsets count code points, ends are exclusive. Null texts count as empty and
have no spans. Rows with the same id and text get the same result; a null id stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from skyops.llm.blocks import small_side

SCOPE = 300
NAMED = r"""["']?\x20*[:=]\x20*["']?"""
BEGINS = r"(?<![\p{L}\p{Nd}_])"  # what \b means differs between versions of Java
# kind, in the order of reports -> pattern, its group that must have so many characters, and how many
STRONG = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key)" + NAMED + r"([A-Za-z0-9+/_.=-]+))", 2, 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 1, 20),
    "hex": (r"([0-9a-f]{24,})", 1, 24),
}
WEAK = {
    "login": (r"(" + BEGINS + r"(?i:user(?:name)?|login|client_?id|account)" + NAMED + r"([A-Za-z0-9@_.-]+))", 2, 3),
    "bare": (r"((?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))", 1, 40),
    "endpoint": (r"(" + BEGINS + r"""https?://[^\s"'<>]+)""", 1, 10),
}
KINDS = [*STRONG, *WEAK]
PART = "array<struct<start:int,rank:int,end:int>>"


def find_credentials(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with a column ``spans``: an array of (start, kind, end), sorted, empty where nothing was found.

    A column of that name is replaced; all others stay. Repeated rows get the same spans, an empty table none.
    """
    docs = docs.drop("spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(text)
    low = F.lower(text)
    named = low.contains("password") | low.contains("passwd") | low.contains("secret") | low.contains("token") | low.rlike("api_?key")
    strong = docs.select(F.col(id_col).alias("_id"), key.alias("_text"), text.alias("text"), F.concat(
        _parts(text, "assign", named), _parts(text, "access", text.contains("AKIA")),
        _parts(text, "hex", text.rlike("[0-9a-f]{24}"))).alias("strong"))
    login = F.lower("text").rlike("user|login|client_?id|account")  # without one, or a strong part, none is complete
    parts = strong.where((F.size("strong") > 0) | login).select("_id", "_text", F.explode(F.concat(
        "strong", *(_parts(F.col("text"), kind, F.lit(True)) for kind in WEAK))).alias("p")).select("_id", "_text", "p.*")
    found = _complete(parts, scope).groupBy("_id", "_text").agg(
        F.array_sort(F.collect_set(F.struct("start", "rank", "end"))).alias("spans"))
    spans = small_side(found.select(F.struct("_id", "_text").alias("spans_of"), "spans"))
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col).alias("_id"), key.alias("_text")).alias("spans_of"))
    return rows.join(spans, "spans_of", "left").select("row.*", F.coalesce("spans", F.array().cast(PART)).alias("spans"))


def _parts(text: Column, kind: str, where: Column) -> Column:
    """All matches of a kind from left to right, as positions.

    Each piece runs from the end of the match before it to the end of its own, so their lengths add up to
    the positions. A match that is too short is dropped after it has taken its place.
    """
    pattern, group, least = {**STRONG, **WEAK}[kind]
    pieces = F.regexp_extract_all(text, F.lit(r"\G(?s:.*?)" + pattern), F.lit(0))
    measured = F.transform(pieces, lambda p: F.struct(
        F.char_length(p).alias("size"), F.char_length(F.regexp_extract(p, r"\G(?s:.*?)" + pattern, 1)).alias("match"),
        F.char_length(F.regexp_extract(p, r"\G(?s:.*?)" + pattern, group)).alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(PART).alias("found"))

    def step(done, piece):
        end = done["at"] + piece["size"]
        part = F.struct((end - piece["match"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["value"] >= least, F.concat(done["found"], F.array(part).cast(PART)))
                        .otherwise(done["found"]).alias("found"))

    return F.when(where, F.aggregate(measured, start, step, lambda done: done["found"])).otherwise(F.array().cast(PART))


def _complete(parts: DataFrame, scope: int) -> DataFrame:
    """Drop the weak parts without the parts that complete them within the scope."""
    rank = {kind: i for i, kind in enumerate(KINDS)}
    order = Window.partitionBy("_id", "_text").orderBy("start", "rank", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)

    def near(*kinds: str) -> Column:
        one = F.col("rank").isin([rank[k] for k in kinds])
        last = F.max(F.when(one, F.col("end"))).over(before)
        following = F.min(F.when(one, F.col("start"))).over(after)
        return F.coalesce(F.col("start") - last <= scope, F.lit(False)) | F.coalesce(following - F.col("end") <= scope, F.lit(False))

    secret, identifier = near("assign", "hex", "bare"), near("access", "login")
    marked = parts.withColumns({"secret": secret, "identifier": identifier})
    return marked.where((F.col("rank") < len(STRONG)) | ((F.col("rank") == rank["login"]) & F.col("secret"))
                        | ((F.col("rank") == rank["bare"]) & F.col("identifier"))
                        | ((F.col("rank") == rank["endpoint"]) & F.col("secret") & F.col("identifier")))


def credentials_report(docs: DataFrame) -> DataFrame:
    """Per document how many spans of each strong kind it has, their digest, and all spans as text."""
    spans = find_credentials(docs.select("doc_id", "text")).select("doc_id", "spans")
    names = F.array(*map(F.lit, KINDS))
    strong = F.filter("spans", lambda s: s["rank"] < len(STRONG))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))))
    many = lambda kind: F.size(F.filter("spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return spans.select("doc_id", *(many(k).alias(f"n_{k}") for k in STRONG),
                        F.sha2(written(strong), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Put ``[redacted]`` in place of what ``find_credentials`` finds; other texts stay as they are."""
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done, span):
        skip = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))
        take = F.struct(span["end"].alias("at"), F.concat(
            done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("[redacted]")).alias("out"))
        return F.when(span["start"] < done["at"], skip).otherwise(take)

    cleaned = F.aggregate("spans", start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    found = find_credentials(docs, text_col=text_col)
    return found.withColumn(text_col, F.when(F.size("spans") > 0, cleaned).otherwise(text)).drop("spans")
