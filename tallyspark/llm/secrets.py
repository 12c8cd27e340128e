"""Finding leaked credentials, also those whose parts only count together.

Strong patterns report by themselves: an assignment to a key such as
``password``, an access key id, a long hexadecimal string. Weak parts, such as a user
name, a URL or a random-looking string, mean nothing alone. They are linked: the
parts found in a text are placed on one line of positions and joined by
interval, and a weak part is reported only if its counterparts lie within reach
in the same scope, a block of text between blank lines. A value broken over
several lines, such as a private key, is one part from its first piece to its last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import whole_text

# Strong kinds: pattern, group that holds the secret, and its least length.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
# Weak kinds: what names an account, what could unlock it, and where it would be used.
WEAK = {
    "identifier": r"""(?i)(?<![a-z0-9_])(?:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[a-z0-9@._+-]{3,}""",
    "unlock": r"""(?i)(?<![a-z0-9_])(?:pwd|pass(?:phrase)?|auth|credentials?|private_?key)["']?\x20*[:=]\x20*["']?[a-z0-9+/_.=-]{6,}"""
    r"""|(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}""",
    "endpoint": r"""(?i)(?<![a-z0-9])(?:[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|host(?:name)?["']?\x20*[:=]\x20*["']?[a-z0-9.-]{3,}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.]))""",
}
KINDS = [*STRONG, *WEAK]
SCOPE_BREAK = r"\n[\x20\t\r]*\n"
# What a part can stand for when others look for their counterpart.
ROLES = {"access": "identifier", "assign": "unlock", "hex": "unlock", "identifier": "identifier", "unlock": "unlock", "endpoint": "endpoint"}
REACH = 300
# What may stand between two pieces of one value: line ends, written out or escaped, quotes, and the opening line of a key.
# The possessive repetition keeps long runs of blanks off the stack.
PIECE_BREAK = r"""^(?:[A-Z\x20]*+-----)?+(?:\\[nrt]?|[\s"'+])*+$"""
_PART = "struct<kind:string,nth:int,gap:int,length:int,counts:boolean,continues:boolean>"


def _matches(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """One entry per match: the length of the text before it and its own length."""
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.transform(
        F.arrays_zip(hits.alias("hit"), gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("nth"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["hit"]).alias("length"),
            (F.length(m["value"]) >= least).alias("counts"),
            (m["gap"].rlike(PIECE_BREAK) if kind == "unlock" else F.lit(False)).alias("continues"),
        ),
    )
    # The text after the last match is one more gap, without a hit.
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["length"].isNotNull()))


def find_credentials(docs: DataFrame, text: str = "text", keep: list[str] | None = None, reach: int = REACH, out: str = "spans") -> DataFrame:
    """The columns ``keep`` (all by default) and ``out`` for every row of ``docs``.

    ``out`` is an array of (start, rank, end, kind), sorted by start and then
    by the order of ``KINDS``; positions count code points and the end is
    exclusive. A weak identifier needs something that unlocks it with at most
    ``reach`` characters between them, a weak unlocking string an identifier or
    an endpoint, and an endpoint both of the others. Missing and empty texts have no spans;
    repeated rows stay separate; columns of any name pass through.
    """
    keep = docs.columns if keep is None else keep
    body = whole_text(F.col("_doc.text"))
    nothing = F.array().cast(f"array<{_PART}>")
    strong = [_matches(body, kind, *how) for kind, how in STRONG.items()]
    weak = [_matches(body, kind, pattern) for kind, pattern in WEAK.items()]
    parts = (
        docs.select(F.struct(F.col(text).alias("text"), F.struct(*keep).alias("keep")).alias("_doc"))
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_parts", F.concat(*[F.coalesce(m, nothing) for m in strong + weak]))
        .withColumn("_breaks", F.when(F.size("_parts") > 1, F.coalesce(_matches(body, "break", SCOPE_BREAK), nothing)).otherwise(nothing))
        # The first entry carries the document itself, so its columns cross the shuffle once.
        .select("_row", F.explode(F.concat(
            F.array(F.struct(F.lit(None).cast(_PART).alias("part"), F.col("_doc.keep").alias("keep"))),
            F.transform(F.concat("_parts", "_breaks"), lambda p: F.struct(p.alias("part"), F.lit(None).cast(docs.select(F.struct(*keep).alias("k")).schema["k"].dataType).alias("keep"))),
        )).alias("_entry"))
        .select("_row", "_entry.part.*", "_entry.keep")
    )
    along = Window.partitionBy("_row", "kind").orderBy("nth")
    placed = parts.withColumns({
        "end": F.sum(F.col("gap") + F.col("length")).over(along),
        "value": F.count(F.when(~F.col("continues"), 1)).over(along),
    }).withColumn("start", F.col("end") - F.col("length"))
    scoped = placed.where(F.col("counts") | F.col("kind").isNull()).withColumn(
        "scope", F.count(F.when(F.col("kind") == "break", 1)).over(Window.partitionBy("_row").orderBy("start"))
    )
    pieces = Window.partitionBy("_row", "scope", "kind", "value")
    whole = scoped.withColumns({"first": F.min("start").over(pieces), "last": F.max("end").over(pieces)})
    in_scope = Window.partitionBy("_row", "scope")
    so_far = in_scope.orderBy("first").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = in_scope.orderBy(F.desc("first")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def has(role: str) -> Column:
        plays = F.col("kind").isin([k for k, r in ROLES.items() if r == role])
        before = F.max(F.when(plays, F.col("last"))).over(so_far) >= F.col("first") - reach
        after = F.min(F.when(plays, F.col("first"))).over(from_here) <= F.col("last") + reach
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    linked = whole.withColumns({"by_identifier": has("identifier"), "by_unlock": has("unlock"), "by_endpoint": has("endpoint")})
    kind = F.col("kind")
    reported = (
        kind.isin(*STRONG)
        | ((kind == "identifier") & F.col("by_unlock"))
        | ((kind == "unlock") & (F.col("by_identifier") | F.col("by_endpoint")))
        | ((kind == "endpoint") & F.col("by_identifier") & F.col("by_unlock"))
    )
    rank = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    span = F.struct("start", rank.alias("rank"), "end", "kind")
    return (
        linked.groupBy("_row")
        .agg(F.first("keep", ignorenulls=True).alias("_keep"), F.sort_array(F.collect_list(F.when(reported, span))).alias("_spans"))
        .select("_keep.*", F.col("_spans").alias(out))
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column, mask: str = "[removed]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    state = "struct<at:bigint,pieces:array<string>>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("pieces")).cast(state)

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        pieces = F.when(s["start"] >= done["at"], F.concat(done["pieces"], F.array(gap, F.lit(mask)))).otherwise(done["pieces"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), pieces.alias("pieces")).cast(state)

    masked = F.aggregate(
        spans, start, step, lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
