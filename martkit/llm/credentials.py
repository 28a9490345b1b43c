"""Finding secrets, with weak candidates confirmed by the parts around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.stored import stored

_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""

# Reported wherever they stand: kind -> (pattern, group that is measured, its least length).
STRONG = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)" + _GIVEN + r"([A-Za-z0-9+/_.=-]+)", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# Reported only next to the parts that make them useful to an intruder.
WEAK = {
    "login": (r"(?i:user(?:name)?|login|account|client_?id|key_?id)" + _GIVEN + r"([A-Za-z0-9@_.+-]+)", 1, 3),
    "endpoint": (r"(?i:https?|ftp|sftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://([^\s\"'<>]+)", 1, 4),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]+", 0, 16),
}
IDENTIFIERS, SECRETS = ("access", "login"), ("assign", "hex", "opaque")
KINDS = [*STRONG, *WEAK]


def _matches(text: Column, kind: str) -> Column:
    """All leftmost non-overlapping matches, each with the length of the text
    since the one before, from which their places follow."""
    pattern, group, least = (STRONG | WEAK)[kind]
    if kind == "hex":
        # Runs are maximal, so asking for the length in the pattern finds the same ones faster.
        pattern = r"[0-9a-f]{24,}"
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    found = F.transform(F.filter(zipped, lambda m: m["whole"].isNotNull()), lambda m: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.length(m["gap"]).alias("gap"),
        F.length(m["whole"]).alias("length"), (F.length(m["value"]) >= least).alias("valid")))
    return F.when(text.rlike(pattern), found)


def find_secrets(df: DataFrame, text: Column, reach: int = 200, keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``, with its columns ``keep`` (default: all) and ``found``: an array of (start, kind, end),
    sorted, in code points with the end exclusive.

    Strong kinds are always reported.  A weak login name or opaque string
    counts only if a part of the other sort starts within ``reach`` characters,
    an endpoint only if both do.  Parts and scopes are joined on these
    intervals by a range window over a document's parts, so a document full of
    parts makes no pairs.  An opaque string inside another match is that match.

    Null text has no secrets; repeated rows each get their own result row, and
    an empty table gives an empty result.  A column named ``found`` is replaced.
    """
    own = F.struct(*[c for c in keep or df.columns if c != "found"]).alias("own")
    kind = "array<struct<kind:int,gap:int,length:int,valid:boolean>>"
    # A part without a kind stands for the document itself, so that none is lost.
    document = F.array(F.struct(*[F.lit(None)] * 3, F.lit(True))).cast(kind)
    every = F.concat(document, *[F.coalesce(_matches(text, k), F.array().cast(kind)) for k in KINDS])
    found = stored(df.select(own, every.alias("found"), F.monotonically_increasing_id().alias("row"))
                   .select("own", "row", F.posexplode("found"))
                   .select("own", "row", "pos", "col.*"), "secret-parts")
    upto = Window.partitionBy("row", "kind").orderBy("pos")
    parts = (found.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(upto).cast("long"))
             .withColumn("start", F.col("end") - F.col("length"))
             .where("valid"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    opaque = F.coalesce(kind == "opaque", F.lit(False))
    earlier = (Window.partitionBy("row").orderBy("start", "kind")
               .rowsBetween(Window.unboundedPreceding, -1))
    inside = F.coalesce(F.max(F.when(~opaque, F.col("end"))).over(earlier) > F.col("start"), F.lit(False))
    parts = parts.withColumn("inside", opaque & inside).where("not inside")
    scope = Window.partitionBy("row").orderBy("start").rangeBetween(-reach, reach)
    near = lambda kinds: F.max(kind.isin(*kinds)).over(scope)
    confirmed = (F.when(kind == "login", F.col("secret")).when(kind == "opaque", F.col("identifier"))
                 .when(kind == "endpoint", F.col("secret") & F.col("identifier")).otherwise(True))
    span = F.struct(F.col("start"), F.col("kind").alias("order"), kind.alias("kind"), F.col("end"))
    return (parts.withColumn("secret", near(SECRETS)).withColumn("identifier", near(IDENTIFIERS))
            .groupBy("row").agg(
                F.first("own").alias("own"),
                F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull() & confirmed, span))).alias("found"))
            .select("own.*", "found"))


def as_text(found: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
