"""Personal data in text: fixed patterns, and identifiers found by the words before them.

Matches of the fixed patterns are seeds.  The two words in front of each seed
form a lexical pattern.  Patterns and the identifiers behind them are a graph:
a pattern is as good as the identifiers it introduces, and an identifier as
good as the patterns that introduce it.  After a few rounds of scoring, the
best patterns mark identifiers that no fixed pattern knows, such as access
tokens.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.llm.storage import stored

#: Java patterns.  Each starts only where its first run of characters starts, or where the previous match
#: ended, which gives the same leftmost matches in linear time.  A card is a whole chain of 14 to 19 digits.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be tried.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
FOUND = "identifier"
#: A word with a digit, whole.
_WORD = r"(?<![^\x20\x09-\x0D])[^0-9\x20\x09-\x0D]*+[0-9][^\x20\x09-\x0D]*+"
#: Up to two words at the end of what stands before an identifier.
_CONTEXT = r"(?:[^\x20\x09-\x0D]+[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]+$"
_SEED = r"^[^A-Za-z0-9]*(?:[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|[0-9]+(?:\.[0-9]+){3}|[0-9-]{14,23})[^A-Za-z0-9]*$"
#: A long word in which letters and digits alternate may be an identifier.
_RANDOM = r"^[^A-Za-z0-9]*(?=[A-Za-z0-9+/_-]*[0-9][A-Za-z]+[0-9])[A-Za-z0-9+/_-]{16,}"
ROUNDS, CONFIDENT, SUPPORT = 4, 0.7, 3


def matches(text: Column, pattern: str) -> Column:
    """Array of (value, gap) for all matches and the text before each; the last one has no value."""
    return F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))


def _alone(m: Column) -> Column:
    return F.struct(m["value"].alias("value"), F.length(m["gap"]).cast("long").alias("before"), F.lit("").alias("context"))


def _with_context(m: Column) -> Column:
    context = F.lower(F.regexp_extract(F.substring(m["gap"], -200, 200), _CONTEXT, 0))
    return F.struct(m["value"].alias("value"), F.length(m["gap"]).cast("long").alias("before"), context.alias("context"))


def scan(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Stored table of _row, doc_id and, for each kind, the matches as (value, before, context)."""
    whole, columns = F.coalesce(F.col(text), F.lit("")), []
    digits = whole.rlike("[0-9]")
    for kind, pattern in (KINDS | {FOUND: _WORD}).items():
        wanted = F.contains(whole, F.lit("@")) if kind == "email" else digits & F.contains(whole, F.lit(NEEDS.get(kind, "")))
        columns.append(F.when(wanted, F.transform(matches(whole, pattern), _with_context if kind == FOUND else _alone)).alias(kind))
    return stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.col(doc_id).alias("doc_id"), *columns), "personal-data")


def occurrences(scanned: DataFrame, kind: str) -> DataFrame:
    """_row, value, context, start and end (code points, end exclusive) of every match of one kind."""
    so_far = Window.partitionBy("_row").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    rows = scanned.where(F.size(kind) > 1).select("_row", F.posexplode(kind).alias("i", "m")).select("_row", "i", "m.*")
    length = F.coalesce(F.length("value"), F.lit(0))
    return (rows.withColumn("end", F.sum(F.col("before") + length).over(so_far)).where("value is not null")
            .select("_row", "value", "context", (F.col("end") - length).alias("start"), "end"))


def valid(kind: str) -> Column:
    """Whether a match of a fixed pattern is one: parts of an address, digits of a number, check digit of a card."""
    value = F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        number = F.split(F.reverse(digits), "")
        doubled = F.transform(number, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
        return F.aggregate(F.filter(doubled, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d) % 10 == 0
    return F.lit(True)


def confident_patterns(words: DataFrame) -> DataFrame:
    """The contexts that introduce identifiers, from a table of context and value.

    Seeds score 1, long words of mixed letters and digits 0.5, others 0.  In
    each round a pattern scores the mean of its distinct values, and a value
    gains by the best of its patterns.
    """
    prior = F.when(F.col("value").rlike(_SEED), 1.0).when(F.col("value").rlike(_RANDOM), 0.5).otherwise(0.0)
    graph = stored(words.where("context != ''").groupBy("context", F.xxhash64("value").alias("id")).agg(F.max(prior).alias("prior")), "graph")
    scored = graph.withColumn("score", F.col("prior"))
    for i in range(ROUNDS):
        patterns = scored.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.count("*").alias("support"))
        if i < ROUNDS - 1:
            best = graph.join(patterns, "context").groupBy("id").agg(F.max("confidence").alias("best"))
            scored = stored(graph.join(best, "id").withColumn(
                "score", F.when(F.col("prior") > 0, 1 - (1 - F.col("prior")) * (1 - F.col("best"))).otherwise(F.col("best") / 2)), "scores")
    return stored(patterns.where((F.col("confidence") >= CONFIDENT) & (F.col("support") >= SUPPORT)).select("context"), "patterns")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The rows (_row, doc_id) of ``docs`` and their spans (_row, kind, start, end, value).

    NULL and empty texts have no spans.  Repeated rows count each for itself.
    """
    scanned = scan(docs, doc_id, text)
    words = stored(occurrences(scanned, FOUND), "identifiers")
    new = words.where(~F.col("value").rlike(_SEED)).join(confident_patterns(words), "context", "left_semi")
    inner = F.regexp_extract("value", r"[A-Za-z0-9](?:.*[A-Za-z0-9])?", 0)
    start = F.col("start") + F.length(F.regexp_extract("value", r"^[^A-Za-z0-9]*", 0))
    spans = new.select("_row", F.lit(FOUND).alias("kind"), start.alias("start"), (start + F.length(inner)).alias("end"), inner.alias("value"))
    for kind in KINDS:
        spans = spans.unionAll(occurrences(scanned, kind).where(valid(kind)).select("_row", F.lit(kind), "start", "end", "value"))
    return scanned.select("_row", "doc_id"), spans


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of spans of each fixed kind, a digest of these spans, and all spans."""
    rows, spans = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    order = F.array_position(F.array(*map(F.lit, [*KINDS, FOUND])), F.col("kind"))
    listed = spans.groupBy("_row").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS],
        F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("spans"))

    def text(s: Column) -> Column:
        return F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))

    base = F.array_join(F.transform(F.filter("spans", lambda s: s["kind"] != FOUND), text), ",")
    return rows.join(listed, "_row", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce(base, F.lit("")), 256).alias("base_sha256"),
        F.coalesce(F.array_join(F.transform("spans", text), ","), F.lit("")).alias("spans"))
