"""Personal data in texts: fixed patterns, and boosted trees for spans that the patterns miss.

The patterns for e-mail addresses, IP addresses, payment cards and phone numbers decide by
themselves. Looser generators propose further spans. Gradient-boosted trees learn from the format
and the surroundings of the patterns' own finds what personal data looks like, and a threshold that is
calibrated on held-out proposals selects which of the others to add. All of it is built-in Spark
expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmesh.llm.storage import saved, small_side

KINDS = ("email", "ip", "card", "phone")
# The look-behinds and possessive quantifiers keep matching linear in the text; they match the same.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){11}(?:[ -]?[0-9])*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"[^\s@<>\"]{1,64}(?:@| ?[(\[]at[)\]] ?)[^\s@<>\"]{1,64}",
    "number": r"[+(]?[0-9][0-9 ()./-]{6,40}[0-9]",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
CONTEXT_CHARS = 20
CONTEXT_WORDS = "(?i)tel|phone|call|fax|mobile|mail|contact|card|visa|host|address"
FEATURES = ["length", "digits", "dots", "gaps", "plus", "at", "letters", "after_letter", "after_sign", "before_letter", "before_sign", "named"]
# The trees are fitted on so many proposals at most, those with the least hashes; the threshold counts all others.
FIT_ROWS = 20_000
PRECISION = 0.98
SPAN = "struct<start:int,kind:int,end:int>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: start, end, value, and the text next to them."""
    around, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.transform(F.arrays_zip(found.alias("value"), F.slice(around, 1, F.size(found)).alias("before"), F.slice(around, 2, F.size(found)).alias("after")),
                        lambda x: F.struct(x["value"].alias("value"), F.length(x["before"]).alias("gap"), F.substring(x["before"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"), F.substring(x["after"], 1, 1).alias("after")))

    def step(done: Column, x: Column) -> Column:
        start = done["end"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before"), x["after"].alias("after"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return F.aggregate(parts, F.struct(F.lit(0).alias("end"), none.alias("spans")), step, lambda done: done["spans"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def base_spans(text: Column) -> Column:
    """What the patterns find, by start and then in the order of ``KINDS``."""
    none = F.array().cast(f"array<{SPAN}>")

    def of(no: int, kind: str) -> Column:
        found = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.when(text.contains("@") if kind == "email" else text.rlike(PATTERNS[kind]),
                      F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(no).alias("kind"), m["end"].alias("end")))).otherwise(none)
    return F.sort_array(F.concat(*[of(no, kind) for no, kind in enumerate(KINDS)]))


def proposals(docs: DataFrame) -> DataFrame:
    """(key, start, end, kind, known, features...) of each loosely matched span; known: it meets a base span."""
    text = F.col("text")
    found = F.concat(*[F.when(text.rlike(p), matches(text, p)).otherwise(F.slice(matches(F.lit(""), p), 1, 0)) for p in LOOSE.values()])
    spans = (docs.filter(F.greatest(*[text.rlike(p) for p in LOOSE.values()])).select("key", base_spans(text).alias("base"), found.alias("found"))
             .select("key", "base", F.explode("found").alias("m")).select("key", "base", "m.*"))
    value = F.col("value")
    digits, dots = F.regexp_count(value, F.lit("[0-9]")), F.regexp_count(value, F.lit("[.]"))
    is_sign = lambda c: c.rlike("[^A-Za-z0-9 \n.,]").cast("int")
    return spans.select(
        "key", "start", "end",
        F.when(value.rlike("@|[(\\[]at[)\\]]"), 0).when((dots == 3) & value.rlike(r"^[0-9.]+$"), 1).when(digits >= 12, 2).otherwise(3).alias("kind"),
        F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))).cast("int").alias("known"),
        F.length(value).alias("length"), digits.alias("digits"), dots.alias("dots"), F.regexp_count(value, F.lit("[ ()-]")).alias("gaps"),
        value.startswith("+").cast("int").alias("plus"), value.contains("@").cast("int").alias("at"), F.regexp_count(value, F.lit("[A-Za-z]")).alias("letters"),
        F.col("after").rlike("[A-Za-z0-9]").cast("int").alias("after_letter"), is_sign(F.col("after")).alias("after_sign"),
        F.col("before").rlike("[A-Za-z0-9]$").cast("int").alias("before_letter"), is_sign(F.substring("before", -1, 1)).alias("before_sign"),
        F.col("before").rlike(CONTEXT_WORDS).cast("int").alias("named"))


def added_spans(found: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame | None:
    """(key, added): the proposals that the trees find as convincing as what the patterns find.

    The trees are fitted on at most ``fit_rows`` proposals; all others set the threshold.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)
    ordered = rows.select("features", "known", F.xxhash64("key", "start", "end").alias("order"))
    train = saved(ordered.filter("pmod(order, 3) != 0").orderBy("order").limit(fit_rows), "fit_rows")
    kinds, last = train.agg(F.count_distinct("known"), F.max("order")).first()
    if kinds < 2:
        return None
    held = ordered.filter((F.pmod("order", F.lit(3)) == 0) | (F.col("order") > last))
    model = GBTClassifier(labelCol="known", maxIter=10, maxDepth=4, seed=1).fit(train)
    score = F.round(vector_to_array("probability")[1], 2).alias("score")
    threshold, right, total = None, 0, 0
    for value, known, n in model.transform(held).groupBy(score).agg(F.sum("known"), F.count("*")).orderBy(F.desc("score")).collect():
        right, total = right + known, total + n
        if right >= PRECISION * total:
            threshold = value
    if threshold is None:
        return None
    chosen = model.transform(rows.filter("known = 0")).filter(score >= threshold)
    return chosen.groupBy("key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))


def with_spans(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with _base (what the patterns find) and _spans (that, and what the trees add)."""
    keyed = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit(""))).withColumn("_key", F.md5("text"))
    found = saved(proposals(keyed.select(F.col("_key").alias("key"), "text")).dropDuplicates(["key", "start", "end"]), "proposals")
    added = added_spans(found, fit_rows)
    based = keyed.withColumn("_base", base_spans(F.col("text")))
    if added is None:
        return based.withColumn("_spans", F.col("_base")).drop("_key")
    added = small_side(saved(added.withColumnRenamed("key", "_key").withColumnRenamed("added", "_added"), "added_spans"))
    return (based.join(added, "_key", "left")
            .withColumn("_spans", F.when(F.col("_added").isNull(), F.col("_base")).otherwise(F.sort_array(F.concat("_base", F.coalesce("_added", F.array().cast(f"array<{SPAN}>"))))))
            .drop("_key", "_added"))


def personal_data(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The personal data in each row of ``docs`` (doc_id, text).

    Returns doc_id, base (found by the patterns) and spans (with those that the trees add): arrays of
    (start, kind, end), in code points, end exclusive, kind an index into ``KINDS``. A null or empty
    text has none. Without proposals of both sorts nothing is learnt, and spans is base. The trees are
    fitted on at most ``fit_rows`` proposals. Repeated rows get equal results; other columns are ignored.
    """
    return with_spans(docs.select("doc_id", "text"), fit_rows).select("doc_id", F.col("_base").alias("base"), F.col("_spans").alias("spans"))


def redacted(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with the personal data in text replaced by its kind in brackets; a null text stays.

    ``fit_rows`` is as in ``personal_data``.
    """
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def step(done: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), done["end"] + 1, s["start"] - done["end"])
        new = F.struct(s["end"].alias("end"), F.concat(done["parts"], F.array(before, names[s["kind"]])).alias("parts"))
        inside = F.struct(F.greatest(done["end"], s["end"]).alias("end"), done["parts"].alias("parts"))
        return F.when(s["start"] >= done["end"], new).otherwise(inside)

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    text = F.aggregate("_spans", start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), done["end"] + 1, F.length("text"))))
    marked = with_spans(docs.select(F.struct("*").alias("row"), "text"), fit_rows)
    new = F.when(F.col("row.text").isNotNull(), F.when(F.size("_spans") == 0, F.col("text")).otherwise(text))
    return marked.select(*[new.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
