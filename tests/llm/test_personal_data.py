import re

from pyspark.sql import functions as F

from riskmesh.llm.personal_data import FEATURES, KINDS, added_spans, personal_data, redacted

# All of it is made up.
TEXTS = {
    1: "mail a.b@mail.example.com, c@d.e_f@g.h! ip 10.0.0.255 and 1.2.3.999 or 1.2.3.4.5",
    2: "card 4539 1488 0343 6467 not 4539 1488 0343 6468, call +1 (743) 555-3824 or +12 34",
    3: "ü ñ x@y.z", 4: None, 5: "", 6: "+49 4539148803436467 9", 7: "7" * 5000,
}
PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return [True, kind == 1 and all(int(p) <= 255 for p in value.split(".")), 12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15][kind]


def test_patterns_equal_plain_regular_expressions(documents):
    for row in personal_data(documents(TEXTS)).collect():
        found = sorted((m.start(), k, m.end()) for k in range(4) for m in re.finditer(PATTERNS[k], TEXTS[row.doc_id] or "") if valid(k, m[0]))
        assert [tuple(s) for s in row.base] == found
        assert set(row.base) <= set(row.spans)


def test_redacted_text_keeps_the_rest(documents, odd_documents):
    docs = documents({1: "ü a@b.c, then 10.0.0.1.", 2: None, 3: "clean"})
    got = redacted(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: f"ü [{KINDS[0].upper()}], then [IP].", 2: None, 3: "clean"}
    assert sorted(map(str, redacted(odd_documents).collect())) == sorted(map(str, odd_documents.collect()))


def test_threshold_counts_proposals_beyond_the_fitted_ones(spark):
    # Made-up proposals: those with the least hashes say that long ones are known, the others that they aren't.
    rows = spark.range(3000).select(F.col("id").cast("string").alias("key"), F.lit(0).alias("start"), F.lit(9).alias("end"), F.lit(3).alias("kind"), (F.col("id") % 2).cast("int").alias("length"))
    order = F.xxhash64("key", "start", "end")
    least = rows.select(order.alias("order")).orderBy("order").limit(600).agg(F.max("order")).first()[0]
    rows = rows.withColumn("known", F.when(order <= least, F.col("length")).otherwise(0)).withColumns({name: F.lit(0) for name in FEATURES if name != "length"})
    assert added_spans(rows, fit_rows=300) is None


def test_counts_by_kind(spark, tmp_path):
    from riskmesh.llm.queries import personal_data_found
    # Made-up addresses and numbers.
    texts = {1: "me@example.org you@example.org 10.0.0.1", 2: "call +1 202 555 0143 or 4111 1111 1111 1111", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data_found(spark, str(tmp_path)).collect()}
    assert got == {1: (2, 1, 0, 0), 2: (0, 0, 1, 1), 3: (0, 0, 0, 0)}
