import hashlib
import math
import random
import re
import zlib

from riskmesh.llm.resampling import radix_ranks, resampled

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, most):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, percent, least, most, buckets):
    """One (doc_id, n_features, weight, score, rank) for each row."""
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            for f in features(text, most)[1]:
                counts[bucket(f)] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows, entitled = [], []
    for i, text in docs:
        n, found = features(text, most)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, None])
        entitled += [rows[-1]] if n >= least and i is not None else []
    entitled.sort(key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(entitled[:percent * len(entitled) // 100]):
        row[4] = rank + 1
    return sorted(map(repr, map(tuple, rows)))


def test_draw_equals_brute_force(spark, documents):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "Été", "x9", "naïve", "a", "日本", "zoo"]) + str(rng.randrange(30))
    docs = [(rng.randrange(-50, 10**12), rng.choice([" ", ", ", "\n--"]).join(word() for _ in range(rng.randrange(60)))) for _ in range(300)]
    docs += docs[:20] + [(None, "word " * 40), (7, None), (8, ""), (9, "a" * 100_000), (-2**63, "low " * 30), (2**63 - 1, "high " * 30)]
    target = [" ".join(word() for _ in range(50)) for _ in range(5)] + [None]
    goal = spark.createDataFrame([(t, 1) for t in target], "text string, weight int")
    for percent, most in ((10, 1), (100, 3)):
        got = resampled(documents(docs), goal, percent=percent, most_words=most, buckets=500).collect()
        assert sorted(map(repr, map(tuple, got))) == brute_force(docs, target, percent, 20, most, 500)


def test_odd_documents(spark, odd_documents):
    goal = spark.createDataFrame([("long ago",)], "text string")
    got = resampled(odd_documents, goal, percent=100).collect()
    assert {(r.doc_id, r.rank) for r in got} == {(1, None), (2, None), (3, None), (4, None), (None, None), (5, None), (6, 1)} and len(got) == 8
    assert resampled(odd_documents.limit(0), goal).count() == 0
    assert resampled(odd_documents, goal.limit(0)).count() == 8


def test_radix_sort_is_stable_and_total(spark):
    rng = random.Random(1)
    rows = [(rng.choice([-5, 0, 3, 2**40]), rng.randrange(-9, 9), i) for i in range(2000)]
    got = radix_ranks(spark.createDataFrame(rows, "a long, b long, place long"), ["a", "b"], block_rows=100).collect()
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.place)] == sorted((a, b) for a, b, _ in rows)
    assert sorted(r.place for r in got) == list(range(2000))
