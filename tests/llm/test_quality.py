import random
import re

from riskmesh.llm.quality_classifier import isotonic, quality_scores
from riskmesh.llm.quality_rules import accepted, quality_rules


def expected_counts(text):
    words, seen = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    again = {k for at in seen.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def prose(rng, n):
    return " ".join(rng.choice("the of and sea stone river old new house walks sings under over light".split()) + rng.choice(["", "", ","]) for _ in range(n))


def corpus():
    rng = random.Random(1)
    good = {i: prose(rng, 60) for i in range(60)}
    # Made-up noise: shouting with symbols.
    bad = {100 + i: " ".join(w.upper() + "&&&" for w in prose(rng, 60).split()) for i in range(20)}
    return good, bad


def test_counts_equal_plain_python(documents, odd_documents, spark):
    cycle = "a b c d e f g h i"
    texts = {1: f"{cycle}\n{cycle}\nx <b> |\n\n", 2: "z " * 30, 3: "é ü x\x0by", 4: cycle}
    none = spark.createDataFrame([], "doc_id long")
    for docs in (documents(texts), odd_documents):
        text = {(r.doc_id, r.text) for r in docs.collect()}
        got = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules(docs, none).collect()}
        assert got == {(i, *expected_counts(t)) for i, t in text}


def test_noise_is_rejected_and_prose_kept(documents, spark):
    good, bad = corpus()
    trusted = spark.createDataFrame([(i,) for i in list(good)[:30]], "doc_id long")
    assert {r.doc_id for r in accepted(documents(good | bad), trusted).collect()} == set(good)


def test_words_said_again_at_once_are_rejected(documents, spark):
    rng = random.Random(4)
    words = [a + b for a in "bcdlmr" for b in ("one", "ark", "ill", "ead")]
    good = {}
    for i in range(400):
        text = [rng.choice(words)]
        while len(text) < 60:
            text.append(rng.choice([w for w in words if w != text[-1]]))
        good[i] = " ".join(text)
    # Made-up junk: each word five times, in which no eight words come again.
    junk = {1000 + i: " ".join(" ".join([w] * 5) for w in rng.sample(words, 8)) for i in range(8)}
    trusted = spark.createDataFrame([(i,) for i in range(200)], "doc_id long")
    assert {r.doc_id for r in accepted(documents(good | junk), trusted).collect()} == set(good)


def test_learnt_scores_hold_on_unseen_documents(documents, spark):
    good, bad = corpus()
    labels = spark.createDataFrame([(i, int(i < 100)) for i in good | bad if i % 3], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in quality_scores(documents({**good, **bad, 999: None}), labels).collect()}
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == 81
    unseen = [i for i in good | bad if i % 3 == 0]
    assert sum((score[i] >= 0.5) == (i < 100) for i in unseen) >= 0.9 * len(unseen)
    assert {r.score for r in quality_scores(documents(good), labels.limit(0)).collect()} == {0.5}


def test_isotonic_pools_violators():
    assert isotonic([1, 2, 3, 4], [0.0, 0.6, 0.2, 1.0], [1, 1, 3, 1]).round(6).tolist() == [0.0, 0.3, 0.3, 1.0]
