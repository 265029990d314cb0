import random

from riskmesh.llm import near_dedup
from riskmesh.llm.near_dedup import connected_components, near_duplicates, without_near_duplicates


def brute_force(texts, percent, n):
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(documents, monkeypatch):
    # Buckets of more than three open members take several blocks.
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 3)
    rng = random.Random(3)
    texts = {}
    for i in range(0, 60, 6):
        words = [f"w{rng.randrange(400)}" for _ in range(60)]
        for k in range(6):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                copy[rng.randrange(60)] = f"W{rng.randrange(400)}"
            texts[i + k] = " ".join(copy)
    got = near_duplicates(documents(texts), 80, 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts, 80, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_short_texts_at_the_limit_are_linked(documents):
    # Made-up pairs with four word pairs of five in common.
    texts = {2 * i + k: " ".join(f"w{i}x{n}" for n in range(6 - k)) for i in range(400) for k in (0, 1)}
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(texts), 80, 2).collect()} == {i: i // 2 * 2 for i in texts}


def test_odd_rows_are_linked_with_nothing(odd_documents):
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(odd_documents, 80, 2).collect())
    assert got == [(0, 3, None, True), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 5, True), (5, 1, 5, True), (6, 1, 6, True)]
    assert without_near_duplicates(odd_documents).count() == 7
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
