import random
from collections import Counter

from riskmesh.llm.licences import licence_notices
from riskmesh.llm.substring_dedup import repeated_passages


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopé", k=rng.randrange(2, 9))) for _ in range(n))


def test_shared_passages_are_found_and_nothing_else(documents):
    rng = random.Random(5)
    texts = {i: prose(rng, 200) for i in range(40)}
    for i in range(0, 20, 2):
        passage, at = prose(rng, 60), rng.randrange(200)
        for k in (i, i + 1):
            texts[k] = texts[k][:at + 7 * k] + " " + passage + " " + texts[k][at + 7 * k:]
    rows = repeated_passages(documents(texts)).collect()
    assert {r.doc_id for r in rows} == set(range(20))
    for r in rows:
        found = texts[r.doc_id][r.start:r.end]
        assert all(found in texts[k] for k in (r.doc_id // 2 * 2, r.doc_id // 2 * 2 + 1))
        assert r.first_doc_id == r.doc_id // 2 * 2 and r.kept == (r.doc_id == r.first_doc_id)


def test_passages_have_their_true_edges_whatever_their_place(documents):
    rng = random.Random(8)
    texts, expected = {}, set()
    for i in range(0, 600, 2):
        passage = prose(rng, 60)[:rng.randrange(100, 180)]
        for k in (i, i + 1):
            # Made-up text whose neighbours of the passage always differ.
            before, after = prose(rng, 20) + "XY"[k % 2], "XY"[k % 2] + prose(rng, 20)
            texts[k] = before + passage + after
            expected.add((k, len(before), len(before) + len(passage), i, k == i))
    assert {(r.doc_id, r.start, r.end, r.first_doc_id, r.kept) for r in repeated_passages(documents(texts)).collect()} == expected


def test_first_copy_with_a_part_known_before_is_found(documents):
    rng = random.Random(9)
    passage = prose(rng, 60)[:160]
    texts = {1: prose(rng, 30) + "X" + passage[50:115] + "X" + prose(rng, 30), 2: prose(rng, 30) + "Y" + passage + "Y", 3: "Z" + passage + "Z" + prose(rng, 30)}
    rows = repeated_passages(documents(texts)).collect()
    covered = {i: {k for r in rows if r.doc_id == i for k in range(r.start, r.end)} for i in texts}
    assert covered[1] == set() and len(covered[2]) == len(covered[3]) == 160
    assert not any(r.kept for r in rows if r.doc_id == 3 and r.end - r.start > 100)


def test_covered_text_equals_brute_force(documents):
    """Copies of a few passages, short ones among them, with letters changed, inserted and left out."""
    rng = random.Random(11)
    pool = [prose(rng, 80)[:rng.randrange(60, 400)] for _ in range(12)]
    texts = {}
    for i in range(60):
        parts = []
        for passage in rng.choices(pool, k=rng.randrange(4)):
            at = rng.randrange(len(passage))
            parts += [prose(rng, rng.randrange(2, 30)), rng.choice([passage, passage[:at] + "#%d#" % i + passage[at:], passage[:at] + "<%d>" % i + passage[at + 5:]])]
        texts[i] = f"[{i}]".join(parts)

    def repeated(n):
        windows = Counter(t[k:k + n] for t in texts.values() for k in range(len(t) - n + 1))
        return {(i, c) for i, t in texts.items() for k in range(len(t) - n + 1) if windows[t[k:k + n]] > 1 for c in range(k, k + n)}

    rows = repeated_passages(documents(texts)).collect()
    covered = {(r.doc_id, c) for r in rows for c in range(r.start, r.end)}
    # Stretches that touch make one passage, though each may be shared with another document.
    assert repeated(100) and repeated(100) <= covered <= repeated(17)


def test_rows_of_one_name_keep_their_own_passages(documents):
    rng = random.Random(12)
    passage = prose(rng, 40)
    rows = repeated_passages(documents([(1, passage), (1, prose(rng, 90)), (1, None), (2, "X" + passage)])).collect()
    assert {(r.doc_id, r.start, r.end, r.kept) for r in rows} == {(1, 0, len(passage), True), (2, 1, len(passage) + 1, False)}


def test_odd_rows_have_only_repeats_of_their_own(odd_documents):
    assert {r.doc_id for r in repeated_passages(odd_documents).collect()} <= {6}
    assert licence_notices(odd_documents).count() == 0


def test_notices_inside_other_text_are_found(documents):
    texts = {1: "Copyright 2024 Acme Inc. All rights reserved.", 2: "This project is released under the MIT License.", 3: "Long ago we wrote this. It is licensed under the\nApache License, Version 2.0. Have fun\nwith it.",
             4: "rights reserved", 5: "all", 6: "x All rights reserved. And again: all rights reserved. y"}
    got = {(r.doc_id, r.licence, r.n_notices) for r in licence_notices(documents(texts)).collect()}
    assert got == {(1, "proprietary", 1), (2, "MIT", 1), (3, "Apache-2.0", 1), (6, "proprietary", 2)}


def test_licence_notices(documents):
    texts = {1: "code\nReleased under the  MIT licence\nmore", 2: "x\n  released UNDER the MIT License!\nAll rights reserved.\n", 3: "We licensed the version of this work.",
             4: "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\nprose"}
    got = {(r.doc_id, r.licence, r.n_notices) for r in licence_notices(documents(texts)).collect()}
    assert got == {(2, "MIT", 1), (2, "proprietary", 1), (4, "GPL-3.0", 1)}
