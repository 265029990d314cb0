from riskmesh.llm.decontamination import benchmark_matches, without_matches

ITEM = "one two three four five six seven eight nine ten eleven twelve"


def test_windows_short_items_and_near_passages(documents, spark):
    items = spark.createDataFrame([(7, ITEM), (8, "Tiny item"), (9, None), (10, ""), (11, ITEM + " more")], "item_id long, text string")
    texts = {
        1: "x ONE, two three four five six seven eight nine; ten y",      # one window
        2: "one two three four five six seven eight nine",                # too short
        3: "a tiny-item b tiny item",                                     # the short item, twice
        4: "one two three four five six extra seven eight nine ten eleven twelve",  # a word put in
        5: None, 6: "", 12: "clean",
    }
    got = {r.doc_id: r for r in benchmark_matches(documents(texts), items).collect()}
    assert {i: (r.n_words, r.n_hit, r.item_ids) for i, r in got.items()} == {
        1: (12, 10, ["11", "7"]), 2: (9, 0, []), 3: (6, 4, ["8"]), 4: (13, 0, []), 5: (0, 0, []), 6: (0, 0, []), 12: (1, 0, [])}
    assert got[4].n_near == 2 and got[12].n_near == 0
    assert {r.doc_id for r in without_matches(documents(texts), items).collect()} == {2, 4, 5, 6, 12}


def test_odd_rows_and_no_items(odd_documents, spark):
    items = spark.createDataFrame([(1, "said twice"), (None, "no name")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.n_hit) for r in benchmark_matches(odd_documents, items).collect()) == [
        (0, 2), (1, 0), (2, 0), (3, 0), (4, 0), (5, 2), (5, 2), (6, 0)]
    assert benchmark_matches(odd_documents, items.limit(0)).filter("n_hit > 0").count() == 0
