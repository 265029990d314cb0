import random

import corpus_pipeline
from riskmesh.llm.decontamination import without_matches
from riskmesh.llm.personal_data import redacted
from riskmesh.llm.quality_rules import accepted

WORDS = "the river runs past old mills and small houses where people still bake bread every morning before sunrise while children walk along narrow paths toward school".split()


def prose(rng, n=60):
    return " ".join(w + str(rng.randrange(90)) if rng.random() < 0.3 else w for w in rng.choices(WORDS, k=n))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(5)
    question = prose(rng, 15)
    texts = {i: prose(rng) for i in range(40)}
    texts |= {50: texts[3] + " end", 51: prose(rng) + " " + question + " " + prose(rng), 52: "too short", 53: None, 54: prose(rng) + " write to someone@example.org today"}
    # Made-up tables in the layout that the pipeline reads.
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left, docs = {}, corpus_pipeline.table(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), name)
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(range(40))
    assert set(left["quality_rules"]) == clean | {50, 51, 54}
    assert set(left["near_duplicates"]) == clean | {51, 54}
    assert set(left["decontamination"]) == clean | {54}
    assert left["personal_data"][54] == texts[54].replace("someone@example.org", "[EMAIL]") and all(left["personal_data"][i] == texts[i] for i in clean)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == clean | {54}


def test_columns_with_the_names_of_results_survive(spark):
    names = ["target", "_key", "_added", "_base", "_spans", "_null", "_text_key", "row", "text_key"]
    docs = spark.createDataFrame([(1, "mail me@example.org " + "and more words " * 9, *names)], f"doc_id long, text string, {', '.join(f'`{n}` string' for n in names)}")
    items = spark.createDataFrame([("a", "nothing of this")], "item_id string, text string")
    for out in (redacted(docs), without_matches(docs, items), accepted(docs, docs, threshold=-99.0)):
        assert out.columns == docs.columns and all(tuple(r)[2:] == tuple(names) for r in out.collect())
    assert redacted(docs).first().text.startswith("mail [EMAIL] and")
