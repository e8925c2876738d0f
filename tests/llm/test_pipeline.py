"""The corpus pipeline over a few made-up documents with columns that its stages also use."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    words = [f"{a}{b}" for a in ("re", "mo", "ta", "lin") for b in ("sa", "ku", "vel", "dor", "nim")]
    clean = [" ".join(words[(i * j + i) % 20] for j in range(1, 40 + i)) for i in range(1, 6)]
    passage = "one two three four five six seven eight nine ten eleven"
    # The credential is made up for the test.
    texts = [None, "123 !", *clean, clean[0], f"intro {passage} outro", "note password=zz9qqx77 " + clean[1][::-1]]
    rows = [(i, t, None if t is None else "xx", "s", 1, 0.5, "mine") for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, hits string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = {r.doc_id: r for r in docs.collect()}
    assert docs.columns == schema.replace(",", "").split()[::2]
    assert sorted(kept) == [2, 3, 4, 5, 6, 9] and kept[2].hits == "mine" and kept[2].score == 0.5
    assert kept[9].text.startswith("note password=[secret] ")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in result) == sorted(kept) and all(r.n_tokens > 0 for r in result)


def test_one_document_of_each_group_stays(spark):
    words = [f"{a}{b}" for a in "bcdfghjklm" for b in ("an", "er", "it", "ol", "um")]
    copied, other, third = " ".join(words), " ".join(words[::-1]), " ".join(words[::2] + words[1::2])
    rows = [(3, copied), (3, copied), (7, copied + " end"), (None, copied), (None, other), (None, other), (5, None), (6, None), (8, ""), (9, third), (9, third)]
    docs = spark.createDataFrame([(i, t, {"id": "mine"}) for i, t in rows], "doc_id bigint, text string, id map<string,string>")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(3, copied), (None, other), (5, None), (6, None), (8, ""), (9, third)], key=str)
    assert all(r.id == {"id": "mine"} for r in kept)
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "the"), (2, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the clean text"), (2, f"the {passage}"), (3, "the " * 12)], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()) == [1, 3]
