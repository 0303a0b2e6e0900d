import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    """Made-up documents: rude words, copies, a shared passage and a benchmark item."""
    import random

    rng = random.Random(1)
    words = ["".join(rng.choices("aeiournstl", k=7)) for _ in range(4000)]

    def text(count):
        return " ".join(rng.sample(words, count))

    docs = {i: text(150) for i in range(100)}
    rude = {i: text(100) + " zwackig quoxhead jubblek" for i in range(100, 160)}
    passage, item = text(80), text(20)
    docs |= {200: docs[3], 201: docs[4].upper(), 202: text(60) + " " + passage, 203: passage + " " + text(60), 204: text(50) + " " + item}
    rows = [(i, t, "en", "made", len(t)) for i, t in (docs | rude).items()] + [(300, None, None, None, None)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, int(i in rude)) for i in [*range(90), *range(100, 150)]], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    kept, stage_docs = {}, spark.read.parquet(str(tmp_path / "documents.parquet"))
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, stage_docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage-{number}"))
        stage_docs = spark.read.parquet(str(tmp_path / f"stage-{number}"))
        kept[name] = {r["doc_id"]: r for r in stage_docs.collect()}
    assert set(kept["toxicity"]) == {*docs, 300}
    assert set(kept["near_duplicates"]) == {*docs, 300} - {200, 201}
    assert kept["repeated_passages"][202]["text"] == docs[202] and passage not in kept["repeated_passages"][203]["text"]
    assert set(kept["contamination"]) == {*docs, 300} - {200, 201, 204} == set(kept["packing"])
    assert all(len(r["ids"]) == 4 * r["length"] for r in kept["packing"].values())
