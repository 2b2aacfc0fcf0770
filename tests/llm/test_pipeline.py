"""The whole preparation pipeline over a small corpus with copies and benchmark passages."""

import corpus_pipeline


def test_all_stages_in_turn(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, tables = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.stored(stage(spark, kept, folder), "stage")
        tables[name] = kept.collect()
        if name != "sharding":
            assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    ids = [{r.doc_id for r in rows} for rows in tables.values()]
    good, distinct, clean, mixed, placed = ids
    assert set(texts) > good > distinct >= clean == mixed == placed
    assert len({texts[i] for i in distinct}) == len(distinct)
    benchmark = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text]
    assert not any(passage in texts[i] for i in clean for passage in benchmark)
    assert len(tables["sharding"]) == len(tables["source mixing"])
    sizes = [sum(r.shard == shard for r in tables["sharding"]) for shard in range(corpus_pipeline.SHARDS)]
    assert max(sizes) - min(sizes) <= 1
