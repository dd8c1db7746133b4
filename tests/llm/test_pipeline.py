import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_follow_each_other_with_odd_rows(spark, data_dir, scratch):
    """Null, blank and repeated documents run through all stages; a copy and a benchmark passage are planted."""
    small = os.path.join(os.path.dirname(data_dir), "sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    good = corpus_pipeline.keep_good(spark, docs, small).where("length(text) between 1500 and 6000").orderBy("doc_id").limit(3).collect()
    item = spark.read.parquet(f"{small}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    added = [(9000, None), (9001, ""), (9002, " \n"), (9003, good[0].text), (9004, good[1].text + "\n" + item), (good[2].doc_id, good[2].text)]
    more = spark.createDataFrame([(i, t, "en", None, None) for i, t in added], docs.schema)
    docs.unionByName(more).write.parquet(f"{scratch}/documents.parquet")

    kept = docs.unionByName(more)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, corpus_pipeline.stored(stage(spark, kept, scratch), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= before.count()
    ids = [r[0] for r in kept.select("doc_id").collect()]
    assert not {9000, 9001, 9002, 9003, 9004} & set(ids)
    assert good[0].doc_id in ids and ids.count(good[2].doc_id) == 2
    assert corpus_pipeline.run(spark, scratch).count() > 0
