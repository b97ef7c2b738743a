"""All stages from raw documents to packed sequences, on a small made-up folder with odd rows."""

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_all_stages_run_on_odd_rows(spark, scratch):
    rng = random.Random(2)

    def prose(n):
        return " ".join(f"word{rng.randrange(300)}" for _ in range(n))

    texts = [prose(60) for _ in range(40)]
    rows = [(i, t, "en" if i % 3 else "de", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "web", 1), (101, texts[1] + " more", "en", "books", 1), (102, None, None, None, None), (103, "", "en", "web", 0),
             (None, prose(50), "en", "web", 1), (104, texts[2], "en", "web", 1), (104, texts[2], "en", "web", 1), (105, prose(3000), "fr", "books", 1)]
    rows += [(200 + i, f"{prose(20)} foulword{i % 2} {prose(20)}", "en", "web", 1) for i in range(40)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(200 + i, 0, 1) for i in range(40)] + [(None, 1, 1), (102, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    left, kept = docs, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, left, scratch).checkpoint()
        assert left.schema.names == docs.schema.names, name
        kept.append({r.doc_id for r in left.collect()})
    toxic, exact, near, mixed = kept
    assert not any(i and i >= 200 for i in toxic) and set(range(40)) <= toxic
    assert 0 not in exact and 2 not in exact and {100, 104, None, 105} <= exact  # of equal texts the largest id stays
    assert len({1, 101} & near) == 1 and near <= exact and mixed <= near and len(mixed) > len(near) / 2
    places = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in places.select("doc_id").distinct().collect()} == mixed
    assert places.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
    assert places.where("doc_id = 105").count() in (0, *range(3, 40))
