import pytest

import corpus_pipeline


def test_stages_keep_columns_and_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0.6 * counts[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert pieces.where("piece = 0").count() == counts[4]


@pytest.mark.parametrize("number", [0, 40])
def test_odd_rows_pass_all_stages(spark, tmp_path, number):
    """Null texts, ids, sources and labels, empty and repeated rows, and a table without rows."""
    rows = [(i, f"Document {i} tells its own story number {i * 7919}, which nobody else has told.", "en", f"s{i % 3}", 60) for i in range(30)]
    rows += [(30, None, None, None, None), (None, "No id here.", "en", None, 11), (31, "", "en", "s1", 0), (32, " \n", "de", "s0", 2)]
    rows += rows[:2] + [(40, "long " * 30_000, "en", "s2", 150_000), *rows[:1], (0, rows[1][1], "en", "s0", 60), rows[30]]
    docs = spark.createDataFrame(rows[:number], "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(i, 1, 0) for i in range(0, number and 20)] + [(30, None, 1), (None, 0, 1)]
    root = f"file:{tmp_path}"
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    pieces = corpus_pipeline.run(spark, root)
    ids = {r["doc_id"] for r in pieces.select("doc_id").collect()}
    assert ids <= {r[0] for r in rows} and (len(ids) > 20) == (number > 0)
