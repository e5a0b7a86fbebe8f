"""The whole pipeline over the smallest tables, and over no documents."""


import corpus_pipeline
from courtline.sources.tables import read_table


def test_stages_keep_the_columns_and_end_in_packed_rows(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(2).selectExpr("cast(null as long) doc_id", "cast(null as string) text", "lang", "source", "n_chars"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, sf0001), name)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_documents_in_unknown_languages_go(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    # Made up for the test: texts in languages that no document is labelled with, one without letters, and a short one.
    texts = {-1: "Це звичайний текст українською мовою, якого тут ніхто ніколи не навчав.", -2: "これは日本語の文章です。" * 5, -3: "12 + 30 = 42", -4: "Yes.",
             -5: "To jest zwykły polski tekst, którego nikt nie uczył maszyny przed tym dniem. " * 4}
    more = spark.createDataFrame([(i, t, None, "web", len(t)) for i, t in texts.items()], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.unionByName(more), sf0001).select("doc_id").collect()}
    assert kept & texts.keys() == {-4}
    assert len(kept) == 1 + docs.where(r"text rlike '\\p{L}'").count()


def test_no_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store(stage(spark, docs, sf0001), name)
        assert docs.count() == 0
