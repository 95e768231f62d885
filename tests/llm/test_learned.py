"""Language and quality models on held-out documents, and the pipeline."""

from __future__ import annotations

import corpus_pipeline
from flowlane.llm import languages, quality_model
from flowlane.llm.queries import document_languages, quality_scores


def test_languages_of_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, small).join(docs, "doc_id").where("held_out").collect()
    assert len(held) > 100
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)


def test_texts_without_letters_have_no_language(spark, odd_texts):
    df = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(odd_texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.identify_languages(df, languages.learn_profiles(df)).collect()}
    for i, text in enumerate(odd_texts):
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= found[i].score <= 1
    assert {r.lang_pred for r in languages.identify_languages(df, {}).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet").select("doc_id", "quality")
    held = quality_scores(spark, small).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in held) > 0.95 * len(held)


def test_quality_without_labels(spark, odd_texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    found = quality_model.score_quality(df, quality_model.learn_quality(df, none)).collect()
    assert {round(r.score, 6) for r in found} == {0.5}


def test_quality_where_every_document_has_a_label(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet").select("doc_id", "quality").where("quality is not null")
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").join(labels, "doc_id", "left_semi")
    model = quality_model.learn_quality(docs, labels)
    found = quality_model.score_quality(docs, model).join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in found) > 0.95 * len(found)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumnRenamed("n_chars", "score")
    good = {r.doc_id for r in spark.read.parquet(f"{small}/labels.parquet").where("quality = 1").collect()}
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        rows = [r.doc_id for r in kept.collect()]
        assert len(rows) == len(set(rows))
        if stage is not corpus_pipeline.drop_near_duplicates:
            assert len(good - set(rows)) <= 0.02 * len(good)
        docs = kept


def test_documents_without_language_labels_stay(spark, odd_texts):
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(odd_texts)],
                               "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_language(spark, df, "")
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {
        i for i, t in enumerate(odd_texts) if any(c.isalpha() for c in t or "")}


def test_pipeline_on_odd_documents(spark, odd_texts, tables):
    rows = [(i, t, None if i % 2 else "en", None, None) for i, t in enumerate(odd_texts)] * 2
    folder = tables("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    tables("labels", [(4, 1, 0), (5, 0, None), (None, None, None)], "doc_id long, quality int, toxic int")
    assert set(corpus_pipeline.run(spark, folder).columns) == {"doc_id", "source", "ids"}


def test_pipeline_without_documents(spark, tables):
    folder = tables("documents", [], "doc_id long, text string, lang string, source string, n_chars long")
    tables("labels", [], "doc_id long, quality int, toxic int")
    assert corpus_pipeline.run(spark, folder).count() == 0
