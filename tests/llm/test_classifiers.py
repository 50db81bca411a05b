import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ranklake.llm import queries
from ranklake.llm.language_id import filter_by_language, train_language_model
from ranklake.llm.linear import sample_per_group
from ranklake.llm.quality import CoTrainingConfig, co_train
from ranklake.llm.quality_features import extract_document_views
from ranklake.llm.tables import read_corpus
from ranklake.workspace import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)

# Synthetic languages. Languages in the same family differ in only two syllables.
SYLLABLES = {
    "es": "la co me ti ra do ción ña",
    "pt": "la co me ti ra do ção nha",
    "it": "la co me ti ra do zio gna",
    "de": "sch en ung ver st ge ei ß",
    "nl": "sch en ung ver st ge ij oo",
    "xx": "가 나 다 라 마 바",
}


def labelled(spark, seeds, extra_rows=()):
    rows = [
        (n, generate_text(n, 40, syllables.split()), lang)
        for lang, syllables in SYLLABLES.items()
        for n in seeds
    ]
    return table(
        spark,
        [*rows, *extra_rows],
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        labelled(
            spark, range(60), [(1, None, "zz"), (2, "123", "zz"), (None, "abc", None)]
        )
    )


def test_distinguishes_similar_languages_within_family(spark, model):
    labels_by_family = {
        family: classifier.labels for family, classifier in model.languages.items()
    }
    assert labels_by_family == {
        "germanic": ("de", "nl"),
        "romance": ("es", "it", "pt"),
        "xx": ("xx",),
    }
    assert [
        len(classifier.weights)
        for classifier in (model.families, *model.languages.values())
    ] == [3, 1, 3, 0]
    for lang, prediction in (
        labelled(spark, range(100, 130)).select("lang", model.predict()).collect()
    ):
        assert prediction.lang == lang and 0.8 < prediction.score <= 1


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark, model):
    mostly_dutch = generate_text(1, 3_000, SYLLABLES["es"].split()) + generate_text(
        2, 200_000, SYLLABLES["nl"].split()
    )
    docs = documents(
        spark,
        [
            (1, mostly_dutch),
            (2, "12 😀"),
            (3, "Ελληνικά γράμματα"),
            *make_edge_case_documents(),
        ],
    )
    predictions = dict(docs.select("doc_id", model.predict()).collect())
    assert predictions[1].lang == "nl"
    assert {predictions[doc_id] for doc_id in (2, 900, 901, 902, 903)} == {("und", 0)}
    filtered = filter_by_language(docs.where("doc_id between 1 and 903"), model)
    assert filtered.columns == docs.columns and [
        row.doc_id for row in filtered.collect()
    ] == [1]
    assert filter_by_language(
        docs.where("doc_id = 1"), model, languages=["de"]
    ).isEmpty()


def test_trains_on_single_language_or_empty_input(spark):
    docs = labelled(spark, [1])
    assert docs.select(
        train_language_model(docs.where("lang = 'pt'")).predict()
    ).first()[0] == ("pt", 1)
    empty_model = train_language_model(labelled(spark, []))
    assert docs.select(empty_model.predict()).first()[0] == ("und", 0)
    assert filter_by_language(docs, empty_model).count() == len(SYLLABLES)


def test_identifies_language_of_held_out_sample_documents(spark, corpus_dir):
    labels = dict(read_sample_rows(corpus_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_identification(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_sample_per_group_caps_group_size(spark):
    df = spark.range(5000).select(
        (F.col("id") < 7).alias("is_rare"), F.xxhash64("id").alias("draw")
    )
    assert dict(
        sample_per_group(df, "is_rare", 50).groupBy("is_rare").count().collect()
    ) == {True: 7, False: 50}


@pytest.mark.parametrize("target, least_accuracy", [("quality", 0.97), ("toxic", 0.97)])
def test_co_training_predicts_held_out_labels(
    spark, corpus_dir, target, least_accuracy
):
    large_dir = corpus_dir.replace("sf0.01", "sf0.1")
    views = materialize(
        extract_document_views(
            read_corpus(spark, large_dir, "documents"), ["source", "lang", "n_chars"]
        )
    )
    labels = read_corpus(spark, large_dir, "labels")
    classifier = co_train(views, labels.where("doc_id % 3 > 0"), target)
    scored = views.join(labels.where("doc_id % 3 = 0"), "doc_id").select(
        target, classifier.scores()["combined"]
    )
    y_true, scores = np.array(scored.collect()).T
    assert np.mean((scores > 0.5) == y_true) >= least_accuracy
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_co_training_generalises_to_unlabelled_topics_and_sites(spark):
    """Labelled sites contain both labelled and new topics, while new sites contain only the new topics."""
    rows = [
        (
            len(label) * 10_000 + stage * 1000 + n,
            f"{label}{topic} {generate_text(n, 20)}".ljust(200),
            f"{label}{site}",
        )
        for label in ("bad", "good")
        for stage, (topic, site) in enumerate(["aa", "ba", "bb"])
        for n in range(150)
    ]
    rows = [(n, text.replace("bad", "evil"), site) for n, text, site in rows]
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), site=pa.string())
    views = materialize(extract_document_views(docs, ["site"]))
    labels = docs.where("doc_id % 10000 < 1000").select(
        "doc_id", (F.col("doc_id") >= 40_000).cast("int").alias("good")
    )

    def compute_mae(exchanges):
        scores = co_train(
            views, labels, "good", CoTrainingConfig(exchanges=exchanges)
        ).scores()
        unseen = (
            views.where("doc_id % 10000 >= 2000").select("doc_id", scores).collect()
        )
        return np.mean(
            [
                np.abs(np.array(doc_scores) - (doc_id >= 40_000))
                for doc_id, doc_scores in unseen
            ],
            axis=0,
        )

    assert compute_mae(0).min() > 0.4
    assert compute_mae(3).max() < 0.1


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text("long", 200_000)), *make_edge_case_documents()]]
)
def test_scores_default_to_half_without_valid_labels(spark, rows):
    docs = (
        documents(spark, rows)
        .withColumn("n_chars", F.length("text"))
        .withColumn("site", F.lit(None).cast("string"))
    )
    labels = [(904, 1), (904, 0), (901, None), (None, 1), (12345, 1)]
    views = materialize(extract_document_views(docs, ["site", "n_chars"]))
    classifier = co_train(
        views,
        table(spark, labels, doc_id=pa.int64(), good=pa.int32()),
        "good",
        CoTrainingConfig(exchanges=1),
    )
    assert [row[0] for row in views.select(classifier.scores()).collect()] == [
        (0.5, 0.5, 0.5)
    ] * len(rows)
