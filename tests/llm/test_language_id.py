import zlib

import pytest
from pyspark.sql import functions as F

from kerbstone.llm.language_id import (
    filter_by_language_score,
    predict_language,
    train_language_model,
)
from kerbstone.llm.queries import document_languages
from tests.llm.corpus import documents
from tests.support import assert_same_rows, records, collect_sorted_rows

LABELLED_ROWS = [
    (1, "the king is singing and the queen is walking", "en"),
    (2, "la canción de la nación es una emoción", "es"),
    (3, "The thing.", "en"),
    (None, "parking", "es"),
    (4, None, "fr"),
    (5, "zzz zzz", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_ROWS, "lang string"))


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions = documents(spark, enumerate(texts)).select(
        "doc_id", predict_language(model).alias("found")
    )
    return [
        row[1:] for row in collect_sorted_rows(predictions.select("doc_id", "found.*"))
    ]


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark, model):
    predictions = predict_languages(
        spark, model, ["PARKING!", "talking", "estación", "óóó", "ing" * 20_000]
    )
    assert [language for language, _ in predictions] == ["es", "en", "es", "es", "en"]


def test_unrecognised_text_scores_zero_and_mixed_language_text_scores_low(spark, model):
    *unrecognised, monolingual, mixed = predict_languages(
        spark, model, [None, "", "12 + 3", "́", "日本", "the king", "the canción"]
    )
    assert unrecognised == [("und", 0.0)] * 4 + [("en", 0.0)]
    assert mixed[1] < 0.6 < 0.9 < monolingual[1] <= 1
    docs = documents(spark, enumerate(["the queen", "日本", None]))
    assert collect_sorted_rows(
        filter_by_language_score(docs, model)
    ) == collect_sorted_rows(docs.filter("doc_id = 0"))


def test_model_trained_without_labelled_text_predicts_undetermined(spark):
    empty_model = train_language_model(
        documents(spark, LABELLED_ROWS[-2:], "lang string")
    )
    assert predict_languages(spark, empty_model, ["the king"]) == [("und", 0.0)]


def test_model_keeps_most_frequent_features_within_size_limits(spark):
    small_model = train_language_model(
        documents(spark, LABELLED_ROWS, "lang string"), max_words=4, max_ngrams=40
    )
    words = {row.feature for row in small_model.filter("order = 0").collect()}
    assert (
        {"the", "is", "la"} <= words and len(words) <= 4 and small_model.count() <= 44
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, odd_corpus, tmp_path
):
    predictions = collect_sorted_rows(document_languages(spark, odd_corpus))
    labels = {row["doc_id"]: row["lang"] for row in records(odd_corpus, "documents")}
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    is_correct = [
        pred == labels[doc_id]
        for doc_id, held_out, pred, _ in predictions
        if held_out and labels[doc_id]
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.95 * len(is_correct) > 20
    )

    masked_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, "xx"
    ).otherwise(F.col("lang"))
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        collect_sorted_rows(document_languages(spark, str(tmp_path))), predictions
    )
