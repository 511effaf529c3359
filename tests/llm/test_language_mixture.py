"""Tests for language identification on synthetic mixtures and held-out shared documents."""

import zlib

import pytest

from shoptide.llm import queries
from shoptide.llm.language_mixture import identify_languages, train_profiles
from tests.llm.support import create_docs_df, generate_words, read_records, text_of
from tests.support import create_df, collect_sorted_rows

ALPHABETS = {"aa": "aeibdgklm", "bb": "aouprstvk", "cc": "еиабвгдкл", "dd": "aeyzxqwhn"}


def words(lang, seed, count):
    return generate_words(seed, count, ALPHABETS[lang])


def create_labelled_df(spark, rows):
    return create_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(lang, text_of(words(lang, 0, 5000))) for lang in ALPHABETS]
    return train_profiles(
        create_labelled_df(spark, [*rows, (None, "unlabelled"), ("mute", "123")])
    )


def predict_languages(spark, profiles, *texts):
    return (
        identify_languages(create_docs_df(spark, list(texts)), profiles)
        .sort("doc_id")
        .collect()
    )


def test_estimates_shares_and_reports_only_present_languages(spark, profiles):
    mixtures = [{"bb": 300}, {"aa": 210, "dd": 90}, {"cc": 150, "bb": 100, "aa": 50}]
    texts = (
        text_of(*(words(lang, 1, n) for lang, n in mixture.items()))
        for mixture in mixtures
    )
    for mixture, prediction in zip(
        mixtures, predict_languages(spark, profiles, *texts), strict=True
    ):
        assert [entry.lang for entry in prediction.languages] == list(mixture)
        expected_shares = [count / 300 for count in mixture.values()]
        assert [entry.share for entry in prediction.languages] == pytest.approx(
            expected_shares, abs=0.02
        )
        assert prediction.lang_pred == next(iter(mixture))
        assert prediction.score == pytest.approx(expected_shares[0], abs=0.02)


def test_one_foreign_word_does_not_add_a_language(spark, profiles):
    (prediction,) = predict_languages(
        spark, profiles, text_of(words("aa", 2, 100), words("cc", 2, 1))
    )
    assert [tuple(entry) for entry in prediction.languages] == [("aa", 1.0)]


def test_text_without_letters_is_undetermined(spark, profiles):
    assert profiles.languages == list(ALPHABETS)
    predictions = predict_languages(spark, profiles, None, "", "12 + 3 – 😀")
    assert [(row.lang_pred, row.score, row.languages) for row in predictions] == [
        ("und", 0, [])
    ] * 3


def test_tie_among_many_languages_resolves_to_first(spark):
    identical_profiles = train_profiles(
        create_labelled_df(spark, [(f"l{n:02}", "same words") for n in range(70)])
    )
    assert [
        row.lang_pred
        for row in predict_languages(spark, identical_profiles, "same", "other")
    ] == ["l00"] * 2


def test_training_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="Found 3 languages"):
        train_profiles(
            create_labelled_df(spark, [(str(n), "text") for n in range(3)]),
            max_languages=2,
        )


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_records(data_dir, "documents")}
    held_out = [
        row
        for row in collect_sorted_rows(queries.document_languages(spark, data_dir))
        if row[1]
    ]
    assert [row[0] for row in held_out] == [
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 3 == 1
    ]
    assert sum(
        labels[doc_id] == lang for doc_id, _, lang, *_ in held_out
    ) >= 0.97 * len(held_out)
