"""The languages here are made up for the tests."""

import random

import pytest

from starmart.llm.language import MAX_LANGUAGES, LanguageModel, identify_languages
from tests.frames import make_df
from tests.llm.texts import corpus, with_clashing_columns

SYLLABLES = {
    "north": "sk ald or ulf sten gar und".split(),
    "south": "la mi or ella zio ta na".split(),
    "east": "ко ва ли ст ра ну".split(),
}
LABELLED = "lang string, text string"


def generate_text(lang, length, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(length))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, 300, seed))
        for lang in SYLLABLES
        for seed in range(1, 9)
    ]
    return LanguageModel.train(
        make_df(spark, [*rows, (None, "x"), ("mute", None)], LABELLED)
    )


def predict_languages(spark, model, texts):
    docs = with_clashing_columns(corpus(spark, enumerate(texts)))
    return sorted(identify_languages(docs, model).collect())


def test_detects_single_language_in_monolingual_text(spark, model):
    cases = [(lang, length) for lang in SYLLABLES for length in (1, 5, 200, 100_000)]
    rows = predict_languages(spark, model, [generate_text(*case) for case in cases])
    assert [row.mixture for row in rows] == [[(lang, 1.0)] for lang, _ in cases]
    assert all(0.9 < row.score <= 1 for row in rows)


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    lengths = {"south": 600, "north": 300, "east": 50}
    parts = {lang: generate_text(lang, length) for lang, length in lengths.items()}
    noisy_text = f"{generate_text('north', 200)} lamita {generate_text('north', 200)}"
    multilingual, monolingual = predict_languages(
        spark, model, [" ".join(parts.values()), noisy_text]
    )

    total_bytes = sum(len(part.encode()) for part in parts.values())
    assert [lang for lang, _ in multilingual.mixture] == list(parts)
    for lang, share in multilingual.mixture:
        assert share == pytest.approx(len(parts[lang].encode()) / total_bytes, abs=0.02)
    assert (multilingual.lang, multilingual.score) == (
        "south",
        pytest.approx(multilingual.mixture[0].share, abs=0.02),
    )
    assert monolingual.mixture == [("north", 1.0)]


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    rows = predict_languages(
        spark, model, [" or", "!or", "ella.", "or", "ulf", "(or)"] * 3
    )
    assert (
        len({(row.lang, row.score) for row in rows if row.doc_id % 6 in (0, 1, 3, 5)})
        == 1
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = predict_languages(spark, model, [None, "", " \n", "12 + 3", "😀…"])
    assert [tuple(row)[1:] for row in rows] == [("und", 0.0, [])] * 5
    assert model.languages == tuple(sorted(SYLLABLES))


def test_predicts_undetermined_without_training_data(spark):
    untrained = LanguageModel.train(make_df(spark, [(None, "words")], LABELLED))
    assert predict_languages(spark, untrained, ["words"])[0].lang == "und"


def test_training_rejects_too_many_distinct_languages(spark):
    rows = [(str(n), "x") for n in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than"):
        LanguageModel.train(make_df(spark, rows, LABELLED))
