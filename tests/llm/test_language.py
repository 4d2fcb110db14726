"""Test hyperdimensional profiles against a reference, and predictions on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, sorted_tuples
from wellmart.llm.language import (
    bundle,
    count_trigrams,
    letter_bits,
    train_language_model,
)

SYLLABLES_BY_LANGUAGE = {
    "forward": SYLLABLES,
    "backward": [syllable[::-1] for syllable in SYLLABLES],
    "cyrillic": "да не ло ски про ва".split(),
}


def make_labelled_documents(spark, rows):
    return with_conflicting_columns(make_df(spark, "lang string, text string", rows))


def reference_profile(text, dimensions):
    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    padded = f" {' '.join(words)} "
    profile = np.zeros(dimensions)
    for trigram, count in Counter(zip(padded, padded[1:], padded[2:])).items():
        a, b, c = 1.0 - 2 * letter_bits(np.array(list(map(ord, trigram))), dimensions)
        profile += round(math.sqrt(count)) * np.roll(a, 2) * np.roll(b, 1) * c
    return profile.tolist()


def test_profiles_match_reference_implementation():
    texts = [
        random_text(random.Random(16), 900),
        *EDGE_CASE_TEXTS[1:],
        "İ a,  b",
        "",
        "end",
    ]
    trigram_counts = count_trigrams(pa.array(texts), np.arange(len(texts)))
    assert bundle(*trigram_counts, len(texts), 128).tolist() == [
        reference_profile(t, 128) for t in texts
    ]


def test_predicts_language_of_held_out_and_edge_case_texts(spark):
    rng = random.Random(17)
    train_rows = [
        (lang, random_text(rng, 80, syllables))
        for lang, syllables in [*SYLLABLES_BY_LANGUAGE.items()] * 9
    ]
    train_rows += [train_rows[0], (None, "ignored"), ("mute", None), ("mute", "123")]
    model = train_language_model(make_labelled_documents(spark, train_rows))
    assert model.languages == ("backward", "cyrillic", "forward")

    cases = [
        (lang, random_text(rng, 8, syllables).upper())
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    ] * 2
    cases += [("und", text) for text in (None, "", " \n", "12 ² !! 😀")]
    cases.append(
        (
            "cyrillic",
            "1 " * 500_000 + random_text(rng, 20, SYLLABLES_BY_LANGUAGE["cyrillic"]),
        )
    )
    predictions = model.predict(
        make_documents(spark, [(None, text) for _, text in cases])
    ).collect()
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )
    assert model.predict(make_documents(spark, [])).count() == 0


def test_ties_are_broken_alphabetically(spark):
    model = train_language_model(
        make_labelled_documents(spark, [("b", "same words"), ("a", "same words")])
    )
    predictions_df = model.predict(make_documents(spark, [(1, "same"), (2, "中")]))
    assert sorted_tuples(predictions_df, "lang_pred") == [("a",)] * 2


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(make_labelled_documents(spark, []))
    assert sorted_tuples(model.predict(make_documents(spark, [(1, "words")]))) == [
        (1, "und", 0.0)
    ]
