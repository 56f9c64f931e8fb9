"""Tests for language identification on mixtures of synthetic languages."""

import pytest

from forecourt.llm.languages import identify_languages, fit_language_model
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    collect_and_check_passthrough,
    text,
    with_conflicting_columns,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text(i, 300, lang), lang) for lang in SYLLABLES for i in range(20)]
    return fit_language_model(
        documents(spark, [*rows, (1, None, "xx"), (2, "unlabelled", None)])
    )


def test_identifies_languages_and_their_proportions(spark, model):
    mixtures = [
        {"aa": 3},
        {"bb": 60_000},
        {"aa": 300, "bb": 40},
        {"aa": 60, "bb": 200, "cc": 100},
    ]
    segments_by_doc = [
        {lang: text("new", n, lang) for lang, n in mixture.items()}
        for mixture in mixtures
    ]
    rows = [
        (i, " ".join(segments.values()), "misleading")
        for i, segments in enumerate(segments_by_doc)
    ]
    for row in collect_and_check_passthrough(
        identify_languages(with_conflicting_columns(documents(spark, rows)), model)
    ):
        sizes = {
            lang: len(segment.encode())
            for lang, segment in segments_by_doc[row.doc_id].items()
        }
        shares = {lang: size / sum(sizes.values()) for lang, size in sizes.items()}
        assert dict(row.languages) == pytest.approx(shares, abs=0.03)
        assert row.lang_pred == max(shares, key=shares.get)
        assert row.score == pytest.approx(max(shares.values()), abs=0.03)


def test_only_texts_without_letters_are_undetermined(spark, model):
    without_letters = [None, None, "", " 12 ?! ½ 😀"]
    with_letters = ["a", "語"]
    rows = [(None, value) for value in without_letters + with_letters]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (row.text in without_letters)
        )
        assert 0 <= row.score <= 1
    assert model.names == sorted(SYLLABLES)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    same_text_df = documents(spark, [(1, "same words", "y"), (2, "same words", "x")])
    tied_df = identify_languages(same_text_df, fit_language_model(same_text_df))
    assert (
        collect_tuples(tied_df, "lang_pred", "score") == [("x", pytest.approx(0.5))] * 2
    )
    undetermined_df = identify_languages(
        same_text_df, fit_language_model(same_text_df.limit(0))
    )
    assert collect_tuples(undetermined_df, "lang_pred", "score") == [("und", 0)] * 2
