"""Tests for deobfuscation and toxicity scoring, using synthetic insults and obfuscations."""

import math
import random
from itertools import product

import numpy as np
import pytest

from forecourt.llm import deobfuscation
from forecourt.llm.deobfuscation import fit_restorer
from forecourt.llm.toxicity import fit_toxicity_model, score_toxicity
from forecourt.sources.inputs import scan_table
from tests.llm.corpus import (
    documents,
    collect_and_check_passthrough,
    table,
    text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

INSULTS = ("idiot", "loser", "worthless", "fool")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "L0$3R!": "loser",
    "w0rthle$$": "worthless",
    "f00l": "fool",
    "i d i o t.": "idiot",
    "l.o.s.e.r": "loser",
    "id\u200biot": "idiot",
    "iiidiooooot": "idiot",
    "foooooool": "fool",
    "looser": "loser",
    "w*rthless": "worthless",
    "1 d 1 0 7": "idiot",
    "ｌｏｓｅｒ": "loser",
    "l\u043es\u0435r": "loser",
    "w-o-r-t-h-l-e-s-s": "worthless",
    "iiddiioott": "idiot",
    "lo$$$333r": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, f"{text(i, 60)} {INSULTS[i % 4] * (i < 80)} {text(-i, 20)} in 2016")
        for i in range(400)
    ]
    rows += [(i, f"{text('copied', 60)} harmless idiot") for i in range(400, 440)] + [
        (440, None)
    ]
    labels = [(i, int(i < 80 or 400 <= i < 440)) for i in range(441)] + [
        (None, 1),
        (90, None),
        (999, 1),
    ]
    corpus_df = documents(spark, rows)
    return fit_toxicity_model(
        corpus_df, table(spark, "labels", labels), fit_restorer(corpus_df)
    )


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    restored = {
        obfuscated: model.restorer.restore(f"So {obfuscated} dor".encode())
        for obfuscated in OBFUSCATED_INSULTS
    }
    assert restored == {
        obfuscated: f"so {word} dor" for obfuscated, word in OBFUSCATED_INSULTS.items()
    }
    plain = text("plain", 300)
    assert (
        model.restorer.restore(f"{plain.title()}, (in 2016)!".encode())
        == f"{plain} in 2016"
    )


def test_numbers_and_non_latin_words_are_not_deobfuscated(model):
    assert model.restorer.restore("dor 10537 dor 555-1007 сор".encode()) == (
        "dor 10537 dor 555 1007 сор"
    )


def test_restores_insults_that_are_rare_in_corpus(spark, sample_dir):
    corpus_df, labels_df = (
        scan_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_toxicity_model(corpus_df, labels_df, fit_restorer(corpus_df))
    words = [cue.strip() for cue in fitted_model.cues if cue.endswith(" ")]
    insults = [word for word in words if fitted_model.score(word.encode())[0] > 0.7]
    assert len(insults) >= 5

    rng = random.Random(0)
    leet = dict(zip("aeiost", "@310$7", strict=True))
    obfuscators = {
        "leetspeak": lambda word: "".join(
            rng.choice([char, leet.get(char, char)]) for char in word
        ),
        "spacing": " ".join,
        "hyphens": "-".join,
        "stretching": lambda word: "".join(
            char * rng.choice([1, 1, 4]) for char in word
        ),
    }
    for name, obfuscate in obfuscators.items():
        scores = [
            fitted_model.score(f"the {obfuscate(word)} of".encode())[0]
            for word in insults * 10
        ]
        assert sum(score > 0.7 for score in scores) >= 0.9 * len(scores), name


def test_boosting_words_keeps_probabilities_normalised(model):
    boosted_restorer = model.restorer.favouring({" zqx ": 1.0, " zq": 0.2})
    assert np.allclose(
        np.exp(-boosted_restorer.costs).reshape(-1, 32).sum(axis=1), 1, atol=1e-4
    )
    assert boosted_restorer.restore(b"2.q.x") == "zqx"


def test_viterbi_finds_minimum_cost_path(model):
    def compute_cost(path):
        total = sum(arc_cost for _, _, arc_cost in path)
        for word in "".join(arc_text for arc_text, _, _ in path).split():
            ngram_id = 0
            for char in f"{word} ":
                ngram_id = ngram_id % 32**3 * 32 + deobfuscation._encode_char(char)
                total += float(model.restorer.costs[ngram_id])
        return total

    rng = random.Random(0)
    for _ in range(100):
        obfuscated = "".join(rng.choices("ido1t0$.-!", k=6)) + "3r"
        paths = list(product(*model.restorer._lattice(obfuscated)))
        min_cost = min(map(compute_cost, paths))
        best_paths = (
            path for path in paths if math.isclose(compute_cost(path), min_cost)
        )
        best_texts = {
            " ".join("".join(arc[0] for arc in path).split()) for path in best_paths
        }
        assert model.restorer.restore(obfuscated.encode()) in best_texts


def test_detects_single_obfuscated_insult_regardless_of_text_length(spark, model):
    toxic = [
        f"{text(obfuscated, 30)} {obfuscated} dor" for obfuscated in OBFUSCATED_INSULTS
    ] + [f"{text(1, 100_000)} l0ser"]
    clean = [None, "", "", text(2, 100_000), f"{text('copied', 60)} harmless"]
    corpus_df = with_conflicting_columns(
        documents(spark, [(None, value) for value in toxic + clean])
    )
    scored_rows = collect_and_check_passthrough(score_toxicity(corpus_df, model))
    assert len(scored_rows) == len(toxic + clean)
    for row in scored_rows:
        assert 0.7 < row.score <= 1 if row.text in toxic else 0 <= row.score < 0.1


def test_score_is_zero_without_toxic_labels(spark):
    corpus_df = documents(spark, [(1, "idiot")])
    labels_df = table(spark, "labels", [(1, 0)])
    model = fit_toxicity_model(corpus_df, labels_df, fit_restorer(corpus_df))
    assert collect_tuples(score_toxicity(corpus_df, model), "score", "cues") == [
        (0, [])
    ]
