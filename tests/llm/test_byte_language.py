"""The byte network on two invented languages, made up for the test."""

from __future__ import annotations

import random

import numpy as np

from isp_analytics.llm.byte_language import FILTERS, WINDOW, ByteNetwork, byte_windows, identify_languages, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "öch", "ein", "gt"]}


def text(language: str, seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices(SYLLABLES[language], k=3)) for _ in range(words))


def test_windows_hold_every_byte_once():
    texts = [b"", b"short", b"x" * WINDOW, b"y" * (2 * WINDOW + 1)]
    windows, owner, held = byte_windows(texts)
    assert owner.tolist() == [0, 1, 2, 3, 3, 3] and held.tolist() == [1, 5, WINDOW, WINDOW, WINDOW, 1]
    assert [windows[owner == n].tobytes().rstrip() for n in range(4)] == texts


def test_gradients_equal_differences_of_the_loss():
    network = ByteNetwork.start(["a", "b", "c"])
    for number, array in enumerate(network.filters):
        network.filters[number] = array.astype(float)
    network.weights, network.bias = network.weights.astype(float), network.bias.astype(float)
    windows = byte_windows([text("aa", n, 9).encode() for n in range(6)])[0]
    truth = np.array([0, 1, 2, 0, 1, 2])

    def loss() -> float:
        strongest = np.concatenate([total.max(axis=1) for total in network.answers(windows)], axis=1)
        return -np.log(network.chances(strongest)[np.arange(6), truth]).mean()

    for array, slope in zip(network.parameters, network.gradients(windows, truth)):
        for at in np.argsort(-np.abs(slope), axis=None)[:3]:
            place = np.unravel_index(at, array.shape)
            array[place] += 1e-5
            more = loss()
            array[place] -= 2e-5
            less = loss()
            array[place] += 1e-5
            assert abs((more - less) / 2e-5 - slope[place]) < 1e-4
    assert network.weights.shape == (3 * FILTERS, 3)


def test_languages_of_texts_not_learned_from(spark):
    learned = [(n, text(lang, n, 1 + n % 60), lang) for n in range(300) for lang in SYLLABLES if n % 5 or lang == "aa"]
    learned += [(900, None, "aa"), (901, "123", "cc"), (902, "text", None)]
    network = learn_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    assert network.languages == ["aa", "bb"]
    asked = [(n, text(lang, 1_000 + n, 3 + n * n), lang, "x") for n in range(40) for lang in SYLLABLES]
    asked += [(100, None, "und", "x"), (101, "", "und", "x"), (102, " 12 -- ", "und", "x"), (102, " 12 -- ", "und", "x"), (103, text("bb", 1, 60_000), "bb", "x")]
    docs = spark.createDataFrame(asked, "doc_id long, text string, truth string, score string")
    found = identify_languages(docs, network).collect()
    assert found[0].asDict().keys() == {"doc_id", "text", "truth", "lang_pred", "score"} and len(found) == len(asked)
    assert sum(row.truth == row.lang_pred for row in found) >= len(asked) - 1
    assert all((row.score == 0) == (row.lang_pred == "und") and 0 <= row.score <= 1 for row in found)
    assert not identify_languages(docs.limit(0), network).collect()


def test_without_labels_nothing_is_told(spark):
    network = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert identify_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), network).first().lang_pred == "und"
