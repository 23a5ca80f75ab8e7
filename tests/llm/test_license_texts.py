"""Whole licences inside texts, and their versions told apart."""

from __future__ import annotations

import random

import pytest

from flowsieve.llm.license_scan import CONTAINMENT, NOTICES, WORD, NoticeFinder, license_texts

TEXTS = dict(license_texts())


@pytest.fixture(scope="module")
def finder():
    return NoticeFinder(NOTICES + list(TEXTS.items()))


def shingles(text):
    words = WORD.findall(text.lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("name", TEXTS)
def test_a_licence_among_other_words(finder, name):
    pick = random.Random(name)
    noise = lambda: " ".join("".join(pick.choices("abcdeorst", k=6)) for _ in range(pick.randint(0, 9000)))
    found = {n for n, _, _ in finder.find(f"{noise()}\n{TEXTS[name]}\n{noise()}")}
    assert found & TEXTS.keys() == {name}


def test_parts_of_licences_against_exact_containment():
    """Cuts of each licence; every licence is looked for alone, so that none hides another."""
    pick = random.Random(1)
    for name, text in TEXTS.items():
        alone, words = NoticeFinder([(name, text)]), text.split()
        for share in (0.5, 0.75, 0.85, 0.95):
            start = pick.randint(0, int(len(words) * (1 - share)))
            part = " ".join(words[start:start + int(len(words) * share)])
            whole = shingles(text)
            assert bool(alone.find(part)) == (len(whole & shingles(part)) >= CONTAINMENT * len(whole)), (name, share)


def test_common_phrases_are_no_licence(finder):
    assert finder.find("you may not use this file, as a result of the terms and conditions of this License " * 300) == []
