"""Exact duplicates, near duplicates and repeated passages against brute force. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from spindle.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from spindle.llm.near_duplicates import band_shape, drop_near_duplicates, near_duplicates
from spindle.llm.passages import best_chains, repeated_passages
from tests.conftest import rows

SCHEMA = "doc_id long, text string, keep_id string, row int"


def table(spark, texts):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts], SCHEMA)


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [f"{draw.choice('abcdefgh')}{draw.randrange(3000)}" for _ in range(n)]


def test_exact_duplicates(spark):
    long = "Long " * 5000
    texts = [(1, "Same"), (2, "sAME"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, long), (8, long.lower()), (9, long + "x"), (None, "same"), (2, "same"), (None, "q")]
    found = rows(exact_duplicates(table(spark, texts)).where("doc_id is not null"))
    assert found == [
        (1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True),
        (6, 6, 1, True), (7, 8, 2, False), (8, 8, 2, True), (9, 9, 1, True),
    ]
    kept = drop_exact_duplicates(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "keep_id", "row"]
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 4, 5, 6, 8, 9]
    assert exact_duplicates(table(spark, [])).count() == 0


def brute_classes(texts: dict[int, str | None], threshold: float = 0.8) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[0-9a-z_\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label, links = {i: i for i in texts}, dict.fromkeys(texts, 0)
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (label[i], links[i]) for i in texts}


def test_near_duplicates_equal_brute_force(spark):
    texts: dict[int, str | None] = {0: None, 1: "", 2: "!!", 3: "a b", 4: "A, b", 5: "b a"}
    for group in range(6):
        base = prose(group, 120)
        for copy in range(group + 1):
            words = list(base)
            for k in range(copy):
                words[17 * k + 3] = "changed" + str(copy)
            texts[10 * group + copy + 10] = " ".join(words)
    found = near_duplicates(table(spark, texts.items()))
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in found.collect()} == brute_classes(texts)
    kept = {r["doc_id"] for r in drop_near_duplicates(table(spark, texts.items())).collect()}
    assert kept == {i for i, (c, _) in brute_classes(texts).items() if i == c}


def test_large_groups_of_near_copies_stay_together(spark):
    base, texts = prose(99, 200), {}
    for copy in range(60):
        words = list(base)
        words[copy * 3] = f"edit{copy}"
        texts[copy + 1] = " ".join(words)
    texts[500] = " ".join(prose(100, 200))
    found = {r["doc_id"]: r for r in near_duplicates(table(spark, [*texts.items(), (None, "a b c"), (7, texts[7])])).collect()}
    assert {found[i]["class_id"] for i in range(1, 61)} == {1} and found[500]["class_id"] == 500
    assert min(found[i]["links"] for i in range(1, 61)) >= 1 and found[500]["links"] == 0 and found[None]["class_id"] is None


def test_large_group_near_the_threshold_equals_brute_force(spark):
    draw, base = random.Random(5), prose(77, 150)
    texts = {}
    for copy in range(70):
        words = list(base)
        for at in draw.sample(range(150), draw.randint(2, 6)):
            words[at] = draw.choice(["the", "of", f"new{copy}"])
        texts[copy] = " ".join(words)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, texts.items())).collect()}
    assert found == {i: label for i, (label, _) in brute_classes(texts).items()}
    assert len(set(found.values())) > 1


def test_every_link_of_a_large_group_counts(spark, monkeypatch):
    monkeypatch.setattr("spindle.llm.near_duplicates.BLOCK_GRAMS", 3000)  # several blocks
    draw, base, texts = random.Random(6), prose(78, 150), {}
    for copy in range(70):
        words = list(base)
        for at in draw.sample(range(150), draw.randint(1, 4)):
            words[at] = f"new{copy}"
        texts[copy] = " ".join(words)
    texts |= {100: texts[3], 101: texts[3], 102: texts[9]}
    found = {r["doc_id"]: (r["class_id"], r["links"]) for r in near_duplicates(table(spark, texts.items())).collect()}
    assert found == brute_classes(texts)


def test_bands_reach_the_recall():
    bands, size = band_shape(0.8, 0.999)
    assert 1 - (1 - 0.8**size) ** bands >= 0.999
    with pytest.raises(ValueError):
        band_shape(0.1, 0.9999, 4)


def test_repeated_passages(spark):
    shared, other = prose(1, 80), prose(2, 60)
    fuzzy = list(shared)
    fuzzy[40] = "changed"
    del fuzzy[20]
    texts = [
        (1, " ".join(prose(11, 50) + shared)), (2, " ".join(prose(12, 90) + fuzzy + prose(13, 40))), (3, " ".join(prose(14, 300))),
        (4, " ".join(other[:40])), (5, " ".join(other[:40])), (6, None), (7, ""), (8, "É " + " ".join(other)), (9, " ".join(other)), (None, " ".join(shared)),
    ]
    found = {(r["doc_id"], r["other_id"]): r for r in repeated_passages(table(spark, texts)).collect()}
    assert set(found) == {(2, 1), (9, 8)}
    r = found[2, 1]
    assert (r["start_word"], r["end_word"], r["other_start"], r["other_end"]) == (90, 169, 50, 130) and r["similarity"] > 0.95
    assert texts[1][1][r["start_char"] : r["end_char"]] == " ".join(fuzzy)


def test_a_passage_inside_a_longer_unlike_one_is_found(spark):
    for seed in range(3):
        whole = prose(50 + seed, 100)
        edited = whole[:35] + prose(60 + seed, 30) + whole[65:]
        texts = [(i, " ".join(prose(70 + 10 * seed + i, 40) + words + prose(80 + 10 * seed + i, 40))) for i, words in ((1, edited), (2, whole), (3, whole))]
        found = [r for r in repeated_passages(table(spark, texts)).collect() if r["doc_id"] == 3]
        assert [(r["other_id"], r["start_word"], r["end_word"]) for r in found] == [(2, 40, 140)]


def test_passages_edited_near_both_ends_are_found(spark):
    texts = []
    for pair in range(12):
        passage = prose(200 + pair, 55)
        edited = [f"edit{pair}" if at in (5, 11, 43, 49) else word for at, word in enumerate(passage)]
        texts += [(2 * pair + k, " ".join(prose(300 + 2 * pair + k, 40) + words + prose(400 + 2 * pair + k, 40))) for k, words in enumerate((passage, edited))]
    found = {(r["doc_id"], r["other_id"], r["start_word"], r["end_word"]) for r in repeated_passages(table(spark, texts)).collect()}
    assert found == {(2 * pair + 1, 2 * pair, 40, 95) for pair in range(12)}


def test_a_passage_whose_halves_came_first_elsewhere_is_found(spark):
    texts = []
    for group in range(12):
        whole = prose(500 + group, 60)
        parts = (whole[:30], whole[30:], whole, whole)
        texts += [(4 * group + k, " ".join(prose(600 + 4 * group + k, 40) + words + prose(700 + 4 * group + k, 40))) for k, words in enumerate(parts)]
    found = {(r["doc_id"], r["other_id"], r["start_word"], r["end_word"]) for r in repeated_passages(table(spark, texts)).collect()}
    assert found == {(4 * group + 3, 4 * group + 2, 40, 100) for group in range(12)}


@pytest.mark.parametrize("length, middle", [(55, 49), (60, 48), (50, 49)])
def test_a_passage_whose_middle_came_first_elsewhere_is_found(spark, length, middle):
    texts = []
    for group in range(100):
        whole = prose(1000 + group, length)
        start = (length - middle) // 2
        parts = (whole[start : start + middle], whole, whole)
        texts += [(3 * group + k, " ".join(prose(2000 + 3 * group + k, 30) + words + prose(3000 + 3 * group + k, 30))) for k, words in enumerate(parts)]
    found = {(r["doc_id"], r["other_id"], r["start_word"], r["end_word"]) for r in repeated_passages(table(spark, texts)).collect()}
    assert found == {(3 * group + 2, 3 * group + 1, 30, 30 + length) for group in range(100)}


def test_long_texts_give_whole_passages(spark):
    """One passage lies deep in both texts; of the other one, only the first words first occur in text 2."""
    early, late = prose(5001, 2000), prose(5002, 100)
    texts = [
        (1, " ".join(early[40:])), (2, "é " * 50 + " ".join(early)), (3, " ".join(prose(5003, 3000) + early + prose(5004, 900) + late + prose(5005, 900))),
        (4, "ü, " * 900 + " ".join(late + prose(5006, 700))),
    ]
    found = {(r["doc_id"], r["other_id"], r["start_word"], r["end_word"]): r for r in repeated_passages(table(spark, texts)).collect()}
    assert (3, 1, 3040, 5000) in found and (4, 3, 900, 1000) in found and (2, 1, 90, 2050) in found
    for (doc, _, start, end), r in found.items():
        text = dict(texts)[doc]
        assert text[r["start_char"] : r["end_char"]].replace(",", "").split() == text.replace(",", "").split()[start:end]


def test_chains_keep_the_order_in_both_texts():
    segments = [(0, 100, 20), (30, 130, 20), (60, 10, 25), (90, 160, 20)]
    assert best_chains(segments) == [[segments[0], segments[1], segments[3]], [segments[2]]]
