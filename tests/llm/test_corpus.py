"""Packing, mixing, fingerprints, languages, quality, toxicity and secrets. All texts and credentials are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spindle.llm.automata import Automaton
from spindle.llm.fingerprints import fingerprints, phrase_ends
from spindle.llm.language import identify_languages
from spindle.llm.mixing import mix_sources
from spindle.llm.packing import first_fit_decreasing, pack, sequences
from spindle.llm.quality import keep_good, score_quality
from spindle.llm.secret_scan import candidate_runs, format_evidence, pattern_spans, scan_secrets
from spindle.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 0) for i, t, lang, source in rows], SCHEMA)


def sentence(draw: random.Random, words: str, n: int) -> str:
    return " ".join(draw.choice(words.split()) for _ in range(n))


ENGLISH = "the house where they would think about weather with other things that matter though nothing happened"
GERMAN = "das haus ich nicht durch zwischen schön wurde werden auch über sprache gesellschaft einfach möglich"


def test_first_fit_decreasing_fills_the_first_bin_with_room():
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    bins, offsets = first_fit_decreasing(lengths, 100)
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, f in enumerate(free) if f >= lengths[i]), len(free))
        free += [100] * (at == len(free))
        assert (bins[i], offsets[i]) == (at, 100 - free[at])
        free[at] -= lengths[i]


def test_packed_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [None, "", "It's Here,\n\tnow!!", "É é J̌ ΣΑΣ <|ENDOFTEXT|> <|endoftext|> ...", "Word " * 3000, "x", "x", "  \x1c 12 3'S"]
    docs = table(spark, [(i // 2, t, None, None) for i, t in enumerate(texts)])
    pieces = pack(docs, path, size=64, with_ids=True).toPandas()
    assert sorted(pieces["doc_tokens"][pieces["start"] == 0]) == sorted(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    packed = [list(r["input_ids"][: r["length"]]) for r in sequences(spark.createDataFrame(pieces), 64).collect()]
    wanted = [i for t in texts for i in [*plain.encode(t or "", add_special_tokens=False).ids, 1]]
    assert sorted(i for s in packed for i in s) == sorted(wanted) and max(map(len, packed)) <= 64
    assert pack(docs.limit(0), path).count() == 0


def test_tokens_are_shuffled_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = sequences(pack(table(spark, [(1, "some text", None, None)]), path, with_ids=True))
    plan = packed._jdf.queryExecution().executedPlan().toString().splitlines()
    carrying = [line for line in plan if "Exchange hashpartitioning" in line]
    assert len(carrying) == 2 and not any("sequence_id" in line or "piece" in line for line in carrying)


def test_mix_meets_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randrange(0, 40), None, ["a", "b", None, "d"][i % 4]) for i in range(800)] + [(900, None, None, "empty")]
    found = mix_sources(table(spark, rows), weights=(5, 2, 1)).toPandas()
    assert len(found) == 801 and found["copies"].max() <= 2
    total, found["source"] = found["size"].sum(), found["doc_id"].map({r[0]: r[3] for r in rows})
    sizes = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"))
    assert sizes["target"].sum() == pytest.approx(1.5 * total) and (sizes["target"] <= 2 * sizes["size"] + 1e-6).all()
    taken = (found["size"] * found["copies"]).groupby(found["source"], dropna=False).sum()
    assert (taken - sizes["target"]).abs().max() <= 40
    assert mix_sources(table(spark, []), weights=(1,)).count() == 0


def test_phrases_are_those_of_a_plain_parser():
    draw = random.Random(4)
    for text in ["", "a", "aaaaaaa", "é" * 50, *("".join(draw.choice("abc ") for _ in range(400)) for _ in range(5))]:
        wanted, phrase = set(), ""
        for c in text:
            phrase += c
            if phrase not in wanted:
                wanted.add(phrase)
                phrase = ""
        ends = phrase_ends(text)
        assert {text[a:b] for a, b in zip([0, *ends], ends)} == wanted | ({phrase} if phrase else set())


def test_fingerprints_compare_each_text_with_the_next(spark):
    draw = random.Random(5)
    texts = [sentence(draw, ENGLISH if i % 2 else GERMAN, 150) for i in range(30)] + [None, "", "same", "same"]
    found = fingerprints(table(spark, [(i, t, None, None) for i, t in enumerate(texts)]).repartition(5)).toPandas().set_index("doc_id").sort_index()
    assert len(found) == len(texts) and found["fingerprint"][32] == found["fingerprint"][33]
    assert found["near_next"][33] == 1 and found["near_next"][31] == 1 and (found["near_edited"] >= found["near_next"])[:30].all()
    assert list(found["n_chars"]) == [len(t or "") for t in texts]


def test_languages_of_held_out_and_mixed_texts(spark):
    draw = random.Random(6)
    rows = [(i, sentence(draw, (ENGLISH, GERMAN)[i % 2], 60), ("en", "de")[i % 2], None) for i in range(60)]
    rows += [(100, None, "en", None), (101, "12 ...", "de", None), (102, sentence(draw, ENGLISH, 300) + sentence(draw, GERMAN, 150), None, None), (103, "é", None, None)]
    docs = table(spark, rows)
    found = {r["doc_id"]: r for r in identify_languages(docs, docs["doc_id"] < 40).collect()}
    assert all(found[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(60))
    assert found[100]["lang_pred"] == found[101]["lang_pred"] == "und" and found[103]["lang_pred"] in ("en", "de")
    assert found[102]["lang_pred"] == "en" and 0.2 < found[102]["languages"]["de"] < 0.5
    assert identify_languages(docs, F.lit(False)).where("lang_pred != 'und'").count() == 0


def test_quality_leans_on_the_site_only_as_far_as_it_is_known(spark):
    draw = random.Random(7)
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        text = sentence(draw, ENGLISH, 50)
        rows.append((i, text.replace(" ", "$$% ") if bad else text, "en", "bad" if bad and i % 8 else ("good", "fair", None)[i % 3]))
    rows += [(900, None, None, None), (901, "", None, "new")]
    docs, labels = table(spark, rows), spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 300)] + [(301, None)], "doc_id long, quality int")
    found = score_quality(docs, labels, docs["source"], docs["lang"]).toPandas().set_index("doc_id").sort_index()
    assert len(found) == 402 and (found["keep"].loc[300:399] == [i % 4 != 0 for i in range(300, 400)]).all()
    assert found["site_mean"][4] < found["site_mean"][1]
    kept = keep_good(docs, labels, docs["source"], docs["lang"])
    assert kept.columns == docs.columns and kept.where("doc_id < 400").count() == 300
    assert score_quality(docs, labels.limit(0), docs["source"], docs["lang"]).where("not keep").count() == 0


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(8)
    rows = []
    for i in range(660):
        words = sentence(draw, ENGLISH + " " + GERMAN, 70).split()
        for at in draw.sample(range(70), 4 * (i % 2)):
            words[at] = draw.choice(["grumblewort", "snarkfoot"])
        rows.append((i, " ".join(words), None, None))
    rows += [(900, None, None, None), (901, "", None, None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int")
    found = score_toxicity(table(spark, rows), labels, F.lit(True)).toPandas().set_index("doc_id")["score"].sort_index()
    assert ((found.loc[600:659] >= 0.5) == [i % 2 == 1 for i in range(600, 660)]).mean() > 0.9
    assert found[900] == found[901] == 0
    assert score_toxicity(table(spark, rows), labels, F.lit(False)).where("score > 0").count() == 0


def test_secrets(spark):
    key, digest = "AKIA" + "Q7" * 8, "0a1b2c3d" * 5
    assert [s[:3] for s in pattern_spans(f"ſecret=abcdef Token: \"{digest}\" {key} secret: token: abcdefgh")] == [
        (0, 14, 14 + 8 + len(digest)), (2, 22, 22 + len(digest)), (1, 24 + len(digest), 44 + len(digest)),
    ]
    draw = random.Random(9)
    codes = ["".join(draw.choice("ABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(24)) for _ in range(120)]
    long = [sentence(draw, ENGLISH, 5).replace(" ", "") for _ in codes]
    rows = [(i, f"é the words {long[i]} {long[i][::-1]} token={c} follow", None, None) for i, c in enumerate(codes[:100])]
    rows += [(i, f"é here {c} stands alone", None, None) for i, c in enumerate(codes[100:], 100)] + [(900, None, None, None), (901, "", None, None)]
    found = {r["doc_id"]: r for r in scan_secrets(table(spark, rows)).collect()}
    assert all(len(found[i]["base"]) == 1 and not found[i]["extra"] for i in range(100))
    assert sum([(s["start"], s["stop"]) for s in found[i]["extra"]] == [(7, 31)] for i in range(100, 120)) >= 18
    assert found[900]["base"] == found[901]["extra"] == []


def test_automata_prefer_their_own_format():
    draw = random.Random(10)
    tickets = Automaton(f"{draw.choice('AB')}-{draw.randrange(10**6):06d}" for _ in range(300))
    words = Automaton(sentence(draw, ENGLISH, 1) for _ in range(300))
    assert format_evidence("B-123456", [tickets], words) > 5 > 0 > format_evidence("weather", [tickets], words)


def test_pipeline_keeps_columns_between_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        if name != "mixing":
            assert 0.5 * before < docs.count() <= before


def test_what_follows_a_known_credential_is_scored_too():
    # Made-up credentials.
    key, secret = "AKIA" + "Q7" * 8, "wJa1rXUt" * 5
    text = f"see {key}/{secret} and {'x' * 20}"
    assert candidate_runs(text, pattern_spans(text)) == [(24, 65), (70, 90)]
