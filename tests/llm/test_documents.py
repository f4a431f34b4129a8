"""Corpus operators on small tables with known answers, brute force or the tokenizer library beside them."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orchard.llm import decontamination, embedding_dedup, language_id, licenses, near_dedup, page_text, personal_data, quality
from orchard.llm.token_counts import ChunkEncoder, token_counts
from orchard.llm.word_bpe import encode_decode

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa quebec romeo sierra tango".split()
# Made-up texts with characters that tokenizers treat differently.
ODD = ["", " ", "\n\n", "a", "It's 12,5 o'clock", "x" * 3000, "é" * 500, "Ünïcödé ÀÉ ß", "漢字 かな", "a  b   c \n\t d", "<|endoftext|> a<|startoftext|>b", "\x1c\x1f\x00 \u0085 z", "ΑΣ Σ", "😀‍ ok"]


def texts(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id long, text string, kept string, component int")


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "ed"]) for _ in range(n))


def changed(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    base = [prose(rng, 120) for _ in range(12)]
    rows = [changed(rng, rng.choice(base), rng.randrange(9)) for _ in range(260)] + base + base[:3] + [None, "", "  \n", "one two", "ONE two", "one"]
    sets = []
    for text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    found = near_dedup.near_duplicates(texts(spark, rows), words=4).orderBy("doc_id").collect()
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]
    assert [r["component_id"] for r in found] == group
    assert [r["kept"] for r in found] == [g == i for i, g in enumerate(group)]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_dedup.near_duplicates(texts(spark, ["a b"]).limit(0)).count() == 0


def test_shingles_of_a_huge_text_are_all_counted():
    text = " ".join(map(str, range(3_000_000)))
    own = next(near_dedup.shingle_sets(next(near_dedup.blocks(pa.array([text]))), 4))
    assert len(own) == 3_000_000 - 3
    assert (near_dedup.unpacked(near_dedup.packed(own)) == own).all()


def test_bayesian_bound_keeps_similar_pairs():
    bounds = near_dedup.least_matches(0.8, 1e-6, 10, 150)
    rng = np.random.default_rng(1)
    matches = (rng.random((20_000, 150)) < 0.8).cumsum(1)[:, 9::10]
    assert (matches >= bounds).all(1).mean() > 0.999
    assert ((rng.random((20_000, 150)) < 0.3).cumsum(1)[:, 9::10] >= bounds).all(1).mean() < 0.001


def test_quality_keeps_prose_and_rejects_noise(spark):
    rng = random.Random(5)
    good, bad = [prose(rng, 80) for _ in range(300)], [prose(rng, 80).replace(" ", "%%% ") for _ in range(100)]
    docs = texts(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 300), None) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.resample(docs, labels).where("kept").collect()}
    assert kept == set(range(300))
    assert quality.resample(docs, labels.limit(0)).where("kept").count() == 400
    assert quality.resample(docs.limit(0), labels).count() == 0


def test_quality_rejects_toxic_prose(spark):
    rng = random.Random(6)

    def insulted(text):  # Made-up insults, one word in 50.
        words = text.split()
        for at in range(0, len(words), 50):
            words[at + rng.randrange(50)] = rng.choice(["grubface", "mudbrain", "toadling"])
        return " ".join(words)

    toxic = [i % 5 == 0 for i in range(600)]
    docs = texts(spark, [insulted(prose(rng, 200)) if t else prose(rng, 200) for t in toxic])
    labels = spark.createDataFrame([(i, 1, int(toxic[i])) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.resample(docs, labels).where("kept").collect()}
    held_out = range(400, 600)
    assert [i for i in held_out if toxic[i] and i in kept] == []
    assert [i for i in held_out if not toxic[i] and i not in kept] == []


def test_kth_largest_with_ties(spark):
    rows = spark.createDataFrame([(float(i % 7), i) for i in range(500)], "v double, i long")
    expected = sorted(((-(i % 7)), i) for i in range(500))
    for k in (1, 71, 72, 250, 500):
        value, tie = quality.kth_largest(rows, "v", "i", k, bins=3, small=5)
        assert (-value, tie) == expected[k - 1]


def test_leaks_with_other_values(spark):
    item = "A farmer sells 12 kg of apples to Maria for 30 dollars and Maria gives back 12 coins to the farmer before noon"
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    rows = [f"Before it. {item} after it", item.replace("Maria", "Peter").replace("12", "45"), item.replace("Maria", "Peter", 1), item.upper(), "nothing here", None, ""]
    found = decontamination.contamination(texts(spark, rows), benchmark).orderBy("doc_id").collect()
    assert [r["item_ids"] for r in found][:3] == [[7], [7], []]
    assert not any(r["contaminated"] for r in found[4:])


def test_leaks_with_moved_words_and_equal_new_values(spark):
    short = "a clerk packs red pens into small boxes while the other clerk carries them down to storage"
    fruit = "a boy has 3 apples and 4 pears in his basket and wants to share them fairly with Maria after school today"
    benchmark = spark.createDataFrame([(1, short), (2, fruit)], "item_id long, text string")
    rows = [short.replace("boxes", "boxes often"), fruit.replace("basket", "old basket"), fruit.replace("his basket", "basket"),
            fruit.replace("Maria", "Anna Lena Smith"), fruit.replace("3", "5").replace("4", "5"), " ".join(short.split()[:9]), " ".join(fruit.split()[:12])]
    found = decontamination.contamination(texts(spark, rows), benchmark).orderBy("doc_id").collect()
    assert [r["item_ids"] for r in found] == [[1], [2], [2], [2], [2], [], []]


def test_license_notices(spark):
    rows = ["Some text\nReleased under the MIT License.\nmore", "licensed under the apache license version 2.0", "a license to sing under the stars", None, "", dict(licenses.TEMPLATES)["ISC"]]
    found = licenses.license_notices(texts(spark, rows)).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [["MIT"], ["Apache-2.0"], [], [], [], ["ISC"]]


def test_license_notice_before_many_marks(spark):
    found = licenses.license_notices(texts(spark, ["Released under the MIT License." + "-" * n for n in (100, 9000)])).collect()
    assert [r["licenses"] for r in found] == [["MIT"], ["MIT"]]


def test_telling_words_miss_no_similar_text():
    telling = set(licenses.telling_words(licenses.TEMPLATES, 0.8))
    for _, text in licenses.TEMPLATES:
        pairs = licenses._pairs(text)
        assert sum(not telling & set(p.split()) for p in pairs) < len(pairs) * 0.8 / 1.2


def test_license_plan_is_native(spark, capsys):
    licenses.license_notices(texts(spark, ["x"])).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_main_text(spark):
    page = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav><ul><li><a href=/a>Home</a></li></ul></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Ducks &amp; geese</h1><p>One  long
    line<br>of text, with words.<p>Second <b>bold</b> block of the article.</article>
    <div class="sidebar"><p>Read also this other story.</p></div><section class="comments"><p>Nice one!</p></section><footer>&copy; us"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    found = page_text.extract(pages).orderBy("page_id").collect()
    assert found[0]["text"] == "Ducks & geese\nOne long line of text, with words.\nSecond bold block of the article."
    assert [r["n_chars"] for r in found] == [len(found[0]["text"]), 0, 0]


def test_elements_of_unseen_pages():
    rng, right, count = np.random.default_rng(123), 0, 0
    for _ in range(100):
        nodes, _ = page_text.parse(page_text.composed_page(rng))
        kept = page_text.chosen(nodes, page_text.fitted().log_odds(np.array(page_text.features(nodes))).tolist())
        assert all(kept[n.parent] or not k for n, k in zip(nodes[1:], kept[1:]))
        right += sum(k == n.marked for n, k in zip(nodes[1:], kept[1:]))
        count += len(nodes) - 1
    assert right / count > 0.98


# Made-up addresses and numbers; the card number is a well-known test number.
PRIVATE = "Write to jo.doe@mail.example.com or 10.0.0.255 (not 10.0.0.256), card 4111 1111 1111 1111, call +1 (799) 555-3729. Again: (799) 555-3729"


def test_patterns():
    found = [(personal_data.KINDS[k], PRIVATE[a:b]) for a, k, b in personal_data.pattern_spans(PRIVATE)]
    assert found == [("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (799) 555-3729")]
    assert personal_data.pattern_spans("a@b@c.d 1" + "1" * 5000 + ".") == [(2, 0, 7)]


def test_field_adds_repeated_mentions_and_redaction(spark):
    rng = random.Random(8)
    rows = [f"{prose(rng, 9)} +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} {prose(rng, 5)} {rng.randrange(99)} {prose(rng, 3)}" for _ in range(300)]
    docs = texts(spark, [*rows, PRIVATE, None, ""])
    found = personal_data.personal_data(docs).withColumn("clean", personal_data.redacted(F.col("row.text"), F.col("spans"))).orderBy("doc_id").collect()
    added = [PRIVATE[s["start"] : s["end"]] for s in found[300]["spans"] if not s["pattern"]]
    assert any("555-3729" in text for text in added)
    assert "555" not in found[300]["clean"] and "<card>" in found[300]["clean"]
    assert [r["spans"] for r in found[301:]] == [[], []] and found[301]["clean"] is None


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(15, 24))
    rows = (centres[rng.integers(0, 15, 400)] + rng.normal(size=(400, 24)) * rng.choice([0.1, 0.2, 0.3], (400, 1))).astype(np.float32)
    rows[5], rows[9] = rows[4], 3 * rows[4]
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 0.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<float>")
    found = embedding_dedup.near_duplicate_vectors(table).orderBy("vec_id").collect()
    assert [r["n_links"] for r in found] == [*links, *[0] * len(odd)]
    assert all(r["kept"] for r in found[400:])


@pytest.mark.parametrize("chunk,overlap", [(1 << 16, 1 << 9), (30, 3)])
def test_token_counts_equal_the_library(chunk, overlap):
    with open(file("byte_bpe_50k.json"), encoding="utf-8") as source:
        definition = source.read()
    library, encoder, rng = Tokenizer.from_str(definition), ChunkEncoder(definition, chunk, overlap), random.Random(2)
    huge = ["".join(rng.choice(kind) for _ in range(150_000)) for kind in ("漢字仮名", "漢字。a ", "x' ", "word s.")] if chunk > 1000 else []
    mixed = ["".join(rng.choice(["a", "b", " ", "'s", "T", "1", ".", "\n\t", "é", "漢", "  ", "<|endoftext|>", "|e"]) for _ in range(rng.randrange(200))) for _ in range(1000)]
    for text in [*ODD, *huge, *mixed]:
        assert encoder.count(text) == len(library.encode(text, add_special_tokens=False))


def test_token_count_columns(spark):
    found = token_counts(texts(spark, [None, "", "héllo", "a " * 2000]), file("byte_bpe_50k.json")).orderBy("doc_id").collect()
    assert [r["n_bytes"] for r in found] == [0, 0, 6, 4000]
    assert [r["over_limit"] for r in found] == [False, False, False, True]


def test_bpe_equals_the_library(spark):
    library, rng = Tokenizer.from_file(file("word_bpe_49k.json")), random.Random(3)
    rows = [*ODD, *("".join(rng.choice("abcdeinrst  'É1,.!ß漢Σ") for _ in range(rng.randrange(120))) for _ in range(400)), None]
    found = encode_decode(texts(spark, rows), file("word_bpe_49k.json")).orderBy("doc_id").collect()
    for text, row in zip(rows, found):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": "ka lo mi tu".split(), "bb": "sch ung ein ver".split(), "cc": "tion eaux oi é".split()}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(40)), k) for i, k in enumerate(rng.choices(list(parts), k=600))]
    rows += [(900, None, "aa"), (901, "", None), (902, "12 34!", "bb"), (903, rows[0][1] * 50, None)]
    found = {r["doc_id"]: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert sum(found[i]["lang_pred"] == k for i, _, k in rows[:600] if found[i]["held_out"]) >= 0.97 * sum(found[i]["held_out"] for i in range(600))
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", rows[0][2]]
    assert all(0 <= r["score"] <= 1 for r in found.values())
