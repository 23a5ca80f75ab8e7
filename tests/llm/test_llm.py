"""Corpus operators against brute force, exact round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from flowsieve.llm import (
    components,
    decontamination,
    language_id,
    license_scan,
    mixing,
    ordering,
    range_coder,
    simhash,
    token_counts,
    token_files,
    toxicity,
    winnowing,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_SIGNS = ["  ", "\n", "\t", "a", "the", "THE", ".", "'s", "1", "é", "É", "日本", "▁", "\r", "\0", " ", "😀", "<s>",
             "<|endoftext|>", "́"]


def odd_texts(n: int, seed: int = 1) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice(ODD_SIGNS) for _ in range(pick.randint(0, 40))) for _ in range(n)]


def sentence(pick: random.Random, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, long, repeated and equal-key rows, and columns named like the operators' own."""
    pick = random.Random(5)
    long = sentence(pick, 30_000)
    rows = [(1, None, "en", "a", 0), (2, "", None, None, 0), (3, " \n\t ", "en", "a", 3), (4, long, "en", "a", None),
            (5, "one two three", "fr", "b", 13), (5, "one two three", "fr", "b", 13), (6, "one two three", "fr", "b", 13),
            (7, "日本語のテキスト", None, "b", 8), (None, "no key here at all", "en", "c", 18)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumns({name: F.lit("mine") for name in (
        "n_tokens", "simhash", "toxicity", "language", "size", "copy", "shard", "target", "taken", "line", "template",
        "start", "range", "item_id", "edits", "kept", "edited", "component_id")})


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    texts = odd_texts(2000) + ["", "a" * 3000, " " * 77 + "b", "===" * 300, "the" * 500]
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert token_counts.count_text_tokens(texts, PIECES) == [len(ids) for ids in model.encode(texts)]


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(0)
    for n in (1, 2, 2047, 2048, 2049, 9000):
        for top in (1, 3, 50_000):
            ids = (rng.zipf(1.3, n) % top).astype(np.uint32)
            assert (range_coder.decode_ids(range_coder.encode_ids(ids)) == ids).all()
    packed = bytearray(range_coder.encode_ids(ids))
    packed[-40] ^= 255
    with pytest.raises(range_coder.DamagedBlock):
        range_coder.decode_ids(bytes(packed))


def test_token_files_hold_the_librarys_ids(spark):
    from tokenizers import Tokenizer

    texts = odd_texts(600, 2)
    docs = spark.createDataFrame([(3 * i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    rows = token_files.token_output(docs.repartition(5), WORDS).orderBy("doc_id").collect()
    expected = [np.array(e.ids + [2], "<u4")
                for e in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_word_ids_are_the_librarys():
    from tokenizers import Tokenizer

    # Made-up texts with words that the tokenizer parts in unusual ways.
    texts = ["don't it's ''' <|endoftext|> (foo) a\u0301b \u212aelvin \u0130x Straße. ÷x× 12ab #$%^ \x1c a\x85b", "", None,
             "É!É¿ ª º µm ß ___ a_b `x` ~ foo?! ?!foo", "foo, foo. FOO"]
    tokenizer = Tokenizer.from_file(WORDS)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    words = token_files.WordIds(WORDS)
    for _ in range(2):
        ids, sizes = words.encode(texts)
        assert sizes.tolist() == [len(own) for own in expected]
        assert ids.tolist() == [i for own in expected for i in own]


def test_running_total_and_ranges(spark):
    pick = random.Random(3)
    keys = sorted(pick.sample(range(-10**6, 10**6), 500))
    rows = spark.createDataFrame([(k, i % 7) for i, k in enumerate(keys)], "k long, v long").repartition(7)
    ranges = ordering.key_ranges(rows, "k", 40)
    assert len(ranges.bounds) > 5 and set(ranges.bounds) <= set(keys)
    got = [r.t for r in ordering.running_total(rows, "k", "v", "t", ranges).orderBy("k").collect()]
    assert got == [sum(j % 7 for j in range(i)) for i in range(500)]


def test_winnowing_keeps_rightmost_minima(spark, monkeypatch):
    pick = random.Random(3)
    texts = [" ".join(pick.choice("abc") for _ in range(pick.randint(0, 60))) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    grams = "transform(sequence(0, greatest(size(w) - 4, 0)), k -> xxhash64(get(w,k), get(w,k+1), get(w,k+2), get(w,k+3)))"
    for row in docs.selectExpr("i", "t", "split(t, ' ') w").select("i", "t", F.expr(grams).alias("h"),
                                                                  winnowing.fingerprint(F.col("t")).alias("kept")).collect():
        hashes = row.h if row.t else []
        windows = [range(a, min(a + 8, len(hashes))) for a in range(max(1, len(hashes) - 7)) if hashes]
        expected = {min(w, key=lambda k: ((hashes[k] % 2**64) >> 33, -k)) for w in windows}
        assert [k.position for k in row.kept] == sorted(expected)
        assert all(k.hash == hashes[k.position] for k in row.kept)


def test_edited_texts_take_from_the_successor(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "ROWS_PER_RANGE", 9)
    texts = odd_texts(100, 4)
    docs = spark.createDataFrame([(7 * i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    rows = winnowing.compare_fingerprints(docs).orderBy("doc_id").collect()
    for i, row in enumerate(rows):
        own, after, half = texts[i], texts[(i + 1) % 100], len(texts[i]) // 2
        assert row.edited == own[:len(own) - half] + after[:half]
        assert row.next_kept == rows[(i + 1) % 100].kept


def test_golay_keys_meet_within_four_bits():
    rng = np.random.default_rng(1)
    own = rng.integers(0, 2**64, 400, dtype=np.uint64)
    near = own.copy()
    for i in range(len(near)):
        for bit in rng.choice(64, i % 5, replace=False):
            near[i] ^= np.uint64(1 << int(bit))
    keys = [{}, {}]
    for found, values in zip(keys, (own, near)):
        for at, key in zip(*simhash.golay_keys(values)):
            found.setdefault(int(at), set()).add(int(key))
    assert all(keys[0][i] & keys[1][i] for i in range(400))


def test_simhash_definition():
    text = "The cat\tSAT on the the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_simhash(text) == expected
    assert simhash.text_simhash("a b") == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.text_simhash(None) == simhash.text_simhash(" \n") == 0


def test_fingerprint_links_lose_no_connection(spark, monkeypatch):
    """A cloud of close fingerprints, cut into small blocks, gives the components of all pairs."""
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(2)
    values = {int(x) for x in rng.integers(0, 2**63, 40)}
    centre = 0x1234567890ABCDEF
    for _ in range(150):
        values.add(centre ^ sum(1 << int(b) for b in rng.choice(40, rng.integers(0, 6), replace=False)))
    values = np.array(sorted(values), np.int64)
    links = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in values], "v long"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    expected = {int(v): int(v) for v in values}
    changed = True
    while changed:
        changed = False
        for v in values:
            near = values[np.bitwise_count((values ^ v).view(np.uint64)) <= 4]
            least = min(expected[int(n)] for n in near)
            changed |= any(expected[int(n)] != least for n in near)
            expected.update((int(n), least) for n in near)
    assert {int(v): found.get(int(v), int(v)) for v in values} == expected


def test_links_and_components_gather_no_table_in_the_driver(spark):
    """Tables that are small enough for a broadcast still add up to more than a driver holds."""
    links = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    for table in (simhash.fingerprint_links(links.select("a")), components._star(links)):
        table.collect()
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_dropping_near_duplicates_gathers_no_table_in_the_driver(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, "one text"), (3, "another")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1300)] + [(5, 5), (None, 3)]
    found = {r.node: r.component
             for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(1000, 1300)}, 7: 7}


def test_license_notices(spark):
    pick = random.Random(8)
    texts = [sentence(pick, 500) + "\nlicensed under the APACHE License,\nversion 2.0. " + sentence(pick, 300),
             sentence(pick, 400), "Released under the MIT License.", "Released under the MIT"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    rows = license_scan.license_notices(docs).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(0, "Apache-2.0"), (2, "MIT")]
    with pytest.raises(ValueError):
        license_scan.NoticeFinder([("X", "too short")])


def test_license_notices_that_differ_in_a_word_and_tags():
    finder = license_scan.NoticeFinder(license_scan.NOTICES)
    for name, notice in license_scan.NOTICES:
        assert [found for found, _, _ in finder.find(f"Some words before. {notice} and some after")] == [name]
    both = " ".join(license_scan.GNU_NOTICE.format("program", f"{kind}General Public License") for kind in ("", "Lesser "))
    assert [name for name, _, _ in finder.find(both)] == ["GPL", "LGPL"]
    assert finder.find("a b\n# SPDX-License-Identifier: MIT\nimport os") == [("MIT", 1.0, 2)]
    tag = "SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR Apache-2.0. Or not."
    assert [name for name, _, _ in finder.find(tag)] == ["Apache-2.0", "GPL-2.0-only"]


def test_edit_distance_against_the_full_table():
    pick = random.Random(1)
    for _ in range(300):
        item = "".join(pick.choice("abc") for _ in range(pick.randint(1, 12)))
        text = "".join(pick.choice("abc") for _ in range(pick.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item):
            below = [i + 1]
            for j, y in enumerate(text):
                below.append(min(row[j] + (x != y), row[j + 1] + 1, below[j] + 1))
            row = below
        assert decontamination.edit_distance_within(item, text) == min(row)


def test_quoted_passages_with_edits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_CHARS", 500)
    pick = random.Random(9)
    items = [(i, sentence(pick, 40)) for i in range(8)] + [(8, None), (9, " ")]
    edited = items[3][1].replace(items[3][1][50:54], "XXXX", 1)
    texts = [sentence(pick, 200) + " " + items[2][1].upper() + " " + sentence(pick, 50), edited, sentence(pick, 300), None]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.contaminated_passages(docs, table).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 2), (1, 3)]
    assert [r.doc_id for r in decontamination.without_contamination(docs, table).orderBy("doc_id").collect()] == [2, 3]


def test_language_held_out():
    pick = random.Random(2)
    syllables = {"aa": ["tha", "ing", "ou"], "bb": ["sch", "ung", "ei"]}

    def text(language):
        return " ".join("".join(pick.choices(syllables[language], k=3)) for _ in range(30))

    net = language_id.fit_language_net([(text(lang), lang) for lang in ("aa", "bb") for _ in range(40)])
    tables = net.pair_tables()
    unseen = [(text(lang), lang) for lang in ("aa", "bb") for _ in range(20)]
    assert [p for p, _ in net.predict([t for t, _ in unseen], tables)] == [lang for _, lang in unseen]
    assert list(net.predict([None, "", "12 .."], tables)) == [("und", 0.0)] * 3
    # Looking up pairs of bytes gives what the filters give byte by byte.
    windows, _ = language_id.byte_windows([unseen[0][0]])
    strongest = np.concatenate([
        sum(own[j][windows[:, j:language_id.WINDOW - w + 1 + j]] for j in range(w)).max(axis=1)
        for own, w in zip(net.filters, language_id.WIDTHS)], axis=1)
    scores = np.maximum(strongest, 0) @ net.weights + net.offsets
    assert np.allclose(net.windows(windows, tables), np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True), atol=1e-4)


def test_toxicity_knows_unseen_inflections():
    """Made-up insults share a stem; those of the held-out texts have endings never seen in training."""
    pick = random.Random(6)

    def text(insult):
        words = ["".join(pick.choices("abdeilmnorst", k=5)) for _ in range(pick.randint(20, 400))]
        if insult:
            words.insert(pick.randrange(len(words)), insult)
        return " ".join(words)

    ends = [a + b for a in "aeiou" for b in "klmnprst"]
    train = [(text("zorgwug" + end), 1) for end in ends[:30] * 12] + [(text(""), 0) for _ in range(1600)]
    model = toxicity.fit_toxicity(train)
    assert np.mean(np.array(model.score([text("zorgwug" + end) for end in ends[30:]])) > 0.5) > 0.8
    assert np.mean(np.array(model.score([text("") for _ in range(50)])) > 0.5) < 0.1
    assert all(s < 0.5 for s in toxicity.fit_toxicity([("only clean", 0)]).score(["x", None, ""]))


def test_shard_quotas_deal_every_block_once():
    counts = np.array([50, 3, 0, 17])
    dealt = np.zeros((4, 50), int)
    for shard in range(7):
        for kind, (first, n) in enumerate(zip(*mixing.shard_quotas(counts, 7, shard))):
            dealt[kind, first:first + n] += 1
    assert all((dealt[k, :n] == 1).all() and not dealt[k, n:].any() for k, n in enumerate(counts))


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 500)
    sizes = {"a": 100, "b": 2000, "c": 300, None: 50}
    rows = [(i, s, 5 + i % 9) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    plan = mixing.mixed_rows(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    got = {r.source: r for r in plan.groupBy("source", "source_size", "target").agg(
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")).collect()}
    total = sum(r.source_size for r in got.values())
    # Filling by weight until all is shared, as the targets are defined.
    targets, left, free = {}, 1.5 * total, {"a": 5, "b": 2, "c": 1, None: 5}
    while full := [s for s, w in free.items() if left * w / sum(free.values()) > 2 * got[s].source_size]:
        for s in full:
            targets[s] = 2 * got[s].source_size
        left, free = 1.5 * total - sum(targets.values()), {s: w for s, w in free.items() if s not in full}
    targets |= {s: left * w / sum(free.values()) for s, w in free.items()}
    for source, row in got.items():
        assert row.target == pytest.approx(targets[source])
        assert abs(row.taken - row.target) <= 14
    assert plan.where("taken and shard is null").count() == 0


def test_token_files_keep_the_order_of_the_mix(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "ab"[i % 2], 6) for i in range(60)], SCHEMA)
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{tmp_path}/mix")
    mix = spark.read.parquet(f"{tmp_path}/mix")
    written = [r.doc_id for r in corpus_pipeline.write_tokens(spark, mix, "").orderBy("start").collect()]
    assert written == [r.doc_id for r in mix.orderBy(corpus_pipeline.PLACE).collect()] != sorted(written)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    pick = random.Random(13)
    one, two, three, four = (sentence(pick, 80) for _ in range(4))
    rows = [(None, one), (None, two), (None, two), (3, three), (3, three), (3, four), (None, four), (2, three)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(one, None), (two, None), (three, 2), (four, 3)])


def test_pipeline_stages(spark, tmp_path):
    """A toxic word, copies, a benchmark passage: each stage removes its own and keeps the rest."""
    pick = random.Random(11)
    clean = [sentence(pick, 80) for _ in range(400)]
    item = sentence(pick, 40)
    texts = clean + [t + " zorgwug" for t in (sentence(pick, 80) for _ in range(150))]
    texts += [clean[0], clean[1] + " ", sentence(pick, 60) + " " + item]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(400 <= i < 550)) for i in range(550)], "doc_id long, toxic int")
    for name, table in (("documents", docs), ("labels", labels),
                        ("benchmark", spark.createDataFrame([(1, item)], "item_id long, text string"))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        seen.append({r.doc_id for r in kept.select("doc_id").collect()})
    assert len(seen[0] & set(range(400, 550))) < 15 and len(seen[0] & set(range(400))) > 390
    assert seen[0] - seen[1] == {550, 551} & seen[0]
    assert seen[1] - seen[2] == {552}
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_odd_rows_in_every_stage(spark, odd_docs, tmp_path):
    """Null, repeated and empty rows, an empty table, and columns named like the stages' own pass all stages."""
    docs = odd_docs.withColumn("place", F.lit("mine"))
    spark.createDataFrame([(1, 0), (None, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None), (2, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for number, (rows, n) in enumerate(((docs, 5), (docs.limit(0), 0))):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, str(tmp_path))
            rows.write.parquet(f"{tmp_path}/{number}-{name}")
            rows = spark.read.parquet(f"{tmp_path}/{number}-{name}")
            assert set(docs.columns) <= set(rows.columns) and (name == "mixing" or rows.where("place = 'mine'").count() >= n)
        written = corpus_pipeline.write_tokens(spark, rows, "")
        assert written.count() == rows.count() and (n == 0) == (rows.count() == 0)


def test_equal_texts_have_equal_fingerprints(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b c d e f", None, None, 1), (2, "a b c d e f", None, None, 1),
                                  (3, None, None, None, 1)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    one, two, three = winnowing.document_fingerprints(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert one.fingerprint == two.fingerprint != three.fingerprint and one.near_next == 1.0
    assert three.edited_sha256 == hashlib.sha256(b"").hexdigest() and three.n_chars == 0
