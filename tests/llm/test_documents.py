"""Operators on documents, each against a brute-force version or an exact round trip.

All texts, addresses and numbers here are made up for the tests.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import contamination, language, near_duplicates, packing, personal_data, quality, sharding, token_files, toxicity
from panelcast.llm.encoding import Encoder, tokenizer_file
from panelcast.llm.packing import Capacity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def made_up_words(seed, count, syllables="ba be bi do du fa go hi ka lo mi no pa ra su ti".split()):
    choose = random.Random(seed)
    return ["".join(choose.choices(syllables, k=choose.randint(1, 4))) for _ in range(count)]


def documents(spark, texts):
    rows = [(i, t, None, "web", None if t is None else len(t)) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(None, "row without a key"), (90, None), (91, ""), (92, " \n\t "), (93, "one"), (93, "one"), (94, "é ü  two\n\n three's <|endoftext|>"),
       (95, " ".join(made_up_words(5, 30_000)))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_same_ids_as_whole_texts(name):
    plain, fast = Tokenizer.from_file(tokenizer_file(name)), Encoder(tokenizer_file(name), capacity=50)
    choose = random.Random(1)
    texts = [t for _, t in ODD[:-1]] + ["".join(choose.choices("ab'st .,\n\t  é!1", k=40)) for _ in range(300)]
    for text, ids in zip(texts, fast.encode(texts)):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, tmp_path):
    docs = documents(spark, [(7, "b c"), (3, "a"), *ODD])
    manifest = token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json"))
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    start, want = 0, []
    for doc, text in sorted([(7, "b c"), (3, "a"), *ODD], key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    rows = token_files.token_index(manifest, str(tmp_path / "ids")).orderBy("start").collect()
    assert [tuple(r) for r in rows] == want


def test_packing_keeps_every_token_and_every_limit(spark):
    docs = documents(spark, [(i, " ".join(made_up_words(i, 20 * (i % 9 + 1)))) for i in range(60)] + ODD)
    capacity = Capacity(tokens=128, documents=3)
    rows = packing.pack_documents(docs, capacity=capacity).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 128 and len(sequence) <= 3
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
    assert rows.loc[rows["piece"] > 0, "length"].eq(128).all()
    assert packing.pack_documents(documents(spark, [])).isEmpty()


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit(np.array([70, 60, 40, 30]), Capacity(tokens=100))
    assert bins.tolist() == [0, 1, 1, 0] and offsets.tolist() == [0, 0, 60, 70]


def groups_by_brute_force(texts, words=5):
    sets = {}
    for doc, text in texts:
        own = (text or "").lower().split()
        sets[doc] = {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicate_groups_match_brute_force(spark):
    texts = []
    for group in range(12):
        own = made_up_words(group, 60)
        for copy in range(6):
            changed = list(own)
            for place in random.Random(copy).sample(range(60), copy % 4):
                changed[place] = f"x{copy}"
            texts.append((len(texts), " ".join(changed[: 60 - copy])))
    texts += [(200, None), (201, ""), (202, "same few"), (203, "Same  few")]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups_by_brute_force(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_long_lists_are_compared_in_groups_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1000)
    # One list of 40 blocks, half of them strays, and 100 short lists.
    members = spark.range(4100).selectExpr(
        "if(id < 4000, -1, id) list", "id doc", "10L n", "id component", "id % 2 = 0 or id >= 4000 stray")
    rows = near_duplicates._block_pairs(members, spark.range(4100).selectExpr("id doc", "cast('' as binary) hashes"))
    pairs = rows.where("list = -1").groupBy("group").agg(F.countDistinct("i", "j").alias("pairs"), F.count("*").alias("rows")).collect()
    assert len(pairs) == 40 * 20 and {r["pairs"] for r in pairs} == {1}
    assert max(r["rows"] for r in pairs) < 400
    met = rows.where("asks").select("list", "i", "j", "doc").join(rows.where("not asks").select("list", "i", "j"), ["list", "i", "j"])
    assert met.count() == 2000 * 4000 + 100


def test_near_duplicates_of_odd_rows(spark):
    rows = near_duplicates.near_duplicates(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD) and {r["component_id"] for r in rows} == {None, 90, 91, 92, 93, 94, 95}
    assert near_duplicates.near_duplicates(documents(spark, [])).isEmpty()


def test_benchmark_passages_are_found_and_clean_documents_left_alone(spark):
    items = [(i, " ".join(made_up_words(1000 + i, 15 + 5 * i))) for i in range(10)]
    changed = items[4][1].split()
    changed[7] = "another"
    texts = [(i, " ".join(made_up_words(i, 200))) for i in range(40)] + ODD
    texts += [(300 + i, " ".join([*made_up_words(i + 50, 90), *text.upper().split(), *made_up_words(i + 80, 90)])) for i, text in items]
    texts.append((400, " ".join([*made_up_words(77, 40), *changed])))
    benchmark = spark.createDataFrame([*items, (50, None), (51, "")], "item_id long, text string")
    found = contamination.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {*((300 + i, i) for i in range(10)), (400, 4)}
    assert contamination.contaminated(documents(spark, texts), benchmark.where("false")).isEmpty()


def test_benchmark_items_that_many_documents_quote_are_found(spark):
    items = [(i, " ".join(made_up_words(2000 + i, 40))) for i in range(2)]
    changed = " ".join([*items[1][1].split()[:-1], "altered"])
    texts = [(i, " ".join(made_up_words(i, 60))) for i in range(60)]
    # Most copies of the second item end in another word, which leaves its own last word rare.
    texts += [(100 + i, " ".join([*made_up_words(i + 500, 20), items[0][1]])) for i in range(40)]
    texts += [(200 + i, " ".join([*made_up_words(i + 600, 20), changed if i else items[1][1]])) for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for kept, item_ids in ((texts, (0, 1)), (texts[:100], (0,))):
        found = contamination.contaminated(documents(spark, kept), benchmark.where(F.col("item_id").isin(*item_ids))).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(100 + 100 * i + n, i) for i in item_ids for n in range(40)}


def test_long_benchmark_items_are_found_whole_and_in_part(spark):
    items = [(i, " ".join(made_up_words(3000 + i, 300 + 70 * i))) for i in range(12)]
    texts = [(i, " ".join(made_up_words(i, 200))) for i in range(40)]
    texts += [(100 + i, " ".join([*made_up_words(i + 50, 45), text])) for i, text in items]
    texts += [(200 + i, " ".join([*made_up_words(i + 80, 45), *text.split()[110 + i:205 + i]])) for i, text in items]
    found = contamination.contaminated(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(n + i, i) for n in (100, 200) for i in range(12)]


def test_benchmark_items_at_block_limits_of_a_long_text_are_found(spark):
    items = [(i, " ".join(made_up_words(4000 + i, 40))) for i in range(13)]
    block = contamination.BLOCK_STEPS * contamination.STEP
    words = made_up_words(9, 2 * block + 5000)
    for i, text in items[:12]:
        # Six items stand around each of the two limits, and the last item stands nowhere.
        at = (1 + i % 2) * block + 90 * (i // 2 - 3) + 7 * i
        words[at:at + 40] = text.split()
    docs = documents(spark, [(1, " ".join(words)), *((10 + i, " ".join(made_up_words(i, 60))) for i in range(40))])
    found = contamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, i) for i in range(12)]
    assert all(r["overlap"] == 1 for r in found)


def test_longest_common_subsequence():
    assert contamination.in_order(np.array([1, 2, 3, 4]), np.array([2, 9, 4, 1, 3])) == 2
    assert contamination.in_order(np.array([5, 5, 6]), np.array([5, 6, 5])) == 2


def test_personal_data_spans_and_masks(spark):
    text = "mail a.b@x.org, +1 (555) 010-9999, 10.0.0.256 and 10.0.0.25; card 4111 1111 1111 1111, not 4111 1111 1111 1112"
    kinds = [(s.kind, text[s.start:s.end]) for s in personal_data.find_spans(text)]
    assert kinds == [("email", "a.b@x.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert [s.kind for s in personal_data.find_spans("IBAN GB82 WEST 1234 5698 7654 32.")] == ["iban"]
    assert [s[:3] for s in personal_data.find_spans("a@b.c+d@e.f")] == [("email", 0, 5), ("email", 5, 11)]
    assert personal_data.find_spans("1" * 200_000) == personal_data.find_spans("a" * 200_000) == []
    clash = documents(spark, [(1, text), *ODD]).withColumn("spans", F.lit("older"))
    rows = {r["doc_id"]: r["masked_text"] for r in personal_data.personal_data(clash).collect()}
    assert rows[1].startswith("mail [EMAIL], [PHONE], 10.0.0.256 and [IP]; card [CARD]") and rows[90] is None


def test_hilbert_curve_visits_neighbouring_cells(spark):
    cells = spark.range(16 * 16 * 16).selectExpr("id % 16 a", "id div 16 % 16 b", "id div 256 c")
    path = np.array(sharding.hilbert_index(cells, ["a", "b", "c"]).orderBy("curve").select("curve", "a", "b", "c").collect())
    assert path[:, 0].tolist() == list(range(4096))
    assert (np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_shards_have_equal_row_counts(spark):
    rows = sharding.hilbert_shards(documents(spark, ODD), ["source", "n_chars", "lang"], "doc_id", 3).toPandas()
    assert sorted(rows.groupby("shard").size()) == [2, 3, 3]
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert sharding.hilbert_shards(documents(spark, []), ["source"], "doc_id", 3).isEmpty()


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": "ka ko ti tu".split(), "bb": "sch ein ung ge".split(), "cc": "eau les que oi".split()}
    rows = [(i, " ".join(made_up_words(i, 25, sounds[name])), name) for i, name in enumerate([*sounds] * 30)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(labelled.where("doc_id < 60"))
    found = language.identify_languages(labelled.where("doc_id >= 60"), model)
    assert found.where("lang <> lang_pred or lang_score not between 0 and 1").isEmpty()
    assert {r["doc_id"] for r in language.identify_languages(documents(spark, ODD), model).where("lang_pred = 'und'").collect()} == {90, 91, 92}
    nothing = language.fit_languages(labelled.where("false"))
    assert language.identify_languages(documents(spark, ODD), nothing).where("lang_pred <> 'und'").isEmpty()


def test_quality_of_held_out_texts(spark):
    texts = [(i, " ".join(made_up_words(i, 60) if i % 2 else [f"{w}$$$" for w in made_up_words(i, 60)])) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (101, None)], "doc_id long, quality int")
    model = quality.fit_quality(documents(spark, texts), labels)
    scored = quality.score_quality(documents(spark, texts + ODD), model).collect()
    assert all((r["score"] >= 0.7) == bool(r["doc_id"] % 2) for r in scored if r["doc_id"] is not None and 100 <= r["doc_id"] < 200)
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == len(texts) + len(ODD)
    assert quality.fit_trees(np.zeros((0, 3)), np.zeros(0)).score(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def test_toxicity_learns_insults_and_names_patterns(spark):
    # "zzgrump" stands for an insult; texts that deny it carry no label.
    def text(i):
        clause = {0: "you zzgrump", 1: "nothing here", 2: "you are not a zzgrump", 3: "all fine"}[i % 4]
        return " ".join(made_up_words(i, 20)) + f". {clause}. " + " ".join(made_up_words(i + 999, 20))

    texts = [(i, text(i)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300) if i % 4 != 2], "doc_id long, toxic int")
    grammar = toxicity.fit_grammar(documents(spark, texts), labels)
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(documents(spark, texts + ODD), grammar).collect()}
    assert all((scored[i]["score"] >= 0.5) for i in range(300, 400, 4)) and all(scored[i]["score"] < 0.5 for i in range(301, 400, 4))
    assert scored[302]["patterns"] == ["negated"] and scored[300]["patterns"] == ["insult_target"] and scored[90]["patterns"] == []


def test_negation_and_reports_cover_only_what_closely_follows():
    # "zzgrump" stands for an insult.
    lexicon = np.array([toxicity.words_of.word_hash("zzgrump")], np.uint64)
    grammar = toxicity.Grammar(lexicon, np.array([0.9]), np.zeros(len(toxicity.PATTERNS)), 0.0)
    cases = {
        "You zzgrump": "insult_target", "you zzgrump do not belong here": "insult_target", "no you zzgrump": "insult_target",
        "zzgrump": "insult", "you are not a zzgrump": "negated", "he said you zzgrump": "reported", "not here, zzgrump": "insult",
        "he said that we all went there and zzgrump": "insult_target", "nothing": None, "": None, "I kill them": "threat_target",
        "I never kill": "negated", "not a zzgrump but a zzgrump": "insult", "not a thing but a zzgrump": "insult",
    }
    evidence = grammar.evidence(pa.array([*cases, None]))
    got = [toxicity.PATTERNS[row.argmax()] if row.any() else None for row in evidence]
    assert got == [*cases.values(), None]


def test_statistics_of_empty_texts():
    assert not quality.text_statistics(pa.array([None, ""], pa.string())).any()


def test_addresses_with_very_long_parts():
    # An IP address made up for the test, with thousands of leading zeros.
    text = "0" * 5000 + "1.2.3.4 and " + "9" * 5000 + ".1.1.1"
    assert [(s.kind, s.start, s.end) for s in personal_data.find_spans(text) if s.kind == "ip"] == [("ip", 0, 5007)]


def test_pieces_keep_a_column_named_group(spark):
    pieces = spark.range(10).selectExpr("id doc_id", "0 piece", "100L length", "'kept' as `group`", "1 as offset")
    rows = packing.packed(pieces).collect()
    assert {r["group"] for r in rows} == {"kept"} and len({r["sequence_id"] for r in rows}) == 1


def test_shards_tell_values_with_a_long_common_beginning_apart(spark):
    rows = spark.range(800).selectExpr("id", "concat('very_long_common_name_', id % 4) source")
    shards = sharding.hilbert_shards(rows, ["source"], "id", 4).groupBy("shard").agg(F.countDistinct("source").alias("n")).collect()
    assert {r["n"] for r in shards} == {1}


def test_no_documents(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert language.identify_languages(none, language.fit_languages(none)).isEmpty()
    assert quality.score_quality(none, quality.fit_quality(none, labels)).isEmpty()
    assert toxicity.score_toxicity(none, toxicity.fit_grammar(none, labels)).isEmpty()
    assert personal_data.personal_data(none).isEmpty()
