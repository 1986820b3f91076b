"""Corpus operators against brute force, exact round trips and planted cases."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from corpus import documents, odd_texts, words
from jobtrail.llm import licenses, quotations
from jobtrail.llm.components import connected_components
from jobtrail.llm.decontamination import find_leaks, rare_seeds, without_leaks
from jobtrail.llm.identifiers import identifier_report, known_spans, without_identifiers
from jobtrail.llm.language import LETTERS, predicted_languages, with_known_language
from jobtrail.llm.near_duplicates import near_duplicates, without_near_duplicates
from jobtrail.llm.nearest import nearest_vectors
from jobtrail.llm.packing import FEATURES, hilbert_keys, packed_pieces, trigram_counts
from jobtrail.llm.repeats import repeat_report
from jobtrail.llm.token_files import token_files
from jobtrail.llm.tokens import Encoder, PackedIds, default_tokenizer, pack


def direct_ids(text: str | None) -> np.ndarray:
    from tokenizers import Tokenizer

    return np.array(Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [1], "<u4")


def test_trigrams_are_counted_within_each_text():
    texts = ["abcabc", None, "", "ab", "süß süß", "a\0bcd"]
    counts = trigram_counts(texts)
    assert counts.shape == (len(texts), FEATURES)
    for text, row in zip(texts, counts):
        data = (text or "").encode()
        grams = [data[k : k + 3] for k in range(len(data) - 2) if 0 not in data[k : k + 3]]
        slots = [(int.from_bytes(g, "little") * 0x9E3779B1 % 2**32) >> 22 for g in grams]
        assert {k: int(row[k]) for k in row.nonzero()[0]} == {k: slots.count(k) for k in slots}


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 9001)
    packed = PackedIds(pack(ids, bits))
    assert (packed.read() == ids).all()
    assert (packed.read(4090, 4200) == ids[4090:4200]).all()
    assert len(PackedIds(pack(ids[:0], bits)).read()) == 0


def test_case_and_full_stops_make_no_new_words():
    with open(default_tokenizer(), "rb") as f:
        encoder = Encoder(f.read())
    tokenizer = encoder.tokenizer
    texts = ["river, stone. ", "Stone River. RIVER, stone", "I'S Don't. a.b C.. É. J\u030c 12. straße STRASSE ẞ İ. \u3000x"]
    found = [encoder.encode(texts[0])]
    encoder.tokenizer = None  # only known words from here on
    found.append(encoder.encode(texts[1]))
    encoder.tokenizer = tokenizer
    found.append(encoder.encode(texts[2]))
    assert [x.tolist() for x in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_hold_the_tokenizers_ids(spark):
    texts = [*odd_texts(), " ".join(words(1, 300)), "tabs\tand\x0bother space's"]
    rows = token_files(documents(spark, texts)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = direct_ids(text)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pieces_fill_sequences_and_hold_every_id_once(spark):
    texts = [*odd_texts(), *(" ".join(words(k, 150)) for k in range(20))]
    rows = packed_pieces(documents(spark, texts), length=64).collect()
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in rows)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    for k, text in enumerate(texts):
        ids, at = direct_ids(text), 0
        for r in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start):
            assert r.start == at and r.offset + r.length <= 64
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(hilbert_keys(points, 3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_languages_of_held_out_documents(spark):
    texts = [" ".join(words(k, 60, "bdgklm" if k % 2 else "fprstv")) for k in range(80)] + odd_texts()
    langs = ["ba" if k % 2 else "fa" for k in range(80)] + [None] * len(odd_texts())
    docs = documents(spark, texts, langs=langs)
    rows = {r.doc_id: r for r in predicted_languages(docs).collect()}
    held = [k for k in range(80) if zlib.crc32(str(k).encode()) % 3 == 1]
    assert held and all(rows[k].held_out and rows[k].lang_pred == langs[k] for k in held)
    assert [rows[80 + k].lang_pred for k in range(4)] == ["und"] * 4
    kept = with_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 4


def test_numerals_are_no_letters_and_words_keep_their_signs(spark):
    assert LETTERS.findall("\u0939\u093f\u0928\u094d\u0926\u0940 caf\u0065\u0301") == ["\u0939\u093f\u0928\u094d\u0926\u0940", "caf\u0065\u0301"]
    texts = ["10 \u00b2 \u00bd \u2460 \u2167", *(" ".join(words(k, 30)) for k in range(9))]
    rows = predicted_languages(documents(spark, texts, langs=[None] + ["aa"] * 9)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und"] + ["aa"] * 9 and rows[0].score == 0


def test_only_texts_without_letters_go_if_no_language_is_labelled(spark):
    texts = ["some words", "mots français", *odd_texts()]
    kept = with_known_language(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, *range(6, len(texts))]


def test_known_spans_take_the_leftmost_matches_and_check_them():
    text = "a.b@c.de@f.gh 1.2.3.4 999.1.1.1, 4111 1111 1111 1111, +1 (555) 010-2030"  # made-up data
    found = [(kind, text[a:b]) for _, a, b, kind in known_spans(text)]
    assert found == [
        ("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2030"),
    ]
    assert known_spans("1" * 100_000 + "@" * 1000 + "a" * 100_000) == []


def test_labels_lead_to_identifiers_without_a_known_form(spark):
    # Invented credentials: most have the form of a key, one does not.
    texts = [f"use token={k:016x}ab{k}c now" for k in range(1, 9)] + ["use token=open-sesame now", "time: 10:30 today", *odd_texts()]
    docs = documents(spark, texts)
    rows = {r.doc_id: r.spans for r in identifier_report(docs).collect()}
    assert rows[8] == "secret:10:21" and rows[9] == "" and len(rows) == len(texts)
    clean = without_identifiers(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()}[8] == "use token=[SECRET] now"


def test_plain_words_lead_to_identifiers_too(spark):
    # Invented addresses and account names.
    texts = [f"Hello, my login is user{k}@mail{k}.example today" for k in range(6)]
    texts += ["well, my login is (zork77x), thanks", "the road is long and my login is gone", "we saw model 4711b there", *odd_texts()]
    rows = {r.doc_id: r.spans for r in identifier_report(documents(spark, texts)).collect()}
    assert rows[0] == "email:19:38" and rows[6] == "email:19:26" and rows[7] == rows[8] == "" and len(rows) == len(texts)


def test_long_values_after_a_label_are_masked_to_their_end(spark):
    # Invented credentials.
    texts = [f"use token={k:016x}ab{k}c now" for k in range(1, 9)] + [f"use token={'Xy-z.' * 1000}Q now"]
    assert {r.doc_id: r.text for r in without_identifiers(documents(spark, texts)).collect()}[8] == "use token=[SECRET] now"


def test_edited_benchmark_items_are_found_and_clean_texts_are_not(spark):
    items = [" ".join(words(100 + k, 30)) for k in range(5)]
    edited = items[2].split()
    edited[4], edited[11], edited[20] = "other", "new", "words"
    plain = " ".join(words(7, 200))
    texts = [plain, f"{plain} {items[1]} {plain}", f"{plain} {' '.join(edited)}", *odd_texts()]
    docs, benchmark = documents(spark, texts), spark.createDataFrame([*enumerate(items), (9, None), (10, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 2)} and found[1, 1] == 1 > found[2, 2] > 0.8
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == set(range(len(texts))) - {1, 2}


def test_edited_copies_are_found_beside_exact_ones(spark):
    item = words(300, 30)
    edited = [f"edit{k}" if k % 6 == 3 else w for k, w in enumerate(item)]  # 5 words replaced, for the test
    texts = [" ".join(item), f"before {' '.join(edited)} after", " ".join(words(8, 90))]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert {r.doc_id: r.score for r in find_leaks(documents(spark, texts), benchmark).collect()} == {0: 1, 1: 0.75}


def test_trigrams_that_all_passages_share_are_no_seeds(spark):
    """Each of 20 items has the common trigram 0 and seven of its own, of which one is in a passage."""
    seeds = spark.createDataFrame([(i, s) for i in range(20) for s in (0, *range(10 * i + 1, 10 * i + 8))], "item long, seed long")
    passages = spark.createDataFrame([([0, 10 * i + 1],) for i in range(20)], "seeds array<long>")
    assert {tuple(r) for r in rare_seeds(seeds, passages).collect()} == {(i, 10 * i + 1) for i in range(20)}


def test_leaks_equal_brute_force(spark):
    """Every document is aligned with every item by a plain table of scores."""
    draw = random.Random(5)
    items = [["which", "of", "the", *words(400 + k, 15 + k)] for k in range(8)]
    texts = [words(500 + k, 60) + ["which", "of", "the"] for k in range(30)]
    for text in texts[:20]:  # copies with up to three words changed, for the test
        copy = list(draw.choice(items))
        for _ in range(draw.randint(0, 3)):
            copy[draw.randrange(len(copy))] = "changed"
        text[30:30] = copy

    def score(item, text):
        row, best = [0] * (len(text) + 1), 0
        for word in item:
            new = [0]
            for k, other in enumerate(text):
                new.append(max(0, row[k] + (2 if word == other else -1), row[k + 1] - 1, new[k] - 1))
            row, best = new, max(best, *new)
        return best / (2 * len(item))

    want = {(d, i): s for d, text in enumerate(texts) for i, item in enumerate(items) if (s := score(item, text)) >= 0.5}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = find_leaks(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert len(want) >= 20 and {(r.doc_id, r.item_id): r.score for r in found} == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, 100 + k) for k in range(1, 20)] + [(5, 5)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{k: 0 for k in range(1, 31)}, **{k: 100 for k in range(101, 120)}}


def test_near_duplicates_equal_brute_force(spark):
    draw, base = random.Random(5), words(11, 120)
    texts = [" ".join(w if draw.random() > k / 300 else "changed" + str(draw.randrange(99)) for w in base) for k in range(40)]
    texts += [*odd_texts(), "one", "ONE", " ".join(words(12, 400))]
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else set(w))
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in near_duplicates(docs, words=2).collect()}
    assert [rows[k].component_id for k in range(len(texts))] == group
    assert [rows[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows.values())


def test_one_of_each_group_stays_and_rows_without_id_do(spark):
    text = " ".join(words(3, 50))
    kept = without_near_duplicates(documents(spark, [text, text, text, text, "other text"], [4, 2, 2, None, 7]))
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 2), (False, 7), (True, 0)]


def test_repeats_equal_brute_force(spark):
    passage = " ".join(words(21, 200))
    texts = [f"first {passage[:700]} end", f"{passage[50:900]} second", passage[300:690], "ab" * 400, *odd_texts()]
    data = [(t or "").encode() for t in texts]
    starts: dict[bytes, int] = {}
    for t in data:
        for k in range(len(t) - 399):
            starts[t[k : k + 400]] = starts.get(t[k : k + 400], 0) + 1
    rows = {r.doc_id: r for r in repeat_report(documents(spark, texts)).collect()}
    for n, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if starts[t[k : k + 400]] > 1:
                gone[k : k + 400] = True
        n_spans = int(np.sum(gone & ~np.append(False, gone[:-1])))
        assert (rows[n].n_bytes, rows[n].n_removed, rows[n].n_spans) == (len(t), gone.sum(), n_spans)
        assert rows[n].kept_sha256 == hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()


def test_templates_allow_optional_and_replaceable_words_only():
    template = licenses.Template("<<beginOptional>>Copyright <<var;words=2>><<endOptional>> Released under the X License")

    def match(text: str) -> int | None:
        return template.match(licenses.words_of(text), 0)

    assert match("released UNDER the x-license") == 5
    assert match("Copyright Jo Doe. Released under the X License") == 8 and match("Copyright released under the X license") == 6
    assert match("Copyright a b c released under the X License") is None and match("released under an X License") is None


@pytest.mark.parametrize("label", ["mit-text", "bsd"])
def test_a_license_without_its_later_terms_is_not_the_whole_one(label):
    whole = licenses.words_of(licenses.MARKUP.sub(" ", licenses.TEMPLATES[label]))
    template = licenses.Template(licenses.TEMPLATES[label])
    assert template.match(whole, 0) == len(whole)
    assert template.match(whole[:-20], 0) is None
    assert template.match([b"no" if w == b"warranty" or w == b"disclaimed" else w for w in whole], 0) is None


def test_a_mention_of_the_mit_license_is_no_notice():
    templates = {k: licenses.Template(v) for k, v in licenses.TEMPLATES.items()}

    def labels(text: str) -> list[str]:
        return [n[0] for n in licenses.find_notices(licenses.words_of(text), {}, templates)]

    assert labels("We compared the MIT License with others.") == []
    assert labels("Copyright 2020 Jo Doe. Released under the MIT License") == ["mit-notice"]
    assert labels("Licensed under the terms of the MIT License") == ["mit-licensed"]


def test_license_report_counts_phrases(spark):
    texts = ["Under the MIT License or the mit license.", "CC BY-NC 4.0", "gnu public license", *odd_texts()]
    rows = {r.doc_id: r for r in licenses.license_report(documents(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (8, 2, 2, 6, "mit")
    assert rows[1].labels == "cc-by,cc-by-nc-4.0" and rows[1].score == 1
    assert rows[2].n_base == 0 and rows[2].first_word is None and len(rows) == len(texts)


def test_nearest_vectors_equal_brute_force(spark):
    data = np.random.default_rng(2).normal(0, 0.2, (300, 16)).astype("f4")
    data[40:60] = data[40]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(300, None), (350, [float("nan")] * 16), (400, [None] * 16), (None, [1.0] * 16)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0").collect()
    whole = np.floor(256 * data.astype("f8")).astype(int)
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        want = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert got == [(n + 1, k, scores[k]) for n, k in enumerate(want)]
    assert len(found) == 30


def test_quotes_link_replies_and_disappear(spark):
    # An invented exchange: 2 answers 1, 3 answers 2 and quotes both, 4 answers 1, 5 quotes what nobody wrote.
    rows = [
        (7, 1, "user", "How are you?\nWell?"),
        (7, 2, "user", "> How are  you?\n> Well?\nFine."),
        (7, 3, "user", ">> how are you?\n>> well?\n> Fine.\nGood."),
        (7, 4, "user", "Hm.\n> How are you?\n> Well?"),
        (7, 5, "user", "> Nobody said this\nIndeed."),
        (8, 2, "user", "> Fine.\nAnother channel"),
        (7, 6, None, None),
    ]
    found = quotations.conversations_from_quotes(spark.createDataFrame(rows, "channel long, sent long, role string, text string"))
    assert [(r.channel, r.thread, r.depth, r.sent, r.parent, r.text) for r in found.collect()] == [
        (7, 1, 0, 1, None, "How are you?\nWell?"), (7, 1, 1, 2, 1, "Fine."), (7, 1, 1, 4, 1, "Hm."), (7, 1, 2, 3, 2, "Good."),
        (7, 5, 0, 5, None, "Indeed."), (7, 6, 0, 6, None, ""), (8, 2, 0, 2, None, "Another channel"),
    ]


def test_quotes_of_parts_and_of_repeated_texts_link_replies(spark):
    # An invented exchange: 2 quotes a paragraph of 1, 3 answers between its lines, 5 answers 4, which repeats a line of 1.
    rows = [
        (7, 1, "user", "Shall we meet?\nOn Monday?\n\nBring the plans."),
        (7, 2, "user", "> Bring the plans.\nI will."),
        (7, 3, "user", "> Shall we meet?\nYes.\n> On Monday?\nNo."),
        (7, 4, "user", "Shall we meet?"),
        (7, 5, "user", "> Shall we meet?\nAgain?"),
        (7, 6, "user", "> Shall we meet?\n> On Monday?\nGladly."),
    ]
    found = quotations.conversations_from_quotes(spark.createDataFrame(rows, "channel long, sent long, role string, text string"))
    assert {r.sent: r.parent for r in found.collect()} == {1: None, 2: 1, 3: 1, 4: None, 5: 4, 6: 1}


def test_empty_tables_give_no_rows(spark):
    empty = documents(spark, ["x"]).where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [token_files(empty), packed_pieces(empty), predicted_languages(empty), identifier_report(empty), near_duplicates(empty)]
    results += [repeat_report(empty), licenses.license_report(empty), find_leaks(empty, benchmark), find_leaks(documents(spark, ["x"]), benchmark)]
    assert [r.count() for r in results] == [0] * len(results)
