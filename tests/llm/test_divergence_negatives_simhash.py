"""Source divergence, hard negatives and SimHash duplicates against brute force on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from corpus import documents, odd_texts, words
from jobtrail.llm.common import stored
from jobtrail.llm.divergence import priced, source_divergence
from jobtrail.llm.hard_negatives import beside_candidates, hard_negatives, in_blocks, packed_scores
from jobtrail.llm.simhash import close_fingerprints, signed, simhash_duplicates

LOWER = {c: c + 32 for c in range(65, 91)}


def sourced(spark, rows: list[tuple]):
    """(text, lang, source) rows as a table with other columns named like some that the operator uses inside."""
    return spark.createDataFrame([(*r, 1, "x", 0.5) for r in rows], "text string, lang string, source string, n int, term string, total double")


def divergence_by_hand(rows: list[tuple]) -> set[tuple]:
    groups, holders = {}, {}
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        holders.setdefault(lang or "", Counter()).update(set(terms))
    want = set()
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= 30]
        counts = {s: c for (at, s), c in groups.items() if at == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of_lang, of = shares(sum(counts.values(), Counter())), {s: shares(c) for s, c in counts.items()}
        for s in counts:
            pairs = sorted((-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in counts if o != s)
            terms = sorted((of_lang[t] - of[s][t], t.encode()) for t in kept if counts[s][t] and of[s][t] > of_lang[t])
            for part, found in (("pair", pairs), ("term", terms[:50])):
                want |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return want


def test_divergence_equals_counting_by_hand(spark):
    draw = random.Random(3)
    stock = words(5, 120) + ["Ähre", "ähre", "don't"]
    rows = []
    for lang in ("aa", "bb", None):
        for k in range(90):
            source = draw.choice(["s", "s", "s", "t", "Ü", "z", None])
            rows.append((" ".join(draw.choices(stock[: 90 if source == "t" else 123], k=60)), lang, source))
    rows += [(t, "aa", "odd") for t in odd_texts()] + [("few words", "cc", "s"), (None, "cc", "t"), rows[0], rows[0]]
    found = [tuple(r) for r in source_divergence(sourced(spark, rows)).collect()]
    assert len(found) == len(set(found)) and set(found) == divergence_by_hand(rows)
    assert source_divergence(sourced(spark, rows[:0])).collect() == []


def test_shares_beyond_64_bits_stay_exact():
    n, total = 7 * 10**13, 9 * 10**13
    a, b = (np.array([4]), np.array([n]), total), (np.array([9]), np.array([n // 3]), total)
    none = 1 + 10**9 * 5 // (total + 10)
    want = sum(1 + 10**9 * (x + 5) // (total + 10) - none for x in (n, n // 3))
    assert priced(a, b, 2) == priced(b, a, 2) == want


@pytest.mark.parametrize("largest", [1, 300, 10**6, 2**40, 2**61])
def test_packed_scores_are_exact(largest):
    draw = np.random.default_rng(largest)
    anchors, candidates = (draw.integers(-largest, largest + 1, (n, 5)).astype(float) for n in (4, 19))
    want = [[sum(int(x) * int(y) for x, y in zip(a, c)) for c in candidates] for a in anchors]
    assert packed_scores(anchors, candidates).tolist() == [[min(max(x, -(2**63)), 2**63 - 1) for x in row] for row in want]


def vectors(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<float>, ids string, cell int")


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    whole = {k: (int(draw.integers(0, 3)), draw.integers(-20, 90, 4).tolist()) for k in range(160)}
    for k in range(140, 150):
        whole[k] = whole[k % 7]  # ties
    rows = [(k, label, [x / 256 for x in v]) for k, (label, v) in whole.items()]
    odd = [(200, None, [0.5] * 4), (201, 1, None), (202, 1, []), (203, 1, [0.5, None, 1.0, 1.0]), (204, 1, [float("inf")] * 4)]
    odd += [(205, 1, [float("nan")] * 4), (None, 1, [0.5] * 4), (210, 1, [0.5] * 3), rows[0], rows[17]]
    want = []
    for a, (label, v) in whole.items():
        score = {k: int(np.dot(v, w)) for k, (_, w) in whole.items() if k != a}
        best = sorted(score, key=lambda k: (-score[k], k))
        if a % 10 == 0:
            for p in [k for k in best if whole[k][0] == label][:5]:
                near = [k for k in best if whole[k][0] != label and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
                want += [(a, p, r + 1, k, score[p], score[k]) for r, k in enumerate(near[:3])]
    found = hard_negatives(vectors(spark, rows + odd), "vec_id % 10 = 0").collect()
    assert sorted(map(tuple, found)) == sorted(want) and want
    assert hard_negatives(vectors(spark, rows[:0]), "vec_id % 10 = 0").collect() == []


def test_anchor_visits_are_not_broadcast(spark, capsys):
    rows = spark.createDataFrame([(k, k % 2, [1.0, float(k)]) for k in range(20)], "vec_id long, label long, vector array<double>")
    blocks = stored(in_blocks(rows), "blocks")
    pairs = beside_candidates(blocks, blocks, same_label=True)
    assert pairs.count() >= 2
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def groups_by_hand(prints: list[int]) -> list[int]:
    """The smallest position that each fingerprint is connected with."""
    root = list(range(len(prints)))
    for _ in prints:
        new = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == root:
            return root
        root = new
    return root


def test_simhash_groups_equal_brute_force(spark):
    text = words(9, 60)
    copies = [" ".join(text[:k] + ["other"] + text[k + 1 :]) for k in range(0, 60, 6)]
    texts = [*odd_texts(), " ".join(text), *copies, *(" ".join(words(k, 40)) for k in range(20)), "two words", "ONE"]
    prints = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        runs = [" ".join(w[k : k + 3]) for k in range(max(len(w) - 2, min(len(w), 1)))]
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    rows = simhash_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [int(r.fingerprint, 16) for r in rows] == prints and all(len(r.fingerprint) == 16 for r in rows)
    assert [r.component_id for r in rows] == groups_by_hand(prints)
    assert simhash_duplicates(documents(spark, [])).collect() == []
    assert {r.component_id for r in simhash_duplicates(documents(spark, ["a b c", "a b c", "d e f"], [None, 7, None])).collect()} == {7, None}


def test_crowds_of_close_fingerprints_are_linked_without_all_pairs(spark):
    draw = random.Random(8)
    prints = {0, 2**64 - 1}
    for centre in (0xDEADBEEF12345678, 0x8000000000000001):
        prints |= {centre ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(8) for _ in range(250)}
    prints |= {draw.getrandbits(64) for _ in range(50)}
    prints = sorted(prints)
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links = [(r.a & 2**64 - 1, r.b & 2**64 - 1) for r in close_fingerprints(table).collect()]
    assert all(0 < (a ^ b).bit_count() <= 2 for a, b in links)
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    assert [prints.index(top(p)) for p in prints] == groups_by_hand(prints)
