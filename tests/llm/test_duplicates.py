import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from ridelens.llm.fingerprints import MOST, add_fingerprints, containment, fingerprints, likeness
from ridelens.llm.near_duplicates import choose_bands, near_duplicates
from ridelens.llm.repeated_passages import remove_repeated
from ridelens.llm.suffix_sort import sort_suffixes
from ridelens.llm.texts import WindowHashes
from tests.llm.rows import ODD, documents, prose


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 160)
    assert bands * rows <= 160 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def similar(a: str, b: str) -> bool:
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split())]
    return len(sets[0] & sets[1]) >= 0.8 * len(sets[0] | sets[1])


def test_near_duplicates_match_all_pairs(spark):
    pick, texts = random.Random(2), []
    for group in range(12):
        words = prose(group, 120).split()
        for _ in range(4):
            texts.append(" ".join(words))
            words[pick.randrange(120)] = "changed"
            words[pick.randrange(120)] = "again"
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(spark, list(enumerate(texts)))).collect()}
    label = list(range(len(texts)))
    links = [[j for j in range(len(texts)) if j != i and similar(texts[i], texts[j])] for i in label]
    for _ in texts:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(texts))]
    assert found == {i: (label[i], len(links[i])) for i in range(len(texts))}


def test_a_group_larger_than_a_block_keeps_all_links(spark):
    words = prose(9, 80).split()
    texts = [" ".join([*words, f"end{i % 600}"]) for i in range(620)]
    found = near_duplicates(documents(spark, list(enumerate(texts)))).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 599)}


def test_repeated_rows_count_once(spark):
    words = prose(5, 90).split()
    rows = [(5, " ".join(words)), (5, " ".join(words)), (6, " ".join([*words, "end"])), (7, " ".join(words))]
    found = sorted(tuple(r) for r in near_duplicates(documents(spark, rows)).collect())
    assert found == [(5, 5, 1), (5, 5, 1), (6, 5, 1), (7, 5, 1)]


def test_near_duplicates_on_odd_rows(spark):
    found = Counter(tuple(r) for r in near_duplicates(documents(spark, ODD, extra=True)).collect())
    assert found == Counter({(1, 1, 0): 1, (2, 2, 0): 1, (3, 3, 0): 1, (4, 4, 0): 1, (5, 5, 0): 2, (6, 6, 0): 1,
                             (7, 6, 0): 1, (None, None, 0): 1, (8, 8, 0): 1, (9, 9, 0): 1})
    assert near_duplicates(documents(spark, [])).count() == 0


def removed_by_hand(texts, length):
    """What is left of each text, by counting every string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                covered[i:i + length] = [True] * length
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        kept = bytes(b for b, c in zip(d, covered, strict=True) if not c)
        out.append((len(d), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_match_a_count_of_all_strings(spark):
    shared = [prose(100 + i, 40) for i in range(5)]
    pick = random.Random(3)
    # One passage repeats itself with a short period, and one is in more documents than are sorted together.
    texts = ["ab" * 300, "xab" * 90 + "ab" * 120, None, "short"]
    texts += [prose(i, pick.randrange(1, 60)) + pick.choice(shared)[pick.randrange(60):] + prose(-i, pick.randrange(30))
              for i in range(60)]
    texts += [f"{prose(1000 + i, 6)} {shared[0]} {prose(5000 + i, 6)}" for i in range(300)]
    table, want = documents(spark, list(enumerate(texts))), dict(enumerate(removed_by_hand(texts, 100)))
    for together in (16_384, 20):
        found = remove_repeated(table, length=100, sorted_together=together).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == want


def test_repeated_passages_on_odd_rows(spark):
    found = sorted((tuple(r) for r in remove_repeated(documents(spark, ODD, extra=True)).collect()), key=str)
    want = removed_by_hand([t for i, t in ODD if i != 8], 200)
    assert [r for r in found if r[0] != 8] == sorted(
        ((i, *w) for (i, _), w in zip([r for r in ODD if r[0] != 8], want, strict=True)), key=str)
    assert remove_repeated(documents(spark, [])).count() == 0


def test_suffixes_sort_as_bytes_do():
    data = np.frombuffer(bytes(random.Random(4).choices(b"ab", k=3000)) + b"ab" * 500, np.uint8)
    starts = np.arange(len(data) - 64)
    groups = starts % 3
    order, _ = sort_suffixes(data, WindowHashes(data), starts, groups, 64)
    keys = [(int(groups[i]), data[starts[i]:starts[i] + 64].tobytes()) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(len(starts)))


def test_fingerprints_follow_what_texts_share():
    text, other = prose(1, 400), prose(2, 400)
    moved = "An added opening. " + text
    half = text[:len(text) // 2] + other[len(other) // 2:]
    one, same, shifted, mixed, far, empty = fingerprints(pa.array([text, text, moved, half, other, None]))
    assert one == same and empty == ""
    # Whatever the length of the text, an insertion costs the few chunks after it.
    assert (1 - containment(one, shifted)) * len(text) < 2 * MOST
    assert 0.4 < containment(one, mixed) < 0.6
    assert containment(one, far) < 0.05
    assert containment(empty, "") == 1 and containment(one, empty) == 0


def test_fingerprints_do_not_depend_on_neighbours(spark):
    rows = add_fingerprints(documents(spark, ODD), {"text": "fingerprint"}, keep=["doc_id"])
    found = {r.doc_id: r.fingerprint for r in rows.collect()}
    assert found == {i: fingerprints(pa.array([t], pa.string()))[0] for i, t in ODD}
    assert {r[0] for r in rows.select(likeness("fingerprint", "fingerprint")).collect()} == {1.0}
    assert add_fingerprints(documents(spark, []), {"text": "f"}).count() == 0
