import random

import pyarrow as pa

from ridelens.llm.periodic_runs import Words, collapse_runs, longest_lyndon_words
from tests.llm.rows import ODD, documents


def plain_runs(words, least):
    """All runs by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if end > start and len(run) >= max(least, 2 * period) and not any(
                    run[shorter:] == run[:-shorter] for shorter in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found)


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(pick):
    for _ in range(pick.randrange(1, 5)):
        words = pick.choices(pick.choice(["a", "ab", "abc", "abcdefgh"]), k=pick.randrange(70))
        if words and pick.random() < 0.4:
            cycle = words[:pick.randrange(1, len(words) + 1)]
            words = (cycle * 9)[:pick.randrange(1, 80)] + pick.choices("abc", k=5)
        yield words


def test_longest_lyndon_words():
    pick = random.Random(1)
    for _ in range(300):
        row = [0, *pick.choices([0, 1, 1, 2, 3], k=pick.randrange(40)), 0]
        sizes = longest_lyndon_words(pa.array(row).to_numpy())
        for i, first in enumerate(row):
            if first:
                # The word ends where a smaller rest of the text begins; a border is smaller than all.
                rests = [[*row[j:row.index(0, j)], 0] for j in range(i, row.index(0, i) + 1)]
                assert sizes[i] == next(k for k, rest in enumerate(rests) if rest < rests[0])


def test_all_runs_of_several_texts():
    pick = random.Random(2)
    for _ in range(500):
        texts = list(made_up_texts(pick))
        least = pick.choice([4, 6, 12])
        words = Words(pa.array([pick.choice([" ", " \n\t"]).join(t) for t in texts]))
        want, before = [], 0
        for text in texts:
            want += [(before + start, length, period) for start, length, period in plain_runs(text, least)]
            before += len(text)
        assert list(map(tuple, words.runs(least).tolist())) == want


def test_texts_whose_hashes_collide():
    # Polynomials modulo a power of two cannot tell long parts of this row from their mirror image.
    row = "a"
    for _ in range(12):
        row += row.translate({97: 98, 98: 97})
    runs = Words(pa.array([" ".join(row)])).runs(12).tolist()
    assert runs
    for start, length, period in runs:
        run = row[start:start + length]
        assert run[period:] == run[:-period]
        assert start == 0 or row[start - 1] != row[start - 1 + period]
        assert start + length == len(row) or row[start + length] != row[start + length - period]


def test_tables_of_texts(spark):
    rows = [*ODD, (20, "one two " * 20 + "three"), (21, "x " * 11), (22, "x\n" * 12), (None, "a b c d e f " * 2),
            (23, "no\xa0break " * 12)]
    found = collapse_runs(documents(spark, rows, extra=True)).collect()
    want = []
    for doc_id, text in rows:
        words = (text or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words, 12) if len(words) < 1000 else []
        want.append((doc_id, len(words), runs, collapsed(words, runs)))
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert collapse_runs(documents(spark, [])).count() == 0
