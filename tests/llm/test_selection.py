"""Mixing, sharding, leak detection, the learned scores and the whole pipeline."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridelens.llm import jobs
from ridelens.llm.additive_model import fit
from ridelens.llm.decontamination import Template, find_leaks
from ridelens.llm.mixing import mix_sources
from ridelens.llm.quality import score_quality
from ridelens.llm.sharding import assign_shards, slot_owners
from ridelens.llm.toxicity import Grammar, score_toxicity
from tests.llm.rows import ODD, documents, prose


def test_shards_own_equal_slots_and_few_move():
    names = [f"shard {i}" for i in range(10)]
    before, after = slot_owners(names, 1009), slot_owners(names[:-1], 1009)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.15 * 1009


def test_every_row_gets_its_slots_shard(spark):
    placed = assign_shards(documents(spark, ODD, extra=True), "doc_id", ["a", "b", "c"], slots=101).collect()
    owners = slot_owners(["a", "b", "c"], 101)
    assert len(placed) == len(ODD) and all(r.shard == "abc"[owners[r.slot]] for r in placed)
    assert assign_shards(documents(spark, []), "doc_id", ["a"]).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), "big" if i < 2500 else ("small" if i < 2900 else None)) for i in range(3200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), (None, 1.0)], "source string, weight double")
    mix = mix_sources(table, weights, jobs.count_words(), share=1.0, most=2.0)
    by = {r.source: r for r in mix.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size"),
        F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect()}
    total = sum(r.size for r in by.values())
    # The two smaller sources fill up at twice their size; the rest goes to the big one.
    assert by["small"].target == 2 * by["small"].size and by[None].target == 2 * by[None].size
    assert sum(r.target for r in by.values()) == pytest.approx(total)
    assert all(abs(r.taken - r.target) <= 7 and r.over <= 0 for r in by.values())
    again = mix_sources(table.repartition(7), weights, jobs.count_words(), share=1.0, most=2.0)
    assert sorted(mix.select("doc_id", "taken").collect()) == sorted(again.select("doc_id", "taken").collect())


def test_mix_on_odd_rows(spark):
    table = documents(spark, ODD, extra=True)
    found = mix_sources(table, jobs.source_weights(table), jobs.count_words()).collect()
    assert len(found) == len(ODD) and {r["size"] for r in found if r.doc_id in (1, 2, 3)} == {0}
    empty = documents(spark, [])
    assert mix_sources(empty, jobs.source_weights(empty), jobs.count_words()).count() == 0


def test_pipeline_takes_as_much_as_the_mix_asks_for(spark):
    table = spark.createDataFrame([(i, "one two three", "abc"[i % 3]) for i in range(900)],
                                  "doc_id long, text string, source string")
    taken = {r.source: r["count"] for r in corpus_pipeline.mix_to_weights(spark, table, "").groupBy("source").count().collect()}
    # Half as much again as the 900 documents: the first source fills up at twice its size, the others share by 2 to 1.
    assert taken == {"a": 600, "b": pytest.approx(500, abs=1), "c": pytest.approx(250, abs=1)}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    twice, other = prose(20, 40), prose(21, 40)
    # Rows that repeat, ids that stand on two texts or are missing, and a benchmark item of one word.
    texts = [(1, twice), (1, twice), (1, other), (2, twice), (None, prose(22, 30)), (None, prose(22, 30)), (None, None),
             (None, prose(23, 30)), (3, None), (4, ""), (5, "Yes")]
    table = documents(spark, texts, extra=True)
    spark.createDataFrame([(1, "Yes"), (2, other), (None, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, table, str(tmp_path))
    assert single.columns == table.columns
    kept = [t for _, t, *_ in rows_of(single)]
    assert sorted(map(str, kept)) == sorted(map(str, [twice, other, prose(22, 30), prose(23, 30), None, None, "", "Yes"]))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, table, str(tmp_path))
    assert {"Yes", None, ""} < {r.text for r in clean.collect()} and clean.where(F.col("text") == other).count() == 0
    mix = mix_sources(table, jobs.source_weights(table), jobs.count_words(), **jobs.MIX)
    mixed = corpus_pipeline.mix_to_weights(spark, table, str(tmp_path))
    assert mixed.columns == table.columns and mixed.count() == mix.agg(F.sum("copies")).first()[0]
    for table in (table, documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, table, str(tmp_path))
            assert result.count() <= 2 * table.count()


def test_reparameterised_questions_are_found(spark):
    question = "Yesterday Maria sold 12 apples and Maria kept 12 pears for 3 dollars each in the old market hall."
    variant = question.replace("Maria", "Jonas").replace("12", "45").replace("3 dollars", "7 euros")
    # Here two names stand where the question repeats one.
    broken = variant.replace("Jonas kept", "Petra kept")
    texts = [(1, f"{prose(1, 30)}. {question} {prose(2, 30)}"), (2, f"{prose(3, 30)}. {variant}"), (3, broken),
             (4, prose(4, 60)), (5, None), (6, "")]
    benchmark = spark.createDataFrame([(10, question), (11, None), (12, "Too short.")], "item_id long, text string")
    found = {r.doc_id: r for r in find_leaks(documents(spark, texts, extra=True), benchmark, share=0.95).collect()}
    assert set(found) == {1, 2} and found[1].exact and not found[2].exact
    # A small benchmark in several passes gives the same.
    assert find_leaks(documents(spark, texts), benchmark, share=0.95, benchmark_block=3).count() == 2
    assert find_leaks(documents(spark, []), benchmark).count() == 0
    assert find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_words_and_their_kinds():
    texts = ["I have 5 km, 12,500 Dollars. Seven Days ½ “Élan” USA.\nMr Ünder x3", None, "", "Ask İpek: 5", "Km"]
    found = Template(pa.array(texts))
    # The dotted capital I takes other bytes in lower case; it is lowered before and no longer counts as a capital.
    got = [(int(t), w.decode(), int(k)) for t, w, k in zip(found.text, found.words(0, 99), found.kinds)]
    plain, number, unit, name, start = range(5)
    assert got == [(0, "i", plain), (0, "have", plain), (0, "5", number), (0, "km", unit), (0, "12,500", number),
                   (0, "dollars", unit), (0, "seven", start), (0, "days", name), (0, "élan", start), (0, "usa", plain),
                   (0, "mr", start), (0, "ünder", name), (0, "x", plain), (0, "3", number),
                   (3, "ask", start), (3, "ipek", plain), (3, "5", number),
                   (4, "km", start)]
    alone = Template(pa.array(texts[-1:]))
    assert alone.hashes[0] == found.hashes[-1] == found.hashes[3]


def leaks(spark, texts, items):
    """The pairs found between texts and items that are numbered by their places."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.exact for r in find_leaks(documents(spark, enumerate(texts)), benchmark).collect()}


def test_renamed_people_who_open_sentences_are_found(spark):
    question = "Maria has 12 apples. Maria buys 5 more. How many apples does Maria have?"
    variant = question.replace("Maria", "Jonas").replace("12", "7").replace("5", "3")
    texts = [variant, f"{prose(1, 20)} {variant}", question.replace("How", "how"), prose(2, 30)]
    assert leaks(spark, texts, [question]) == {(0, 0): False, (1, 0): False, (2, 0): True}


def test_different_values_may_become_equal(spark):
    question = "a shop sells 12 red and 5 green pens and 12 caps today"
    texts = [question.replace("12", "7").replace("5", "7"), question.replace("12 red", "7 red").replace("12 caps", "8 caps")]
    benchmark = spark.createDataFrame([(0, question)], "item_id long, text string")
    found = find_leaks(documents(spark, enumerate(texts)), benchmark, window=12, share=1.0).collect()
    # In the second text two numbers stand where the question repeats one.
    assert [(r.doc_id, r.exact) for r in found] == [(0, False)]


def test_short_and_arithmetic_questions_are_found_as_they_are(spark):
    short, numbers = "Who wrote the novel Moby Dick?", "Sort 4, 9, 2, 7, 1, 8, 3, 6 in ascending order."
    texts = [f"{prose(1, 20)}. {short} {prose(2, 20)}", f"{prose(3, 20)} {numbers}", short, "", prose(4, 30),
             short.replace("Moby Dick", "Jane Eyre"), numbers.replace("4, 9", "5, 9")]
    assert leaks(spark, texts, [short, numbers, "", "?"]) == {(0, 0): True, (1, 1): True, (2, 0): True}


def test_additive_model_learns_pairs():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def held_out_ranking(scores, labels, label):
    """The chance that a held-out document of label 1 scores above one of label 0."""
    rows = scores.where("held_out").join(labels, "doc_id").select("score", label).toPandas()
    ranks = rows.score.rank()
    ones = rows[label].sum()
    return (ranks[rows[label] == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(rows) - ones))


def test_quality_and_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = jobs.read_labels(spark, folder)
    assert held_out_ranking(jobs.document_quality(spark, folder), labels, "quality") > 0.98
    assert held_out_ranking(jobs.document_toxicity(spark, folder), labels, "toxic") > 0.93


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_scores_on_odd_rows(spark, score):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(9)] + [(None, 1, None), (3, None, 7)],
                                   "doc_id long, quality int, toxic int")
    found = score(documents(spark, ODD, extra=True), labels).collect()
    assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id in (1, 2)}) == 1
    assert {r.score for r in score(documents(spark, ODD), labels.limit(0)).collect()} <= {0.5} or score is score_toxicity
    assert score(documents(spark, []), labels).count() == 0


def test_clauses_tell_insults_from_reports():
    grammar = Grammar({"fool": 1.0}, {}, {"grimbl*": 2.0})
    aimed, reported, apart = (grammar.matches(t, {}) for t in (
        "You are a fool.", "He said you are a fool.", "He said so. A fool."))
    assert aimed[:4].tolist() == [0, 1, 0, 0] and reported[:4].tolist() == [0, 0, 0, 1]
    assert apart[:4].tolist() == [1, 0, 0, 0]
    assert grammar.matches("grimbled", {})[8] == 2.0


def test_pipeline_keeps_columns_and_drops_what_it_should(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = jobs.read_documents(spark, folder)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.select("text").distinct().count() == kept.count()
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and result.count() > 500
