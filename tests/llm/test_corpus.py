"""Corpus operators against plain versions, on small rows with odd ones."""

import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from feedmill.llm import queries
from feedmill.llm.licenses import LICENSE_TEXTS, STATEMENTS, scan_licenses
from feedmill.llm.line_frequency import judge_lines
from feedmill.llm.packing import plan_sequences
from feedmill.llm.sharding import shuffle_into_shards
from feedmill.llm.simhash import keep_one
from feedmill.llm.token_counts import count_tokens, longest_prefix, store_prefixes
from feedmill.llm.tokens import PieceEncoder, tokenizer_file
from tests.llm import plain

BASE = "the quick brown fox jumps over the lazy dog while seven small birds watch from an old tree near the river"
# Invented texts: null, empty, irregular white space, repeats, one long text.
TEXTS = [None, "", " \n\t ", BASE, BASE, BASE.upper(), f"{BASE}\nReleased under the MIT License.", "Apache License, Version 2.0  ok\n\nok",
         "don't <|endoftext|> été 中文 1234", f"{BASE} {BASE} {BASE}", "word " * 5000, "line one here\nline one here\n# $ %"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, ids string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(n, t, None if n % 5 == 4 else "en", None if n % 4 == 3 else "a", None, 0.5, "x") for n, t in enumerate(TEXTS)]
    for name, n in (("full", len(docs)), ("empty", 0)):
        spark.createDataFrame(docs[:n], SCHEMA).write.parquet(f"{root}/{name}/documents.parquet")
        spark.createDataFrame([(3, 1, 0), (6, None, 1), (7, 1, None)][:n], "doc_id long, quality int, toxic int").write.parquet(f"{root}/{name}/labels.parquet")
        spark.createDataFrame([(1, BASE), (2, "été 中文"), (3, None)][:n], "item_id long, text string").write.parquet(f"{root}/{name}/benchmark.parquet")
    return root


def _rows(df, *columns):
    return [tuple(r) for r in df.orderBy("doc_id").select(*columns).collect()]


def test_token_queries_match_the_tokenizers(spark, folder):
    words, codes = (plain.ids_of(n, TEXTS) for n in (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER))
    assert [n for n, in _rows(queries.token_counts(spark, f"{folder}/full"), "n_tokens")] == [len(w) for w in words]
    start, want = 0, []
    for ids in codes:
        want.append((start, len(ids) + 1, plain.crc([*ids, 0])))
        start += len(ids) + 1
    assert _rows(queries.token_files(spark, f"{folder}/full"), "start", "n_tokens", "ids_crc32") == want
    pieces = queries.packed_sequences(spark, f"{folder}/full").collect()
    limit = queries.SEQUENCE_TOKENS
    cut = [(n, at // limit, at, part) for n, ids in enumerate(words) for at in range(0, len(ids) + 1, limit) for part in [[*ids, 0][at:at + limit]]]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in pieces) == [(*key, len(part), plain.crc(part)) for *key, part in cut]
    assert all(r.offset + r.length <= limit for r in pieces)
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:]))


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_a_word_is_encoded_once_whatever_follows_it(name):
    # Made-up texts: known words among marks, line ends, digits, other scripts and special tokens.
    parts = ["river", "River", "été", "ß", ",", ".", "###", ".\n", "\n\n", "'s", "'", "12", " ", " ", " ", "  ", "\t", "中", "e\u0301", "<|endoftext|>", "²", "\xa0", "_"]
    draw = random.Random(7)
    texts = ["river, river. river### river.\nriver river", None, "", " ", *("".join(draw.choices(parts, k=draw.randrange(1, 30))) for _ in range(3000))]
    encode = PieceEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    seen, model_ids = [], encode._model_ids
    encode._model_ids = lambda word: seen.append(word) or model_ids(word)
    found = encode(pa.array(texts[:1]))
    assert len(seen) == len(set(seen))
    assert [np.frombuffer(x, "<u4").tolist() for x in found + encode(pa.array(texts[1:]))] == plain.ids_of(name, texts)


def test_prefix_counts_match_the_tokenizer(spark):
    # Made-up texts, short enough to tokenize each of their prefixes.
    texts = ["", "one two", "unbelievable tokenizers, twice: unbelievable", "Ünï 12345  ok\n\nend!"]
    tokenizer = tokenizer_file(queries.WORD_TOKENIZER)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = store_prefixes(docs, tokenizer, "counts")
    counts = [c for c, in _rows(counted, "counts")]
    assert counts == [[len(ids) for ids in plain.ids_of(queries.WORD_TOKENIZER, [t[:n] for n in range(len(t) + 1)])] for t in texts]
    for budget in (1, 3, 6):
        longest = [max(n for n, c in enumerate(own) if c <= budget) for own in counts]
        assert _rows(counted.withColumn("fits", longest_prefix("counts", budget)), "fits") == [(n,) for n in longest]
        fits = _rows(count_tokens(docs, tokenizer, "found", budget), "found.fits")
        assert fits == [(None if own[-1] <= budget else n,) for own, n in zip(counts, longest)]


def test_text_queries_match_plain_versions(spark, folder):
    full = f"{folder}/full"
    assert _rows(queries.quality_rules(spark, full), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "base_failed") == list(map(plain.quality, TEXTS))
    assert _rows(queries.license_scan(spark, full), "n_words", "n_base", "first_word", "last_word", "base_labels") == list(map(plain.phrases, TEXTS))
    assert _rows(queries.benchmark_overlap(spark, full), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == list(
        plain.overlap(TEXTS, [(1, BASE), (2, "été 中文"), (3, None)]))
    prints = {n: plain.simhash(t) for n, t in enumerate(TEXTS)}
    assert _rows(queries.near_duplicate_groups(spark, full), "fingerprint", "component_id") == [
        (f"{prints[n]:016x}", root) for n, root in sorted(plain.groups(prints).items())]


def test_a_notice_is_removed_from_hosts_of_any_size(spark):
    # Made-up pages: a long notice above a few words of their own, among many pages without it.
    notice = " ".join(f"notice{i}" for i in range(30))
    pages = spark.range(25).selectExpr("id", "'a' AS source", f"concat('{notice}', '\\n', 'own words ', id) AS text")
    others = spark.range(100, 15_100).selectExpr("id", "'a' AS source", "concat('page ', id) AS text")
    for docs in (pages, pages.unionByName(others)):
        judged = judge_lines(docs).where("id < 100").collect()
        assert {(r.n_line_words, r.base_failed, r.kept) for r in judged} == {(30, False, False)}


def test_what_is_left_without_recurring_lines_is_judged_again(spark):
    # Made-up pages under one menu: enough words of their own, too few, and a sentence said over and over.
    menu = "Home News  Contact and many more entries of one menu"
    own = {0: " ".join(f"own{i}" for i in range(25)), 1: " ".join(f"few{i}" for i in range(15)), 2: "we say this again and again to you\n" * 3 + " ".join(f"end{i}" for i in range(50))}
    pages = [(n, "a", f"{menu}\n{own.get(n, n)}\n{menu.upper()}") for n in range(30)] + [(30, "b", f"{menu}\n{own[0]}"), (31, "a", None)]
    found = {r.id: r for r in judge_lines(spark.createDataFrame(pages, "id long, source string, text string")).collect()}
    assert [found[n].text for n in (0, 1, 2, 30, 31)] == [own[0], own[1], own[2], pages[30][2], None]
    assert [(found[n].n_line_words, found[n].base_failed, found[n].kept) for n in (0, 1, 2, 30)] == [
        (20, False, True), (20, False, False), (20, False, False), (0, False, True)]


def test_reworded_license_statements_are_found(spark):
    # Made-up notices: known statements with other words, and those of other licenses.
    texts = {"Licensed under the GNU General Public License v3.": ["gpl-3"],
             "This work is licensed under the terms of the GNU General Public License, version 3": ["gpl-3"],
             "This work is licensed under the GNU Affero General Public License, version 3": ["agpl-3"],
             "Licensed under the GNU General Public License, version 2. See section 3.": [],
             "Licensed under the GNU Lesser General Public License version 3": [],
             "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
             "Licensed under the Mozilla license, version 2.0": [],
             "All rights were reserved": []}
    # Every statement with one word replaced, at each place where a change leaves the same license.
    for label, several in STATEMENTS.items():
        for words in (re.findall(r"\[[^]]*\]|\S+", s) for s in several):
            plain = [w.strip("[]") for w in words]
            texts[f"we say {' '.join(plain)} here"] = [label]
            if len(" ".join(plain).split()) >= 6:
                texts |= {" ".join([*plain[:i], "other", *plain[i + 1:]]): [label] for i, w in enumerate(words) if w[0] != "["}
                texts |= {" ".join([*plain[:i], *plain[i + 1:]]): [label] for i, w in enumerate(words) if w[0] != "["}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(docs, "found").select("doc_id", "found.labels").collect()}
    assert {text: found[i] for i, text in enumerate(texts)} == texts


def test_license_texts_are_found_with_changed_lines(spark):
    # Made-up changes to known texts: new lines for old ones, inserted words, half of a text missing.
    def changed(label, lines):
        own = "a line that somebody else wrote about their own terms"
        return "\n".join(own if n in lines else line for n, line in enumerate(LICENSE_TEXTS[label][0].split("\n")))

    texts = {changed("mit", {1, 5, 9}): ["mit"], changed("bsd", {1, 6, 11}): ["bsd"], changed("mit", {1, *range(4, 12)}): [],
             LICENSE_TEXTS["bsd"][0].replace("Redistribution", "Copying").replace("HOLDERS", "HOLDERS AND THE MANY OTHERS WHO HELPED"): ["bsd"],
             "The software is provided as is, without warranty of any kind.": []}
    found = {r.doc_id: r.labels for r in scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "found").select("doc_id", "found.labels").collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_words_inserted_at_several_places_are_merged(spark):
    statement = "one two three four five six seven eight nine ten eleven twelve"
    text = "one two three x x x four five six x x x seven eight nine x x x ten eleven twelve"
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), "found", phrases={}, statements={"own": (statement,)}, texts={})
    assert found.select("found.labels", "found.score").first() == (["own"], 1.0)


def test_shards_differ_by_one_row_at_most(spark, folder):
    rows = queries.shuffled_shards(spark, f"{folder}/full").collect()
    assert len({(r.shard, r.slot) for r in rows}) == len(TEXTS) and {r.slot for r in rows} == {0}


def test_shards_have_gapless_slots(spark):
    shards = {}
    for r in shuffle_into_shards(spark.range(10_007).repartition(5), 16).select("id", "shard", "slot").collect():
        shards.setdefault(r.shard, {})[r.slot] = r.id
    assert sorted(shards) == list(range(16)) and {len(s) for s in shards.values()} == {625, 626}
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sorted(i for s in shards.values() for i in s.values()) == list(range(10_007))


def test_one_near_duplicate_stays_and_no_other_text_is_lost(spark):
    other = "a text of its own about something else altogether, with words that no other row has"
    rows = [(1, BASE), (1, BASE), (2, BASE.upper()), (2, other), (None, "alone"), (None, "alone"), (None, "Alone"), (3, None), (None, "")]
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), (r.text or "").lower()) for r in kept) == [("1", BASE), ("2", other), ("3", ""), ("None", "alone")]


def test_held_out_toxic_texts_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic").agg({"predicted": "avg"}).collect()
    shares = {r[0]: r[1] for r in found}
    assert shares[1] >= 0.6 and shares[0] <= 0.02


def test_plans_fill_sequences():
    assert len({p.sequence for p in plan_sequences({6: 1, 5: 2, 3: 1, 1: 1}, 10)}) == 2
    assert plan_sequences({}, 10) == []


@pytest.mark.parametrize("name", ["packed_sequences", "token_counts", "document_languages", "toxicity_scores", "quality_rules",
                                  "shuffled_shards", "license_scan", "token_files", "benchmark_overlap", "near_duplicate_groups"])
def test_empty_tables_give_no_rows(spark, folder, name):
    assert getattr(queries, name)(spark, f"{folder}/empty").count() == 0


@pytest.mark.parametrize("table", ["full", "empty"])
def test_every_stage_keeps_the_columns(spark, folder, table):
    docs = spark.read.parquet(f"{folder}/{table}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{folder}/{table}").dtypes == docs.dtypes, name
    assert corpus_pipeline.run(spark, f"{folder}/{table}").where("length < 1").count() == 0


def test_held_out_languages_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
