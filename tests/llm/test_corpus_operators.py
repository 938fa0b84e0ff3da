"""Corpus operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from array import array
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridcast.llm import exact_dedup, jaccard_join, language_id, license_scan, mixing, packing, quality, span_dedup
from gridcast.llm import token_store, tokens, toxicity
from gridcast.llm import words as w

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, _doc STRING, size BIGINT"


def made_up_texts() -> list[tuple]:
    """Invented word salad with copies, near copies, nulls and a long text."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 40, 90]))) for _ in range(30)]
    words = texts[1].split() if len(texts[1].split()) > 30 else rng.choices(vocabulary, k=90)
    texts += [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (0, 10, 20)]
    texts += [texts[0], texts[0].upper(), None, "", " \n ", "one", "Ünï çödé.", " ".join(rng.choices(vocabulary, k=30_000))]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[2], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3).cache()
    yield rows
    rows.unpersist()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates_keep_the_largest_doc_id_and_loads_add_up(spark, docs):
    index = exact_dedup.new_index(spark)
    rows = exact_dedup.find_duplicates(docs, index).collect()
    groups: dict[str, list] = {}
    for row in made_up_texts():
        groups.setdefault(hashlib.sha256(lower(row[1]).encode()).hexdigest(), []).append(row[0])
    assert len(rows) == sum(map(len, groups.values()))
    for row in rows:
        ids = groups[row["text_sha256"]]
        keep = max(i for i in ids if i is not None)
        assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(ids), row["doc_id"] == keep)
    later = docs.where("doc_id < 5").withColumn("doc_id", F.col("doc_id") + 1000)
    assert exact_dedup.drop_duplicates(later, index).count() == 0
    assert exact_dedup.drop_duplicates(docs, exact_dedup.new_index(spark)).count() == len(groups)


def test_one_of_each_keeps_other_texts_of_a_repeated_doc_id(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "u v w x y z"), (2, "A b c d e f"), (3, None), (3, None), (None, "k l m")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    kept = sorted(map(tuple, jaccard_join.one_of_each(docs).collect()), key=str)
    assert kept == sorted([(1, "a b c d e f"), (1, "u v w x y z"), (3, None), (None, "k l m")], key=str)


def test_sets_that_link_have_a_part_in_common():
    rng = np.random.default_rng(3)
    weights = rng.integers(1, 60, 1 << jaccard_join.COUNTERS_LOG2).astype(np.uint8)
    for size in [*range(1, 70), 127, 128, 250, 511, 800]:
        for _ in range(5):
            pool = rng.integers(0, 1 << 64, 3 * size, dtype=np.uint64)
            added = int(rng.integers(0, size // 4 + 1))
            dropped = max((20 * size - 80 * added) // 100, 0)
            a, b = np.unique(pool[:size]), np.unique(pool[dropped : size + added])
            common = len(np.intersect1d(a, b))
            assert 100 * common >= 80 * (len(a) + len(b) - common)
            assert np.intersect1d(jaccard_join.set_parts(a, weights), jaccard_join.set_parts(b, weights)).size


def test_texts_with_a_common_phrase_are_no_candidates(spark):
    # Nothing is known of how frequent shingles are, as when all counters are crowded.
    counts = np.full(1 << jaccard_join.COUNTERS_LOG2, 400, np.uint16)
    rng = np.random.default_rng(5)
    phrases = [" ".join(f"p{i}x{j}" for j in range(9)) for i in range(80)]
    texts = [f"{phrases[i]} {' '.join(map(str, rng.integers(0, 10**9, 300)))} {phrases[(i + 1) % 80]}" for i in range(80)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id BIGINT, text STRING")
    assert jaccard_join.candidate_clusters(jaccard_join.rare_parts(docs, counts)).count() < 8


def test_similar_documents_equal_all_pairs(docs):
    sets = {}
    for doc_id, text, *_ in made_up_texts():
        words = words_of(lower(text))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets if i is not None}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sorted(root), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    for row in jaccard_join.similar_documents(docs).where("doc_id IS NOT NULL").collect():
        assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), find(row["doc_id"]))


def test_large_clusters_are_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in jaccard_join.similar_documents(docs).collect()}
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 50)
    monkeypatch.setattr(jaccard_join, "BROADCAST_ROWS", 0)
    assert {tuple(r) for r in jaccard_join.similar_documents(docs).collect()} == whole


def test_packing_holds_every_id_once(docs):
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer())
    expected = Counter()
    for _, text, *_ in made_up_texts():
        expected[array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]).tobytes()] += 1
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"])).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"])))
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert all(b"".join(ids for _, ids in sorted(parts)) in expected for parts in by_doc.values())
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 2048 or end & (end - 1) == 0


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=6), st.integers(0, 60))
def test_fullest_is_the_best_subset_sum(counts, capacity):
    taken = packing.fullest(counts, capacity)
    assert all(n <= counts[length] for length, n in taken.items())
    sums = {sum(length * n for length, n in zip(counts, ns)) for ns in itertools.product(*(range(n + 1) for n in counts.values()))}
    assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= capacity)


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t\x85\x1c.,'sabAé0½字"), st.characters(exclude_categories=["Cs"])), max_size=25))
def test_cut_texts_have_the_ids_of_whole_ones(text):
    encoder = tokens.encoder(tokens.read_tokenizer())
    expected = array("I", encoder.whole.encode(text, add_special_tokens=False).ids).tobytes()
    assert encoder.encode([text, None]) == [expected, b""]


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(made_up_texts())
    sources: dict = {}
    for row in rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        sources.setdefault(row["source"], []).append(row)
    total = sum(row["size"] for row in rows)
    assert sum(group[0]["target"] for group in sources.values()) == pytest.approx(1.5 * total)
    for group in sources.values():
        assert group[0]["source_size"] == sum(row["size"] for row in group)
        assert abs(sum(row["taken"] for row in group) - group[0]["target"]) <= 2 * mixing.BLOCK_WORDS
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert abs(words - 1.5 * total) <= 10 * mixing.BLOCK_WORDS


def test_token_files_round_trip(spark, docs, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    token_store.write_tokens(docs, path)
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer())
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    start = 0
    made = sorted(made_up_texts(), key=lambda r: (r[0] is not None, r[0] or 0))
    for row, (doc_id, text, *_) in zip(rows, made, strict=True):
        ids = array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        assert (row["doc_id"], row["start"], row["n_tokens"], bytes(row["ids"])) == (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=300), st.data())
def test_any_range_of_a_grammar_decodes(ids, data):
    grammar = token_store.compress(np.array(ids, np.uint32))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert token_store.Decoder(grammar).decode(start, stop).tolist() == ids[start:stop]


def test_license_phrases_are_found_at_every_place(spark):
    texts = ["x MIT License, mit license", "GNU General Public\nLicense 3", "Licensed under CC BY-NC 4.0.", "mit licenses", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    rows = {r["doc_id"]: tuple(r)[1:7] for r in license_scan.license_report(docs).collect()}
    assert rows == {
        0: (5, 2, 1, 3, "mit", "mit"),
        1: (5, 1, 1, 1, "gpl", "gpl"),
        2: (7, 0, None, None, "", "cc-by-nc"),
        3: (2, 0, None, None, "", ""),
        4: (0, 0, None, None, "", ""),
        5: (0, 0, None, None, "", ""),
    }


def test_repeated_passages_stay_once(spark):
    passage = " ".join(f"Made{i} up sentence number{i} of this passage." for i in range(10))
    own = [" ".join(f"Text{n} has its{i}{n} own words{i}." for i in range(12)) for n in range(3)]
    texts = [own[0], f"{own[1]} {passage}", f"{passage}\n{own[2]}", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    rows = {r["doc_id"]: (r["text"], r["n_removed"]) for r in span_dedup.remove_repeats(docs).collect()}
    assert rows == {0: (own[0], 0), 1: (texts[1], 0), 2: (own[2], 10), 3: (None, 0), 4: ("", 0)}


def test_texts_that_share_a_doc_id_keep_what_is_their_own(spark):
    """Made-up sentences; one passage comes four times, twice with the same doc_id or none."""
    rng = random.Random(4)

    def sentences(n):
        return " ".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(7)) + "." for _ in range(n))

    passage, own = sentences(12), [sentences(9) for _ in range(5)]
    rows = [(1, passage), (2, f"{own[0]} {passage}"), (2, own[1]), (None, own[2]), (None, f"{own[3]} {passage}"), (2, own[1]), (3, own[4])]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id BIGINT, text STRING, n_removed INT").repartition(3)
    found = sorted((r["doc_id"] or 0, r["text"].strip()) for r in span_dedup.remove_repeats(docs).collect())
    # A null doc_id counts as the smallest, so its copy of the passage is the one that stays.
    assert found == sorted([(1, ""), (2, own[0]), (2, own[1]), (2, own[1]), (0, own[2]), (0, f"{own[3]} {passage}"), (3, own[4])])


def test_passages_within_long_sentences_are_found():
    """Made-up words without any sentence end; each passage stands at another place of two texts."""
    rng = random.Random(8)
    for case in range(200):
        passage, *rest = ([f"w{rng.randrange(5000)}" for _ in range(n)] for n in (rng.randint(51, 80), *rng.choices(range(40), k=4)))
        texts = [" ".join([*rest[i], *passage, *rest[i + 1]]) for i in (0, 2)]
        offsets = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        row, start, n, runs = span_dedup.hash_spans(data, offsets)
        _, _, first, rows = span_dedup.find_sentences(data, offsets)
        again = (row == 1) & np.isin(runs, runs[row == 0])
        gone = {i for a, k in zip(start[again], n[again]) for i in range(first[rows[1] + a], first[rows[1] + a + k])}
        begin = len(texts[0].split()) + len(rest[2])
        inside = gone & set(range(begin, begin + len(passage)))
        assert gone == inside and len(inside) >= 25, case


def test_quality_counts_equal_plain_python(docs):
    rows = quality.judge(docs.where("doc_id IS NOT NULL")).collect()
    texts = {row[0]: row[1] for row in made_up_texts()}
    for row in rows:
        words = words_of(texts[row["doc_id"]])
        windows: dict = {}
        for i in range(len(words) - 4):
            windows.setdefault(tuple(words[i : i + 5]), []).append(i)
        covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        lines = [line for line in (texts[row["doc_id"]] or "").split("\n") if words_of(line)]
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", texts[row["doc_id"]] or ""))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_prose_in_languages_without_word_lists_is_kept(spark):
    """Made-up prose in English, Polish and Russian letters, and junk in each."""
    rng = random.Random(6)
    common, letters = quality.COMMON_WORDS["en"].split(), {"en": "abcdefgh", "pl": "abcdeąęłśż", "ru": "абвгдежз"}
    rows = []
    for i in range(300):
        lang = ("en", "pl", "ru")[i % 3]
        words = ["".join(rng.choices(letters[lang], k=rng.randint(2, 8))) for _ in range(90)]
        if lang == "en":
            words[::3] = rng.choices(common, k=30)
        if i % 10 == 0:
            words = [f"{word}#$%{rng.randrange(999)}" for word in words]
        rows.append((i, " ".join(words), lang))
    found = quality.judge(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")).collect()
    assert {r["doc_id"]: r["kept"] for r in found} == {i: i % 10 > 0 for i, _, _ in rows}


def test_long_texts_need_more_than_a_few_common_words(spark):
    """Made-up prose with every third word a common one, and junk with one in thirty."""
    rng = random.Random(4)
    common = quality.COMMON_WORDS["en"].split()

    def text(n, every):
        return " ".join(rng.choice(common) if i % every == 0 else "".join(rng.choices("abcdefghij", k=6)) for i in range(n))

    rows = [(i, text(n, 3), "en") for i, n in enumerate([60, 100, 300, 2000] * 20)] + [(100 + i, text(n, 30), "en") for i, n in enumerate([400, 900, 2000])]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")).collect()}
    assert kept == {i: i < 100 for i, _, _ in rows}


def test_toxicity_learns_from_every_chosen_text(spark, monkeypatch):
    """4000 made-up texts of each class, of which four fifths teach words."""
    seen = []
    monkeypatch.setattr(toxicity, "fit_words", lambda grams, toxic, clean, seed: seen.append((toxic.max(), clean.max())) or np.zeros(1 << toxicity.BUCKETS_LOG2))
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat('same same w', id) AS text", "CAST(id % 2 AS INT) AS toxic")
    toxicity.fit(docs, docs)
    assert seen == [(3200, 3200)]


def test_learned_models_generalise(spark):
    """Two invented languages, and texts with an invented insult in new spellings."""
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "eng", "urf"]}

    def sentence(lang, n=40):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    rows = [(i, sentence(lang), lang, 0) for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(100 + i, f"{sentence('aa')} zogwort{end} {sentence('aa')}", "aa", 1) for i, end in enumerate(["", "s", "ed", "en"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, toxic INT")
    new = spark.createDataFrame(
        [(0, sentence("aa")), (1, sentence("bb")), (2, f"{sentence('aa')} zogworting"), (3, None), (4, "12 !")], "doc_id BIGINT, text STRING"
    )
    model = language_id.fit(docs)
    found = new.select("doc_id", language_id.language(new["text"], model)["lang_pred"].alias("l")).collect()
    assert {r["doc_id"]: r["l"] for r in found} == {0: "aa", 1: "bb", 2: "aa", 3: "und", 4: "und"}
    # Repeated rows teach nothing new.
    again = language_id.fit(docs.union(docs.limit(30)).union(docs.limit(30)))
    assert np.array_equal(again.features, model.features)
    scores = {r[0]: r[1] for r in new.select("doc_id", toxicity.toxicity(new["text"], toxicity.fit(docs, docs))).collect()}
    assert scores[2] > 0.5 > max(scores[0], scores[3], scores[4])


def test_empty_tables_give_no_rows(spark, no_docs, scratch_dir):
    assert exact_dedup.find_duplicates(no_docs, exact_dedup.new_index(spark)).count() == 0
    assert jaccard_join.similar_documents(no_docs).count() == 0
    assert mixing.mixed_documents(no_docs).count() == 0
    assert packing.pack_documents(no_docs).count() == 0
    assert quality.judge(no_docs).count() == 0
    assert license_scan.license_report(no_docs).count() == 0
    assert span_dedup.remove_repeats(no_docs).count() == 0
    token_store.write_tokens(no_docs, os.path.join(scratch_dir, "none"))
    assert token_store.read_tokens(spark, os.path.join(scratch_dir, "none")).count() == 0
    model = language_id.fit(no_docs)
    assert no_docs.select(language_id.language(no_docs["text"], model)).count() == 0
    assert toxicity.fit(no_docs, no_docs.withColumn("toxic", F.lit(1))).grams.any() is not None


def test_stages_keep_the_columns(spark, docs):
    stage = docs.where("doc_id IS NOT NULL")
    for _, step in corpus_pipeline.STAGES[:-1]:
        stage = step(spark, stage, "")
        assert stage.columns == docs.columns


def test_words_match_the_pattern():
    import pyarrow as pa

    texts = ["a  b", None, "\tc\x0bd", "é f"]
    data, offsets = w.text_bytes(pa.array(texts))
    found = w.find_words(data, offsets, w.NON_SPACE)
    raw = data.tobytes()
    assert [raw[a:b].decode() for a, b in zip(found.starts, found.ends)] == [x for t in texts for x in words_of(t)]
