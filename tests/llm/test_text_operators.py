"""Text operators on small rows against plain-Python versions: nulls, empty and long texts, repeats, empty tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from sporecast.llm import language, mixing, near_duplicates, pieces, quality, repeated_passages, toxicity
from sporecast.llm.automaton import SuffixAutomaton

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, score int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up for the test: copies, edited copies, shared passages, odd white space, nulls and a long text."""
    passage, base = invented(1, 60), invented(2, 120)
    edited = base.split()
    edited[50] = "changed"
    return {
        1: base,
        2: " ".join(edited),
        3: base.upper().replace(" ", "\n", 5),
        4: None,
        5: "",
        6: " \t\r\n",
        7: "one two",
        8: "One  two",
        9: invented(3, 30) + "\n" + passage + " " + invented(4, 30),
        10: passage + "\v" + invented(5, 20),
        11: invented(6, 10) + " " + " ".join(passage.split()[5:]) + "\n",
        12: invented(7, 9000),
        13: "same line\nsame line\nother\n\nsame line",
        14: "é ü 漢字 ▁ x y 😀",
        15: "spam " * 70,
        16: "x" * 5000,
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "kept", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(spark, documents, texts, empty):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    similarity = near_duplicates.Similarity(words=3, percent=85)
    found = near_duplicates.near_duplicates(spark, documents, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert group[2] == group[3] == 1 and group[8] == 7
    kept = near_duplicates.drop_near_duplicates(spark, documents, similarity)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in group if group[i] == i}
    assert near_duplicates.near_duplicates(spark, empty).count() == 0


def test_groups_need_links_not_a_common_centre():
    """A chain: neighbours agree in 8 of 10 elements, the ends in 6."""
    sets = [np.arange(i, i + 9) for i in range(3)]
    shingles, counts = np.concatenate(sets), np.array([9, 9, 9])
    assert near_duplicates.linked_groups(shingles, counts, 80).tolist() == [0, 0, 0]
    assert near_duplicates.linked_groups(shingles, counts, 81).tolist() == [0, 1, 2]


def test_large_candidate_groups_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    words = invented(8, 100).split()
    rows = [(i, " ".join([*words[:i], f"edit{i}", *words[i + 1 :]])) for i in range(30)]
    found = near_duplicates.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def kept_words(texts, window):
    first, out = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        runs = [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
        gone = {k + j for k, run in enumerate(runs) if first.get(run, i) < i for j in range(window)}
        for run in runs:
            first.setdefault(run, i)
        out[i] = (len(words), [w for k, w in enumerate(words) if k not in gone])
    return out


@pytest.mark.parametrize("window, anchor", [(50, 15), (6, 2)])
def test_repeated_passages_match_a_window_index(spark, documents, texts, empty, window, anchor):
    found = repeated_passages.remove_repeated_passages(spark, documents.drop("n_words"), window, anchor, counted=True)
    expected = kept_words(texts, window)
    for row in found.collect():
        n, kept = expected[row.doc_id]
        assert (row.n_words, row.n_removed, WORD.findall(row.text or "")) == (n, n - len(kept), kept)
        assert row.n_removed or row.text == texts[row.doc_id]
    assert repeated_passages.remove_repeated_passages(spark, documents).columns == documents.columns
    assert repeated_passages.remove_repeated_passages(spark, empty).count() == 0


def test_windows_first_seen_outside_the_anchors_first_document(spark):
    """Few distinct words and short anchors, so most anchors have other windows in their first document."""
    texts = {i: invented(i, 60, "ab") for i in range(40)}
    texts |= {i + 100: " ".join(texts[i].split()[10:30] + texts[39 - i].split()[5:40]) for i in range(40)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(spark, documents, 8, 1)
    expected = kept_words(texts, 8)
    assert {r.doc_id: WORD.findall(r.text) for r in found.collect()} == {i: kept for i, (_, kept) in expected.items()}


def test_automaton_knows_the_smallest_owner():
    automaton = SuffixAutomaton()
    automaton.add_passage([1, 2, 3, 4], 7)
    automaton.add_passage([9, 2, 3, 4], 5)
    automaton.finish()
    assert automaton.matched_windows([2, 3, 4, 1, 2, 3], 3, 6) == [True, False, False, False]
    assert automaton.matched_windows([1, 2, 3], 3, 8) == [True]


def test_quality_measures_match_plain_counts(spark, documents, texts, empty):
    for row in quality.judge(spark, documents).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality.judge(spark, empty).count() == 0


def test_thresholds_adapt_to_the_group(spark):
    """Made up for the test: one source writes many symbols throughout, the other never but once."""
    rows = [(i, invented(i, 40).replace(" ", " # "), "en", "code") for i in range(300)]
    rows += [(1000 + i, invented(i, 40), "en", "prose") for i in range(300)]
    rows.append((5000, invented(9, 40).replace(" ", " # "), "en", "prose"))
    judged = quality.judge(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {5000}


def test_targets_share_out_what_full_sources_cannot_use(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size long")
    rows = mixing.source_targets(mixing.cyclic_weights(sources)).collect()
    target = {r.source: r.target for r in rows}
    assert target["a"] == 30 and target[None] == 0
    assert target["b"] == pytest.approx(970 * 2 / 3) and target["c"] == pytest.approx(970 / 3)


def test_mixing_repeats_and_thins_reproducibly(spark, documents, empty):
    many = spark.createDataFrame(
        [(i, invented(i, 20), "en", "s" + "0112222222"[i % 10], "kept", 1) for i in range(3000)], SCHEMA
    )
    taken = Counter(r.doc_id for r in mixing.mix_documents(many).collect())
    assert taken == Counter(r.doc_id for r in mixing.mix_documents(many.repartition(7)).collect())
    by_source = Counter({s: 0 for s in ("s0", "s1", "s2")})
    for i, n in taken.items():
        by_source["s" + "0112222222"[i % 10]] += n
    assert max(taken.values()) == 3 and by_source["s0"] == 900
    assert by_source["s1"] == pytest.approx(1400, rel=0.08) and by_source["s2"] == pytest.approx(700, rel=0.08)
    assert mixing.mix_documents(documents).columns == documents.columns
    assert mixing.mix_documents(empty).count() == 0


def test_pieces_without_dropout_are_those_of_the_library(texts):
    model = pieces.vocabulary_bytes()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [t for t in texts.values() if t is not None and "▁" not in t]
    ids, counts = pieces.PieceCoder(model, dropout=0.0).encode(pa.array(plain))
    ends = np.cumsum(counts)
    assert [ids[e - n : e].tolist() for e, n in zip(ends, counts)] == processor.encode(plain)


def test_dropout_varies_segmentations_and_decodes(spark, documents, texts, empty):
    model = pieces.vocabulary_bytes()
    runs = [pieces.encode_texts(spark, documents, model, dropout=0.3, seed=s).select("doc_id", "token_ids", "round_trip") for s in (1, 1, 2)]
    first, again, other = ({r.doc_id: r.token_ids for r in run.collect()} for run in runs)
    assert first == again and first != other
    assert first[4] is None and first[5] == []
    decoded = {r.doc_id: r.text for r in pieces.decode_texts(spark, runs[2], model).collect()}
    assert decoded == texts
    assert pieces.encode_texts(spark, empty, model).count() == 0


def test_languages_are_told_apart(spark, documents, empty):
    letters = {"aa": "abcde", "bb": "mnopq", "cc": "uvwxyz"}
    rows = [(i, invented(i, 30, letters[lang]), lang) for i in range(90) for lang in [sorted(letters)[i % 3]]]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(i, invented(1000 + i, 12, alphabet), lang) for i, (lang, alphabet) in enumerate(letters.items())]
    asked += [(10, None, "und"), (11, "12 + 3", "und"), (12, "", "und")]
    found = language.identify_languages(spark, spark.createDataFrame(asked, "doc_id long, text string, lang string"), model)
    for row in found.collect():
        assert row.lang_pred == row.lang and 0 <= row.score <= 1
    nothing = language.fit(empty)
    assert {r.lang_pred for r in language.identify_languages(spark, documents, nothing).collect()} == {"und"}


def test_every_occurrence_and_copy_draws_its_own_segmentation(spark):
    """Made up for the test: one word many times over, in a document that is taken three times."""
    model, text = pieces.vocabulary_bytes(), " ".join(["international"] * 200)
    table = spark.createDataFrame([(1, text, "a"), (2, text * 50, "b")], "doc_id long, text string, source string")
    mixed = mixing.mix_documents(table, copy_column="copy").where("doc_id = 1")
    rows = pieces.encode_texts(spark, mixed, model, dropout=0.3, copy_column="copy").collect()
    assert len({tuple(r.token_ids) for r in rows}) == 3 and all(r.round_trip for r in rows)
    coder = pieces.PieceCoder(model, dropout=0.3)
    spelled = [coder.spelled[coder.spelled_from[i] : coder.spelled_from[i] + coder.spelled_size[i]].tobytes() for i in rows[0].token_ids]
    assert len(set("|".join(p.decode() for p in spelled).split(" "))) > 8


def test_toxic_documents_are_found(spark, documents, empty):
    """Made up for the test: the word 'gravelhead' marks toxic texts."""
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, invented(i, 60, alphabet) + " gravelhead" * (3 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.where("doc_id < 300").select("doc_id", "toxic")
    left = toxicity.drop_toxic(spark, table, labels)
    assert left.columns == table.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _, toxic in rows if not toxic}
    no_labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(spark, documents, no_labels).count() == documents.count()
    assert toxicity.drop_toxic(spark, empty, labels).count() == 0


def test_toxicity_models_count_every_labelled_document(spark):
    """Made up for the test: one document in four is labelled toxic."""
    rows = [(i, invented(i, 40), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    few, all_ = (toxicity.fit(spark, table, table, max_labelled=n).models for n in (40, 200))
    assert few.units.tolist() == all_.units.tolist() and few.ratios.tolist() == all_.ratios.tolist()


def test_toxicity_models_are_kneser_ney_estimates():
    """Against probabilities worked out piece by piece; made-up texts, the toxic ones last."""
    texts = ["moss grows here", "moss and fern", "fern fern fern fern", "gravelhead moss", "gravelhead gravelhead gravelhead"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([0, 0, 0, 1, 1], pa.int32())], names=["text", "part"])
    counted = pa.Table.from_batches(toxicity._unit_counts(iter([batch])))
    models = toxicity.class_models(*(counted[c].to_numpy() for c in ("part", "unit", "n", "texts")))
    pieces_of = [[(w[i : i + 4], i > 0) for w in t.split() for i in range(0, len(w), 4)] for t in texts]
    spread = Counter(p for own in pieces_of for p in set(own))
    chance = []
    for own in (pieces_of[:3], pieces_of[3:]):
        n = Counter(p for t in own for p in t)
        discount = {p: 10 * n[p] / (10 + n[p]) for p in spread}
        left = sum(discount.values()) / n.total()
        chance.append({p: (n[p] - discount[p]) / n.total() + left * spread[p] / spread.total() for p in spread})
    expected = {int.from_bytes(p.encode(), "big") << 1 | later: np.log(chance[1][p, later] / chance[0][p, later]) for p, later in spread}
    assert dict(zip(models.units.tolist(), models.ratios.tolist())) == pytest.approx(expected)


def test_scores_depend_on_the_text_alone(spark):
    """Made up for the test: the same texts with other languages, sources, ids and neighbours."""
    rows = [(i, invented(i, 50) + " gravelhead" * (2 * (i % 3 == 0)), "xx", int(i % 3 == 0)) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(spark, table, table)
    changed = spark.createDataFrame([(900 - i, t, "yy" if i % 2 else None, 0) for i, t, *_ in reversed(rows)], table.schema).repartition(5)
    scores = [{r.text: r.score for r in toxicity.score_documents(spark, t, model).collect()} for t in (table, changed)]
    assert scores[0] == scores[1]
    assert toxicity.fit(spark, table.drop("lang"), table).models.ratios.tolist() == model.models.ratios.tolist()


def test_a_language_does_not_depend_on_the_neighbouring_text():
    rng = np.random.default_rng(8)
    weights = rng.standard_normal((language.BITS, language.FEATURES)).astype(np.float32)
    codewords = language.make_codewords(3)
    model = language.LanguageModel(["a", "b", "c"], codewords, weights[: codewords.shape[1]], np.full(codewords.shape[1], 1 / codewords.shape[1]))
    texts = ["hi you", "zzz", None, "é", "a", "some longer words", "", "b c"] * 3
    rng.shuffle(texts)
    found, scores, _ = language.identify(pa.array(texts), model)
    for text, lang, score in zip(texts, found, scores):
        alone = language.identify(pa.array([text], pa.string()), model)
        assert (alone[0][0], float(alone[1][0])) == (lang, pytest.approx(score))


def test_toxic_words_may_differ_from_ordinary_ones_in_an_accent(spark):
    """Made up for the test: 'gréd' marks toxic texts, 'gríd' ordinary ones, in one of two languages."""
    rows = [
        (i, invented(i, 60) + (" gréd" if i % 4 == 0 else " gríd") * 3 * (i % 2 == 0), "xx" if i % 2 else "yy", int(i % 4 == 0))
        for i in range(800)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    left = toxicity.drop_toxic(spark, table, table.where("doc_id < 600").select("doc_id", "toxic"))
    assert {r.doc_id for r in left.collect()} == {i for i, _, _, toxic in rows if not toxic}


def test_passages_of_rows_that_share_an_id(spark):
    """Made up for the test: one id with texts of different lengths, one of them twice."""
    passage, short, long = invented(21, 60), invented(22, 5), invented(23, 300)
    rows = [(1, passage), (2, short), (2, f"{long} {passage}"), (2, f"{passage} {short}"), (2, f"{passage} {short}"), (2, None)]
    found = repeated_passages.remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), counted=True)
    want = [(1, 60, 0), (2, 0, 0), (2, 5, 0), (2, 65, 60), (2, 65, 60), (2, 360, 60)]
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in found.collect()) == want
