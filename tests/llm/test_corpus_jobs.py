"""Corpus jobs against plain definitions on small invented texts, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from backlogflow.llm.decontamination import benchmark_matches
from backlogflow.llm.embeddings import near_duplicate_vectors
from backlogflow.llm.license_notices import license_notices
from backlogflow.llm.mixing import mix_sources
from backlogflow.llm.near_duplicates import near_duplicate_components, one_of_each_group
from backlogflow.llm.personal_data import KINDS, learn_segments, pattern_spans, personal_data, training_texts
from backlogflow.llm.quality import learn_quality, quality_score
from backlogflow.llm.repeated_passages import _by_rare_shingles, band_keys, packed_keys, repeated_passages, unpacked_keys
from backlogflow.llm.token_counts import MergeTable, count_tokens
from backlogflow.llm.toxicity import LetterWords, TermAutomaton, choose_terms, learn_toxicity, toxicity_score
from backlogflow.llm.words import strings

SCHEMA = "doc_id long, text string, source string, n_shingles string, size string"


def prose(seed: int, words: int) -> list[str]:
    """Words made up for the test."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    edited = base[:100] + ["changed"] + base[101:]
    rows = [
        (5, " ".join(base), "a"), (3, " ".join(edited), "a"), (9, " ".join(base).upper(), None), (9, " ".join(base).upper(), None),
        (1, " ".join(prose(2, 150)), "b"), (2, "", "b"), (4, None, "c"), (None, " ".join(base), "a"), (6, "one", "c"), (7, "one", "c"),
        (8, " ".join(prose(3, 60) + prose(4, 60) + prose(5, 60)), "a"), (10, " ".join(prose(6, 60) + prose(4, 60) + prose(7, 60)), "d"),
    ]
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)


def test_near_duplicates_form_components(docs):
    got = {(row["doc_id"], row["component_id"], row["kept"]) for row in near_duplicate_components(docs, words=3, percent=85).collect()}
    assert got == {
        (5, 3, False), (3, 3, True), (9, 3, False), (1, 1, True), (2, 2, True), (4, 4, True), (None, 3, False), (6, 6, True), (7, 6, False),
        (8, 8, True), (10, 10, True),
    }


def test_one_document_of_each_group_stays(docs):
    left = one_of_each_group(docs, words=3, percent=85)
    assert left.columns == docs.columns
    assert sorted(row["doc_id"] or 0 for row in left.collect()) == [0, 1, 2, 3, 4, 6, 8, 10]


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    """Texts drawn for the test, each with copies that have some words changed, among them one group of 150 copies."""
    draw = random.Random(14)
    texts = []
    for number in range(40):
        base = prose(600 + number, draw.randint(3, 120))
        for _ in range(150 if number == 0 else draw.randint(1, 6)):
            texts.append(" ".join("new" if draw.random() < draw.choice([0, 0.01, 0.03]) else word for word in base))
    texts += ["", None, "one", "one", "two words", "long " * 100_000, "long " * 90_000 + "end"]
    sets = [shingle_set(text, 3) for text in texts]
    component = list(range(len(texts)))
    for right in range(len(texts)):
        for left in range(right):
            both = len(sets[left] & sets[right])
            if both and 100 * both >= 85 * (len(sets[left]) + len(sets[right]) - both) and component[left] != component[right]:
                low, high = sorted((component[left], component[right]))
                component = [low if x == high else x for x in component]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicate_components(rows, words=3, percent=85).collect()}
    assert found == {number: (len(sets[number]), component[number]) for number in range(len(texts))}


def test_benchmark_matches_equal_a_search_of_all_windows(spark):
    """Items and texts drawn for the test; shingles that fewer items share weigh more."""
    draw = random.Random(15)
    items = [prose(800 + number, draw.randint(20, 50)) for number in range(12)]
    items[1] = items[0][:10] + items[1]
    texts = []
    for number in range(120):
        item = ["new" if draw.random() < 0.02 else word for word in items[number % 12]]
        texts.append(prose(900 + number, draw.randint(0, 60)) + item * (number % 4 > 0) + prose(1100 + number, draw.randint(0, 60)))
    cut = lambda words: [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
    shared = Counter(shingle for item in items for shingle in set(cut(item)))
    weigh = lambda counts: sum(n * (1 + math.log(len(items) / shared.get(shingle, 1))) for shingle, n in counts.items())
    expected = {}
    for number, text in enumerate(texts):
        for place, item in enumerate(items):
            own, whole = Counter(cut(item)), cut(text)
            for at in range(max(1, len(whole) - len(cut(item)) + 1)):
                window = Counter(whole[at : at + len(cut(item))])
                value = weigh(own & window) / weigh(own | window)
                if value >= 0.8:
                    expected[number, place] = max(value, expected.get((number, place), 0))
    frame = lambda rows, name: spark.createDataFrame([(n, " ".join(row)) for n, row in enumerate(rows)], f"{name} long, text string")
    found = {(row["doc_id"], row["item_id"]): row["similarity"] for row in benchmark_matches(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    assert len(expected) > 50 and found == pytest.approx(expected)
    assert benchmark_matches(frame(texts, "doc_id"), frame(items, "item_id").where("false")).count() == 0
    assert benchmark_matches(frame(texts, "doc_id").where("false"), frame(items, "item_id")).count() == 0


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    assert near_duplicate_components(none).count() == 0
    assert mix_sources(none).count() == 0
    assert repeated_passages(none).count() == 0


def test_shared_passage_is_found(docs):
    found = {row["doc_id"]: row for row in repeated_passages(docs).collect()}
    assert {8, 10} <= set(found) and 1 not in found
    for number in (8, 10):
        assert 60 <= found[number]["first_word"] <= 85 and 20 <= found[number]["n_words"] <= 60


def test_shared_passages_of_51_words_are_found_to_their_ends(spark):
    texts = []
    for number in range(300):
        shared = prose(1000 + number, 51)
        texts += [prose(3000 + number, 40) + shared + prose(5000 + number, 40), prose(7000 + number, 30) + shared + prose(9000 + number, 30)]
    rows = spark.createDataFrame([(number, " ".join(text)) for number, text in enumerate(texts)], "doc_id long, text string")
    found = {row["doc_id"]: (row["first_word"], row["n_words"]) for row in repeated_passages(rows).collect()}
    assert found.keys() == set(range(600))
    exact = sum(place == (30 if number % 2 else 40, 51) for number, place in found.items())
    assert exact >= 550 and all(words >= 40 for _, words in found.values())


def test_similar_paragraphs_share_a_key():
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(4000):
        shared = draw.integers(0, 1 << 63, 8, dtype=np.uint64)
        sets += [np.append(shared, draw.integers(0, 1 << 63, 1, dtype=np.uint64)) for _ in range(2)]
    keys = np.stack(band_keys(np.concatenate(sets), np.arange(0, 9 * len(sets) + 1, 9)), axis=1)
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() > 0.99


def test_paragraphs_of_a_chain_meet_only_those_like_them(spark):
    # Each set shares half of its shingles with the next one, so all 2000 hang together; every tenth has a near copy.
    sets = [list(range(5 * number, 5 * number + 10)) for number in range(2000)]
    copies = [[*own[:-1], -own[0] - 1] for own in sets[::10]]
    rows = spark.createDataFrame(list(enumerate(sets + copies)), "id long, shingles array<int>")
    groups = {}
    for row in _by_rare_shingles(rows, 80).collect():
        groups.setdefault(row["group"], set()).add(row["id"])
    assert all(any({10 * number, 2000 + number} <= group for group in groups.values()) for number in range(200))
    assert sum(len(group) ** 2 for group in groups.values()) < 50_000


def test_paragraphs_without_a_like_meet_none_however_many_there_are(spark):
    # 200,000 sets of ten shingles that no other set has, but for ten sets with a near copy.
    alone = spark.range(200_000).select("id", F.transform(F.sequence(F.lit(0), F.lit(9)), lambda step: (F.col("id") * 10 + step).cast("int")).alias("shingles"))
    copies = [(-number - 1, [*range(10 * number, 10 * number + 9), -number - 1]) for number in range(10)]
    groups = {}
    for row in _by_rare_shingles(alone.unionByName(spark.createDataFrame(copies, alone.schema)), 80).toLocalIterator():
        groups.setdefault(row["group"], set()).add(row["id"])
    assert {frozenset(group) for group in groups.values()} == {frozenset({number, -number - 1}) for number in range(10)}


def test_passages_of_one_repeated_word_are_found(spark):
    texts = [prose(21, 40) + ["ea"] * 60 + prose(22, 40), prose(23, 40) + ["ea"] * 90, ["u", "v"] * 40, prose(24, 30) + ["v", "u"] * 30, prose(25, 80)]
    rows = spark.createDataFrame([(number, " ".join(text)) for number, text in enumerate(texts)], "doc_id long, text string")
    found = {row["doc_id"]: (row["first_word"], row["n_words"]) for row in repeated_passages(rows).collect()}
    assert found.keys() == {0, 1, 2, 3}
    for number, (first, words) in enumerate([(40, 60), (40, 90), (0, 80), (30, 60)]):
        assert first <= found[number][0] <= first + 2 and words - 2 <= found[number][1] <= words


def test_mix_reaches_targets(docs):
    rows = mix_sources(docs).select("source", "mix.*").collect()
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
        assert row["taken"] <= 3 * row["size"]
    for members in by_source.values():
        assert sum(row["size"] for row in members) == members[0]["source_size"]
    assert sum(members[0]["target"] for members in by_source.values()) == pytest.approx(sum(row["size"] for row in rows))
    for source in ("a", "b", "c", "d"):
        assert sum(row["taken"] for row in by_source[source]) == pytest.approx(by_source[source][0]["target"], abs=2)


def test_benchmark_items_are_found(spark, docs):
    item = prose(4, 60)[5:40]
    near = item[:17] + ["other"] + item[18:]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(near)), (3, " ".join(prose(8, 30))), (4, None), (5, "")], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in benchmark_matches(docs, items, least=0.6).collect()}
    assert found == {(8, 1), (10, 1), (8, 2), (10, 2)}
    assert {row["item_id"] for row in benchmark_matches(docs, items).collect()} == {1}


def test_documents_shorter_than_an_item_are_compared_as_a_whole(spark):
    item = prose(31, 50)
    texts = [item[:48], item[2:], item[:30], item, prose(32, 20)]
    rows = spark.createDataFrame([(number, " ".join(text)) for number, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(prose(33, 50)))], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["similarity"] for row in benchmark_matches(rows, items).collect()}
    assert found == {(0, 1): pytest.approx(44 / 46), (1, 1): pytest.approx(44 / 46), (3, 1): 1}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((6, 16))
    vectors = [(i, (base[i % 6] + 0.05 * draw.standard_normal(16)).tolist(), i % 2) for i in range(40)]
    vectors += [(40, vectors[0][1], 0), (41, None, 0), (42, [0.0] * 16, 0), (43, [float("nan")] * 16, 0), (44, vectors[0][1], None)]
    got = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v), label) for i, v, label in vectors if i < 41]
    for i, v, label in usable:
        linked = [j for j, w, other in usable if j != i and other == label and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w)]
        assert got[i] == (len(linked), min([i, *linked]))
    assert all(got[i] == (0, i) for i in range(41, 45))


def test_license_namings_ignore_what_stands_between_words(spark):
    texts = ["The MIT--License, and mit license", "submit license", "mit", None, "Apache Licence", "general\npublic license"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: [(x["label"], x["edits"], x["first_word"]) for x in row["found"]] for row in license_notices(rows).collect()}
    assert found == {0: [("mit", 0, 1), ("mit", 0, 4)], 1: [], 2: [], 3: [], 4: [("apache", 1, 0)], 5: [("gpl", 0, 0)]}


def test_short_words_of_a_notice_are_never_misspelt(spark):
    texts = {
        "it license": [], "kit license": [], "mit licence": [("mit", 1)], "mitt license": [], "Released under the Apach License": [("apache", 1)],
        "genral public licence": [("gpl", 2)], "licensed undr cc by": [("cc-by", 1)], "licensed under cc my": [], "license": [],
        "word " * 300_000 + "mit license": [("mit", 0)],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: [(x["label"], x["edits"]) for x in row["found"]] for row in license_notices(rows).collect()}
    assert found == dict(enumerate(texts.values()))
    assert license_notices(rows.where("false")).count() == 0


def test_exact_notices_equal_a_plain_search(spark):
    """Texts of words and separators drawn for the test; each notice is looked for word by word."""
    draw = random.Random(12)
    parts = ["mit", "license", "apache", "general", "public", "License", "MIT", "é", "x"]
    texts = ["".join(draw.choice(parts) + draw.choice([" ", "-", "\n", ", ", "\x00"]) for _ in range(draw.randint(0, 30))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    notices = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for row in license_notices(rows, notices).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row["doc_id"]].lower())
        expected = sorted((label, at) for notice, label in notices.items() for at in range(len(words)) if words[at : at + len(notice.split())] == notice.split())
        assert row["n_words"] == len(words)
        assert sorted((x["label"], x["first_word"]) for x in row["found"] if not x["edits"]) == expected


def test_personal_data_patterns():
    # Numbers and addresses made up for the test.
    text = "a@b@c.com, 1.2.3.4 300.1.1.1 4539 1488 0343 6467 +1 (017) 555-7713"
    assert [(kind, text[start:end]) for kind, start, end in pattern_spans(text)] == [
        (0, "b@c.com"), (1, "1.2.3.4"), (3, "+1 (017) 555-7713"),
    ]
    assert [kind for kind, _, _ in pattern_spans("card 4539148803436467.")] == [2]


def test_personal_data_is_learned_from_distinct_and_later_places(spark):
    # Numbers and addresses made up for the test.
    copies = [("room 7 " + "word " * 20,)] * 50
    late = ("room 8 " + "word " * 500 + "call +1 (017) 555-7713 now",)
    texts = training_texts(spark.createDataFrame([*copies, late], "text string"), "text", 3)
    assert len(texts) == len(set(texts)) == 3
    assert any("+1 (017) 555-7713" in text for text in texts)


def found_term(automaton: TermAutomaton, text: str) -> tuple[str, int] | None:
    """The term that the first word of a text matches, with its edits."""
    words = LetterWords.of([text])
    state = automaton.match(words.letters, words.start[:1], words.end[:1])[0]
    return (automaton.terms[automaton.term[state]], int(automaton.edits[state])) if automaton.term[state] >= 0 else None


def test_terms_are_recognised_with_one_edit():
    automaton = TermAutomaton(["clown", "scum", "дурак", "дурно", "笨蛋"])
    for text, found in {
        "clown": ("clown", 0), "Clowns": ("clown", 0), "clwn": ("clown", 1), "cl0wn": ("clown", 1), "cloown": ("clown", 1), "clöwn": ("clown", 1),
        "«clown»": ("clown", 0), "scum": ("scum", 0), "дурак": ("дурак", 0), "ДУРАКИ": ("дурак", 0), "дурк": ("дурак", 1), "дуурак": ("дурак", 1),
        "笨蛋": ("笨蛋", 0), "crowd": None, "scam": None, "the": None, "дом": None, "笨": None,
    }.items():
        assert found_term(automaton, text) == found, text


def test_one_edit_is_found_against_plain_edit_distance():
    """Words made up for the test: a term matches when some beginning of the word is at most one edit away."""
    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    draw = random.Random(9)
    terms = ["abбab", "bбbaaé", "aab"]
    automaton = TermAutomaton(terms)
    for _ in range(3000):
        word = "".join(draw.choices("abбé", k=draw.randint(1, 8)))
        allowed = [least for term in terms if (least := min(edits(word[:n], term) for n in range(len(word) + 1))) <= (len(term) >= 5)]
        found = found_term(automaton, word)
        assert (found and found[1]) == min(allowed, default=None), word


def test_quoted_terms_have_marks_on_both_sides():
    texts = ["He said “you clown” twice", "a clown \"now\"", "«clown»", "x " * 9 + "clown", "", "\"clown"]
    words = LetterWords.of(texts)
    hits = np.array([n for n, (a, b) in enumerate(zip(words.start, words.end)) if "".join(map(chr, words.letters[a:b])) == "clown"])
    assert words.quoted(hits, np.searchsorted(words.first, hits, "right") - 1).tolist() == [True, False, True, False, False]


def test_toxicity_is_learned_and_scores_odd_rows(spark):
    """Insults made up for the test, in two scripts; half of the rows is held out."""
    rows = []
    for number in range(400):
        words = prose(number, 40)
        if number % 4 == 0:
            words[number % 30 : number % 30] = ["zlorpface", "you"] if number % 8 else ["злорпик", "ты"]
        rows.append((number, " ".join(words), "clash"))
    docs = spark.createDataFrame([*rows, (400, None, None), (401, "", None), (401, "", None), (402, "fine " * 200_000 + "Zlorpfaces zlorpfcae", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    scored = [(row["doc_id"], row["score"]) for row in docs.select("doc_id", toxicity_score(model)("text").alias("score")).collect()]
    assert len(scored) == 404 and all(0 <= score <= 1 for _, score in scored)
    assert all((score >= 0.5) == (number % 4 == 0) for number, score in scored if 200 <= number < 400)
    assert all(score < 0.5 for number, score in scored if number in (400, 401))
    for docs_seen, labels_seen in ((docs.where("false"), labels), (docs, labels.where("false"))):
        empty = learn_toxicity(docs_seen, labels_seen)
        assert docs_seen.where(toxicity_score(empty)("text") > 0.5).count() == 0


def test_rare_terms_with_clear_evidence_are_kept():
    # Terms and counts made up for the test: one language has most of the toxic texts.
    common = [(f"{a}{b}clown", 500, 0) for a in "abcdefghijkl" for b in "abcdefghij"]
    rows = [*common, ("payas", 12, 0), ("payaso", 12, 0), ("payasa", 1, 0), ("often", 30, 900)]
    assert choose_terms(rows, 2000, 8000).keys() == {*(term for term, _, _ in common), "payaso"}
    assert choose_terms([("toll", 20, 0), ("tollpatsch", 19, 0), ("tollwut", 9, 0)], 2000, 8000).keys() == {"tollpatsch", "tollwut"}


def test_token_counts_equal_the_library():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    draw = random.Random(3)
    parts = [*"ab  \n\t's'tr'revel'llmd.,!?019éß漢🙂\x85", "<|endoftext|>", "aaaa", "the ", "''"]
    texts = ["", None, "a" * 3000, "x<|endoftext|>y", *("".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000))]
    expected = [len(found.ids) for found in library.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    assert count_tokens(strings(pa.array(texts)), MergeTable(path)).tolist() == expected


def test_packed_keys_come_back_twice_at_most():
    keys = np.random.default_rng(2).integers(-(1 << 62), 1 << 62, 5000)
    keys = np.concatenate([keys, keys[:300], keys[:100], keys[:100]])
    back = np.concatenate([unpacked_keys(*part, 16) for part in packed_keys(keys, 16)])
    low = np.sort(keys & ((1 << 40) - 1))
    values, counts = np.unique(low, return_counts=True)
    assert back.tolist() == np.repeat(values, np.minimum(counts, 2)).tolist()
    assert list(packed_keys(keys[:0], 16)) == []


def test_every_long_shared_passage_is_found(spark):
    """Against all windows of 51 words: each document with one that stands elsewhere has a passage there."""
    draw = random.Random(4)
    shared = [prose(100 + n, 52 + n) for n in range(30)]
    texts = [prose(200 + n, draw.randint(5, 60)) + shared[n % 30] + prose(300 + n, draw.randint(0, 40)) for n in range(60)] + [prose(400 + n, 90) for n in range(20)]
    frame = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id long, text string").repartition(5)
    windows = {}
    for n, text in enumerate(texts):
        for start in range(len(text) - 50):
            windows.setdefault(tuple(text[start : start + 51]), set()).add(n)
    expected = {n for docs_of in windows.values() if len(docs_of) > 1 for n in docs_of}
    assert len(expected) == 60
    found = repeated_passages(frame).collect()
    assert {row["doc_id"] for row in found} == expected
    for row in found:
        own = shared[row["doc_id"] % 30]
        start = texts[row["doc_id"]].index(own[0])
        assert start - 3 <= row["first_word"] <= start + 3 and abs(row["n_words"] - len(own)) <= 6


def test_numbers_in_other_notations_and_plain_numbers(spark):
    """Learned from texts with plainly written numbers, all made up for the test."""
    draw = random.Random(6)
    digits = lambda count: "".join(draw.choices("0123456789", k=count))
    texts = [(n, " ".join([*prose(n, 12), f"+1 ({digits(3)}) 555-{digits(4)}", *prose(n + 500, 12), "4111 1111 1111 1111"])) for n in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = learn_segments(docs)
    for text in (
        "Seen at 2024-01-15 10:30 there", "born 12.03.1984 in", "order 12345678 was", "ISBN 978-3-16-148410-0 is", "pages 100-120, 1999-2004 of",
        "at 10:30 - 12:45 we", "version 10.2.33 now", "a sum of 1 234 567 or",
    ):
        assert model.spans(text) == [], text
    for span in ("1-604-555-3797", "1.604.555.3797", "001 (604) 555-3797", "4111-1111-1111-1111", "4111.1111.1111.1111"):
        assert [f"call {span} now"[start:end] for _, start, end in model.spans(f"call {span} now")] == [span]
    row = personal_data(docs.limit(1), model).first()
    text = texts[row["doc_id"]][1]
    spans = sorted((kind, start, end) for kind, start, end in pattern_spans(text))
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (0, 0, 1, 1)
    assert row["base_sha256"] == hashlib.sha256(",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def test_quality_has_a_score_without_labels(spark):
    schema = "doc_id long, text string, lang string, source string, quality int"
    docs = spark.createDataFrame([(1, "Some text.", "en", "a", 9), (2, None, None, None, None)], schema)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        score = quality_score(learn_quality(docs, known))
        assert [row["score"] for row in docs.select(score.alias("score")).collect()] == [0.5, 0.5]
    assert learn_quality(docs.where("false"), labels) is None


def test_quality_is_learned_from_labels(spark):
    """Good texts are prose and bad ones symbols, made up for the test; half of them is held out."""
    rows = [(n, " ".join(prose(n, 60)) + "." if n % 2 else "$$ ## 12 %% " * 30, "en", "a") for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(100)], "doc_id long, quality int")
    scored = docs.where("doc_id >= 100").select("doc_id", quality_score(learn_quality(docs, labels)).alias("score")).collect()
    assert sum((row["score"] >= 0.5) == bool(row["doc_id"] % 2) for row in scored) >= 97
