"""Corpus operators against plain versions of what they compute, odd rows included."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from huckline.llm import bpe, decontaminate, gated_lm, language_id, simhash, substring_dedup, token_counts
from tests.llm.rows import ODD, SHARED, corpus, prose


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def ordered(rows):
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.FILE))
    found.no_padding()
    found.no_truncation()
    return found


def test_encoding_equals_the_tokenizer_library(spark, library):
    expected = []
    for doc_id, text in ODD:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert ordered(tuple(x) for x in bpe.encoding_digests(corpus(spark, ODD)).collect()) == ordered(expected)
    encoded = bpe.encode_documents(corpus(spark, ODD)).where("doc_id = 7").first()
    assert library.decode(encoded["ids"], skip_special_tokens=False) == encoded["decoded"]


def test_token_counts_equal_the_library_in_chunks_of_any_length(spark, library):
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 2048) for i, t in ODD]
    assert ordered(tuple(x) for x in token_counts.count_tokens(corpus(spark, ODD)).collect()) == ordered(expected)
    counter = token_counts.CountingTransducer(bpe.vocabulary_bytes(), states=50)
    for text in ["a  b\n", "<|endoftext|>x", "It's 12 o'clock…", " ", prose(3, 300, "theranoingsu")]:
        assert {counter.count(text, n) for n in (1, 2, 7, 1000)} == {len(library.encode(text, add_special_tokens=False).ids)}


def test_any_characters_are_encoded_and_counted_as_the_library_does(spark, library):
    """Marks, letters and capitals that Unicode tables of different years disagree on, too."""
    pick = random.Random(5)
    late = [chr(int(x.split("-")[0], 16)) for x in (bpe.LATE_MARKS + " " + bpe.LATE_LETTERS).split()] + [chr(x[0]) for x in bpe.LATE_CAPITALS]
    letters = late * 5 + [*map(chr, range(1, 0x3400))] + [*"aeiouAE \u0301\u0323'st"] * 50 + ["<|endoftext|>"] * 100
    encoder, counter = bpe.WordPairEncoder(bpe.vocabulary_bytes()), token_counts.CountingTransducer(bpe.vocabulary_bytes())
    for _ in range(1500):
        text = "".join(pick.choices(letters, k=pick.randint(1, 30)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids, ascii(text)
        assert {counter.count(text, n) for n in (1, 5, 1000)} == {len(ids)}, ascii(text)


def test_chunk_maps_compose_in_any_order():
    counter = token_counts.CountingTransducer(bpe.vocabulary_bytes())
    text = "unbelievably" * 30 + " and " + prose(3, 50)
    a, b, c, *_ = counter.maps(text, 100)
    left = token_counts.composed(token_counts.composed(a, b), c)
    right = token_counts.composed(a, token_counts.composed(b, c))
    for state in {token_counts.FIRST, a(token_counts.FIRST)[0], b(a(token_counts.FIRST)[0])[0]}:
        assert left(state) == right(state)
    assert left(token_counts.FIRST) == counter.read(token_counts.FIRST, counter.symbols(text.split()[0], [])[:300])


def test_repeated_windows_are_removed_from_all_copies(spark):
    rows = ODD + [(10, prose(4, 40) + " " + SHARED[: SHARED.index(" ", 150)]), (11, "x " * 36), (12, prose(5, 35)), (13, prose(5, 34)), (14, "y " + prose(5, 35))]
    texts = [(text or "").encode().split() for _, text in rows]
    starts = Counter(tuple(x[k: k + 35]) for x in texts for k in range(len(x) - 34))
    expected = []
    for (doc_id, _), words in zip(rows, texts):
        gone = {j for k in range(len(words) - 34) if starts[tuple(words[k: k + 35])] > 1 for j in range(k, k + 35)}
        expected.append((doc_id, len(words), len(gone), sha(b" ".join(x for k, x in enumerate(words) if k not in gone))))
    found = substring_dedup.remove_repeats(corpus(spark, rows), bucket_bytes=20_000)
    assert ordered(tuple(x) for x in found.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()) == ordered(expected)
    texts = {x["doc_id"]: x["text"] for x in found.where("doc_id > 1").collect()}
    assert texts[12] == "" and texts[14] == "y" and texts[4] == " \n " and texts[2] is None
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "runs", "row", "n_words", "n_removed", "kept_sha256"]


def test_near_copies_equal_all_pairs_of_fingerprints(spark):
    base = prose(6, 400).split()
    # Near copies, of which many share their keys, so that crowds are met too.
    near = [(100 + k, " ".join(base[:k] + ["changed"] + base[k + 1:])) for k in range(0, 400, 5)]
    rows = ODD + near

    def plain(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k: k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([plain(text) for _, text in rows], np.uint64)
    group = list(range(len(rows)))
    for k in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[k]) <= 2):
            old, new = group[j], group[k]
            group = [new if x == old else x for x in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in set(group)}
    expected = [(rows[k][0], f"{int(prints[k]):016x}", least[group[k]]) for k in range(len(rows))]
    found = simhash.near_duplicates(corpus(spark, rows))
    assert ordered(tuple(x) for x in found.select("doc_id", "fingerprint", "component_id").collect()) == ordered(expected)
    assert found.where("first").select("doc_id", "text_key").distinct().count() == len(set(group))


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_in_a_crowd_join_what_pairs_would(spark, distance):
    prints = [0, 1, 3, 7, 1 << 63, 1 << 63 | 1 << 40, 1 << 20, 0b11 << 21, 0xFF << 30, *(0xFFFF << 44 | x for x in (2, 5, 6, 7))]
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    frame = spark.createDataFrame([(x,) for x in signed], "fp long")
    found = {(a, b) for a, b in simhash.near_links(frame, distance, crowd=1).collect()}
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= distance for a, b in found)
    roots = lambda links: {frozenset(x) for x in _groups(signed, links)}
    pairs = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert roots(found) == roots(pairs)


def _groups(nodes, links):
    groups = [{x} for x in nodes]
    for a, b in links:
        one, other = (next(g for g in groups if x in g) for x in (a, b))
        if one is not other:
            groups.remove(other)
            one |= other
    return groups


def test_benchmark_windows_equal_a_plain_search(spark):
    item = prose(7, 25)
    items = [(1, item), (2, "Kurz, und gut!"), (3, None), (4, "..."), (10, item), (None, prose(8, 12)), (1, item)]
    benchmark = spark.createDataFrame([(*x, "extra") for x in items], "item_id long, text string, n_hit string")
    words = item.split()
    swapped = words[:4] + [words[5], words[4]] + words[6:10]
    rows = ODD + [(20, "so " + " ".join(words[3:14]).upper() + "?"), (21, "kurz und-gut kurz"), (22, " ".join(swapped)), (23, " ".join(words[:9])), (24, prose(8, 12))]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    windows = {(str(i or ""), tuple(w[k: k + 10])) for i, text in items if (w := split(text)) for k in range(max(1, len(w) - 9))}
    expected = []
    for doc_id, text in rows:
        w, hit, found = split(text), set(), set()
        for i, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k: k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(i)
        expected.append((doc_id, len(w), len(hit), sorted(found)))
    for block_words in (1_000_000, 20):  # in one block, and in several
        found = decontaminate.find_contamination(corpus(spark, rows), benchmark, block_words=block_words)
        # Rows equal in id and text get one result each.
        assert ordered(tuple(x) for x in found.select("doc_id", "n_words", "n_hit", "items").collect()) == ordered(expected)
        assert found.where("doc_id = 22").first()["near_items"] == ["1", "10"]


def test_languages_are_told_apart_on_unseen_texts(spark):
    letters = {"aa": "abcdelmn", "bb": "opqrstuv", "cc": "aeiouxyz"}
    rows = [(k, prose(k, 60, letters[lang]), lang) for k in range(90) if (lang := [*letters][k % 3])]
    code = language_id.learn_languages(corpus(spark, rows[:60] + [(None, None, "aa"), (1, "5", "zz")]))
    assert code.languages == ["aa", "bb", "cc"]
    found = language_id.identify_languages(corpus(spark, rows[60:]), code)
    assert found.where("lang_pred != lang OR ambiguous OR NOT score BETWEEN 0.6 AND 1").count() == 0
    odd = language_id.identify_languages(corpus(spark, ODD), code).where("text IS NULL OR NOT text RLIKE '\\\\p{L}'")
    assert {(x["lang_pred"], x["score"], x["ambiguous"]) for x in odd.collect()} == {("und", 0.0, True)}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 6, 7, 40])
def test_codewords_differ(n):
    words = language_id.codewords(n)
    assert len({tuple(x) for x in words}) == (n if n > 1 else min(n, 1))
    assert (np.abs(words.sum(axis=0)) < max(n, 1)).all()


def test_scores_beat_plain_counts_and_counts_are_exact(spark):
    # Made up: each text keeps to the words of one of two kinds, which only a memory of the text can tell.
    rows = ODD + [(k, prose(k % 7, 300, "abcd" if k % 2 else "wxyz")) for k in range(100, 220)]
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    is_out = lambda i: i is not None and i % 5 == 0
    texts = [(i, [*(t or "").encode().lower().split(), None]) for i, t in rows]
    counts = Counter(x for i, w in texts if not is_out(i) for x in w)
    total, distinct = sum(counts.values()), len(counts)
    expected = [(i, is_out(i), len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in w), 4)) for i, w in texts]
    found = gated_lm.score_documents(corpus(spark, rows), held_out, rounds=4, frequent=30).cache()
    assert ordered((*x[:5], round(x[5], 4)) for x in found.collect()) == ordered(expected)
    assert found.where("doc_id >= 100 AND held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_state_is_carried_through_the_whole_text():
    network = gated_lm.Network.fresh(np.full(gated_lm.CLASSES, 1 / gated_lm.CLASSES))
    text = np.random.default_rng(1).integers(0, gated_lm.CLASSES, 200)
    whole = gated_lm.log_probabilities(network, [text, text[:3]])
    assert np.allclose(whole, [gated_lm.log_probabilities(network, [x], at_once=1)[0] for x in (text, text[:3])], rtol=1e-5)
    state, total, before = np.zeros((1, network.hidden), np.float32), 0.0, gated_lm.END
    for x in text:
        state = network.step(np.array([before]), state)
        total, before = total + network.log_odds(state, np.array([x]))[0], x
    assert np.isclose(total, whole[0], rtol=1e-5)


def test_training_learns_from_every_part_of_a_text():
    text = np.repeat([3, 4, 5, 6, 7], 24)
    fresh = gated_lm.Network.fresh(np.full(gated_lm.CLASSES, 1 / gated_lm.CLASSES))
    learned = gated_lm.train(fresh, [text], 0.02)
    assert (learned.inputs != fresh.inputs).any(axis=1)[3:8].all()


def test_empty_tables(spark):
    none = corpus(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert bpe.encoding_digests(none).count() == token_counts.count_tokens(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == simhash.near_duplicates(none).count() == 0
    assert decontaminate.find_contamination(none, benchmark).count() == 0
    assert decontaminate.find_contamination(corpus(spark, ODD), benchmark).where("n_hit > 0").count() == 0
    assert gated_lm.score_documents(none, F.lit(False)).count() == 0
    assert gated_lm.score_documents(corpus(spark, ODD), F.lit(True)).where("score < 0").count() == len(ODD)
    code = language_id.learn_languages(none)
    assert {x["lang_pred"] for x in language_id.identify_languages(corpus(spark, ODD), code).collect()} == {"und"}


def test_a_chunk_sends_each_window_once():
    """However many documents of a chunk share a passage, and wherever it stands in them."""
    for n, shift in ((20, 1), (300, 1), (300, 0)):
        footer, own = np.arange(60, dtype=np.uint64), np.arange(1000, 1000 + 36 * n, dtype=np.uint64)
        words = np.concatenate([np.append(own[36 * k: 36 * k + 36 - shift * k % 18], footer) for k in range(n)])
        starts = np.cumsum([0] + [96 - shift * k % 18 for k in range(n)])[:-1]
        anchors = (np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))) % 18 == 0
        known, sent, waiting = substring_dedup.settled(words, anchors)
        assert sorted(words[sent]) == sorted({*words})
        assert {*words[anchors]} == {*words[sent][anchors[sent]]}
        copies = Counter(words[anchors].tolist())
        assert known.tolist() == [copies[x] > a for x, a in zip(words.tolist(), anchors.tolist())]
        assert (words[waiting[:, 0]] == words[waiting[:, 1]]).all() and {*waiting[:, 1]} <= {*sent}
        assert {*np.flatnonzero(known), *sent, *waiting[:, 0]} == {*range(len(words))}
