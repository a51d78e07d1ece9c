"""Token alignment, trees of conversations and links of embeddings against plain versions."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from huckline.llm.bpe import byte_letters
from huckline.llm.conversation_tries import prefix_tree
from huckline.llm.lattice_neighbours import near_embeddings
from huckline.llm.token_alignment import FIRST, SECOND, alignments
from tests.llm.rows import ODD, corpus, prose


def aligned_plainly(text, a_tool, b_tool):
    """Walks both token lists side by side; None if a vocabulary can't spell the text."""
    letters = {x: b for b, x in enumerate(byte_letters())}
    a, b = a_tool.encode(" " + text, add_special_tokens=False).ids, b_tool.encode(text)
    a_raw = [bytes(letters[x] for x in a_tool.id_to_token(i)) for i in a]
    b_raw = [bytes([int(b_tool.id_to_piece(i)[3:5], 16)]) if b_tool.is_byte(i) else b_tool.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_raw) == b"".join(b_raw) == f" {text}".encode():
        return None
    i = j = a_end = b_end = 0
    links, groups = [], []
    while i < len(a) or j < len(b):
        if a_end == b_end:
            groups.append(([a[i]], [b[j]]))
            a_end, b_end, i, j = a_end + len(a_raw[i]), b_end + len(b_raw[j]), i + 1, j + 1
        elif a_end < b_end:
            groups[-1][0].append(a[i])
            a_end, i = a_end + len(a_raw[i]), i + 1
        else:
            groups[-1][1].append(b[j])
            b_end, j = b_end + len(b_raw[j]), j + 1
        links.append((a[i - 1], b[j - 1]))
    return len(a), len(b), links, ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)


def test_token_alignment(spark):
    texts = [*ODD, (20, "two  spaces, \n lines\n\n and end "), (21, " "), (22, "\t x"), (23, "a▁b"), (24, "日本語 テキスト 🙂"), (25, prose(5, 300) + SPECIAL)]
    folder = os.environ["TOKENIZER_DIR"]
    a_tool, b_tool = Tokenizer.from_file(f"{folder}/{FIRST}"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{SECOND}")
    a_tool.encode_special_tokens = True
    found = [(x, aligned_plainly(text, a_tool, b_tool) if text else None) for x, text in texts]
    count = Counter(pair for _, x in found if x for pair in x[2])
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    expected = []
    for doc_id, x in found:
        n_a, n_b, links, groups = x or (0, 0, [], "")
        expected.append((doc_id, n_a, n_b, groups.count(";") + 1 if x else 0, len(links), sum(count[p] == best[p[1]] for p in links),
                         sum(map(count.get, links)), hashlib.sha256(groups.encode()).hexdigest() if x else ""))
    got = [tuple(x) for x in alignments(corpus(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert dict(found)[23] is None and dict(found)[20] is not None
    assert alignments(corpus(spark, [])).count() == 0


SPECIAL = " <|endoftext|> <s> </s><0x41>"
TURNS = "conv_id long, turn long, role string, text string, path string, key int"


def tree_plainly(conversations):
    nodes, children = defaultdict(list), Counter()
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            nodes[conversations[conv][:depth]].append(conv)
    children.update(x[:-1] for x in nodes if x)
    leaves, saved = Counter(), Counter()
    for path, members in nodes.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(members) - 1) * len(path[-1][1].split()) if path else 0
    ends = lambda path: ",".join(str(x) for x in nodes[path] if conversations[x] == path)
    return sorted((x[0], len(path), nodes[path[:-1]][0] if path else -1, len(x), children[path], leaves[path], saved[path],
                   hashlib.sha256(ends(path).encode()).hexdigest()) for path, x in nodes.items())


@pytest.mark.parametrize("shard_turns", [10**6, 40])
def test_conversation_tree(spark, shard_turns):
    # Made-up chats: some share beginnings, many are equal, one is long, two have no turns.
    pick = random.Random(4)
    chats = {c: tuple((pick.choice(["user", "bot", ""]), pick.choice(["yes", "no  way", ""])) for _ in range(pick.randint(1, 5))) for c in range(-5, 60)}
    chats |= {c: (("user", "hello there"), ("bot", "hi")) for c in range(100, 180)}
    chats |= {200: (("user", "hello there"),) * 70, 201: (("user", "hello there"), ("bot", "hi"), ("user", "x")), 300: (), 301: ()}
    rows = [(c, k or None, role or None, text or None, "p", 1) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", "p", 1))
    pick.shuffle(rows)
    found = prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in chats], "conv_id long"), shard_turns)
    assert sorted(tuple(-1 if x is None else x for x in row) for row in found.collect()) == tree_plainly(chats)
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_near_embeddings(spark):
    random_ = np.random.default_rng(7)
    vectors = random_.normal(size=(300, 24))
    # Copies, scaled copies, and near copies on both sides of the limit, more than a block has room for.
    rows = [(int(k), x.tolist(), int(k % 3)) for k, x in enumerate(vectors)]
    rows += [(400 + k, (vectors[k] * 3).tolist(), k % 3) for k in range(30)]
    rows += [(500 + k, (vectors[0] + random_.normal(0, 0.09, 24)).tolist(), 0) for k in range(1300)]
    rows += [(2000 + k, vectors[5].tolist(), 2) for k in range(50)] + [(2100, vectors[5].tolist(), None), (2101, vectors[5].tolist(), 1)]
    units = np.array([x[1] for x in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    ids, labels = np.array([x[0] for x in rows]), np.array([-1 if x[2] is None else x[2] for x in rows])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(near, False)
    least, before = ids, None
    while not np.array_equal(least, before):
        before, least = least, np.minimum(least, np.where(near, least, 1 << 40).min(axis=1))
    expected = [*zip(ids.tolist(), near.sum(axis=1).tolist(), least.tolist(), (ids == least).tolist())]
    odd = [(3000, None, 0), (3001, [0.0] * 24, 0), (3002, [None] + [1.0] * 23, 0), (3003, [float("nan")] * 24, 0), (3004, [], 0), (3005, [1e300, 1e-300], 0)]
    schema = "vec_id long, embedding array<double>, label int, spot int"
    got = near_embeddings(spark.createDataFrame([(*x, 1) for x in rows + odd], schema)).collect()
    assert sorted(map(tuple, got)) == sorted(expected + [(x[0], 0, x[0], True) for x in odd])
    assert near.sum() > 10**6
    assert near_embeddings(spark.createDataFrame([], schema)).count() == 0
