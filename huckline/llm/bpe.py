"""Byte-pair encoding and decoding with a public word-end vocabulary.

Each word is a doubly linked list of symbols. A priority queue holds the merges
that are possible now, lowest rank first, then leftmost; an entry whose symbols
have changed since it was queued is stale and is skipped.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from huckline.llm.text import keyed, map_texts, read_table

FILE = "word_bpe_49k.json"

# The tokenizers library splits and composes texts by older Unicode tables than Python
# has, and lower-cases by newer ones. These are the code points (hexadecimal) that differ.
#: Combining marks that the library takes for characters of their own.
LATE_MARKS = """7fd 898-89f 8ca-8d3 9fe c3c d3b-d3c eba 1715 1abf-1ace 1df6-1dfa a82c 10d24-10d27 10eab-10eac
    10efd-10eff 10f46-10f50 10f82-10f85 11070 1133b 1145e 11839-1183a 11930 1193d-1193e 11943 119e0 11a34 11a47
    11a99 11d42 11d44-11d45 11d97 11f41-11f42 16ff0-16ff1 1e08f 1e130-1e136 1e2ae 1e2ec-1e2ef 1e4ec-1e4ef"""
#: Letters and digits that the library takes for neither.
LATE_LETTERS = """558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf
    10940-10959 10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 16ea0-16eb8
    16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128
    1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed
    1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f"""
#: Capitals that only the library knows: first, last, and how far their small letters are.
LATE_CAPITALS = ((0x1C89, 0x1C89, 1), (0xA7CB, 0xA7CB, -42343), (0xA7CC, 0xA7CC, 1), (0xA7CE, 0xA7CE, 1), (0xA7D2, 0xA7D2, 1), (0xA7D4, 0xA7D4, 1),
                 (0xA7DA, 0xA7DA, 1), (0xA7DC, 0xA7DC, -42561), (0x10D50, 0x10D65, 32), (0x16EA0, 0x16EB8, 27))


def any_of(code_points: str) -> str:
    """A pattern for one of the characters in a list of hexadecimal code points and ranges."""
    return "[" + "".join("-".join(chr(int(x, 16)) for x in part.split("-")) for part in code_points.split()) + "]"


def vocabulary_bytes(path: str | None = None) -> bytes:
    """The vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE), "rb") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    letters from U+0100 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class Recent(dict):
    """Results of ``find`` for the keys asked for lately, in bounded memory.

    When ``most`` new keys have come, the older half is forgotten. Keys longer than
    ``LONGEST`` are not kept.
    """

    LONGEST = 200

    def __init__(self, find: Callable, most: int):
        super().__init__()
        self.find, self.most, self.older = find, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.find(key)
        if len(key) > self.LONGEST:
            return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordSplitter:
    """The pieces of text that a vocabulary file encodes on their own.

    Special strings of the vocabulary are found in the text as it is; the rest
    is composed (NFC), lower-cased letter by letter and split by the file's
    pattern, all by the Unicode tables of the tokenizers library. No piece crosses
    white space.
    """

    def __init__(self, spec: dict):
        kinds = [x["type"] for x in spec["normalizer"]["normalizers"]], [x["type"] for x in spec["pre_tokenizer"]["pretokenizers"]]
        if kinds != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]) or not spec["model"]["end_of_word_suffix"]:
            raise ValueError("only word-end vocabularies in lower case are supported")
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # White space to the pattern is what Unicode calls so; str.split() also cuts at these four.
        self.not_space = re.compile("[\x1c-\x1f]")
        self.spaces = regex.compile(r"\s+")
        self.late_marks, self.late_letters = re.compile(f"({any_of(LATE_MARKS)})"), re.compile(any_of(LATE_LETTERS))
        self.small = {x: x + far for first, last, far in LATE_CAPITALS for x in range(first, last + 1)}

    def chunks(self, text: str) -> list[str]:
        return self.spaces.split(text) if self.not_space.search(text) else text.split()

    def words(self, chunk: str) -> Iterator[str | int]:
        """Of one chunk: the pieces, and the ids of special strings."""
        if chunk.isascii() and chunk.isalpha():
            yield chunk.lower()
            return
        for k, part in enumerate(self.cut.split(chunk)):
            if k % 2:
                yield self.special[part]
            elif part:
                yield from self.pieces.findall(part.lower()) if part.isascii() else self.beyond_ascii(part)

    def beyond_ascii(self, part: str) -> Iterator[str]:
        """Composed, lower-cased and split."""
        text = "".join(unicodedata.normalize("NFC", x) for x in self.late_marks.split(part))
        text = text.translate(self.small).replace("Σ", "σ").lower()
        # Split where the pattern would if late letters were symbols, as those for private use are.
        return (text[x.start(): x.end()] for x in self.pieces.finditer(self.late_letters.sub("\ue000", text)))


class WordPairEncoder:
    """Encodes texts to ids and decodes ids to the vocabulary's strings."""

    def __init__(self, vocabulary: bytes, remembered: int = 250_000):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = [ids[x] for x in letters]
        self.last = [ids[x + end] for x in letters]
        self.splitter = WordSplitter(spec)
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[ids[left] << 20 | ids[right]] = (rank, ids[left + right])
        self.strings = [""] * (1 + max(*ids.values(), *self.splitter.special.values()))
        for text, k in chain(ids.items(), self.splitter.special.items()):
            self.strings[k] = text
        self.words = Recent(self.encode_word, remembered)
        self.chunks = Recent(self.encode_chunk, remembered // 2)

    def symbols(self, word: str) -> list[int]:
        """A symbol for each byte; the last one also marks the word's end."""
        raw = word.encode()
        return [*map(self.inner.__getitem__, raw[:-1]), self.last[raw[-1]]]

    def merged(self, symbols: list[int]) -> list[int]:
        find, n = self.merges.get, len(symbols)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        queue = [(found[0], i, found[1]) for i in range(n - 1) if (found := find(symbols[i] << 20 | symbols[i + 1]))]
        heapify(queue)
        while queue:
            _, i, new = heappop(queue)
            j = after[i]
            if symbols[i] < 0 or j < 0 or (found := find(symbols[i] << 20 | symbols[j])) is None or found[1] != new:
                continue
            symbols[i], symbols[j] = new, -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if found := find(new << 20 | symbols[k]):
                    heappush(queue, (found[0], i, found[1]))
            if (k := before[i]) >= 0 and (found := find(symbols[k] << 20 | new)):
                heappush(queue, (found[0], k, found[1]))
        return [x for x in symbols if x >= 0]

    def encode_word(self, word: str) -> tuple[int, ...]:
        return tuple(self.merged(self.symbols(word)))

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable((x,) if isinstance(x, int) else self.words[x] for x in self.splitter.words(chunk)))

    def encode(self, text: str) -> list[int]:
        return [*chain.from_iterable(map(self.chunks.__getitem__, self.splitter.chunks(text)))]

    def decode(self, ids: list[int]) -> str:
        """The ids' strings, one space between them, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> WordPairEncoder:
    """One encoder for each Python worker, which keeps the words it has met."""
    return WordPairEncoder(vocabulary)


def encode_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every document's ids and their decoded text.

    Returns doc_id, text_key, ids (array of int) and decoded. A null or empty
    text has no ids and decodes to the empty string; repeated rows are encoded
    each, null ids stay null, and other columns are not looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(shared.value)
        for batch in batches:
            ids = [tool.encode(x or "") for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(tool.decode, ids), pa.string())],
                ["doc_id", "text_key", "ids", "decoded"])

    return map_texts(keyed(documents), work, "doc_id long, text_key long, ids array<int>, decoded string")


def encoding_digests(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the ids (decimal, one space apart) and of the decoded text.

    The digests are made where the ids are, so ids and decoded texts never leave
    the Python worker. Odd rows: as in :func:`encode_documents`.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(shared.value)
        decimal = [*map(str, range(len(tool.strings)))]
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                ids = tool.encode(text or "")
                rows.append((len(ids), digest(" ".join(map(decimal.__getitem__, ids))), digest(tool.decode(ids))))
            n, first, second = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(first), pa.array(second)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_texts(keyed(documents), work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the encoding of every document of the corpus."""
    return encoding_digests(read_table(spark, folder, "documents"))
