"""Token counts without tokens: the vocabulary's merges compiled to a transducer.

The deterministic transducer reads a word byte by byte. Every transition carries
the number of tokens that the encoding grows (or, after a merge, shrinks) by, so
a word's count is a sum over its path and no token list is built. States and
transitions are compiled when a text first needs them.

How a state is told from another: the encoding of a prefix ends in exactly one
last token, and a later token can only begin where the text since then still
begins some token. So a state keeps that open stretch of bytes and, for each of
its places, the last token up to there and how many tokens fewer it took.
Whether two tokens may stand side by side follows from the merges.

A text is a run of such symbols, cut into chunks of fixed length wherever that falls.
A chunk maps the state it is entered in to the state it ends in and the tokens it
emits. Maps compose associatively, so a tree of compositions, pair by pair, gives
the whole text's count. The end of a word leads every state back to the first, so
words that lie within a chunk add the same to its map whatever state it is entered in.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.llm.bpe import Recent, WordPairEncoder, vocabulary_bytes
from huckline.llm.text import keyed, map_texts, read_table

CHUNK = 1 << 16
TOKEN_LIMIT = 2048


#: Symbols: a byte, a byte that ends its word (ENDS + byte), a special string of the vocabulary.
ENDS, SPECIAL = 256, 512
#: The size given to long pieces, which are read symbol by symbol where chunks may cut them.
NO_FIT = 1 << 96

#: What was read since the last sure token, and for each of its places the last token and how many fewer there were.
State = tuple[tuple[int, ...], tuple[tuple[int, int], ...]]
FIRST: State = ((), ((-1, 0),))
#: From the state a chunk is entered in to the one it ends in and the tokens it emits.
StateMap = Callable[[State], tuple[State, int]]


def composed(first: StateMap, second: StateMap) -> StateMap:
    """The map of two chunks in a row."""

    @cache
    def both(state: State) -> tuple[State, int]:
        between, tokens = first(state)
        end, more = second(between)
        return end, tokens + more

    return both


class CountingTransducer:
    """Counts the tokens of words along compiled transitions.

    ``states`` bounds the compiled part; when it is full, compiling starts anew.
    """

    def __init__(self, vocabulary: bytes, states: int = 100_000, remembered: int = 150_000):
        self.rules = WordPairEncoder(vocabulary, remembered=1000)
        self.most_states = states
        self.neighbours = Recent(self.may_follow, remembered)
        # Every token the merges really make, by the path of symbols that spells it.
        self.next: list[dict[int, int]] = [{}]
        self.token = [-1]
        self.spelled: dict[int, list[int]] = {x: [x] for x in [*self.rules.inner, *self.rules.last]}
        for pair, (_, new) in sorted(self.rules.merges.items(), key=lambda x: x[1][0]):
            self.spelled.setdefault(new, self.spelled[pair >> 20] + self.spelled[pair & 0xFFFFF])
        for token, symbols in self.spelled.items():
            if self.rules.merged([*symbols]) == [token]:
                at = 0
                for x in symbols:
                    if x not in self.next[at]:
                        self.next[at][x] = len(self.next)
                        self.next.append({})
                        self.token.append(-1)
                    at = self.next[at][x]
                self.token[at] = token
        self.start_anew()
        self.pieces = Recent(self.measured, remembered)

    def start_anew(self) -> None:
        """Forgets all states but the first, which has read nothing."""
        self.numbers, self.states = {FIRST: 0}, [FIRST]
        self.steps: dict[int, tuple[int, int]] = {}

    def number(self, state: State) -> int:
        if (number := self.numbers.get(state)) is None:
            self.numbers[state] = number = len(self.states)
            self.states.append(state)
        return number

    def may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether the two tokens, side by side, are what their joined text is encoded to."""
        left, right = pair
        return self.rules.merged(self.spelled[left] + self.spelled[right]) == [left, right]

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        """Compiles the transition: the state it leads to and the tokens it emits."""
        if symbol == SPECIAL:
            return 0, 1
        symbols, ends = self.states[state]
        symbols = (*symbols, self.rules.last[symbol - ENDS] if symbol >= ENDS else self.rules.inner[symbol])
        found, openings = None, len(symbols)
        for k in range(len(symbols)):  # the longest first: a token from place k to here
            at = 0
            for x in symbols[k:]:
                at = self.next[at].get(x, -1)
                if at < 0:
                    break
            else:
                if self.next[at]:
                    openings = min(openings, k)
                if found is None and (token := self.token[at]) >= 0:
                    before, tokens = ends[k]
                    if before < 0 or self.neighbours[before, token]:
                        found = token, tokens + 1
                if found is not None and openings <= k:
                    break
        token, grown = found
        if symbol >= ENDS:
            return 0, grown
        return self.number((symbols[openings:], (*((t, n - grown) for t, n in ends[openings:]), (token, 0)))), grown

    def read(self, state: State, symbols: Iterable[int]) -> tuple[State, int]:
        """The state that the symbols lead to and the tokens they emit."""
        if len(self.states) > self.most_states:
            self.start_anew()
        steps, at, total = self.steps, self.number(state), 0
        for symbol in symbols:
            key = at << 10 | symbol
            if (found := steps.get(key)) is None:
                found = steps[key] = self.step(at, symbol)
            at, grown = found
            total += grown
        return self.states[at], total

    def symbols(self, piece: str, found: list[int] | array) -> list[int] | array:
        """``found`` with those of a piece of text without white space."""
        for word in self.rules.splitter.words(piece):
            if isinstance(word, int):
                found.append(SPECIAL)
            else:
                found.extend(word.encode())
                found[-1] += ENDS
        return found

    def measured(self, piece: str) -> int:
        """How many symbols (from bit 32 on) and how many tokens the piece has."""
        if len(piece) > Recent.LONGEST:
            return NO_FIT
        symbols = self.symbols(piece, [])
        return len(symbols) << 32 | self.read(FIRST, symbols)[1]

    def map_of(self, symbols: array, tokens: int) -> StateMap:
        """Of a chunk: ``symbols`` of words that it may cut, and the tokens of its other words."""

        @cache
        def chunk(state: State) -> tuple[State, int]:
            end, more = self.read(state, symbols)
            return end, tokens + more

        return chunk

    def maps(self, text: str, length: int) -> Iterator[StateMap]:
        """Of every ``length`` symbols of the text."""
        pieces = self.rules.splitter.chunks(text)
        ends = [0, *accumulate(map(self.pieces.__getitem__, pieces))]
        cut, tokens, room, start = array("H"), 0, length, 0
        while True:
            # The pieces from start to here lie within the chunk.
            here = bisect_left(ends, ends[start] + (room + 1 << 32), start) - 1
            whole = ends[here] - ends[start]
            tokens += whole & (1 << 32) - 1
            room -= whole >> 32
            if here == len(pieces):
                break
            symbols, at = self.symbols(pieces[here], array("H")), 0
            while len(symbols) - at > room:
                yield self.map_of(cut + symbols[at: at + room], tokens)
                at += room
                cut, tokens, room = array("H"), 0, length
            cut += symbols[at:]
            room -= len(symbols) - at
            start = here + 1
        yield self.map_of(cut, tokens)

    def count(self, text: str, length: int = CHUNK) -> int:
        maps = [*self.maps(text, length)]
        while len(maps) > 1:
            maps = [composed(*maps[k: k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
        return maps[0](FIRST)[1]


@lru_cache(maxsize=1)
def transducer(vocabulary: bytes) -> CountingTransducer:
    """One transducer for each Python worker, which keeps what it has compiled."""
    return CountingTransducer(vocabulary)


def count_tokens(documents: DataFrame, vocabulary: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document.

    A null or empty text has 0 bytes and 0 tokens; repeated rows are counted each,
    null ids stay null, and other columns are not looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = transducer(shared.value)
        for batch in batches:
            counts = [tool.count(x or "") for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    sized = keyed(documents).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return map_texts(sized, work, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of the corpus."""
    return count_tokens(read_table(spark, folder, "documents"))
