"""Byte-level BPE: short words merged side by side, long ones read by a finite-state transducer.

The transducer is built as texts need it. A sequence of tokens is the BPE encoding of its bytes
exactly if every two neighbours stay as they are when BPE runs on the two alone. So a text can
be read byte by byte while a few hypotheses about the token under way are kept. Sets of
hypotheses are the transducer's states; a token leaves as soon as all hypotheses agree on it,
which takes no more bytes than the longest token has.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.shared import Shared
from riverbed.llm.text import groups_of

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_WORDS = 250_000
MEMO_PIECES = 50_000
MAX_STATES = 100_000
MAX_PAIRS = 200_000
MAX_UNKEPT = 20_000_000
MEMO_BYTES = 64

#: A space within a longer run of white space, whose split depends on what follows. White space
#: beyond ASCII is matched by its first or last byte, which may also match other characters.
LOOSE_SPACE = re.compile(rb"[\s\x80-\x8a\xa0\xa8\xa9\xaf\x9f] (?:[\s\xc2\xe1\xe2\xe3]|\Z)")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks by token from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


class Transducer:
    """Encodes single pieces of text; states and arcs are made when first taken.

    A hypothesis is (last whole token, node of the token under way, tokens not yet sent); the
    nodes are those of a trie of all tokens.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.children: dict[int, int] = {}  # by 256 * node + byte
        self.token_at = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(256 * node + byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = rank
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[int, bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states = [((-1, 0, ()),)]
        self.numbers = {self.states[0]: 0}
        self.arcs: dict[int, tuple[int, tuple[int, ...]]] = {}  # by 256 * state + byte
        self.ends: dict[int, tuple[int, ...]] = {0: ()}
        self.unkept = 0  # bytes read without keeping states

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose joining makes ``token`` last; None for a single byte."""
        if token not in self.parts:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i)
                            for i in range(len(parts) - 1))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.parts[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) > 1 else None
        return self.parts[token]

    def stable(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side as they are.

        Merges run in the order of their ranks, so undoing the later of the two tokens' merges
        shows what once met at the border. Had those two joined first, the answer is no.
        """
        ranks, tokens, before = self.ranks, self.tokens, len(self.ranks)
        while True:
            joined = ranks.get(tokens[left] + tokens[right])
            if joined is not None and joined < before:
                return False
            if left > right:
                parts = self.halves(left)
                if parts is None:
                    return True
                before, left = left, parts[1]
            else:
                parts = self.halves(right)
                if parts is None:
                    return True
                before, right = right + 1, parts[0]

    def follows(self, last: int, token: int) -> bool:
        """``stable``, remembered; -1 stands for the start of the piece."""
        pair = last << 32 | token
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs = {}
            known = self.pairs[pair] = last < 0 or self.stable(last, token)
        return known

    def advance(self, hypotheses: tuple, byte: int) -> tuple[tuple, tuple[int, ...]]:
        """Take one byte: the hypotheses after it and the tokens now certain."""
        children, alone, found = self.children, self.children[byte], []
        for last, node, waiting in hypotheses:
            longer = children.get(256 * node + byte)
            if longer is not None:
                found.append((last, longer, waiting))
            token = self.token_at[node]
            if token >= 0 and self.follows(last, token):
                found.append((token, alone, (*waiting, token)))
        if len(found) == 1:
            last, node, sent = found[0]
            return ((last, node, ()),), sent
        sent = commonprefix([waiting for _, _, waiting in found])
        if sent:
            found = [(last, node, waiting[len(sent):]) for last, node, waiting in found]
        return tuple(found), sent

    def step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Take one byte: the next state, made if it is new, and the tokens now certain."""
        after, sent = self.advance(self.states[state], byte)
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
        arc = self.arcs[256 * state + byte] = (number, sent)
        return arc

    def end(self, state: int) -> tuple[int, ...]:
        """Tokens left to send if the piece ends in ``state``."""
        known = self.ends.get(state)
        if known is None:
            known = self.ends[state] = self.close(self.states[state])
        return known

    def close(self, hypotheses: tuple) -> tuple[int, ...]:
        """Tokens of the one hypothesis that holds if the piece ends here."""
        return next((*waiting, token) for last, node, waiting in hypotheses
                    if (token := self.token_at[node]) >= 0 and self.follows(last, token))

    def encode(self, piece: bytes) -> list[int]:
        """Tokens of a piece; once there are ``MAX_STATES``, rare ends of pieces get no states of their own."""
        if self.unkept > MAX_UNKEPT:
            self.reset()
        state, out, arcs = 0, [], self.arcs
        for at, byte in enumerate(piece):
            arc = arcs.get(256 * state + byte)
            if arc is None:
                if len(self.states) >= MAX_STATES:
                    return out + self.encode_rest(self.states[state], piece[at:])
                arc = self.step(state, byte)
            state = arc[0]
            if arc[1]:
                out += arc[1]
        out += self.end(state)
        return out

    def encode_rest(self, hypotheses: tuple, rest: bytes) -> list[int]:
        """Tokens left to send when ``rest`` ends the piece, without keeping states."""
        out = []
        for byte in rest:
            hypotheses, sent = self.advance(hypotheses, byte)
            out += sent
        self.unkept += len(rest)
        out += self.close(hypotheses)
        return out


def starts_of(parts: list) -> np.ndarray:
    """Where each part starts when all are joined."""
    return np.cumsum([0, *map(len, parts[:-1])])


class Merges:
    """Runs BPE on many short pieces side by side: in each round every piece joins its best pair.

    The rounds grow with the longest piece, so long ones are left to the ``Transducer``.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)])
        joins = {}
        for token, rank in ranks.items():
            for at in range(1, len(token)):
                left, right = ranks.get(token[:at]), ranks.get(token[at:])
                if left is not None and right is not None:
                    joins[left << 32 | right] = rank
        self.pairs = np.array(sorted(joins))
        self.joined = np.array([joins[pair] for pair in self.pairs.tolist()])
        self.first = self.join(self.single[:, None], self.single)  # by two bytes

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that the pairs make; ``none`` where there is no such token."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.joined[at], self.none)

    def encode(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """For each byte the token that starts there, or -1; ``starts`` has the first byte of every piece."""
        size = len(data)
        places = np.arange(size + 1)
        values = np.frombuffer(data, np.uint8)
        tokens = np.append(self.single[values], self.none)
        before, after = places - 1, places + 1  # neighbours; ``size`` stands for none
        before[starts] = after[starts - 1] = after[-2:] = size
        # The best pair has the smallest rank and, of equal ones, the smallest place.
        never = self.none * (size + 1)
        order = np.full(size + 1, never)
        order[:-2] = self.first[values[:-1], values[1:]] * (size + 1) + places[:-2]
        order[starts - 1] = never
        while len(starts):
            best = np.minimum.reduceat(order[:-1], starts)
            going = best < never
            starts = starts[going]
            rank, at = np.divmod(best[going], size + 1)
            gone, left = after[at], before[at]
            right = after[gone]
            tokens[at], tokens[gone], order[gone] = rank, -1, never
            after[at], before[right] = right, at
            order[at] = self.join(rank, tokens[right]) * (size + 1) + at
            order[left] = self.join(tokens[left], rank) * (size + 1) + left
        return tokens[:-1]


class ByteBpe:
    """Encodes and decodes texts; ``Shared``, each Python worker's copy keeps its memo."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks_file, self.pattern, self.transducer = ranks_file, pattern, None

    def __getstate__(self) -> dict:
        return {"ranks_file": self.ranks_file, "pattern": self.pattern, "transducer": None}

    def start(self) -> None:
        ranks = read_ranks(self.ranks_file)
        self.transducer = Transducer(ranks)
        self.merges = Merges(ranks)
        self.split = regex.compile(self.pattern)
        self.table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.table[rank] = token
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def learn(self, memo: dict, keys: list, parts: list[bytes], pieces: list[str]) -> None:
        """Put the ids of ``parts`` into ``memo``; joined, ``pieces`` are the same text."""
        if not keys:
            return
        data = b"".join(parts)
        characters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        tokens = self.merges.encode(data, characters[starts_of(pieces)])
        kept = tokens >= 0
        ends = (4 * np.cumsum(np.add.reduceat(kept, starts_of(parts), dtype=np.int64))).tolist()
        ids = tokens[kept].astype("<u4").tobytes()
        memo.update(zip(keys, [ids[a:b] for a, b in pairwise([0, *ends])], strict=True))

    def split_and_encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, which is split as a whole."""
        split = [self.split.findall(text.decode()) for text in texts]
        if len(self.pieces) > MEMO_PIECES:
            self.pieces = {}
        short, long = [], {}
        for piece in set(chain.from_iterable(split)).difference(self.pieces):
            if len(data := piece.encode()) <= MEMO_BYTES:
                short.append(piece)
            else:
                long[piece] = array("I", self.transducer.encode(data)).tobytes()
        self.learn(self.pieces, short, [piece.encode() for piece in short], short)
        return [b"".join([self.pieces[p] if p in self.pieces else long[p] for p in pieces])
                for pieces in split]

    def learn_words(self, words: list[bytes]) -> None:
        """Put the ids of words, each after a space, into the memo.

        Words that neither start nor end with white space are split in one go, as the text
        between two spaces is then split alike wherever it stands.
        """
        plain, others = [], []
        for word, text in zip(words, b" ".join(words).decode().split(" "), strict=True):
            (plain if text and text == text.strip() and len(word) <= MEMO_BYTES else others).append(word)
        parts = [b" " + word for word in plain]
        self.learn(self.words, plain, parts, self.split.findall(b"".join(parts).decode()))
        self.words.update(zip(others, self.split_and_encode([b" " + word for word in others]), strict=True))

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text; the new words of all of them are learnt together.

        The split pattern always cuts before a single space, so the words between spaces
        are encoded apart, each distinct one once.
        """
        if self.transducer is None:
            self.start()
        if len(self.words) > MEMO_WORDS:
            self.words = {}
        firsts, rests = [], []
        for text in texts:
            first, *rest = [text] if LOOSE_SPACE.search(text) else text.split(b" ")
            firsts.append(first)
            rests.append(rest)
        new = set().union(*rests).difference(self.words)
        if new:
            self.learn_words([*new])
        ids = [first + b"".join(map(self.words.__getitem__, rest))
               for first, rest in zip(self.split_and_encode(firsts), rests, strict=True)]
        for word in new:
            if len(word) > MEMO_BYTES:
                del self.words[word]
        return ids

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the tokens, joined."""
        if self.transducer is None:
            self.start()
        return b"".join(map(self.table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode_stream(codec: ByteBpe, chunks: Iterable[bytes]) -> Iterator[str]:
    """Text of ids that arrive in chunks.

    A token may end inside a character, so an incremental UTF-8 decoder holds the open bytes
    until the rest arrives; bytes that are no UTF-8 become replacement characters.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for ids in chunks:
        yield decoder.decode(codec.decode(ids))
    yield decoder.decode(b"", final=True)


def encode_documents(docs: DataFrame, ranks_file: bytes, pattern: str = SPLIT_PATTERN,
                     id_col: str = "doc_id", text_col: str = "text",
                     decode: bool = False) -> DataFrame:
    """Token ids of every whole text: the id, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. With ``decode`` the ids are decoded
    again, into ``decoded``. A null text is empty; other columns are left out.
    """
    codec = Shared(docs.sparkSession.sparkContext, ByteBpe(ranks_file, pattern))
    chunk = 1 << 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec.get()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [x for texts in groups_of(batch["_text"].to_pylist()) for x in bpe.encode_all(texts)]
                columns = {id_col: batch[id_col],
                           "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                           "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(
                        ["".join(decode_stream(bpe, (x[i:i + chunk] for i in range(0, len(x), chunk))))
                         for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    schema = texts.select(id_col, F.lit(0).cast("long").alias("n_tokens"),
                          F.col("_text").alias("ids"),
                          *([F.lit("").alias("decoded")] if decode else [])).schema
    return texts.mapInArrow(run, schema)
