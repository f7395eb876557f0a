"""Byte-level BPE as a streaming transducer.

Encoding reads a piece byte by byte.  Of every prefix, BPE leaves exactly one
last token: the one whose merge with the token before it the ranks allow.  A
position stays open while some token could still begin there and reach past the
bytes read so far; tokens before the place where all open positions agree are
final and are emitted.  What remains, the last final token and the bytes after
it, is the state.  States and their transitions are built when first met, so
the automaton holds what the data uses, and the lookahead never exceeds the
longest token.

Decoding joins the tokens' bytes and turns them into text with an incremental
UTF-8 decoder, which keeps a character that is split between chunks.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.memory import kept_for_own_work, releases_memory
from fleetledger.llm.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Contractions, words, numbers, other signs and white space, as the rank files expect.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# What a worker keeps at most: encoded pieces, states, and compared token pairs.
KEPT_PIECES, KEPT_STATES, KEPT_PAIRS = 800_000, 5_000, 600_000
DECODE_TOKENS = 65_536


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of ``<base64> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class _State:
    """What is still undecided after a prefix: the last final token, the bytes
    since, the token that ends at each of them, the boundaries on the way back
    from each position (as bits), the positions where a longer token may yet
    begin, and the transitions found so far."""

    __slots__ = ("before", "pending", "ends", "ways", "open", "next")

    def __init__(self, before: int, pending: bytes, ends: list[int], ways: list[int], open_at: list[int]):
        self.before, self.pending, self.ends, self.ways, self.open = before, pending, ends, ways, open_at
        self.next: dict[int, tuple[_State, list[int]]] = {}


class Transducer:
    """Encodes bytes into token ids by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        # Tokens and their beginnings: twice the id after this one's (0 for none),
        # and 1 more where longer tokens begin so.
        beginnings = {t[:n] for t in ranks for n in range(1, len(t))}
        self.parts = {p: ranks.get(p, -1) + 1 << 1 | (p in beginnings) for p in beginnings | ranks.keys()}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self.fits: dict[int, bool] = {}
        self.shorter: dict[int, int] = {}
        self.start = _State(-1, b"", [], [1], [0])
        self.states = {(-1, b""): self.start}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes a token: plain BPE stopped before it."""
        parts, below = [token[i : i + 1] for i in range(len(token))], self.ranks[token]
        while len(parts) > 2:
            pairs = ((self.ranks.get(x + y, below), i) for i, (x, y) in enumerate(zip(parts, parts[1:])))
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, last: bool) -> list[tuple[bytes, float]]:
        """Parts that stood at the last (or first) edge of a token while it was
        merged, each with the rank of the merge that took it up."""
        known = self.edges.get((token, last))
        if known is None:
            part, until = self.tokens[token], float("inf")
            known = self.edges[token, last] = [(part, until)]
            while len(part) > 1:
                part, until = self._halves(part)[last], self.ranks[part]
                known.append((part, until))
        return known

    def _may_follow(self, first: int, second: int) -> bool:
        """Whether no merge joins the two tokens: one would need a pair at their
        border that ranks before the merges which take its parts up (a merge
        further left goes first among equals)."""
        key = first << 32 | second
        known = self.fits.get(key)
        if known is None:
            if len(self.fits) >= KEPT_PAIRS:
                self.fits.clear()
            known = self.fits[key] = first < 0 or self._unmerged(first, second)
        return known

    def _unmerged(self, first: int, second: int) -> bool:
        starts, rank_of = self._edge(second, False), self.ranks.get
        for x, until_x in self._edge(first, True):
            for y, until_y in starts:
                rank = rank_of(x + y)
                if rank is not None and rank < until_x and rank <= until_y:
                    return False
        return True

    def _back(self, ends: Sequence[int], at: int) -> list[int]:
        """Tokens from the last final one up to position ``at``."""
        out = []
        while at:
            token = ends[at - 1]
            out.append(token)
            at -= len(self.tokens[token])
        out.reverse()
        return out

    def _shorter(self, token: int) -> int:
        """The longest other token that a token begins with, or -1."""
        known = self.shorter.get(token)
        if known is None:
            text = self.tokens[token]
            inner = (self.ranks.get(text[:n], -1) for n in range(len(text) - 1, 0, -1))
            known = self.shorter[token] = next((t for t in inner if t >= 0), -1)
        return known

    def _finish(self, before: int, data: bytes) -> list[int]:
        """Tokens of the last bytes of a piece, without building states.  Only
        one row of tokens has no merge left between neighbours: the longest
        token is tried first, then shorter ones, then a step back, and places
        that led nowhere are not tried again."""
        part_of, fits, size = self.parts.get, self.fits.get, len(data)
        out, at, last, dead = [], 0, before, set()
        while at < size:
            found, end, part = 0, at, 1
            while part & 1 and end < size:
                end += 1
                part = part_of(data[at:end], 0)
                if part > 1:
                    found, stop = part, end
            if not found:
                raise ValueError(f"the vocabulary has no token for byte {data[at]}")
            token = (found >> 1) - 1
            while stop in dead or not (fits(last << 32 | token) or self._may_follow(last, token)):
                token = self._shorter(token)
                while token < 0:
                    dead.add(at)
                    token = out.pop()
                    at -= len(self.tokens[token])
                    last = out[-1] if out else before
                    token = self._shorter(token)
                stop = at + len(self.tokens[token])
            out.append(token)
            at, last = stop, token
        return out

    def _step(self, state: _State, byte: int) -> tuple[_State, list[int]]:
        """Builds the transition for one byte and, if it is new, its state."""
        data, found, open_at = state.pending + bytes((byte,)), -1, []
        for start in state.open:
            part = self.parts.get(data[start:], 0)
            token, longer = (part >> 1) - 1, part & 1
            if found < 0 <= token and self._may_follow(state.ends[start - 1] if start else state.before, token):
                found = token
            if longer:
                open_at.append(start)
        if found < 0:
            raise ValueError(f"the vocabulary has no token for byte {byte}")
        ends = [*state.ends, found]
        open_at.append(len(data))
        ways = [*state.ways, state.ways[len(data) - len(self.tokens[ends[-1]])] | 1 << len(data)]
        agreed = -1
        for at in open_at:
            agreed &= ways[at]
        final = agreed.bit_length() - 1
        key = (ends[final - 1] if final else state.before), data[final:]
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = _State(*key, ends[final:], [w >> final for w in ways[final:]], [at - final for at in open_at])
        step = state.next[byte] = after, self._back(ends, final)
        return step

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece.  Each call adds at most one transition, up to
        ``KEPT_STATES``; bytes beyond the built part are matched directly."""
        state, out = self.start, []
        for at, byte in enumerate(piece):
            step = state.next.get(byte)
            if step is None:
                if len(self.states) < KEPT_STATES:
                    state, emitted = self._step(state, byte)
                    out, at = out + emitted, at + 1
                return out + self._finish(state.before, state.pending + piece[at:])
            state, emitted = step
            if emitted:
                out += emitted
        return out + self._back(state.ends, len(state.pending))


class _Pieces(dict):
    """Ids of each known piece, as 32-bit integers in bytes."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.clear()
        ids = array("i", self.transducer.encode(piece.encode())).tobytes()
        if len(piece) < 40:
            self[piece] = ids
        return ids


def decode_stream(chunks: Iterable[Iterable[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of token ids.  Bytes that are no UTF-8 become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield decoder.decode(b"".join([tokens[i] for i in ids]))
    yield decoder.decode(b"", final=True)


@kept_for_own_work
@lru_cache(maxsize=2)
def _ready(content: bytes) -> _Pieces:
    """One automaton per worker process and vocabulary, kept between tasks."""
    return _Pieces(Transducer(parse_ranks(content)))


def encode_and_decode(text: Column, rank_content: bytes) -> Column:
    """``(token_ids, decoded)`` of a whole text: its token ids, and the text that
    they give back.  Both are empty for an empty or null text.

    One function does both, so that a task needs one worker with a vocabulary.
    """

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    @releases_memory
    def convert(texts: pa.Array) -> pa.Array:
        pieces = _ready(rank_content)
        tokens = pieces.transducer.tokens
        ids, decoded = [], []
        for text in texts:
            own = np.frombuffer(b"".join(map(pieces.__getitem__, PIECE.findall(text.as_py() or ""))), np.int32)
            chunks = (own[i : i + DECODE_TOKENS].tolist() for i in range(0, len(own), DECODE_TOKENS))
            ids.append(own)
            decoded.append("".join(decode_stream(chunks, tokens)))
        offsets = np.cumsum([0, *map(len, ids)])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["token_ids", "decoded"])

    return convert(text)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenize(docs: DataFrame, rank_content: bytes) -> DataFrame:
    """``docs`` with ``token_ids`` and the text they give back, ``decoded``;
    columns of these names are replaced."""
    others = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")
    return docs.select(row, encode_and_decode(F.col("text"), rank_content).alias("found")).select("row.*", "found.*")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = tokenize(read_table(spark, folder, "documents").select("doc_id", "text"), read_ranks())
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
