"""Byte-pair encoding and decoding of whole texts.

A greedy merge order gives every prefix of a word one last token. It is found by dynamic
programming: an automaton names the tokens that end at each position, longest first, and the
right one is the first that may stand next to the last token of the prefix before it. The ids
are read off by following these tokens back from the end of the word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from campanile.llm.hashing import chunks, map_batches
from campanile.sources.tables import read_table

CACHED_PIECES = 300_000
VOCABULARY_FILE = "word_bpe_49k.json"
_NEVER = 1 << 30
_SYMBOLS, _TOKENS = 512, 1 << 24


def _byte_chars() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    moved = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(moved)) for b in range(256)]


class WordTokenizer:
    """Encoder and decoder for a lower-case vocabulary whose words carry an end mark."""

    def __init__(self, definition: dict):
        model = definition["model"]
        ids, mark = model["vocab"], model["end_of_word_suffix"]
        pattern = next(p["pattern"]["Regex"] for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = pattern.replace(r"\s", r"\p{White_Space}")
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.strings = {i: s for s, i in [*ids.items(), *self.special.items()]}
        self.inner = np.array([ids[c] for c in _byte_chars()])
        self.final = np.array([ids[c + mark] for c in _byte_chars()])
        if max(self.inner.max(), self.final.max()) >= _SYMBOLS or max(self.strings) >= _TOKENS:
            raise ValueError("bytes must have the first ids, and the vocabulary fewer than 2**24")
        self.pairs, self.parts, self.sides = {}, {}, ({}, {})
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            whole = ids[left + right]
            if whole <= max(ids[left], ids[right]):
                raise ValueError("token ids must rise in merge order")
            self.pairs[ids[left], ids[right]] = whole
            self.parts[whole] = ids[left], ids[right]
        self._build({*self.inner.tolist(), *self.final.tolist()})
        self._start()

    def _start(self) -> None:
        self.known = {s: i.to_bytes(4, "little") for s, i in self.special.items()}
        self.neighbours = {}
        self.find = regex.compile(self.pattern).findall
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "neighbours", "find", "split")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _side(self, token: int, right: bool) -> list[tuple[int, int]]:
        """The pieces at one end of a token while it grew, each with the merge that absorbed it."""
        sides = self.sides[right]
        if token not in sides:
            piece = self.parts[token][right] if token in self.parts else None
            inner = self._side(piece, right) if piece is not None else []
            sides[token] = [(token, _NEVER)] + [(piece, token)] * bool(inner) + inner[1:]
        return sides[token]

    def _stay_apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge joins the two across their border before ``until``.

        A merge over the border comes first if it ranks before the one that takes its left piece
        away, and not after the one that takes its right piece: equal merges go left to right.
        Pieces are met from the last state of both tokens back to the first.
        """
        ends, starts = self._side(left, True), self._side(right, False)
        i = j = 0
        while True:
            (a, a_gone), (b, b_gone) = ends[i], starts[j]
            over = self.pairs.get((a, b), _NEVER)
            if over < a_gone and over <= b_gone and over < until:
                return False
            # Undo the later of the two merges that made these pieces.
            if a > b or a == b and j + 1 == len(starts):
                i += 1
            else:
                j += 1
            if i == len(ends) or j == len(starts):
                return True

    def _build(self, symbols: set[int]) -> None:
        """Automaton over the tokens that greedy merging can make: for each state, the longest
        token that ends there, and for each token the next shorter one that ends with it."""
        spelled = {s: (s,) for s in symbols}
        made = set(symbols)
        steps, fallback, longest = {}, [0], [None]
        for token, (left, right) in self.parts.items():
            spelled[token] = spelled[left] + spelled[right]
            if left in made and right in made and self._stay_apart(left, right, token):
                made.add(token)
        for token in made:
            state = 0
            for symbol in spelled[token]:
                following = steps.get((state, symbol))
                if following is None:
                    following = steps[state, symbol] = len(longest)
                    longest.append(None)
                    fallback.append(0)
                state = following
            longest[state] = token
        branches = {}
        for (state, symbol), following in steps.items():
            branches.setdefault(state, []).append((symbol, following))
        shorter, queue = {}, deque([0])
        while queue:
            state = queue.popleft()
            for symbol, following in branches.get(state, ()):
                queue.append(following)
                back = fallback[state]
                while state and (back, symbol) not in steps:
                    back = fallback[back]
                back = steps[back, symbol] if state else 0
                fallback[following] = back
                if longest[following] is None:
                    longest[following] = longest[back]
                else:
                    shorter[longest[following]] = longest[back]
        keys = np.array([state * _SYMBOLS + symbol for state, symbol in steps])
        order = np.argsort(keys)
        self.steps, self.following = keys[order], np.array(list(steps.values()))[order]
        self.fallback, self.longest = np.array(fallback), np.array([t or 0 for t in longest])
        self.shorter, self.length = np.zeros((2, max(self.strings) + 1), np.int64)
        for token in made:
            self.shorter[token], self.length[token] = shorter.get(token) or 0, len(spelled[token])

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens may stand side by side; answers are remembered."""
        pairs, which = np.unique(left * _TOKENS + right, return_inverse=True)
        known, pairs = self.neighbours, pairs.tolist()
        if len(known) > 4 * CACHED_PIECES:
            known.clear()
        for pair in set(pairs).difference(known):
            known[pair] = self._stay_apart(*divmod(pair, _TOKENS))
        return np.array([known[p] for p in pairs], bool)[which]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word; all words advance together, one byte at a time."""
        data = [w.encode("utf-8", "replace") for w in words]
        order = sorted(range(len(data)), key=lambda k: -len(data[k]))
        size = np.array([len(data[k]) for k in order])
        active = len(order) - np.searchsorted(size[::-1], np.arange(1, size[0] + 1))
        letters = np.frombuffer(b"".join(data[k] for k in order), np.uint8)
        starts = np.cumsum(size) - size
        last = np.zeros((size[0] + 1, len(order)), np.int64)
        state = np.zeros(len(order), np.int64)
        for end, n in enumerate(active.tolist(), 1):
            byte = letters[starts[:n] + end - 1]
            symbol = np.where(size[:n] == end, self.final[byte], self.inner[byte])
            open_ = np.arange(n)
            while len(open_):
                key = state[open_] * _SYMBOLS + symbol[open_]
                at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
                found = self.steps[at] == key
                state[open_] = np.where(found, self.following[at], self.fallback[state[open_]])
                open_ = open_[~found]
            token, open_ = self.longest[state[:n]], np.arange(n)
            while len(open_):
                before = end - self.length[token[open_]]
                open_, before = open_[before > 0], before[before > 0]
                open_ = open_[~self._compatible(last[before, open_], token[open_])]
                token[open_] = self.shorter[token[open_]]
            last[end, :n] = token
        # Follow the last tokens back from the end of every word.
        tokens, left, rows = np.zeros((size[0], len(order)), "<u4"), size.copy(), np.arange(len(order))
        used = np.zeros(len(order), np.int64)
        while len(rows):
            token = last[left[rows], rows]
            used[rows] += 1
            tokens[-used[rows], rows] = token
            left[rows] -= self.length[token]
            rows = rows[left[rows] > 0]
        packed, ids = [b""] * len(order), np.ascontiguousarray(tokens.T)
        for k, row, n in zip(order, ids, used.tolist()):
            packed[k] = row[-n:].tobytes()
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self._pieces(text) for text in texts]
        known = self.known
        if len(known) > CACHED_PIECES:
            known.clear()
            known.update((s, i.to_bytes(4, "little")) for s, i in self.special.items())
        new = {piece: self.find(piece) for piece in set().union(*pieces).difference(known)}
        words = list(set().union(*new.values()))
        # A few very long words are encoded apart, so that they don't widen the table of all.
        ids = {}
        for group in ([w for w in words if len(w) <= 32], *([w] for w in words if len(w) > 32)):
            if group:
                ids.update(zip(group, self.encode_words(group)))
        known.update((piece, b"".join([ids[w] for w in found])) for piece, found in new.items())
        return [b"".join([known[piece] for piece in own]) for own in pieces]

    def _pieces(self, text: str) -> list[str]:
        """Runs between white space, in lower case; special tokens are pieces of their own."""
        if self.split and any(s in text for s in self.special):
            return [piece for part in self.split(text)
                    for piece in ([part] if part in self.special else self._plain_pieces(part))]
        return self._plain_pieces(text)

    def _plain_pieces(self, text: str) -> list[str]:
        # Sigma has one lower-case form here wherever it stands in a word.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        # str.split also cuts at these four control characters, which are not white space.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return regex.split(r"\p{White_Space}+", text)
        return text.split()

    def decode(self, ids: bytes) -> str:
        """Token strings joined by blanks, as a vocabulary without a decoder defines it."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_tokenizer(folder: str | None = None, name: str = VOCABULARY_FILE) -> WordTokenizer:
    """Read a tokenizer file; the folder defaults to the TOKENIZER_DIR environment variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return WordTokenizer(json.load(f))


def encode_texts(docs: DataFrame, tokenizer: WordTokenizer, decode: bool = False) -> DataFrame:
    """Encode the ``text`` of every row; all other columns are kept.

    Adds n_tokens (long) and tokens (binary): the ids as little-endian unsigned 32-bit integers,
    the form in which token files are stored. With ``decode``, adds decoded (string), made from
    those ids. A null text counts as empty and has no tokens. Columns of these names are replaced.
    Texts are encoded whole, repeated rows are kept, and an empty table gives an empty one.
    The vocabulary is read on the driver and sent to the tasks; its size does not depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    added = [("n_tokens", pa.int64(), LongType()), ("tokens", pa.binary(), BinaryType())]
    added += [("decoded", pa.string(), StringType())] * decode
    docs = docs.drop(*(name for name, _, _ in added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part in chunks(batches):
            ids = own.encode([text or "" for text in part.column("text").to_pylist()])
            values = [[len(x) // 4 for x in ids], ids] + [[own.decode(x) for x in ids]] * decode
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(v, kind) for v, (_, kind, _) in zip(values, added))],
                [*part.schema.names, *(name for name, _, _ in added)])

    return map_batches(docs, run, StructType([*docs.schema.fields, *(StructField(n, k) for n, _, k in added)]))


def run_encode_texts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode and decode all ``documents`` and return digests of the ids and of the decoded texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, load_tokenizer(tokenizer_folder), decode=True).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
