"""Byte-level byte-pair encoding and decoding with the tokenizers library.

A vocabulary of byte strings becomes a model of the library by spelling every byte as one
printable character. Texts are cut where no token can cross, so each distinct piece is encoded
once, and the place of each token in its text is counted from the bytes that it stands for.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers.models import BPE

from campanile.llm.hashing import chunks, map_batches
from campanile.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Every match of this pattern is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of the pattern goes on from another character to white space, so texts are cut there.
RUN_PATTERN, WIDE_SPACE = r"\s*\S+|\s+", r"\s\s|\0"
CACHED_RUNS, CACHED_CHARS = 400_000, 100

#: The printable character that stands for each byte: itself, or the next one from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: b for b in PRINTABLE} | {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
CHAR_BYTES = {c: b for b, c in BYTE_CHARS.items()}


def spell(data: bytes) -> str:
    """One printable character for each byte."""
    return data.decode("latin-1").translate(BYTE_CHARS)


def merge_order(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The two parts that each token is merged from: what lower ranks make of its bytes.

    A token whose bytes end as more than two parts is never merged; it is found only where it
    is a whole match of the split pattern.
    """
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            best, at = min((ranks.get(a + b, rank), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best >= rank:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges.append((parts[0], parts[1]))
    return merges


class ByteTokenizer:
    """Encoder and decoder for a vocabulary of byte strings, given with their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.vocabulary = {spell(token): rank for token, rank in ranks.items()}
        self.merges = [(spell(a), spell(b)) for a, b in merge_order(ranks)]
        self._start()

    def _start(self) -> None:
        self.model = BPE(self.vocabulary, self.merges, ignore_merges=True, cache_capacity=0)
        self.find, self.known = regex.compile(self.pattern).findall, {}
        self.find_runs, self.has_wide_space = regex.compile(RUN_PATTERN).findall, regex.compile(WIDE_SPACE).search
        self.bytes_of = {i: s.translate(CHAR_BYTES).encode("latin-1") for s, i in self.vocabulary.items()}
        self.length = np.zeros(max(self.bytes_of) + 1, np.int64)
        self.length[list(self.bytes_of)] = [len(b) for b in self.bytes_of.values()]

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("pattern", "vocabulary", "merges")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _runs(self, text: str) -> list[str]:
        """Parts of a text that are encoded independently of each other."""
        if self.has_wide_space(text):
            return self.find_runs(text)
        return text.replace(" ", "\0 ").split("\0")  # the same cuts at single blanks, but faster

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        runs = [self._runs(text) for text in texts]
        known = self.known
        if len(known) > CACHED_RUNS:
            known.clear()
        new = {run: self.find(run) for run in set().union(*runs).difference(known)}
        ids = {piece: array("i", [t.id for t in self.model.tokenize(spell(piece.encode()))]).tobytes()
               for piece in set().union(*new.values())}
        known.update((run, b"".join([ids[piece] for piece in pieces])) for run, pieces in new.items())
        found = [np.frombuffer(b"".join([known[run] for run in own]), np.int32) for own in runs]
        for run in new:  # long runs seldom come again
            if len(run) > CACHED_CHARS:
                del known[run]
        return found

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first character of each token of a text, and the one after its last.

        A character whose bytes are split belongs to each token that holds a part of it.
        """
        # Every byte but those that continue a character starts one.
        starts = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        char = np.cumsum(starts, dtype=np.int32) - 1
        ends = np.cumsum(self.length[ids])
        return char[ends - self.length[ids]], char[ends - 1] + 1

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a list of ids stands for."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def decode_parts(self, parts: list[np.ndarray]) -> list[str]:
        """Texts of successive parts of one list of ids.

        A character that is split between parts appears whole in the part with its last byte.
        Bytes that make no character become U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        return [decoder.decode(self.decode(part), k == len(parts)) for k, part in enumerate(parts, 1)]


def load_byte_tokenizer(folder: str | None = None, name: str = RANKS_FILE, pattern: str = SPLIT_PATTERN) -> ByteTokenizer:
    """Read a file of base64 tokens and ranks; the folder defaults to the TOKENIZER_DIR environment variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return ByteTokenizer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}, pattern)


def encode_byte_level(docs: DataFrame, tokenizer: ByteTokenizer, offsets: bool = False, decode: bool = False) -> DataFrame:
    """Encode the ``text`` of every row; all other columns are kept.

    Adds n_tokens (long), tokens (array of int) and split_chars (long): how many characters have
    their bytes in more than one token. With ``offsets``, adds starts and ends (arrays of int):
    each token's first character and the one after its last, counted in code points. With
    ``decode``, adds decoded (binary), the bytes that the ids stand for.

    A null text counts as empty and has no tokens; repeated rows and equal texts get equal ids,
    and an empty table gives an empty one. Columns of the added names are replaced. Texts are
    encoded whole, a few at a time; memory follows the longest text. The vocabulary is read on
    the driver and sent to the tasks; its size does not depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    numbers = (pa.list_(pa.int32()), ArrayType(IntegerType()))
    added = {"n_tokens": (pa.int64(), LongType()), "tokens": numbers, "split_chars": (pa.int64(), LongType())}
    added |= {"starts": numbers, "ends": numbers} if offsets else {}
    added |= {"decoded": (pa.binary(), BinaryType())} if decode else {}
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part in chunks(batches):
            texts = [text or "" for text in part.column("text").to_pylist()]
            ids = own.encode(texts)
            places = [own.offsets(text, x) for text, x in zip(texts, ids)]
            values = {"n_tokens": [len(x) for x in ids], "tokens": ids,
                      # A token that starts before the end of the last one shares a character with it.
                      "split_chars": [len(np.unique(s[1:][s[1:] < e[:-1]])) for s, e in places]}
            if offsets:
                values |= {"starts": [s for s, _ in places], "ends": [e for _, e in places]}
            if decode:
                values["decoded"] = [own.decode(x) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(values[name], kind) for name, (kind, _) in added.items())],
                [*part.schema.names, *added])

    return map_batches(docs, run, StructType([*docs.schema.fields, *(StructField(n, k) for n, (_, k) in added.items())]))


def run_encode_byte_level(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode and decode all ``documents`` and return digests of the ids and of the decoded bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_byte_level(docs, load_byte_tokenizer(tokenizer_folder), decode=True).select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "split_chars")
