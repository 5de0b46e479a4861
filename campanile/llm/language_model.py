"""Score documents with a smoothed n-gram model of the whole corpus.

The model is a weighted automaton. A run of up to ``STATE_WORDS`` words that training texts hold
is a state; an arc leads to each word that followed it there, and a failure arc leads to the state
without its first word, and from one word to the root, which knows single words. A text is scored
from left to right: the state is carried along, and the log-probability of the next word, over its
arcs from the state and from all that it fails to, is added up.

The automaton grows with the corpus and is never gathered. Documents are dealt to blocks. Each
block asks for the arcs that its texts use, dealt to shards by their first two words. An arc is sent
as its last word and the place of the arc before it, and a common word as a small number, which takes
half the room of hashes. Shards count separately, and only counts that a block cannot know by
itself are sent back to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campanile.llm.hashing import chunks, mix, word_hashes
from campanile.llm.languages import fold_of
from campanile.sources.tables import read_table

BLOCK_BYTES = 8_000_000
STATE_WORDS = 3
#: For states of one word, two and so on: how often one must occur for its arcs to weigh as much as its failure arc.
EVEN_COUNTS = (500.0, 50.0, 10.0)
_END = np.uint64(0x5851F42D4C957F2D)
#: About so many of the most frequent words are sent as numbers; all others as their hashes.
COMMON_WORDS = 1 << 20
#: Arcs that go on from two of so many most frequent words are dealt by their third word too, as one shard would get too many.
SPREAD_WORDS = 255
KEY_PARTS = 8
_SPELLED = np.uint64(1 << 32)


@dataclass(frozen=True)
class CorpusSize:
    """Tokens and distinct tokens of the training texts, and how many occur once and twice."""

    tokens: int
    types: int
    once: int
    twice: int
    bytes: int


@dataclass(frozen=True)
class CommonWords:
    """Sorted hashes of frequent words and the number of each, from 1 for the most frequent."""

    hashes: np.ndarray
    numbers: np.ndarray

    def codes(self, words: np.ndarray) -> np.ndarray:
        """The number of each word hash, or the hash itself if the word is not common."""
        if not len(self.hashes):
            return words
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.numbers[at], words | np.uint64(1 << 63))


@dataclass(frozen=True)
class Arcs:
    """The distinct arcs that a block's texts use, in the order in which shards get them.

    An arc of one or two words has their codes as ``before`` and ``word`` (0: no second word), a
    longer one the place of the arc without its last word, within its shard, and that word's code.
    One of three words may have the codes of the first two in place of that place (``_SPELLED``).
    """

    before: np.ndarray
    word: np.ndarray
    length: np.ndarray
    #: How often the block's training texts use each arc.
    counts: np.ndarray
    #: Where each shard's arcs start.
    first: np.ndarray
    #: The arcs of every token: a row for the root's, then one for each length of state; -1 where a
    #: text has not had so many words.
    used: np.ndarray
    #: Where each text starts.
    starts: np.ndarray


def _tokens(batches) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive texts, an end token after each, and where each text starts."""
    streams, lengths = [], [np.zeros(0, np.int64)]
    for part in chunks(batches):
        words, at = word_hashes(part.column("text"))
        streams.append(np.insert(words, at[1:], _END))
        lengths.append(np.diff(at) + 1)
    starts = np.append(0, np.cumsum(np.concatenate(lengths)))
    return np.concatenate(streams or [np.zeros(0, np.uint64)]), starts


def _squeezed(values: np.ndarray, rising: bool = False) -> bytes:
    """Compress 64-bit values byte by byte of their width, rising ones as their differences."""
    values = np.diff(values, prepend=values.dtype.type(0)) if rising else values
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _restored(packed: bytes, kind, rising: bool = False) -> np.ndarray:
    count = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * count, "zstd", asbytes=True), np.uint8)
    values = np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if rising else values


def _flags(table, name: str) -> np.ndarray:
    return np.array(table.column(name).to_pylist(), bool)


def _range_starts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each of ``shards`` equal hash ranges starts in sorted keys."""
    return np.append(np.searchsorted(keys, np.array([(i << 64) // shards for i in range(shards)], np.uint64)), len(keys))


def _packed(keys: np.ndarray, counts: np.ndarray, shards: int) -> list[tuple[int, bytes, bytes]]:
    at = _range_starts(keys, shards)
    return [(i, _squeezed(keys[at[i]:at[i + 1]], rising=True), _squeezed(counts[at[i]:at[i + 1]]))
            for i in range(shards) if at[i] < at[i + 1]]


def corpus_size(docs: DataFrame) -> tuple[CorpusSize, CommonWords]:
    """Count the training tokens (text, train) exactly, and the bytes of all texts; find the most frequent words."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, starts = _tokens([batch.select(["text"])])
            keys, counts = np.unique(tokens[np.repeat(_flags(batch, "train"), np.diff(starts))], return_counts=True)
            rows = _packed(keys, counts, shards)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                    ["shard", "keys", "counts"])

    def count(table: pa.Table) -> pa.Table:
        keys = [_restored(k, np.uint64, rising=True) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([_restored(c, np.int64) for c in table.column("counts").to_pylist()])
        keys, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, counts, len(keys)).astype(np.int64)
        top = np.argsort(-totals)[:-(-COMMON_WORDS // shards)]
        top = top[totals[top] > 1]
        return pa.table({"tokens": [int(totals.sum())], "types": [len(keys)],
                         "once": [int((totals == 1).sum())], "twice": [int((totals == 2).sum())],
                         "words": [keys[top].tobytes()], "uses": [totals[top].tobytes()]})

    parts = docs.select("text", "train").mapInArrow(send, "shard int, keys binary, counts binary").groupBy(
        "shard").applyInArrow(count, "tokens long, types long, once long, twice long, words binary, uses binary")
    found = parts.collect()  # a row for each shard, with its part of the COMMON_WORDS
    words, uses = (np.frombuffer(b"".join(r[c] for r in found), kind) for c, kind in (("words", np.uint64), ("uses", np.int64)))
    numbers = np.empty(len(words), np.uint32)
    numbers[np.lexsort((words, -uses))] = np.arange(1, len(words) + 1)
    order = np.argsort(words)
    sums = (sum(r[c] for r in found) for c in ("tokens", "types", "once", "twice"))
    return (CorpusSize(*sums, docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]),
            CommonWords(words[order], numbers[order]))


def _hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before) + word)


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    shard = (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    return shard.astype(np.uint16 if shards <= 1 << 16 else np.int64)  # small integers are sorted in one pass


def _arcs(table: pa.Table, common: CommonWords, shards: int) -> Arcs:
    tokens, starts = _tokens(table.select(["text"]).to_batches())
    train = np.repeat(_flags(table, "train"), np.diff(starts))
    # The end of the text before is the first word that a state can hold.
    past = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts)) + 1
    words, which = np.unique(tokens, return_inverse=True)
    codes = common.codes(words)
    order = np.argsort(codes)
    codes, ranks = codes[order], np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    tokens = ranks[which]
    used = np.full((STATE_WORDS + 1, len(tokens)), -1)
    used[0] = tokens
    # Of each length: the arc before as a place among those of its length, the last word, the shard.
    found = [(np.arange(len(codes)), np.zeros(len(codes), np.uint64), _shard_of(_hashes(codes, np.uint64(0)), shards))]
    for n in range(1, STATE_WORDS + 1):
        own = past >= n
        state = np.concatenate((tokens[-1:], used[n - 1][:-1]))
        arcs, used[n][own] = np.unique(state[own] * len(codes) + tokens[own], return_inverse=True)
        before = arcs // len(codes)
        last = codes[arcs - before * len(codes)]
        if n == 1:
            pairs = _hashes(codes[before], last)
            frequent = np.maximum(codes[before], last) <= SPREAD_WORDS
            spelled = np.where(frequent, _SPELLED | codes[before] << np.uint64(16) | last, np.uint64(0))
            shard = _shard_of(pairs, shards)
        elif n == 2:
            spelled = spelled[before]
            shard = np.where(spelled > 0, _shard_of(_hashes(pairs[before], last), shards), shard[before])
        else:
            shard = shard[before]
        found.append((before, last, shard))
        del own, state, arcs
    offsets = np.append(0, np.cumsum([len(last) for _, last, _ in found]))
    shard = np.concatenate([s for *_, s in found])
    first = np.append(0, np.cumsum(np.bincount(shard, minlength=shards)))
    place = np.empty(len(shard), np.int64)
    place[np.argsort(shard, kind="stable")] = np.arange(len(shard))
    befores, lasts = np.empty((2, len(shard)), np.uint64)
    lengths, counts = np.empty(len(shard), np.uint8), np.zeros(len(shard), np.int64)
    for n, row in enumerate(used):
        before, last, shard = found[n]
        found[n] = None
        own = place[offsets[n]:offsets[n + 1]]
        lasts[own], lengths[own] = last, n
        befores[own] = codes[before] if n < 2 else place[offsets[n - 1] + before] - first[shard]
        if n == 2:
            befores[own[spelled > 0]] = spelled[spelled > 0]
        row[row >= 0] = own[row[row >= 0]]
        counts += np.bincount(row[train & (row >= 0)], minlength=len(counts))
    return Arcs(befores, lasts, lengths, counts, first, used, starts)


def _arc_hashes(before: np.ndarray, word: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Hashes of one shard's arcs, of which ``sizes`` have one word, two words and so on."""
    ends = np.cumsum(sizes)
    hashes = np.empty(len(word), np.uint64)
    hashes[:ends[1]] = _hashes(before[:ends[1]], word[:ends[1]])
    for start, end in zip(ends[1:], ends[2:]):
        own = before[start:end]
        spelled = own >= _SPELLED
        state = hashes[np.where(spelled, 0, own).astype(np.int64)]
        state[spelled] = _hashes(own[spelled] >> np.uint64(16) & np.uint64(0xFFFF), own[spelled] & np.uint64(0xFFFF))
        hashes[start:end] = _hashes(state, word[start:end])
    return hashes


def _totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the counts of each entry's key, found for a part of the keys at a time to save memory."""
    totals = np.empty(len(keys), np.int64)
    for part in range(KEY_PARTS):
        own = np.flatnonzero(keys % np.uint64(KEY_PARTS) == part)
        found, which = np.unique(keys[own], return_inverse=True)
        totals[own] = np.bincount(which, counts[own], len(found)).astype(np.int64)[which]
    return totals


def log_probabilities(arcs: np.ndarray, end: int, size: CorpusSize) -> np.ndarray:
    """log10 probability of each token from the counts of its arcs (see ``_arcs``) and of text ends.

    The root discounts every known word a little (by the Good-Turing estimate) and gives what is
    left to words it does not know, which count as one. A state that occurs c times gives
    c / (c + its even count) to its arcs and the rest to the failure arc, so one that training
    never saw only fails.
    """
    discount = size.once / max(size.once + 2 * size.twice, 1) * 0.98 + 0.01
    root = arcs[0]
    chance = (np.where(root > 0, root - discount, discount * size.types) / max(size.tokens, 1) if size.tokens
              else np.ones(len(root)))
    for shorter, arc, even in zip(arcs, arcs[1:], EVEN_COUNTS):
        # A state is the run that the token before ended; before the first token, that is a text's end.
        state = np.concatenate(([end], shorter[:-1]))
        chance = np.where(arc >= 0, (np.maximum(arc, 0) + even * chance) / (np.maximum(state, 0) + even), chance)
    return np.log10(chance)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all texts (doc_id, text, train) with a model of those whose ``train`` is true.

    Tokens are words without white space, ASCII letters in lower case, and one end per text; a
    null text counts as empty. Returns doc_id, train, n_tokens, n_known (tokens that training
    texts hold), train_tokens, base_score (add-one estimate from single tokens) and score (the
    automaton's), both log10 probabilities of the whole text. Repeated rows are scored and learnt
    each; a null ``train`` counts as false. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce("train", F.lit(False)).alias("train"))
    size, common = corpus_size(docs)
    common = docs.sparkSession.sparkContext.broadcast(common)
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-size.bytes // BLOCK_BYTES), shards)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def ask(table: pa.Table) -> pa.Table:
        arcs, rows = _arcs(table, common.value, shards), []
        for shard, (start, end) in enumerate(zip(arcs.first, arcs.first[1:])):
            if start < end:
                rows.append((shard, np.bincount(arcs.length[start:end], minlength=STATE_WORDS + 1),
                             _squeezed(arcs.before[start:end], rising=True), _squeezed(arcs.word[start:end]),
                             _squeezed(arcs.counts[start:end])))
        shard, sizes, before, word, counts = zip(*rows)
        return pa.table({"shard": pa.array(shard, pa.int32()), "block": [table.column("block")[0].as_py()] * len(rows),
                         "sizes": pa.array(sizes, pa.list_(pa.int64())), "before": before, "word": word, "counts": counts})

    def answer(table: pa.Table) -> pa.Table:
        asked = [_arc_hashes(_restored(before, np.uint64, rising=True), _restored(word, np.uint64), sizes.as_py())
                 for before, word, sizes in zip(*(table.column(c).to_pylist() for c in ("before", "word")), table.column("sizes"))]
        ends, keys = np.cumsum([len(own) for own in asked]), np.concatenate(asked)
        del asked
        counts = np.concatenate([_restored(c, np.int64) for c in table.column("counts").to_pylist()])
        totals = _totals(keys, counts)
        rows = []
        for block, start, end in zip(table.column("block").to_pylist(), np.append(0, ends), ends):
            unknown = np.flatnonzero(totals[start:end] != counts[start:end])
            rows.append((block, _squeezed(unknown, rising=True), _squeezed(totals[start:end][unknown])))
        block, places, totals = zip(*rows)
        return pa.table({"block": block, "shard": pa.array([table.column("shard")[0].as_py()] * len(rows), pa.int32()),
                         "places": places, "totals": totals})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        arcs = _arcs(table, common.value, shards)
        counts, used, starts = arcs.counts, arcs.used, arcs.starts
        for shard, places, totals in zip(*(answers.column(c).to_pylist() for c in ("shard", "places", "totals"))):
            counts[arcs.first[shard] + _restored(places, np.int64, rising=True)] = _restored(totals, np.int64)
        words = counts[used[0]]
        # The last token of all is a text's end.
        logs = log_probabilities(np.where(used >= 0, counts[used], -1), words[-1], size)
        base = np.log10((words + 1) / (size.tokens + size.types + 1))

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts[:-1])

        return pa.table({
            "doc_id": table.column("doc_id"), "train": table.column("train"), "n_tokens": np.diff(starts),
            "n_known": per_text((words > 0).astype(np.int64)), "train_tokens": np.full(len(starts) - 1, size.tokens),
            "base_score": per_text(base), "score": per_text(logs)})

    answers = dealt.groupBy("block").applyInArrow(
        ask, "shard int, block long, sizes array<long>, before binary, word binary, counts binary").groupBy(
        "shard").applyInArrow(answer, "block long, shard int, places binary, totals binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` with a model of six folds of seven."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 7) == 2, F.lit(False))
    return score_texts(docs.withColumn("train", ~held_out)).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
