"""Find training documents that contain benchmark items.

The items form a BM25 inverted index. Every passage of every document is a query: block-max
WAND returns all items whose score reaches a threshold, and an item counts as leaked when the
document then proves to hold its question and its answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from campanile.llm.hashing import PUNCTUATION, chunks, map_batches, shingles, word_hashes
from campanile.sources.tables import read_table

SEGMENT_WORDS = 64
SHINGLE_WORDS = 5
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
ITEMS_PER_INDEX = 20_000
CHARS_PER_INDEX = 32_000_000
_BLOCK = 64
_K1, _B = 1.2, 0.75


@dataclass
class ItemIndex:
    """Postings of item segments, with each posting's share of its segment's full BM25 score.

    A passage that holds every term of a segment scores 1 for it. Items longer than
    ``SEGMENT_WORDS`` are indexed as several segments of about equal length, and passages are
    twice as long and start every ``SEGMENT_WORDS`` words, so one passage holds a whole segment.
    """

    items: pa.Array
    questions: list[tuple[int, np.ndarray]]
    answers: list[tuple[int, np.ndarray]]
    owner: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    segments: np.ndarray
    impacts: np.ndarray
    min_score: float

    def __post_init__(self) -> None:
        self.upper = np.maximum.reduceat(self.impacts, self.first[:-1]) if len(self.terms) else self.impacts
        self.postings = {}
        # Set aside each segment's most widespread terms, up to half of the least score asked for.
        # The rest of the score must come from its other, rarer terms.
        spread = np.diff(self.first)
        term = np.repeat(np.arange(len(self.terms)), spread)
        order = np.lexsort((-spread[term], self.segments))
        total = np.cumsum(self.impacts[order])
        before = np.searchsorted(self.segments[order], self.segments[order])
        total -= np.append(0, total)[before]
        common = np.zeros(len(term), bool)
        common[order] = total <= self.min_score / 2
        self.needed = self.min_score - np.bincount(self.segments[common], self.impacts[common], len(self.owner))
        self.rare = np.flatnonzero(~common)
        self.rare_first = np.searchsorted(self.rare, self.first)

    def _may_reach(self, term: np.ndarray, at: np.ndarray, position: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Passages whose rare terms leave the score of some segment within reach.

        ``position`` is each known word's passage; it is in the one before as well, from ``at``
        on, and a text's last passage takes the words of one more.
        """
        count = np.diff(self.rare_first)[term]
        posting = np.repeat(self.rare_first[term] - np.cumsum(count) + count, count) + np.arange(count.sum())
        posting, own, start, end = self.rare[posting], *(np.repeat(x, count) for x in (position, at, last))
        both = np.concatenate([(own * len(self.needed) + self.segments[posting])[own <= end],
                               ((own - 1) * len(self.needed) + self.segments[posting])[own > start]])
        impact = np.concatenate([self.impacts[posting][own <= end], self.impacts[posting][own > start]])
        pairs, which = np.unique(both, return_inverse=True)
        passage, segment = np.divmod(pairs, len(self.needed))
        return np.unique(passage[np.bincount(which, impact, len(pairs)) >= self.needed[segment] - 1e-9])

    @classmethod
    def build(cls, items: pa.Array, questions: pa.Array, answers: pa.Array,
              min_score: float = MIN_SCORE) -> ItemIndex:
        parts = [[h[at[i]:at[i + 1]] for i in range(len(items))]
                 for h, at in (word_hashes(c, PUNCTUATION) for c in (questions, answers))]
        owner, texts = [], []
        for i, words in enumerate(map(np.concatenate, zip(*parts))):
            for piece in np.array_split(words, -(-len(words) // SEGMENT_WORDS) or 1):
                if len(piece):
                    owner.append(i)
                    texts.append(np.unique(piece, return_counts=True))
        segment = np.repeat(np.arange(len(texts)), [len(t) for t, _ in texts])
        terms, term, spread = np.unique(np.concatenate([t for t, _ in texts] or [np.zeros(0, np.uint64)]),
                                        return_inverse=True, return_counts=True)
        often = np.concatenate([c for _, c in texts] or [np.zeros(0)]).astype(float)
        length = np.bincount(segment, often, len(texts))
        rarity = np.log1p((len(texts) - spread + 0.5) / (spread + 0.5))
        norm = _K1 * (1 - _B + _B * length / max(length.mean() if len(length) else 1, 1))
        impact = rarity[term] * often * (_K1 + 1) / (often + norm[segment])
        impact /= np.bincount(segment, impact, len(texts))[segment]
        order = np.lexsort((segment, term))
        return cls(items, *[[_word_runs(w) for w in p] for p in parts], np.array(owner, np.int64), terms,
                   np.append(0, np.cumsum(spread)), segment[order], impact[order], min_score)

    def _posting(self, term: int) -> tuple[list, list, list, float]:
        """Segments and impacts of a term, and the largest impact of each block of postings."""
        if term not in self.postings:
            own = slice(self.first[term], self.first[term + 1])
            impacts = self.impacts[own]
            blocks = np.maximum.reduceat(impacts, np.arange(0, len(impacts), _BLOCK)).tolist()
            self.postings[term] = self.segments[own].tolist(), impacts.tolist(), blocks, float(self.upper[term])
        return self.postings[term]

    def search(self, terms: np.ndarray, threshold: float) -> dict[int, float]:
        """All segments that reach ``threshold`` for a passage with these distinct terms."""
        cursors = [[0, *self._posting(t)] for t in terms.tolist()]
        found = {}
        while True:
            cursors = [c for c in cursors if c[0] < len(c[1])]
            cursors.sort(key=lambda c: c[1][c[0]])
            reach, pivot = 0.0, None
            for k, c in enumerate(cursors):
                reach += c[4]
                if reach >= threshold:
                    pivot = k
                    break
            if pivot is None:
                return found
            segment = cursors[pivot][1][cursors[pivot][0]]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][1][cursors[pivot + 1][0]] == segment:
                pivot += 1
            for c in cursors[:pivot]:
                c[0] = bisect_left(c[1], segment, c[0])
            live = [c for c in cursors[:pivot + 1] if c[0] < len(c[1])]
            if sum(c[3][c[0] // _BLOCK] for c in live) < threshold:
                # No segment before the nearest block end (or the next cursor) can reach it.
                ends = [c[1][min((c[0] // _BLOCK + 1) * _BLOCK, len(c[1])) - 1] + 1 for c in live]
                ends += [c[1][c[0]] for c in cursors[pivot + 1:pivot + 2]]
                target = max(min(ends), segment + 1)
            else:
                score = sum(c[2][c[0]] for c in live if c[1][c[0]] == segment)
                if score >= threshold:
                    found[segment] = score
                target = segment + 1
            for c in live:
                c[0] = bisect_left(c[1], target, c[0])

    def leaks(self, column: pa.Array, min_overlap: float) -> Iterator[tuple]:
        """Yield (text, item, best score, question overlap, answer overlap) for leaked items."""
        words, at = word_hashes(column, PUNCTUATION)
        if not len(words) or not len(self.terms):
            return
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[term] == words
        passages = np.maximum(-(-np.diff(at) // SEGMENT_WORDS) - 1, 1)
        first = np.cumsum(passages) - passages
        text = np.repeat(np.arange(len(column)), passages)
        start = at[text] + SEGMENT_WORDS * (np.arange(len(text)) - first[text])
        stop = np.minimum(start + 2 * SEGMENT_WORDS, at[text + 1])
        word = np.flatnonzero(known)
        owner = np.searchsorted(at, word, "right") - 1
        near = self._may_reach(term[word], first[owner], first[owner] + (word - at[owner]) // SEGMENT_WORDS,
                               first[owner] + passages[owner] - 1)
        best: dict[tuple[int, int], float] = {}
        for k in near.tolist():
            own = slice(start[k], stop[k])
            for segment, score in self.search(np.unique(term[own][known[own]]), self.min_score).items():
                pair = int(text[k]), int(self.owner[segment])
                best[pair] = max(best.get(pair, 0), score)
        held: dict[tuple[int, int], np.ndarray] = {}
        for (i, item), score in sorted(best.items()):
            overlaps = []
            for length, part in (self.questions[item], self.answers[item]):
                if (i, length) not in held:
                    held[i, length] = shingles(words[at[i]:at[i + 1]], length)
                overlaps.append(float(np.isin(part, held[i, length]).mean()) if len(part) else 1.0)
            if min(overlaps) >= min_overlap:
                yield i, item, score, *overlaps


def _word_runs(words: np.ndarray) -> tuple[int, np.ndarray]:
    """Shingles to look for, and their length: that of the text where it is shorter than usual."""
    length = max(min(len(words), SHINGLE_WORDS), 1)
    return length, shingles(words, length)


def item_indexes(items: DataFrame, min_score: float) -> Iterator[ItemIndex]:
    """Index the items (item_id, question, answer) in blocks of bounded size.

    Each block holds about ``ITEMS_PER_INDEX`` items and ``CHARS_PER_INDEX`` characters, so what
    is sent to the tasks does not grow with the benchmark; documents are searched once per block.
    """
    text = F.concat_ws(" ", "question", "answer")
    count, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length(text)), F.lit(0))).first()
    blocks = max(-(-count // ITEMS_PER_INDEX), -(-chars // CHARS_PER_INDEX), 1)
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)) == k).select(
            "item_id", "question", "answer").toArrow()
        yield ItemIndex.build(*(pa.concat_arrays(c.chunks or [pa.array([], c.type)]) for c in block.columns), min_score)


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE,
               min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, question, answer) that it holds.

    Words are runs of letters, digits and non-ASCII characters; ASCII letters are compared in
    lower case. A pair is returned when a passage reaches ``min_score`` of the item's (or a
    segment's) own BM25 score, and ``min_overlap`` of the five-word shingles of the question and
    of the answer occur in the document. A part of fewer words must occur as it stands; a null or
    empty part asks for nothing, and an item without words is never found. Returns (doc_id,
    item_id, score, question_overlap, answer_overlap). Documents without text leak nothing, and
    repeated rows and items are each reported.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = StructType([StructField("doc_id", LongType()), items.schema["item_id"],
                         *(StructField(n, DoubleType()) for n in ("score", "question_overlap", "answer_overlap"))])
    found = None
    for index in item_indexes(items, min_score):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value
            for part in chunks(batches):
                rows = list(own.leaks(part.column("text"), min_overlap))
                if rows:
                    text, item, *scores = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), own.items.take(pa.array(item)),
                         *map(pa.array, scores)], schema.names)

        leaks = docs.mapInArrow(run, schema)
        found = leaks if found is None else found.union(leaks)
    return found


def drop_leaking(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE,
                 min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; nothing is shuffled."""
    for index in item_indexes(items, min_score):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in chunks(batches):
                clean = np.ones(part.num_rows, bool)
                clean[[row[0] for row in shared.value.leaks(part.column("text"), min_overlap)]] = False
                yield part.filter(pa.array(clean))

        docs = map_batches(docs, run, docs.schema)
    return docs


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` table, whose texts are questions without a separate answer."""
    return read_table(spark, folder, "benchmark").select(
        "item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def run_find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of ``benchmark`` items in all ``documents``."""
    return find_leaks(read_table(spark, folder, "documents"), benchmark_items(spark, folder))
