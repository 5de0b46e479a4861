"""Text features of the prepared corpus: TF-IDF, data split, vocabulary, sequences,
pretrained word vectors and pooled embeddings.

Bounded intermediate results (the TF-IDF vocabulary of ``max_features`` terms, the
sequence vocabulary of ``num_words`` ids, the embedding table) are the only things
broadcast or brought into a plan as literals; their size is fixed by those parameters.
Everything that grows with the corpus stays distributed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from campanile.operators.lookup import look_up, space_tokens
from campanile.plans.reviews import corpus
from campanile.session import scratch_path
from campanile.sources.tables import materialize, read_table

MAX_FEATURES = 500
NUM_WORDS = 1000
MAXLEN = 50
SPLIT_SEEDS = (123, 456)
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.1
EMBEDDING_SEED = 10
_MASK53 = (1 << 53) - 1
# Largest embedding table (ids x dimensions) that travels in the plan as one literal.
MAX_LITERAL_TABLE_VALUES = 2_000_000


# ---------------------------------------------------------------------------
# TF-IDF
# ---------------------------------------------------------------------------

def term_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, term, tf)``: runs of 2+ Unicode word characters, lower-cased."""
    terms = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(?U)\w{2,}"), 0)
    return (docs.select("doc_id", F.explode(terms).alias("term"))
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def tfidf_vocabulary(tf: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` terms with the largest corpus count (ties by term), with
    document frequency and a 0-based index in term order."""
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    top = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    return top.withColumn("index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def tfidf_weights(tf: DataFrame, vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed TF-IDF, ``tf * (ln((1+N)/(1+df)) + 1)``, L2-normalised per document.

    The vocabulary holds at most ``max_features`` rows, so it is broadcast.
    """
    idf = F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    raw = (tf.join(F.broadcast(vocabulary.select("term", "df", "index")), "term")
           .withColumn("w", F.col("tf") * idf))
    # Squares are summed in sorted order so the norm, and every weight, is reproducible
    # bit for bit whatever the row order; a document has at most max_features terms.
    squares = F.array_sort(F.collect_list(F.col("w") * F.col("w")).over(Window.partitionBy("doc_id")))
    norm = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    return raw.select("doc_id", "term", "index", (F.col("w") / norm).alias("weight"))


def tfidf_features(docs: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """``(doc_id, term, weight)`` for the whole corpus (fit and transform on it)."""
    tf = term_counts(docs)
    n_docs = docs.count()
    vocab = tfidf_vocabulary(tf, max_features)
    return tfidf_weights(tf, vocab, n_docs).select("doc_id", "term", "weight")


def dense_features(weights: DataFrame, width: int, index: str = "index",
                   value: str = "weight") -> DataFrame:
    """One ``array<double>`` of ``width`` per document from sparse ``(doc_id, index, value)``.

    Each group holds at most ``width`` rows, one per feature index. The lambda reads the
    aggregated entry list itself (computed once per group); any expression wrapped
    around it would be inlined into the lambda and rebuilt for every index.
    """
    per_doc = weights.groupBy("doc_id").agg(
        F.collect_list(F.struct(F.col(index).alias("i"), F.col(value).alias("v"))).alias("_e"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                        lambda i: F.aggregate(F.col("_e"), F.lit(0.0),
                                              lambda acc, e: F.when(e["i"] == i, acc + e["v"])
                                              .otherwise(acc)))
    return per_doc.select("doc_id", dense.alias("features"))


# ---------------------------------------------------------------------------
# Split
# ---------------------------------------------------------------------------

def unit_hash(seed: int, key: Column) -> Column:
    """A uniform number in [0, 1) fixed by ``seed`` and ``key``: the first 13 hex digits
    of ``md5("<seed>:<key>")`` over 16^13, so any engine with md5 can reproduce it."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(float(16 ** 13))


def split_name(key: Column, test: float = TEST_SHARE, validation: float = VALIDATION_SHARE,
               seeds: tuple[int, int] = SPLIT_SEEDS) -> Column:
    """Test first, then validation from the rest, else train; a pure function of the key."""
    return (F.when(unit_hash(seeds[0], key) < test, F.lit("test"))
            .when(unit_hash(seeds[1], key) < validation, F.lit("validation"))
            .otherwise(F.lit("train")))


def split_dataset(docs: DataFrame, test: float = TEST_SHARE, validation: float = VALIDATION_SHARE,
                  seeds: tuple[int, int] = SPLIT_SEEDS) -> DataFrame:
    return docs.select("doc_id", split_name(F.col("doc_id"), test, validation, seeds).alias("split"))


# ---------------------------------------------------------------------------
# Sequences
# ---------------------------------------------------------------------------

def build_vocabulary(train_docs: DataFrame, num_words: int = NUM_WORDS) -> DataFrame:
    """Ids from 1 by falling count; ties by first appearance (ascending doc_id, then
    token position). Only ids below ``num_words`` are kept, so the result is bounded."""
    words = space_tokens(F.col("text"))
    counts = (train_docs.select(F.explode(words).alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("count")))
    # First positions are needed only for words that can still be among the most frequent.
    least = counts.orderBy(F.col("count").desc()).limit(max(num_words - 1, 0)).agg(F.min("count")).first()[0]
    frequent = counts.where(F.col("count") >= F.lit(least))
    top = (train_docs.select("doc_id", F.posexplode(words).alias("pos", "word")).join(frequent, "word")
           .groupBy("word", "count").agg(F.min(F.struct("doc_id", "pos")).alias("first"))
           .orderBy(F.col("count").desc(), F.col("first").asc()).limit(max(num_words - 1, 0)))
    w = Window.orderBy(F.col("count").desc(), F.col("first").asc())
    return top.select("word", F.row_number().over(w).cast("int").alias("id"),
                      F.col("count").cast("long"))


def encode_sequences(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Token ids in order; unknown tokens dropped; empty text gives an empty list."""
    docs, ids = look_up(docs, space_tokens(F.col("text")), vocabulary, "word", "id", "int")
    seq = F.filter(F.transform(space_tokens(F.col("text")), ids.get),
                   lambda x: x.isNotNull())
    encoded = docs.select("doc_id", seq.alias("ids"))
    return encoded.select("doc_id", "ids", F.size("ids").cast("int").alias("length"))


def pad_sequences(seqs: DataFrame, maxlen: int = MAXLEN) -> DataFrame:
    """Left zero padding to ``maxlen``; longer sequences keep their last ``maxlen`` ids."""
    padded = F.slice(F.concat(F.array_repeat(F.lit(0), maxlen), F.col("ids")), -maxlen, maxlen)
    return seqs.select("doc_id", padded.alias("padded"))


def sequence_length_histogram(seqs: DataFrame, width: int = 10, bins: int = 40) -> DataFrame:
    """Counts of lengths up to ``width * bins`` in ``bins`` bins; the top edge joins the last."""
    upper = width * bins
    counted = (seqs.filter(F.col("length") <= upper)
               .groupBy(F.least(F.floor(F.col("length") / width), F.lit(bins - 1)).cast("int").alias("bin"))
               .agg(F.count(F.lit(1)).alias("documents")))
    frame = seqs.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counted, "bin", "left")
            .select("bin", (F.col("bin") * width).cast("int").alias("lower"),
                    F.coalesce(F.col("documents"), F.lit(0)).cast("long").alias("documents")))


# ---------------------------------------------------------------------------
# Word vectors and embeddings
# ---------------------------------------------------------------------------

def load_word_vectors(vectors: DataFrame) -> DataFrame:
    """One vector per word (case-sensitive): the one on the highest line."""
    return (vectors.groupBy("word").agg(F.max_by("vector", "line_no").alias("vector"))
            .select("word", "vector", F.size("vector").cast("int").alias("dim")))


def vector_moments(loaded: DataFrame) -> DataFrame:
    """Count, mean and population deviation over every component of every vector."""
    comps = loaded.select(F.explode("vector").alias("v"))
    return comps.agg(F.count("v").alias("components"), F.avg("v").alias("mean"),
                     F.stddev_pop("v").alias("std"))


def normal_draws(seed: int, key: Column, dim: int, mean: float, std: float) -> Column:
    """``dim`` normal draws (Box-Muller over hashed uniforms) fixed by seed and key."""
    def draw(d):
        u1 = (F.xxhash64(F.lit(seed), key, d, F.lit(1)).bitwiseAND(F.lit(_MASK53)) + F.lit(1)) \
            / F.lit(float(1 << 53) + 1.0)
        u2 = F.xxhash64(F.lit(seed), key, d, F.lit(2)).bitwiseAND(F.lit(_MASK53)) / F.lit(float(1 << 53))
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        return (F.lit(mean) + F.lit(std) * z).cast("float")
    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), draw)


def embedding_table(vocabulary: DataFrame, loaded_vectors: DataFrame, num_words: int = NUM_WORDS,
                    seed: int = EMBEDDING_SEED) -> DataFrame:
    """A vector for every id below ``num_words``: pretrained when the word has one,
    else a seeded normal draw with the vectors' moments; id 0 is the zero vector."""
    moments = vector_moments(loaded_vectors).first()
    mean, std = float(moments["mean"] or 0.0), float(moments["std"] or 0.0)
    dim_row = loaded_vectors.select(F.max("dim")).first()
    dim = int(dim_row[0] or 0)
    vocab = F.broadcast(vocabulary.select("id", "word"))
    pretrained = loaded_vectors.join(vocab, "word").select("id", F.col("vector").alias("pre"))
    ids = vocabulary.sparkSession.range(num_words).select(F.col("id").cast("int"))
    zero = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return (ids.join(vocab, "id", "left").join(pretrained, "id", "left")
            .select("id", F.when(F.col("id") == 0, F.lit(None)).otherwise(F.col("word")).alias("word"),
                    F.coalesce(F.col("pre").isNotNull() & (F.col("id") > 0), F.lit(False)).alias("pretrained"),
                    F.when(F.col("id") == 0, zero)
                    .when(F.col("pre").isNotNull(), F.col("pre"))
                    .otherwise(normal_draws(seed, F.col("id"), dim, mean, std)).alias("vector")))


def pool_embeddings(padded: DataFrame, table: DataFrame, dim: int,
                    max_literal_values: int = MAX_LITERAL_TABLE_VALUES) -> DataFrame:
    """Per document: component-wise mean then maximum of the vectors of its non-zero ids
    (repeats counted); a document with no id that has a vector gets ``2 * dim`` zeros.

    The table is bounded by the vocabulary size; when ids x ``dim`` fits
    ``max_literal_values`` it travels in the plan as one flat literal array and pooling
    is a single projection (no token explosion, no shuffle). A larger table takes the
    join path.
    """
    ids = table.select("id", "vector")
    max_rows = max_literal_values // max(dim, 1)
    rows = ids.limit(max_rows + 1).collect()
    if 0 < len(rows) <= max_rows:
        lo, hi = min(r["id"] for r in rows), max(r["id"] for r in rows)
        if lo >= 0 and (hi + 1) * dim <= max_literal_values:
            return _pool_by_literal(padded, rows, dim, hi)
    return _pool_by_join(padded, ids, dim)


def _pool_by_literal(padded: DataFrame, rows: list, dim: int, max_id: int) -> DataFrame:
    flat = [""] * ((max_id + 1) * dim)
    known = ["false"] * (max_id + 1)
    for r in rows:
        vec = list(r["vector"] or [])[:dim]
        vec += [None] * (dim - len(vec))
        flat[r["id"] * dim:(r["id"] + 1) * dim] = ["" if x is None else repr(float(x)) for x in vec]
        known[r["id"]] = "true"
    # split(...) of a literal is folded to one array literal when the plan is optimised.
    values = F.split(F.lit(",".join(flat)), ",").try_cast("array<float>")
    present = F.split(F.lit(",".join(known)), ",").try_cast("array<boolean>")

    def step(acc, i):
        has = (i != 0) & F.coalesce(F.get(present, i), F.lit(False))
        v = F.slice(values, i * dim + 1, dim)
        added = F.struct(
            (acc["n"] + 1).alias("n"),
            F.zip_with(acc["s"], v, lambda a, b: a + b.cast("double")).alias("s"),
            F.zip_with(acc["m"], v, lambda a, b: F.greatest(a, b.cast("double"))).alias("m"))
        return F.when(has, added).otherwise(acc)

    start = F.struct(F.lit(0).alias("n"), F.array_repeat(F.lit(0.0), dim).alias("s"),
                     F.array_repeat(F.lit(None).cast("double"), dim).alias("m"))

    def finish(acc):
        mean = F.transform(acc["s"], lambda x: x / acc["n"])
        return F.when(acc["n"] == 0, F.array_repeat(F.lit(0.0), 2 * dim)).otherwise(
            F.concat(mean, acc["m"]))

    return padded.select("doc_id", F.aggregate(F.col("padded"), start, step, finish).alias("features"))


def _pool_by_join(padded: DataFrame, ids: DataFrame, dim: int) -> DataFrame:
    """Tokens joined to their vectors and regrouped per document (at most ``maxlen`` rows
    per group)."""
    toks = padded.select("doc_id", F.explode("padded").alias("id")).filter(F.col("id") != 0)
    vecs = toks.join(ids, "id")
    grouped = vecs.groupBy("doc_id").agg(F.collect_list("vector").alias("_vs"))
    idx = F.sequence(F.lit(0), F.lit(dim - 1))
    mean = F.transform(idx, lambda i: F.aggregate(F.col("_vs"), F.lit(0.0),
                                                  lambda acc, v: acc + F.get(v, i).cast("double"))
                       / F.size(F.col("_vs")))
    mx = F.transform(idx, lambda i: F.array_max(F.transform(F.col("_vs"), lambda v: F.get(v, i)))
                     .cast("double"))
    pooled = grouped.select("doc_id", F.concat(mean, mx).alias("features"))
    zeros = F.array_repeat(F.lit(0.0), 2 * dim)
    return (padded.select("doc_id").join(pooled, "doc_id", "left")
            .select("doc_id", F.coalesce(F.col("features"), zeros).alias("features")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

class CorpusFeatures:
    """The chain of feature tables of one corpus, built lazily and shared.

    Every table reads the corpus several times, so it is prepared once and written.
    """

    def __init__(self, spark: SparkSession, base: str, docs: DataFrame | None = None):
        self.spark, self.base = spark, base
        self.docs = docs if docs is not None else materialize(corpus(spark, base), scratch_path(spark, "corpus"))
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def splits(self) -> DataFrame:
        return self._get("splits", lambda: split_dataset(self.docs))

    def vocabulary(self) -> DataFrame:
        def build():
            return build_vocabulary(self.docs.where(split_name(F.col("doc_id")) != "test"))
        return self._get("vocabulary", build)

    def sequences(self) -> DataFrame:
        return self._get("sequences", lambda: encode_sequences(self.docs, self.vocabulary()))

    def padded(self) -> DataFrame:
        return self._get("padded", lambda: pad_sequences(self.sequences()))

    def vectors(self) -> DataFrame:
        return self._get("vectors", lambda: load_word_vectors(read_table(self.spark, self.base,
                                                                         "word_vectors")))

    def embeddings(self) -> DataFrame:
        return self._get("embeddings", lambda: embedding_table(self.vocabulary(), self.vectors()))

    def pooled(self) -> DataFrame:
        def build():
            dim = int(self.vectors().select(F.max("dim")).first()[0] or 0)
            return pool_embeddings(self.padded(), self.embeddings(), dim)
        return self._get("pooled", build)

    def tfidf(self) -> DataFrame:
        def build():
            tf = term_counts(self.docs)
            vocab = tfidf_vocabulary(tf)
            return tfidf_weights(tf, vocab, self.docs.count())
        return self._get("tfidf", build)


def run_tfidf_features(spark: SparkSession, base: str) -> DataFrame:
    return CorpusFeatures(spark, base).tfidf().select("doc_id", "term", "weight")


def run_split_dataset(spark: SparkSession, base: str) -> DataFrame:
    return CorpusFeatures(spark, base).splits()


def run_build_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return CorpusFeatures(spark, base).vocabulary()


def run_encode_sequences(spark: SparkSession, base: str) -> DataFrame:
    return CorpusFeatures(spark, base).sequences()


def run_pad_sequences(spark: SparkSession, base: str) -> DataFrame:
    return CorpusFeatures(spark, base).padded()


def run_sequence_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    return sequence_length_histogram(CorpusFeatures(spark, base).sequences())


def run_load_word_vectors(spark: SparkSession, base: str) -> DataFrame:
    return load_word_vectors(read_table(spark, base, "word_vectors"))


def run_vector_moments(spark: SparkSession, base: str) -> DataFrame:
    return vector_moments(load_word_vectors(read_table(spark, base, "word_vectors")))


def run_embedding_table(spark: SparkSession, base: str) -> DataFrame:
    return CorpusFeatures(spark, base).embeddings()


def run_pool_embeddings(spark: SparkSession, base: str) -> DataFrame:
    return CorpusFeatures(spark, base).pooled()
