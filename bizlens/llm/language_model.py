"""A hierarchical Pitman-Yor language model of words and their spelling.

Tokens are drawn in the restaurant of the word before them.  Each of its tables
was opened by a customer of the restaurant of all words, and each table there by
spelling a word, symbol by symbol: a spelling restaurant stands for a context of
up to three preceding symbols, and all contexts with the same shorter ending
share that ending's restaurant as their parent.  The seating is sampled by
Gibbs: restaurant by restaurant, tables are drawn anew for all customers given
what the parent predicts.  Predictions are averaged over the samples.

The counts of all words and pairs of words stay in Spark tables.  The driver sees only spelling
counts, of which there are at most 32**4, and a fixed number of frequent words.  Pairs travel
packed, sorted by their rarer word, since a row for each would take several times the texts' size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from bizlens.llm.texts import slices
from bizlens.sources.sinks import pin

#: 0 ends a word, 1 stands for all rarer bytes, the others for one frequent byte each.
SYMBOL_BITS = 5
CONTEXT = 3
STRENGTH = 1.0
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 400_000
#: Text whose pairs are packed together.
BLOCK_BYTES = 4_000_000
#: Homes of rare words for each shuffle partition; with more, a task holds fewer pairs at once.
HOMES = 2


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with A to Z in lower case, and an empty word for its end."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(b"")
    return words


def pair_code(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One code for a pair of word codes."""
    return before << 1 ^ word


def chances(codes: np.ndarray, seed: int) -> np.ndarray:
    """A number from 0 to 1 for each code, the same wherever and in whatever order the codes are met."""
    mixed = codes.astype(np.uint64) ^ np.uint64(xxh64_intdigest(seed.to_bytes(8, "little")))
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(factor)
    return (mixed >> np.uint64(11)) / 2.0 ** 53


def draw_tables(customers: np.ndarray, base: np.ndarray, discount: float, codes: np.ndarray, seed: int) -> np.ndarray:
    """Sampled numbers of tables for each dish with the given customers.

    ``base`` is the weight of a new table for the dish, and ``codes`` tell the
    dishes apart in drawing.  The first ten customers are seated one by one, later
    ones in blocks of a tenth of those seated; a block opens its expected number of
    tables, rounded up or down at random.
    """
    tables = np.minimum(customers, 1).astype(float)
    seated = tables.copy()
    rest = np.flatnonzero(customers > 1)
    step = 0
    while len(rest):
        now, total = seated[rest], customers[rest]
        block = np.minimum(np.maximum(now // 10, 1), total - now)
        new = base[rest] / (base[rest] + now - discount * tables[rest])
        tables[rest] += np.floor(block * new.clip(0, 1) + chances(codes[rest], seed << 20 | step))
        seated[rest] += block
        step += 1
        rest = rest[seated[rest] < total]
    return tables


def discount_of(once: float, twice: float) -> float:
    """The usual estimate from the numbers of dishes with one and with two customers."""
    return float(np.clip(once / (once + 2 * twice) if once else 0.5, 0.05, 0.95))


@dataclass
class Spelling:
    """Averaged probability of each symbol after each context, and the symbols of bytes."""

    symbols: np.ndarray
    table: np.ndarray
    rare_bytes: int

    def codes(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Context and symbol of every spelled symbol, in one number, and where each word starts."""
        gap = b"\n" * CONTEXT
        text = self.symbols[np.frombuffer(gap + gap.join(words) + gap, np.uint8)]
        codes = np.zeros(len(text) - CONTEXT, np.int64)
        for k in range(CONTEXT + 1):
            codes = codes << SYMBOL_BITS | text[k:len(text) - CONTEXT + k]
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes + CONTEXT) - CONTEXT
        inside = np.ones(len(codes), bool)
        for k in range(1, CONTEXT):
            inside[ends + k] = False
        return codes[inside], np.cumsum(sizes + 1) - sizes - 1

    def probability(self, words: list[bytes]) -> np.ndarray:
        """Probability of spelling each word, its end included."""
        codes, starts = self.codes(words)
        logs = np.log(self.table[codes]) - (codes % (1 << SYMBOL_BITS) == 1) * np.log(max(1, self.rare_bytes))
        return np.exp(np.add.reduceat(logs, starts))


def fit_spelling(counts: np.ndarray, samples: int = 8, burn_in: int = 4, seed: int = 1) -> np.ndarray:
    """Probability of each symbol after each context, averaged over samples of the seating."""
    width = 1 << SYMBOL_BITS
    tables = [np.zeros((width ** k, width)) for k in range(CONTEXT + 1)]
    customers = [t.copy() for t in tables]
    customers[CONTEXT] = counts.reshape(-1, width).astype(float)
    for k in range(CONTEXT, 0, -1):
        tables[k] = np.minimum(customers[k], 1)
        customers[k - 1] = tables[k].reshape(width, -1, width).sum(0)
    tables[0] = np.minimum(customers[0], 1)

    def predict() -> list[np.ndarray]:
        out, parent = [], np.full((1, width), 1 / width)
        for k in range(CONTEXT + 1):
            d = discounts[k]
            parent = np.tile(parent, (len(tables[k]) // len(parent), 1))
            spare = STRENGTH + d * tables[k].sum(1, keepdims=True)
            out.append(spare * parent)
            parent = (customers[k] - d * tables[k] + out[-1]) / (STRENGTH + customers[k].sum(1, keepdims=True))
        return [*out, parent]

    mean = 0.0
    for step in range(burn_in + samples):
        discounts = [discount_of((c == 1).sum(), (c == 2).sum()) for c in customers]
        base = predict()
        for k in range(CONTEXT, -1, -1):
            held = customers[k] > 0
            tables[k] = np.zeros_like(customers[k])
            tables[k][held] = draw_tables(customers[k][held], base[k][held], discounts[k], np.flatnonzero(held),
                                          (seed * (burn_in + samples) + step) * (CONTEXT + 1) + k)
            if k:
                customers[k - 1] = tables[k].reshape(width, -1, width).sum(0)
        if step >= burn_in:
            mean = mean + predict()[-1] / samples
    return mean.ravel()


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """``word`` and ``count`` for every token; those only in rows without ``learn`` have 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "count"])

        for batch in batches:
            for part in slices(batch):
                for text, counted in zip(part["text"].to_pylist(), part["learn"].to_pylist()):
                    if counted:
                        counts.update(tokens(text))
                    else:
                        for word in tokens(text):
                            counts.setdefault(word, 0)
                if len(counts) > COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(run, "word binary, count long")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class WordRestaurant:
    """The restaurant of all words: totals, how new tables are opened, and how often that spells a known word."""

    spelling: Spelling
    total: int
    distinct: int
    discount: float
    tables: float
    known: float = 0.0

    def unseen(self) -> float:
        """Probability that the next word is none of those learned."""
        return (STRENGTH + self.discount * self.tables) * (1 - self.known) / (STRENGTH + self.total)

    def seat(self, words: list[bytes], customers: np.ndarray, draws: int) -> tuple[np.ndarray, np.ndarray]:
        """Weight of a new table and mean number of tables over some draws, for each word."""
        base = (STRENGTH + self.discount * self.tables) * self.spelling.probability(words)
        codes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        return base, sum(draw_tables(customers, base, self.discount, codes, i) for i in range(draws)) / draws


def fit_words(counts: DataFrame, sweeps: int = 2, draws: int = 4) -> WordRestaurant:
    """Sample the seating of all words and of their spelling in turn.

    ``counts`` is the stored table of :func:`count_words`.
    """
    once, twice = F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    total, distinct, once, twice = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), once, twice).first()
    context = counts.sparkSession.sparkContext
    seen = counts.where(F.col("count") > 0)

    def gather(size: int, values) -> np.ndarray:
        """Sum what ``values`` gives for the words of each batch, over all batches."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(size)
            for batch in batches:
                out += values(batch["word"].to_pylist(), batch["count"].to_numpy().astype(float))
            held = np.flatnonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(out[held])], names=["code", "n"])

        rows = seen.mapInArrow(run, "code long, n double").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
        out = np.zeros(size)
        out[rows["code"]] = rows["n"]
        return out

    used = gather(256, lambda words, _: np.bincount(np.frombuffer(b"".join(words), np.uint8), minlength=256))
    frequent = np.argsort(-used, kind="stable")[:(1 << SYMBOL_BITS) - 2]
    symbols = np.ones(256, np.int64)
    symbols[frequent] = np.arange(len(frequent)) + 2
    symbols[ord("\n")] = 0
    size = 1 << SYMBOL_BITS * (CONTEXT + 1)
    spelling = Spelling(symbols, np.full(size, 1 / (1 << SYMBOL_BITS)), 256 - len(frequent))
    model = WordRestaurant(spelling, total, distinct, discount_of(once, twice), float(distinct))
    for sweep in range(sweeps + 1):
        shared = context.broadcast(model)

        def spelled(words: list[bytes], customers: np.ndarray, shared=shared) -> np.ndarray:
            tables = shared.value.seat(words, customers, draws)[1]
            codes, _ = shared.value.spelling.codes(words)
            out = np.bincount(codes, np.repeat(tables, [len(w) + 1 for w in words]), size + 2)
            out[size:] = tables.sum(), shared.value.spelling.probability(words).sum()
            return out

        found = gather(size + 2, spelled)
        if sweep < sweeps:
            spelling = Spelling(symbols, fit_spelling(np.ceil(found[:size]), seed=sweep), spelling.rare_bytes)
        model = WordRestaurant(spelling, total, distinct, model.discount, float(found[size]), min(0.999, float(found[size + 1])))
    return model


def word_scores(counts: DataFrame, model: WordRestaurant, draws: int = 4) -> DataFrame:
    """Add ``log10p`` to the table of counts: the model's averaged probability of each word.

    A word that was not learned gets the probability of all such words together.
    """
    shared = counts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            customers = batch["count"].to_numpy().astype(float)
            if len(customers):
                base, tables = m.seat(batch["word"].to_pylist(), customers, draws)
                p = (np.maximum(customers - m.discount * tables, 0) + base) / (STRENGTH + m.total)
                p[customers == 0] = m.unseen()
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.log10(np.maximum(p, 1e-300)))],
                                                 names=[*batch.schema.names, "log10p"])

    return counts.mapInArrow(run, counts.withColumn("log10p", F.lit(0.0)).schema)


class WordIds(dict):
    """Numbers of words: the rank of a frequent word, the 64-bit code of any other, as Spark's ``xxhash64`` has it."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: bytes) -> int:
        if len(self) > COUNTED_WORDS:
            self.clear()
        found = self.ranks.get(word)
        if found is None:
            found = xxh64_intdigest(word, 42)
            found -= found >> 63 << 64
        self[word] = found
        return found

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all tokens in order, and how many each text has."""
        words: list[bytes] = []
        sizes = []
        for text in texts:
            found = tokens(text)
            words += found
            sizes.append(len(found))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words)), np.array(sizes, np.int64)


def pack(rising: np.ndarray, *columns: np.ndarray) -> bytes:
    """Columns of whole numbers as compressed bytes; small numbers, and small steps in the first column, take few."""
    rows = np.stack([np.diff(rising, prepend=np.int64(0)), *columns]).astype(np.int64)
    planes = np.ascontiguousarray(rows.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1))
    return len(rising).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, columns: int) -> np.ndarray:
    """The columns that :func:`pack` was given."""
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n * columns, "zstd", asbytes=True), np.uint8)
    rows = planes.reshape(columns, 8, n).transpose(0, 2, 1).copy().view(np.int64)[..., 0]
    rows[0] = np.cumsum(rows[0])
    return rows


@dataclass
class Frequent:
    """What every task knows of the most frequent words, by rank."""

    codes: np.ndarray
    log10p: np.ndarray
    followers: np.ndarray
    total: np.ndarray
    tables: np.ndarray

    def rare(self, ids: np.ndarray) -> np.ndarray:
        return (ids < 0) | (ids >= len(self.codes))

    def look_up(self, ids: np.ndarray, values: np.ndarray, others: np.ndarray | float) -> np.ndarray:
        """``values`` of frequent words, ``others`` for the rest."""
        rare = self.rare(ids)
        return np.where(rare, others, values[np.where(rare, 0, ids)])


#: Stand for the second word of a pair of frequent words, and of a word without the one before it.
BOTH_FREQUENT, ALONE = -2 ** 63, -2 ** 63 + 1


def to_keys(before: np.ndarray, word: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs as a key, which is the code of a rare word if there is one, and what else tells the pair."""
    rare_before, rare_word = ((x < 0) | (x >= top) for x in (before, word))
    return (np.where(rare_before, before, np.where(rare_word, word, before * top + word)),
            np.where(rare_before, word, np.where(rare_word, -1 - before, BOTH_FREQUENT)))


def from_keys(key: np.ndarray, other: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that :func:`to_keys` was given."""
    both, follows = other == BOTH_FREQUENT, (other < 0) & (other >= -top)
    return (np.where(both, key // top, np.where(follows, -1 - other, key)),
            np.where(both, key % top, np.where(follows, key, other)))


def deal(homes: int, key: np.ndarray, *columns: np.ndarray) -> tuple[list[int], list[bytes]]:
    """The rows of each home, packed in the order of their keys."""
    order = np.argsort(key)
    home = (key % homes)[order].astype(np.uint16 if homes < 2 ** 16 else np.int64)
    order = order[np.argsort(home, kind="stable")]
    ends = np.cumsum(np.bincount(home, minlength=homes))
    held = [(h, order[start:end]) for h, (start, end) in enumerate(zip([0, *ends], ends)) if start < end]
    return [h for h, _ in held], [pack(key[rows], *(c[rows] for c in columns)) for _, rows in held]


def count_pairs(docs: DataFrame, ranks, homes: int) -> DataFrame:
    """Every pair of a word and the one before it with its count: one row of packed pairs for each home.

    A pair with one rare word is at home with it, a pair of two with the first.  ``once`` and
    ``twice`` are the numbers of pairs met so often.
    """
    top = len(ranks.value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(ranks.value)
        for batch in batches:
            for part in slices(batch, size=BLOCK_BYTES):
                word, _ = ids.of(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(deal(homes, *to_keys(np.roll(word, 1), word, top)), (pa.int32(), pa.binary()))],
                                                 names=["home", "pairs"])

    def merge(rows: pa.Table) -> pa.Table:
        key, other = np.concatenate([unpack(p, 2) for p in rows["pairs"].to_pylist()], axis=1)
        order = np.lexsort((other, key))
        key, other = key[order], other[order]
        first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (other[1:] != other[:-1])))
        n = np.diff(np.append(first, len(key)))
        return pa.table({"home": rows["home"][:1], "pairs": pa.array([pack(key[first], other[first], n)], pa.binary()),
                         "once": [int((n == 1).sum())], "twice": [int((n == 2).sum())]})

    return (docs.select("text").mapInArrow(run, "home int, pairs binary").groupBy("home")
            .applyInArrow(merge, "home int, pairs binary, once long, twice long"))


def word_uses(pairs: DataFrame, codes) -> DataFrame:
    """For each home and word: the numbers of words before it and, if it is frequent, of words after it and their count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = len(codes.value)
        for batch in batches:
            for home, data in zip(batch["home"].to_pylist(), batch["pairs"].to_pylist()):
                key, other, n = unpack(data, 3)
                before, word = from_keys(key, other, top)
                frequent = (word >= 0) & (word < top)
                rare, follows = np.unique(word[~frequent], return_counts=True)
                first = (before >= 0) & (before < top)
                sums = np.stack([np.bincount(word[frequent], minlength=top), np.bincount(before[first], minlength=top),
                                 np.bincount(before[first], n[first], top).astype(np.int64)])
                used = np.flatnonzero(sums.any(0))
                none = np.zeros(len(rare), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rare) + len(used), home, np.int32)), pa.array(np.append(rare, codes.value[used])),
                     *(pa.array(np.append(a, b)) for a, b in zip((follows, none, none), sums[:, used]))],
                    names=["home", "code", "follows", "followers", "total"])

    return pairs.select("home", "pairs").mapInArrow(run, "home int, code long, follows long, followers long, total long")


@dataclass
class Seating:
    """Seats the words after each word, in one home."""

    frequent: Frequent
    discount: float
    draws: int = 4

    def tables(self, before: np.ndarray, word: np.ndarray, n: np.ndarray, log10p: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """Mean numbers of tables of pairs met ``n`` times, given how many words follow the first."""
        codes = self.frequent.codes
        out = np.minimum(n, 1).astype(float)
        more = np.flatnonzero(n > 1)  # a single customer has one table
        before, word = before[more], word[more]
        base = (STRENGTH + self.discount * followers[more]) * 10 ** log10p[more]
        code = pair_code(self.frequent.look_up(before, codes, before), self.frequent.look_up(word, codes, word))
        out[more] = sum(draw_tables(n[more].astype(float), base, self.discount, code, i) for i in range(self.draws)) / self.draws
        return out

    def scores(self, before: np.ndarray, word: np.ndarray, n: np.ndarray, log10p: np.ndarray) -> np.ndarray:
        """What the word before adds to the log10 probability of each pair's second word.

        All pairs of a rare word before another must be there.
        """
        f = self.frequent
        _, place = np.unique(before, return_inverse=True)
        followers = f.look_up(before, f.followers, np.bincount(place, n > 0)[place])
        tables = self.tables(before, word, n, log10p, followers)
        opened = STRENGTH + self.discount * f.look_up(before, f.tables, np.bincount(place, tables)[place])
        total = f.look_up(before, f.total, np.bincount(place, n)[place])
        held = np.maximum(n - self.discount * tables, 0)
        return np.log10(opened / (STRENGTH + total)) + np.log10(1 + held / (opened * 10 ** log10p))


class HomeWords:
    """The words that a home was sent."""

    def __init__(self, words: pa.Table):
        self.words = words.sort_by("code")
        self.codes = self.words["code"].to_numpy()

    def __call__(self, codes: np.ndarray, *names: str) -> list[np.ndarray]:
        """The named columns for each code, 0 for words that were not sent."""
        if not len(self.codes):
            return [np.zeros(len(codes)) for _ in names]
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = self.codes[at] == codes
        return [np.where(found, self.words[name].to_numpy()[at], 0) for name in names]


def frequent_tables(pairs: DataFrame, words: DataFrame, seating) -> DataFrame:
    """``rank`` and ``tables`` of the words after each frequent word."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        s, out = seating.value, np.zeros(0)
        top = len(s.frequent.codes)
        for data in left["pairs"].to_pylist():
            key, other, n = unpack(data, 3)
            before, word = from_keys(key, other, top)
            first = ~s.frequent.rare(before)
            before, word, n = before[first], word[first], n[first]
            log10p = s.frequent.look_up(word, s.frequent.log10p, HomeWords(right)(word, "log10p")[0])
            out = np.bincount(before, s.tables(before, word, n, log10p, s.frequent.followers[before]), top)
        used = np.flatnonzero(out)
        return pa.table({"rank": used, "tables": out[used]})

    found = pairs.groupBy("home").cogroup(words.groupBy("home")).applyInArrow(run, "rank long, tables double")
    return found.groupBy("rank").agg(F.sum("tables").alias("tables"))


def score_texts(docs: DataFrame, learn: Column, frequent_words: int = 100_000) -> DataFrame:
    """Fit the model to the documents with ``learn`` and score all documents.

    Adds ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (log10 probability under add-one word frequencies) and
    ``score`` (under the model; perplexity is 10 ** (-score / n_tokens)).  Both
    take all words that were not learned for one, so they compare.  A null text
    counts as empty and holds one token, its end.

    The ``frequent_words`` most frequent words are known to every task.  All others
    have a home, to which the pairs with them travel, packed.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    homes = HOMES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = pin(count_words(docs, learn), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    top = counts.orderBy(F.desc("count"), "word").limit(frequent_words).select("word", F.xxhash64("word").alias("code")).toPandas()
    ranks, codes = share({bytes(w): i for i, w in enumerate(top["word"])}), share(top["code"].to_numpy(np.int64))
    pairs = pin(count_pairs(docs.where(learn), ranks, homes), "word_pairs")
    once, twice = pairs.agg(F.coalesce(F.sum("once"), F.lit(0)), F.coalesce(F.sum("twice"), F.lit(0))).first()
    # A word enters the restaurant of all words once for each word that it follows.
    uses = word_uses(pairs, codes)
    sums = uses.groupBy("code").agg(*(F.sum(c).alias(c) for c in ("follows", "followers", "total")))
    customers = pin(counts.withColumnRenamed("count", "times").withColumn("code", F.xxhash64("word")).join(sums, "code", "left")
                    .select("word", F.coalesce("follows", F.lit(0)).alias("count"), "times",
                            *(F.coalesce(c, F.lit(0)).alias(c) for c in ("followers", "total"))), "word_customers")
    seen = pin(word_scores(customers, fit_words(customers)), "word_seats")
    known = seen.orderBy(F.desc("times"), "word").limit(frequent_words).select("times", "log10p", "followers", "total").toPandas()
    frequent = Frequent(codes.value, *(known[c].to_numpy() for c in ("log10p", "followers", "total")), np.zeros(len(known)))
    seating = Seating(frequent, discount_of(once, twice))
    # Each home gets its own words, and those of other homes that follow them.
    by_code = seen.select(F.xxhash64("word").alias("code"), "log10p", "times")
    own = F.pmod("code", F.lit(homes)).cast("int")
    guests = pin(uses.where((F.col("home") != own) & (F.col("followers") + F.col("total") == 0)).select("home", "code").join(by_code, "code"), "word_guests")
    words = by_code.withColumn("home", own).unionByName(guests)
    tables = frequent_tables(pairs, words.drop("times"), share(seating)).toPandas()
    frequent.tables[tables["rank"].to_numpy(np.int64)] = tables["tables"]
    return _scored(docs, learn, words, homes, ranks, share(seating), share(known["times"].to_numpy()), total, distinct)


#: Steps of a score that are told apart where parts of it are summed, so that their order does not matter.
STEPS = 2.0 ** 32


def _scored(docs: DataFrame, learn: Column, words: DataFrame, homes: int, ranks, seating, times, total: int, distinct: int) -> DataFrame:
    """Send the pairs of all texts to their homes, and their scores back to the texts."""
    carry = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    added = {"__home": "int", "__block": "long", "__at": "long", "__data": "binary", "n_tokens": "long", "n_known": "long", "base_score": "long", "score": "long"}
    source = docs.select(*carry, "text", F.coalesce(learn, F.lit(False)).alias("__learn"), F.monotonically_increasing_id().alias("__id"))
    schema = T.StructType([*(source.schema[c] for c in carry), *T._parse_datatype_string(", ".join(f"`{c}` {k}" for c, k in added.items()))])

    def steps(values: np.ndarray) -> np.ndarray:
        return np.rint(values * STEPS).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, f = WordIds(ranks.value), seating.value.frequent
        known = [np.append(v, 0) for v in ((times.value > 0).astype(np.int64), steps(np.log10(times.value + 1)), steps(f.log10p))]
        for batch in batches:
            for part in slices(batch, size=BLOCK_BYTES):
                word, sizes = ids.of(part["text"].to_pylist())
                rows, block = len(sizes), part["__id"][0].as_py()
                starts = np.cumsum(sizes) - sizes
                rare = f.rare(word)
                at = np.where(rare, len(f.codes), word)
                sums = [np.add.reduceat(v[at], starts) for v in known]
                values = [np.full(rows, block % homes, np.int32), np.full(rows, block), np.arange(rows), pa.nulls(rows, pa.binary()), sizes, *sums]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in carry), *(v if isinstance(v, pa.Array) else pa.array(v) for v in values)],
                                                 names=[*carry, *added])
                text = np.repeat(np.arange(rows) * 2 + part["__learn"].to_numpy(zero_copy_only=False), sizes)
                before = np.roll(word, 1)
                key, other = to_keys(before, word, len(f.codes))
                alone = np.roll(rare, 1) & rare
                home, data = deal(homes, np.append(key, word[alone]), np.append(other, np.full(alone.sum(), ALONE)), np.append(text, text[alone]))
                n = len(home)
                yield pa.RecordBatch.from_arrays([*(pa.nulls(n, part[c].type) for c in carry), pa.array(home, pa.int32()), pa.array(np.full(n, block)), pa.nulls(n, pa.int64()),
                                                  pa.array(data, pa.binary()), *(pa.nulls(n, pa.int64()) for _ in range(4))], names=[*carry, *added])

    def at_home(left: pa.Table, right: pa.Table) -> pa.Table:
        s = seating.value
        top = len(s.frequent.codes)
        packed = left.filter(left["__data"].is_valid())
        rest = left.filter(left["__data"].is_null())
        if not packed.num_rows:
            return rest
        parts = [unpack(d, 3) for d in packed["__data"].to_pylist()]
        ends = np.cumsum([p.shape[1] for p in parts])
        key, other, text = (np.concatenate([p[i] for p in parts]) for i in range(3))
        del parts
        alone = other == ALONE
        single = alone | (other < 0) & (other >= -top)  # a rare word at home
        look_up = HomeWords(right)
        value, base, known = np.zeros((3, len(key)), np.int64)
        log10p, count = look_up(key[single], "log10p", "times")
        value[single], base[single], known[single] = steps(log10p), steps(np.log10(count + 1)), count > 0
        del log10p, count, single
        pair = np.flatnonzero(~alone)
        before, word = from_keys(key[pair], other[pair], top)
        del key, other, alone
        _, first, place = np.unique(pair_code(s.frequent.look_up(before, s.frequent.codes, before), s.frequent.look_up(word, s.frequent.codes, word)),
                                    return_index=True, return_inverse=True)
        n = np.bincount(place, text[pair] & 1, len(first)).astype(np.int64)
        before, word = before[first], word[first]
        log10p = s.frequent.look_up(word, s.frequent.log10p, look_up(word, "log10p")[0])
        value[pair] += steps(s.scores(before, word, n, log10p))[place]
        out = []
        for start, end in zip([0, *ends], ends):
            at = text[start:end] >> 1
            order = np.argsort(at, kind="stable")
            rows, starts = np.unique(at[order], return_index=True)
            out.append(pack(rows, *(np.add.reduceat(v[start:end][order], starts) for v in (known, base, value))))
        return pa.concat_tables([rest, packed.set_column(packed.column_names.index("__data"), "__data", pa.array(out, pa.binary()).cast(packed["__data"].type))])

    names = [*carry, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    result = T.StructType([*(source.schema[c] for c in carry), *T._parse_datatype_string("n_tokens long, n_known long, train_tokens long, base_score double, score double")])

    def back(rows: pa.Table) -> pa.Table:
        texts = rows.filter(rows["__data"].is_null()).sort_by("__at")
        sums = np.stack([texts[c].to_numpy() for c in ("n_known", "base_score", "score")])
        for data in rows["__data"].drop_null().to_pylist():
            found = unpack(data, 4)
            sums[:, found[0]] += found[1:]
        size = texts["n_tokens"].to_numpy()
        return pa.table([*(texts[c] for c in carry), size, sums[0], np.full(len(size), total), sums[1] / STEPS - size * np.log10(total + distinct + 1), sums[2] / STEPS], names=names)

    return (source.mapInArrow(run, schema).groupBy("__home").cogroup(words.groupBy("home")).applyInArrow(at_home, schema)
            .groupBy("__block").applyInArrow(back, result))
