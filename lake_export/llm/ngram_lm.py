"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .ngram_join import mix
from .texts import TO_LOWER, slices, written

#: Codes of the text's start, which is only a context, and of its end, which is a token.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)

#: The filter: blocks of 512 bits, so that all probes of one count level touch one cache line;
#: bits set per level; bits planned per stored level. An n-gram's first bits name its part of the filter.
BLOCK_BITS, PROBES, BITS_PER_LEVEL, PART_BITS = 512, 6, 12, 14


class Model(NamedTuple):
    """What scoring needs on every worker besides the filter's volumes. ``words`` (sorted), ``counts`` and
    ``levels`` hold the most frequent words with their exact counts and the filter's levels; ``volumes``, ``starts`` and ``sizes`` tell
    for each part of the filter its volume, and its first block and number of blocks there."""

    words: np.ndarray
    counts: np.ndarray
    levels: np.ndarray
    volumes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    tokens: int
    distinct: int
    texts: int
    backing: float


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, each text closed by ``END``, and where texts end."""
    words = [t.translate(TO_LOWER).split() for t in texts]
    ends = np.cumsum([len(w) + 1 for w in words])
    codes = np.full(ends[-1], END, np.uint64)
    for w, end in zip(words, ends):
        codes[end - 1 - len(w):end - 1] = np.fromiter(map(xxh3_64_intdigest, w), np.uint64, len(w))
    return codes, ends


def bigrams(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The context of every token and a hash of both."""
    before = np.concatenate([[START], codes[:-1]]).astype(np.uint64)
    before[ends[:-1]] = START
    return before, mix(mix(before) + codes)


def count_grams(docs: DataFrame, buffer: int = 4_000_000) -> DataFrame:
    """Rows (``part``, ``n``, ``gram``, ``count``): words and bigrams of all texts with their counts.

    All rows of a part of the filter are in the same partition.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            for n, grams in enumerate(zip(*held), 1):
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                for i in range(0, len(values), 100_000):
                    part = values[i:i + 100_000].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), n, np.int32)), pa.array(part), pa.array(counts[i:i + 100_000])],
                        ["n", "gram", "count"])
            held.clear()

        for batch in batches:
            for texts in slices(batch.column(0)):
                codes, ends = text_tokens(texts)
                held.append((codes, bigrams(codes, ends)[1]))
                if sum(len(codes) for codes, _ in held) > buffer:
                    yield from flush()
        yield from flush()

    return (docs.select("text").mapInArrow(count, "n int, gram long, count long")
            .withColumn("part", F.shiftrightunsigned("gram", 64 - PART_BITS).cast("int")).repartition("part")
            .groupBy("part", "n", "gram").agg(F.sum("count").alias("count")))


def _parts(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - PART_BITS)).astype(np.int64)


def _probes(grams: np.ndarray, level: int, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each n-gram's block, and a hash with the bit numbers of a count level."""
    mixed = mix(grams)
    return (starts + ((mixed >> np.uint64(20)) % sizes.astype(np.uint64)).astype(np.int64)) * (BLOCK_BITS // 8), mix(mixed + np.uint64(level))


def _bit(hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
    number = (hashes >> np.uint64(9 * probe)) & np.uint64(BLOCK_BITS - 1)
    return (number >> np.uint64(3)).astype(np.int64), np.uint8(1) << (number & np.uint64(7)).astype(np.uint8)


def levels(bits: np.ndarray, grams: np.ndarray, starts: np.ndarray | None = None,
           sizes: np.ndarray | None = None) -> np.ndarray:
    """How many count levels of each n-gram the filter holds, found by probing one after another.

    ``starts`` and ``sizes`` say in which blocks each n-gram can be; by default in any.
    """
    starts = np.zeros(len(grams), np.int64) if starts is None else starts
    sizes = np.full(len(grams), len(bits) * 8 // BLOCK_BITS) if sizes is None else sizes
    found = np.zeros(len(grams), np.int64)
    left, level = np.arange(len(grams)), 1
    while len(left):
        places, hashes = _probes(grams[left], level, starts[left], sizes[left])
        for probe in range(PROBES):
            byte, mask = _bit(hashes, probe)
            on = (bits[places + byte] & mask) > 0
            left, places, hashes = left[on], places[on], hashes[on]
        found[left] = level
        level += 1
    return found


def fill_parts(counts: DataFrame) -> DataFrame:
    """A row for each part of the filter over ``count_grams`` rows, as large as its n-grams need.

    An n-gram seen ``c`` times sets levels 1 to 1 + log2(c) in ``bits``. ``single`` is the number
    of bigrams seen once; ``gram``, ``count`` and ``stored`` list the part's words and the levels
    that the filter gives them, which chance may raise.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[c.to_numpy() for c in batch.columns] for batch in batches if len(batch)]
        if not rows:
            return
        n, grams, counts = (np.concatenate(c) for c in zip(*rows))
        rows.clear()
        order = np.argsort(_parts(grams.view(np.uint64)).astype(np.uint16), kind="stable")
        n, grams, counts = n[order], grams[order].view(np.uint64), counts[order]
        numbers, first, many = np.unique(_parts(grams), return_index=True, return_counts=True)
        top = np.log2(counts).astype(np.int64) + 1
        sizes = np.maximum(1, -(-np.add.reduceat(top, first) * BITS_PER_LEVEL // BLOCK_BITS))
        ends = np.cumsum(sizes)
        starts, sizes = np.repeat(ends - sizes, many), np.repeat(sizes, many)
        bits = np.zeros(ends[-1] * BLOCK_BITS // 8, np.uint8)
        for level in range(1, int(top.max()) + 1):
            own = np.flatnonzero(top >= level)
            places, hashes = _probes(grams[own], level, starts[own], sizes[own])
            for probe in range(PROBES):
                byte, mask = _bit(hashes, probe)
                np.bitwise_or.at(bits, places + byte, mask)
        word = n == 1
        cuts = pa.array(np.concatenate([[0], np.cumsum(np.add.reduceat(word.astype(np.int64), first))]), pa.int32())
        lists = [pa.ListArray.from_arrays(cuts, pa.array(x[word])) for x in (grams.view(np.int64), counts)]
        lists.append(pa.ListArray.from_arrays(cuts, pa.array(levels(bits, grams[word], starts[word], sizes[word]))))
        stops = (ends * (BLOCK_BITS // 8)).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array([bits[a:b].tobytes() for a, b in zip([0, *stops], stops)], pa.binary()),
             pa.array(np.add.reduceat((~word & (counts == 1)).astype(np.int64), first)), *lists],
            ["part", "bits", "single", "gram", "count", "stored"])

    return counts.select("n", "gram", "count").mapInArrow(
        fill, "part int, bits binary, single long, gram array<long>, count array<long>, stored array<long>")


def send_filter(parts: DataFrame, max_bytes: int) -> tuple[list[Broadcast], np.ndarray, np.ndarray, np.ndarray]:
    """Broadcast the filter in volumes of at most ``max_bytes``, or one part where that is larger.

    The driver holds one volume at a time. Also returns ``volumes``, ``starts`` and ``sizes`` of ``Model``.
    """
    sent: list[Broadcast] = []
    held: list[bytes] = []
    volumes, starts, sizes = (np.full(1 << PART_BITS, x) for x in (1 << PART_BITS, 0, 1))

    def send() -> None:
        sent.append(parts.sparkSession.sparkContext.broadcast(np.frombuffer(b"".join(held), np.uint8)))
        held.clear()

    size = 0
    for part, bits in parts.select("part", "bits").toLocalIterator(prefetchPartitions=True):
        if held and size + len(bits) > max_bytes:
            send()
            size = 0
        volumes[part], starts[part], sizes[part] = len(sent), size * 8 // BLOCK_BITS, len(bits) * 8 // BLOCK_BITS
        held.append(bytes(bits))
        size += len(bits)
    if held:
        send()
    return sent, volumes.astype(np.uint16), starts, sizes


def _opened(volume: Broadcast) -> np.ndarray:
    """A volume's bits, read anew: ``value`` would keep every volume in the worker's memory."""
    path = getattr(volume, "_path", None)  # none if the session encrypts: then the bits are in memory already
    return volume.load_from_path(path) if path else volume.value


def stored_levels(grams: np.ndarray, model: Model, volumes: list[Broadcast], step: int = 1 << 18) -> np.ndarray:
    """The count levels of n-grams, looked up in one volume of the filter after another."""
    which = model.volumes[_parts(grams)]
    order = np.argsort(which, kind="stable")
    cuts = np.searchsorted(which[order], np.arange(len(volumes) + 1))
    found = np.zeros(len(grams), np.uint8)
    for volume, first, last in zip(volumes, cuts[:-1], cuts[1:]):
        bits = _opened(volume) if last > first else None
        for i in range(first, last, step):
            own = order[i:min(i + step, last)]
            parts = _parts(grams[own])
            found[own] = levels(bits, grams[own], model.starts[parts], model.sizes[parts])
    return found


def _cutoff(histogram: list[tuple[int, int, int]], most: int) -> int:
    """The lowest count level from which on at most ``most`` words remain."""
    total = 0
    for level, words, _ in sorted(histogram, reverse=True):
        total += words
        if total > most:
            return level + 1
    return 0


def unigram_backing(histogram: list[tuple[int, int, int]], unseen: float) -> float:
    """How many observations the unigram estimate is worth beside a context's own bigrams.

    A context seen ``c`` times leaves the share ``m / (c + m)`` to the unigrams, so rare
    contexts lean on them and frequent ones hardly do. ``m`` is chosen so that this share,
    averaged over all tokens, is ``unseen``. ``histogram`` has words and tokens by count level.
    """
    words, tokens = (np.array([row[i] for row in histogram], float) for i in (1, 2))
    low, high = 1e-3, 1e6
    for _ in range(60):
        middle = (low * high) ** 0.5
        share = (tokens * middle / (tokens / words + middle)).sum() / max(tokens.sum(), 1)
        low, high = (middle, high) if share < unseen else (low, middle)
    return high


def score_texts(docs: DataFrame, training: DataFrame, *keep: str, exact_words: int = 200_000,
                max_bytes: int = 48 << 20) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``training``.

    Tokens are words without ASCII white space, A-Z in lower case, and one end per text.
    Returns ``doc_id``, the columns of ``keep``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigram log10 probability, from
    exact counts) and ``score``, the model's log10 probability. The model mixes bigram and
    unigram estimates, with more of the latter after rare words (``unigram_backing``). Their
    average share is how often training met a bigram only once, which is the Good-Turing
    estimate for meeting a new one.

    All training texts are counted. Up to ``exact_words`` frequent words go to the workers with
    exact counts, which only ``base_score`` uses; a Bloom filter holds the logarithms of all word and bigram counts. It is as
    large as they need and is sent in volumes of at most ``max_bytes``, of which a worker has
    one in memory at a time. Counts of rarer words join the documents that hold them, so
    ``base_score`` stays exact.

    Null texts count as empty: a single end token. Repeated ids are scored row by row.
    """
    spark = docs.sparkSession
    parts = written(fill_parts(count_grams(training)), "gram_counts")
    vocabulary = parts.select("part", F.explode(F.arrays_zip("gram", "count", "stored")).alias("word")).select("part", "word.*")
    level = F.floor(F.log2("count")).cast("int").alias("level")
    histogram = [tuple(r) for r in vocabulary.groupBy(level).agg(F.count("*"), F.sum("count")).collect()]
    frequent = vocabulary.where(F.col("count") >= 2 ** _cutoff(histogram, exact_words)).toPandas()
    frequent = frequent.sort_values("gram", key=lambda g: g.to_numpy().view(np.uint64))
    distinct, tokens = (sum(r[i] for r in histogram) for i in (1, 2))
    single = parts.agg(F.sum("single")).first()[0] or 0
    ends = vocabulary.where((F.col("part") == int(END >> np.uint64(64 - PART_BITS))) & (F.col("gram") == int(END))).first()
    volumes, *places = send_filter(parts, max_bytes)
    shared = spark.sparkContext.broadcast(Model(
        frequent["gram"].to_numpy(np.int64).view(np.uint64), frequent["count"].to_numpy(np.int64),
        frequent["stored"].to_numpy(np.int64), *places,
        tokens, distinct, ends["count"] if ends else 0, unigram_backing(histogram, (single + 1) / (tokens + 1))))

    columns = [docs.schema[c] for c in ("doc_id", *keep)]
    names = [c.name for c in columns]

    def score(batches: Iterator[pa.RecordBatch], buffer: int = 2_000_000) -> Iterator[pa.RecordBatch]:
        model, row = shared.value, TaskContext.get().partitionId() << 33
        held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal row
            scores = score_slices([tokens for _, *tokens in held], model, volumes)
            for (batch, *_), (n, known, base, total, unknown) in zip(held, scores):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(range(row, row + len(n)), pa.int64()), pa.array(n, pa.int64()),
                     pa.array(known, pa.int64()), pa.array(base), pa.array(total), pa.array(unknown, pa.list_(pa.int64()))],
                    [*names, "_row", "n_tokens", "_known", "_base", "score", "_rare"])
                row += len(n)
            held.clear()

        for batch in batches:
            start, kept = 0, batch.select(list(range(len(names))))
            for texts in slices(batch.column(len(names))):
                held.append((kept.slice(start, len(texts)), *text_tokens(texts)))
                start += len(texts)
                if sum(len(codes) for _, codes, _ in held) > buffer:
                    yield from flush()
        if held:
            yield from flush()

    schema = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
    scored = written(docs.select(*names, "text").mapInArrow(score, (
        f"{schema}, _row long, n_tokens long, _known long, _base double, score double, _rare array<long>")), "scores")
    for volume in volumes:
        volume.destroy()
    rest = (scored.select("_row", F.explode("_rare").alias("gram")).join(vocabulary, "gram")
            .groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("count") + 1)).alias("_sum")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return (scored.drop("_rare").join(rest, "_row", "left").select(
        *names, "n_tokens", (F.col("_known") + zero("_more")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + zero("_sum") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        "score"))


def score_slices(held: list[tuple[np.ndarray, np.ndarray]], model: Model, volumes: list[Broadcast]) -> Iterator[tuple[list, ...]]:
    """``score_slice`` of each pair of codes and ends, with one reading of the filter for all."""
    exact, stored = [], []
    for codes, _ in held:
        places = np.minimum(np.searchsorted(model.words, codes), max(len(model.words) - 1, 0))
        found = model.words[places] == codes if len(model.words) else np.zeros(len(codes), bool)
        for values, out in ((model.counts, exact), (model.levels, stored)):
            out.append(np.where(found, values[places], 0) if len(values) else np.zeros(len(codes), np.int64))
    grams = [g for (codes, ends), seen in zip(held, exact) for g in (codes[seen == 0], bigrams(codes, ends)[1])]
    cuts = np.cumsum([len(g) for g in grams])
    found = np.split(stored_levels(np.concatenate(grams), model, volumes), cuts[:-1])
    for (codes, ends), seen, words, rare, pairs in zip(held, exact, stored, found[::2], found[1::2]):
        words[seen == 0] = rare
        yield score_slice(codes, ends, seen, words, pairs, model)


def score_slice(codes: np.ndarray, ends: np.ndarray, exact: np.ndarray, words: np.ndarray, pairs: np.ndarray,
                model: Model) -> tuple[list, ...]:
    """Per text: tokens, frequent ones, their log10(count + 1), the score, the other tokens.

    ``words`` and ``pairs`` hold the count levels of all tokens and bigrams. The score uses nothing else, so it
    does not depend on which words have an ``exact`` count.
    """
    starts = np.concatenate([[0], ends[:-1]])
    rare = exact == 0
    estimated = lambda level: np.where(level > 0, 2.0 ** (level.astype(float) - 1), 0)
    seen = estimated(words)
    context = np.concatenate([[0.0], seen[:-1]])
    context[starts] = model.texts
    single = (seen + 1) / (model.tokens + model.distinct + 1)
    both = np.minimum(estimated(pairs), np.minimum(context, seen))
    chance = (both + model.backing * single) / (context + model.backing)
    sums = lambda x: np.add.reduceat(x, starts).tolist()
    cuts = np.concatenate([[0], np.cumsum(np.add.reduceat(rare.astype(np.int64), starts))])
    others = codes[rare].view(np.int64)
    return (np.diff(np.concatenate([[0], ends])).tolist(), sums((~rare).astype(np.int64)),
            sums(np.log10(exact + 1.0)), sums(np.log10(chance)), [others[a:b] for a, b in zip(cuts[:-1], cuts[1:])])
