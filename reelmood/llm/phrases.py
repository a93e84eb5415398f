"""Find the phrases of a corpus: neighbouring words that occur together more often than apart.

Texts are kept in slices: per slice and language the different words, how often each
occurs, and their sequence. Words that occur often enough are ranked by frequency
over the whole corpus, and the slices get the ranks back. Neighbouring ranks form a
pair, a cell in a square whose corner holds the most frequent words. The square is
cut into tiles. Within a slice, tiles with many pairs are counted with one counter
for each cell, all others by sorting their pairs. Pairs are then ranked by frequency
themselves: neighbouring ones form phrases of three words, counted in the same way,
and so on. Each slice sends what it counted, packed, to the parts of all phrases,
which add it up.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.llm import lookup
from reelmood.operators.model import dense_index
from reelmood.session import run_dir
from reelmood.sources.tables import read_table

#: Ranks along a tile's side, and pairs in a slice from which a tile has a counter for each cell.
SIDE, DENSE = 1024, 1 << 17
#: Bytes of text in a slice.
SLICE = 8 << 20
#: Phrases of all slices that one part adds up, on average, and bits of a whole number that holds word ranks.
PART, KEY_BITS = 4 << 20, 63
#: Marks a place where no unit stands: between pieces, or where a unit is too rare.
NONE = -1


def count_tiles(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of ranks as ``left << 32 | right``, how often each occurs, and each pair's place among them."""
    tile = (left // SIDE) << 32 | right // SIDE
    tiles, which, many = np.unique(tile, return_inverse=True, return_counts=True)
    place = np.empty(len(left), dtype=np.int64)
    keys, counts, known = [], [], 0
    dense = np.flatnonzero(many >= DENSE)
    for t in dense:
        mine = which == t
        cell = left[mine] % SIDE * SIDE + right[mine] % SIDE
        count = np.bincount(cell, minlength=SIDE * SIDE)
        filled = np.flatnonzero(count)
        number = np.empty(SIDE * SIDE, dtype=np.int64)
        number[filled] = np.arange(known, known + len(filled))
        place[mine] = number[cell]
        row, column = (tiles[t] >> 32) * SIDE + filled // SIDE, (tiles[t] & 0xFFFFFFFF) * SIDE + filled % SIDE
        keys.append(row << 32 | column)
        counts.append(count[filled])
        known += len(filled)
    sparse = ~np.isin(which, dense)
    key, number, count = np.unique(left[sparse] << 32 | right[sparse], return_inverse=True, return_counts=True)
    place[sparse] = number + known
    return np.concatenate([*keys, key]), np.concatenate([*counts, count]), place


_SLICE = "slice bigint, lang string, place int, word string, count int, size int, n int, units binary"


def _rows(number: int, lang: str, words: pa.Array, counts: np.ndarray, units: np.ndarray) -> pa.RecordBatch:
    """A slice as rows: one with its sequence and sizes, then one for each of its words."""
    own = lambda value, kind: pa.concat_arrays([pa.array([value], kind), pa.nulls(len(words), kind)])
    each = lambda values: pa.concat_arrays([pa.nulls(1, values.type), values])
    columns = {
        "slice": pa.array(np.full(len(words) + 1, (TaskContext.get().partitionId() << 32) + number)),
        "lang": pa.array([lang]).take(pa.array(np.zeros(len(words) + 1, dtype=np.int32))),
        "place": each(pa.array(np.arange(len(words), dtype=np.int32))),
        "word": each(words),
        "count": each(pa.array(counts, pa.int32())),
        "size": own(len(words), pa.int32()),
        "n": own(len(units), pa.int32()),
        "units": own(lookup.squeeze(units.astype(np.int32)), pa.binary()),
    }
    return pa.record_batch(columns)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and language the different words, their counts, and the words' places among them, piece after piece."""
    number = itertools.count()
    for batch in lookup.small_batches(batches, SLICE):
        langs = pc.fill_null(batch["lang"], "und")
        for lang in pc.unique(langs):
            texts = pc.ascii_lower(pc.fill_null(batch["text"].filter(pc.equal(langs, lang)), "").cast(pa.large_string()))
            texts = pc.binary_join_element_wise(texts, *pa.array([".", ""], texts.type))  # a text ends a piece
            texts = pc.replace_substring_regex(texts, r"[.,;:!?\x0A-\x0D]+", " . ")
            words = pc.ascii_split_whitespace(texts).flatten()
            words = words.filter(pc.not_equal(words, "")).dictionary_encode()
            known, units = words.dictionary, words.indices.to_numpy().astype(np.int64)
            stop = pc.index(known, pa.scalar(".", known.type)).as_py()
            counts = np.bincount(units, minlength=len(known))
            counts[stop] = 0
            units[units == stop] = NONE
            yield _rows(next(number), lang.as_py(), known.cast(pa.string()), counts, units)


def _count_slice(units: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different phrases of 2, 3... words, as rows of word ranks, and how often each occurs."""
    last = units
    for words in range(2, longest + 1):
        both = np.flatnonzero((last[:-1] >= 0) & (last[1:] >= 0))
        _, counts, place = count_tiles(last[both], last[both + 1])
        first = np.empty(len(counts), dtype=np.int64)
        first[place] = both
        yield units[first[:, None] + np.arange(words)], counts
        rank = np.empty(len(counts), dtype=np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        last = np.full(max(0, len(last) - 1), NONE)
        last[both] = rank[place]


def _keys(ranks: np.ndarray, longest: int, bits: int) -> np.ndarray:
    """Phrases as whole numbers: ``bits`` for each word's rank plus one, and 0 where a phrase has no more words."""
    fit = KEY_BITS // bits
    keys = np.zeros((-(-longest // fit), len(ranks)), dtype=np.int64)
    for word in range(longest):
        keys[word // fit] <<= bits
        if word < ranks.shape[1]:
            keys[word // fit] |= ranks[:, word] + 1
    return keys


def _words(keys: np.ndarray, longest: int, bits: int) -> list[np.ndarray]:
    """Each word's rank plus one, or 0: what ``_keys`` was given."""
    fit, words = KEY_BITS // bits, []
    for word in reversed(range(longest)):
        words.append(keys[word // fit] & (1 << bits) - 1)
        keys[word // fit] >>= bits
    return words[::-1]


_BLOCK = "part int, size int, keys binary, counts binary"


def _blocks(keys: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Phrases by the part that counts them, sorted there and kept by their distances."""
    owner = np.zeros(len(counts), dtype=np.uint64)
    for key in keys:
        owner = lookup.mixed(owner ^ key.view(np.uint64))
    owner = (owner % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.lexsort([*keys[::-1], owner])
    keys, counts, owner = keys[:, order], counts[order].astype(np.int32), owner[order]
    edges = [0, *(np.flatnonzero(owner[1:] != owner[:-1]) + 1), len(owner)]
    for a, b in itertools.pairwise(edges if len(owner) else []):
        yield int(owner[a]), b - a, lookup.squeeze(np.diff(keys[:, a:b], prepend=0).ravel()), lookup.squeeze(counts[a:b])


def _add_up(blocks: pa.Table, longest: int, bits: int, least: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The phrases of one part that occur ``least`` times in all its blocks together, and how often."""
    keys, counts = [], []
    for size, packed, many in zip(*(blocks[c].to_pylist() for c in ("size", "keys", "counts")), strict=True):
        columns = -(-longest // (KEY_BITS // bits))
        keys.append(np.cumsum(lookup.unsqueeze(packed, size * columns, np.int64).reshape(columns, size), axis=1))
        counts.append(lookup.unsqueeze(many, size, np.int32))
    key, count = np.concatenate(keys, axis=1), np.concatenate(counts)
    order = np.lexsort(key[::-1])
    key = key[:, order]
    first = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)]))
    total = np.add.reduceat(count[order], first, dtype=np.int64)
    return _words(key[:, first[total >= least]], longest, bits), total[total >= least]


def count_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, words, f) of up to ``longest`` words that occur ``least`` times, and the words (lang, n) of each language.

    Frequencies are those of the whole corpus, per language. A phrase stands within
    a piece. Slices and ranks are kept as tables below the shared folder. A slice
    sends each of its phrases once, packed in blocks, to the part that adds them up.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "phrases")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    slices = kept(docs.select("text", "lang").mapInArrow(_slices, _SLICE), "slices")
    counts = slices.where("word IS NOT NULL")
    frequent = counts.groupBy("lang", "word").agg(F.sum("count").alias("f")).where(F.col("f") >= least)
    ranked = dense_index(frequent.withColumn("order", F.struct(-F.col("f"), "lang", "word")), "order")
    ranked = kept(ranked.select("lang", "word", "f", F.col("index").alias("rank")), "words")
    sequences = slices.where("n IS NOT NULL").select("slice", "size", "n", "units")
    many, units = sequences.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = (ranked.count() + 1).bit_length()
    parts = units * (longest - 1) // PART + 1

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch[name][row] for name in batch.schema.names}
                rank = np.full(r["size"].as_py() + 1, NONE, dtype=np.int64)  # the last place is that of NONE
                found = r["ranks"].values
                if found is not None and len(found):
                    rank[found.field("place").to_numpy()] = found.field("rank").to_numpy()
                sequence = rank[lookup.unsqueeze(r["units"].as_py(), r["n"].as_py(), np.int32)]
                keys, each = zip(*((_keys(ranks, longest, bits), c) for ranks, c in _count_slice(sequence, longest)), strict=True)
                blocks = list(_blocks(np.concatenate(keys, axis=1), np.concatenate(each), parts))
                yield from lookup.table_of_rows(blocks, _BLOCK).to_batches()

    places = [f"w{i}" for i in range(longest)]

    def add_up(blocks: pa.Table) -> pa.Table:
        words, total = _add_up(blocks, longest, bits, least)
        return pa.table([*words, total], names=[*places, "f"])

    ranks = counts.join(ranked, ["lang", "word"]).groupBy("slice").agg(F.collect_list(F.struct("place", "rank")).alias("ranks"))
    # A slice grows when it is counted, so a task gets few.
    sized = sequences.repartition(many // 4 + 1, "slice").join(ranks, "slice", "left").select("size", "n", "units", "ranks")
    found = sized.mapInArrow(grams, _BLOCK).groupBy("part").applyInArrow(add_up, ", ".join(f"{c} bigint" for c in [*places, "f"]))
    for i, place in enumerate(places):
        named = ranked.select((F.col("rank") + 1).cast("bigint").alias(place), F.col("word").alias(f"word{i}"), *(["lang"] if i == 0 else []))
        found = found.join(named, place, "left" if i > 1 else "inner")
    words = [F.col(f"word{i}") for i in range(longest)]
    length = sum(w.isNotNull().cast("int") for w in words)
    several = kept(found.select("lang", F.concat_ws(" ", *words).alias("phrase"), length.alias("words"), "f"), "phrases")
    single = ranked.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "f")
    return single.union(several), counts.groupBy("lang").agg(F.sum("count").alias("n"))


def mine_phrases(docs: DataFrame, top: int, longest: int = 3, least: int = 10) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how much more often their words meet than by chance.

    Reads text and lang; null texts are empty, and a null lang is ``und``. A phrase
    that occurs ``a`` times is cut where that makes its score the smallest: its parts
    occur ``l`` and ``r`` times, and the score is a * a / (l * r) in millionths. A
    phrase is left out if a longer one that holds it occurs at least half as often.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    phrases, totals = count_phrases(docs, longest, least)
    several = phrases.where("words > 1")
    parts = phrases.select("lang", "phrase", "f")
    part = lambda name: parts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))
    cuts = several.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"l_part": F.expr("substring_index(phrase, ' ', k)"), "r_part": F.expr("substring_index(phrase, ' ', k - words)")})
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
    whole = lambda c: f"CAST({c} AS DECIMAL(18, 0))"
    cuts = cuts.withColumn("score", F.expr(f"({whole('a')} * {whole('a')} * 1000000BD) div ({whole('l')} * {whole('r')})"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(0, words - m), i -> slice(split(phrase, ' '), i + 1, m))))")
    inside = several.where("words > 2").select("lang", F.explode(spans).alias("span"), "f").groupBy("lang", F.array_join("span", " ").alias("phrase")).agg(F.max("f").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR 2 * longer < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return mine_phrases(read_table(spark, folder, "documents"), 2000)
