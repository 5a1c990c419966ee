"""A bigram language model in a log-frequency Bloom filter.

Counts of words and word pairs are rounded to powers of two and stored as so many
memberships: a gram seen n times is entered at the levels 1 to 1 + floor(log2 n), and its
count is read back by probing level after level until one is missing. The filter never
underrates a gram; a rare false membership overrates one by a level.

The probability of a word after another mixes the pair's count with the word's own
probability, read from a second filter, which holds words alone. Exact counts serve the
base score only, a table of the most frequent words saving most of its join.

Each filter is sized by the grams it holds and sent to every machine in parts of at most
``FILTER_BYTES`` and ``WORD_FILTER_BYTES``, as files that the workers of a machine map into
memory and so share. A gram lies in the part of its first word. A pass over the texts
takes one part of each filter and scores the words in the one that follow words in the other,
so a larger corpus takes more passes, not more memory.

Words are lower-cased (A to Z) and split at white space; each text ends with an end token,
which also stands before its first word. NULL texts count as empty. Documents whose
CRC-32 of the id, as text, divides by ten are held out of training; one without an id is
trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptwise.llm.shared import by_slices, documents_of, in_slices, most_frequent, stored
from receiptwise.session import work_folder

# No word holds a space, so this names the end of a text.
END = b" "
FREQUENT_WORDS = 1 << 18
FILTER_BYTES = 256 << 20
WORD_FILTER_BYTES = 64 << 20
BLOCK_BITS = 1 << 23
BIT_MASK = np.uint64(BLOCK_BITS - 1)
# A block and its line end in a filter's file.
LINE_BYTES = BLOCK_BITS // 8 + 1
BITS_PER_ENTRY, PROBES = 10, 4
# How many observations a word's own probability weighs against its pair counts.
PRIOR_WEIGHT = 8.0
# Grams a task counts before it sends them on.
TASK_GRAMS = 1 << 20
# Bytes of text whose words and pairs are looked up together.
SLICE_BYTES = 2 << 20
# Bytes of text sent to a worker at once. Each task holds several copies of a batch outside the heap.
BATCH_BYTES = 4 << 20
# A pair's key starts with these bits of its first word's key; its last bit is 1, a word's 0.
PART_BITS = 10
PART_MASK = np.uint64(((1 << PART_BITS) - 1) << (64 - PART_BITS))
ONE = np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every bit of the result depends on all bits of the value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Tokens(NamedTuple):
    """The words of several texts, end tokens included, as places in ``keys``; text i starts at ``starts[i]``."""

    keys: np.ndarray
    codes: np.ndarray
    codes_before: np.ndarray
    starts: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    """The tokens of a binary column."""
    lowered = pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string()))
    split = pc.ascii_split_whitespace(lowered)
    words, text_of = split.flatten().view(pa.binary()), pc.list_parent_indices(split).to_numpy()
    # White space at either end of a text leaves an empty word there.
    filled = pc.not_equal(pc.binary_length(words), 0)
    words, text_of = words.filter(filled).dictionary_encode(), text_of[filled.to_numpy(zero_copy_only=False)]
    lengths = np.bincount(text_of, minlength=len(texts)) + 1
    starts = np.cumsum(lengths) - lengths
    # Code 0 is the end of a text; each text before a word has brought one.
    codes = np.zeros(int(lengths.sum()), np.int64)
    codes[np.arange(len(text_of)) + text_of] = words.indices.to_numpy() + 1
    distinct = [END, *words.dictionary.to_numpy(zero_copy_only=False)]
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)) & ~ONE
    before = np.roll(codes, 1)
    before[starts] = 0
    return Tokens(keys, codes, before, starts)


def pairs_of(tokens: Tokens) -> np.ndarray:
    """Keys of each word together with the one before it."""
    before = tokens.keys[tokens.codes_before]
    both = mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens.keys[tokens.codes])
    return (before & PART_MASK) | (both & ~PART_MASK) | ONE


def gram_counts(texts: DataFrame) -> DataFrame:
    """``(gram, n)`` for every word and pair of the one binary column of ``texts``."""

    def counted(grams: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(grams), return_counts=True)
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for part in (part for batch in batches for part in in_slices(batch.column(0))):
            tokens = tokens_of(part)
            waiting += [tokens.keys[tokens.codes], pairs_of(tokens)]
            if sum(map(len, waiting)) > TASK_GRAMS:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    return texts.mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def block_of(grams: np.ndarray, blocks: int) -> np.ndarray:
    return ((grams >> ONE) & np.uint64((1 << 50) - 1)) % np.uint64(blocks)


def bit_steps(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First bit and step width of a gram's membership at a level."""
    first = mixed(grams + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    return first, (first >> np.uint64(32)) | ONE


def filled_block(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The bytes of one block with every gram entered up to its level."""
    bits = np.zeros(BLOCK_BITS, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        first, step = bit_steps(grams[levels >= level], level)
        for k in range(PROBES):
            bits[(first + np.uint64(k) * step) & BIT_MASK] = True
    return np.packbits(bits, bitorder="little")


def read_levels(blocks: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The highest level up to which each gram is a member, 0 for none.

    ``blocks`` holds one line a block; the last one's line end may be missing.
    """
    base = block_of(grams, -(-len(blocks) // LINE_BYTES)) * np.uint64(LINE_BYTES)
    found, left, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
    while len(left):
        level += 1
        first, step = bit_steps(grams, level)
        for k in range(PROBES):
            at = (first + np.uint64(k) * step) & BIT_MASK
            byte = blocks[(base + (at >> np.uint64(3))).view(np.int64)]
            member = np.flatnonzero((byte >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1))
            # Nearly all grams are members at the first level: what is left is copied only where some drop out.
            if len(member) < len(left):
                left, grams, base, first, step = (values.take(member) for values in (left, grams, base, first, step))
        found[left] = level
    return found


def read_counts(levels: np.ndarray) -> np.ndarray:
    """The count a level stands for: the middle of its range between two powers of two."""
    return np.where(levels <= 1, levels, 1.5 * 2.0 ** (levels - 1) - 0.5)


def level_of(n: Column) -> Column:
    return (F.floor(F.log2(n) + 1e-9) + 1).cast("int")


def in_part(grams: np.ndarray, part: int, parts: int) -> np.ndarray:
    return ((grams >> np.uint64(64 - PART_BITS)) * np.uint64(parts)) >> np.uint64(PART_BITS) == part


def entries_of(levels: DataFrame) -> np.ndarray:
    """Entries in the filter of ``(gram, level)`` by the bits that choose a gram's part."""
    bits = F.shiftrightunsigned("gram", 64 - PART_BITS).alias("bits")
    entries = np.zeros(1 << PART_BITS, np.int64)
    for row in levels.groupBy(bits).agg(F.sum("level").alias("n")).collect():
        entries[row.bits] = row.n
    return entries


def parts_of(entries: np.ndarray, most_bytes: int) -> int:
    """How many parts of at most ``most_bytes`` a filter takes."""
    return max(1, -(-int(entries.sum()) * BITS_PER_ENTRY // (8 * most_bytes)))


@lru_cache(maxsize=2)
def open_filter(name: str) -> np.ndarray:
    """A filter sent to this machine, mapped into memory: only what is read is loaded, once for all workers."""
    return np.asarray(np.memmap(SparkFiles.get(name), np.uint8, "r"))


def build_filter(counts: DataFrame, entries: np.ndarray, part: int, parts: int) -> str:
    """Build the filter of one part of the grams ``(gram, level)`` with their ``entries_of``, send it to every machine and return its name.

    Each block is filled by one task. The file holds a line a block, in order.
    """
    spark = counts.sparkSession
    share = F.shiftrightunsigned("gram", 64 - PART_BITS) * parts
    own = counts.where(F.shiftrightunsigned(share, PART_BITS) == part)
    own_entries = int(entries[np.arange(len(entries)) * parts >> PART_BITS == part].sum())
    blocks = max(1, -(-own_entries * BITS_PER_ENTRY // BLOCK_BITS))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filled(block: int) -> pa.RecordBatch:
            made = filled_block(np.concatenate(grams), np.concatenate(levels)).tobytes()
            return pa.record_batch([pa.array([block], pa.int64()), pa.array([made], pa.binary())], ["block", "bits"])

        current, grams, levels = None, [], []
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            found, starts = np.unique(block_of(keys, blocks), return_index=True)
            for block, start, end in zip(found.tolist(), starts, [*starts[1:], len(keys)], strict=True):
                if current not in (None, block):
                    yield filled(current)
                    grams, levels = [], []
                current = block
                grams.append(keys[start:end])
                levels.append(batch.column(1).to_numpy()[start:end])
        if current is not None:
            yield filled(current)

    block = F.shiftrightunsigned("gram", 1).bitwiseAND(F.lit((1 << 50) - 1)) % blocks
    # An entry at level 0 sets no bit, but makes a block that no gram falls into.
    every_block = spark.range(blocks).select((2 * F.col("id")).alias("gram"), F.lit(0).alias("level"))
    entered = own.select("gram", "level").unionByName(every_block)
    made = entered.repartition(block).sortWithinPartitions(block).mapInArrow(fill, "block bigint, bits binary")
    folder = work_folder(spark, "lm_filter")
    made.repartition(1).sortWithinPartitions("block").select(F.col("bits").cast("string")).write.text(folder)
    [file] = spark.read.text(folder).inputFiles()
    spark.sparkContext.addFile(file)
    return file.rsplit("/", 1)[-1]


class Unigrams(NamedTuple):
    """Exact counts of the most frequent words, by sorted key, and the corpus's totals.

    ``scale`` makes all words' counts, as a filter gives them, add up to their true sum.
    """

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    scale: float

    @property
    def weight(self) -> float:
        return self.tokens + 0.1 * (self.distinct + 1)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are in the table, and their counts (0 for the others)."""
        if not len(self.words):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return known, np.where(known, self.counts[at], 0)

    def probabilities(self, words: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Of words in the part of the word filter that ``bits`` holds."""
        return (self.scale * read_counts(read_levels(bits, words)) + 0.1) / self.weight


def frequent_unigrams(words: DataFrame) -> Unigrams:
    """From the ``(gram, n)`` of all words."""
    by_level = words.groupBy(level_of(F.col("n")).alias("level")).agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect()
    tokens, distinct = sum(r.n for r in by_level), sum(r.words for r in by_level)
    table = most_frequent(words, FREQUENT_WORDS).select("gram", "n").toArrow()
    keys = table.column(0).to_numpy().view(np.uint64)
    order, exact = np.argsort(keys), table.column(1).to_numpy()
    as_read = sum(float(read_counts(np.array(r.level))) * r.words for r in by_level)
    return Unigrams(keys[order], exact[order], tokens, distinct, tokens / as_read if distinct else 1.0)


BASE = "struct<n_tokens:bigint,n_known:bigint,score:double,model_score:double,rare:array<struct<word:bigint,n:bigint>>>"
BASE_ARROW = pa.struct([
    ("n_tokens", pa.int64()),
    ("n_known", pa.int64()),
    ("score", pa.float64()),
    ("model_score", pa.float64()),
    ("rare", pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))),
])


def _summed(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on the documents and score them all.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    ``base_score`` is the text's log10 probability under exact word counts alone (0.1 added
    to each), ``score`` the model's. Words beyond the frequent ones meet their exact counts
    in a join.
    """
    context = docs.sparkSession.sparkContext
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    rows = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    counts = stored(gram_counts(rows.where("NOT held_out").select("text")), "grams", BATCH_BYTES)
    # Words are few beside pairs and read several times.
    word_counts = stored(counts.where("gram % 2 = 0"), "words")
    unigrams = context.broadcast(frequent_unigrams(word_counts))
    train_tokens, weight = unigrams.value.tokens, unigrams.value.weight
    levels, word_levels = (c.select("gram", level_of(F.col("n")).alias("level")) for c in (counts, word_counts))
    entries, word_entries = entries_of(levels), entries_of(word_levels)
    parts, word_parts = parts_of(entries, FILTER_BYTES), parts_of(word_entries, WORD_FILTER_BYTES)

    def model_scores(tokens: Tokens, bits: np.ndarray, part: int, word_bits: np.ndarray, word_part: int) -> np.ndarray:
        """Per text, the log10 probability of the word part's words that follow words of the other part."""
        # Each distinct word and each distinct pair is looked up once.
        own = in_part(tokens.keys, part, parts)[tokens.codes_before] & in_part(tokens.keys, word_part, word_parts)[tokens.codes]
        context_counts = read_counts(read_levels(bits, tokens.keys))[tokens.codes_before[own]]
        pairs, place = np.unique(pairs_of(tokens)[own], return_inverse=True)
        pair_counts = np.minimum(read_counts(read_levels(bits, pairs))[place], context_counts)
        prior = (PRIOR_WEIGHT * unigrams.value.probabilities(tokens.keys, word_bits))[tokens.codes[own]]
        logs = np.zeros(len(own))
        logs[own] = np.log10((pair_counts + prior) / (context_counts + PRIOR_WEIGHT))
        return _summed(logs, tokens.starts)

    first_bits = build_filter(levels, entries, 0, parts)
    first_words = build_filter(word_levels, word_entries, 0, word_parts)

    def base_of(texts: pa.Array) -> pa.Array:
        tokens = tokens_of(texts)
        in_table, found = unigrams.value.find(tokens.keys)
        known = in_table[tokens.codes]
        logs = np.where(in_table, np.log10((found + 0.1) / weight), 0.0)[tokens.codes]
        scores, n_known = _summed(logs, tokens.starts), _summed(known.astype(np.int64), tokens.starts)
        model = model_scores(tokens, open_filter(first_bits), 0, open_filter(first_words), 0)
        lengths = np.diff(tokens.starts, append=len(tokens.codes))
        # The other words of each text with their counts: a text's number times the words of the slice, plus the word's place.
        places = (np.repeat(np.arange(len(texts)), lengths) * len(tokens.keys) + tokens.codes)[~known]
        rare, n = np.unique(places, return_counts=True)
        pairs = pa.StructArray.from_arrays([pa.array(tokens.keys[rare % len(tokens.keys)].view(np.int64)), pa.array(n)], ["word", "n"])
        cuts = np.searchsorted(rare, np.arange(len(texts) + 1) * len(tokens.keys))
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pairs)
        return pa.StructArray.from_arrays([*map(pa.array, (lengths, n_known, scores, model)), lists], fields=list(BASE_ARROW))

    @F.arrow_udf(BASE)
    def base(texts: pa.Array) -> pa.Array:
        return by_slices(base_of, texts, SLICE_BYTES)

    scored = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("base", base("text"))
    scored = scored.withColumn("score", F.col("base.model_score"))
    bits, words = first_bits, first_words
    for part, word_part in list(product(range(parts), range(word_parts)))[1:]:
        scored = stored(scored, "lm_scores", BATCH_BYTES)
        if word_part == 0:
            bits = build_filter(levels, entries, part, parts)
        if word_parts > 1:
            words = build_filter(word_levels, word_entries, word_part, word_parts)

        @F.arrow_udf("double")
        def part_score(texts: pa.Array) -> pa.Array:
            pair_bits, word_bits = open_filter(bits), open_filter(words)
            scores = lambda few: model_scores(tokens_of(few), pair_bits, part, word_bits, word_part)
            return by_slices(lambda few: pa.array(scores(few), pa.float64()), texts, SLICE_BYTES)

        scored = scored.withColumn("score", F.col("score") + part_score("text"))
    scored = stored(scored.drop("text"), "lm_scores", BATCH_BYTES)

    seen = word_counts.withColumnsRenamed({"gram": "word", "n": "seen"})
    rare = scored.select("row", F.inline("base.rare")).join(seen, "word", "left")
    log = F.log10((F.coalesce("seen", F.lit(0)) + 0.1) / weight)
    sums = rare.groupBy("row").agg(
        F.sum(F.col("n") * log).alias("rare_score"), F.sum(F.when(F.col("seen").isNotNull(), F.col("n")).otherwise(0)).alias("rare_known")
    )
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "held_out",
        "base.n_tokens",
        (F.col("base.n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base.score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and base scores of every document."""
    return score_documents(documents_of(spark, folder))
