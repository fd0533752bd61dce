"""Scores of texts under a hierarchical Pitman-Yor language model.

A word is drawn in the context of the word before it. Every such context is a
restaurant: the words seen in it are customers, who share tables, and each
table sends one customer to a parent restaurant. The parent of a word's
restaurant belongs to the word's ending, and the endings share one parent in
turn. Contexts are as many as there are words; none is left out or merged.

The followers of one word lie in one row while they are seated, so that each
restaurant knows its own totals. Their tables are then dealt to the rows of the
words that followed. There, who shares a table in the parents is sampled by
Gibbs sweeps that seat the customers of one word anew given all others, and
probabilities are averaged over the samples kept. Only the few hundred totals
of the endings pass through the driver.

The chance of word v after word w is weight(w) * (bonus(w, v) + parent(v)). The
weight depends on w alone, so a text's score takes it from the row of w, and
no text is compared with the followers of its words one by one.

What is known of words is large, about as large as the texts. So words whose
hashes begin alike share a row, a block, and texts are scored in a few parts, each
for the words of some blocks: only one part's words are dealt out at a time.

Words are told apart by 64-bit hashes; among a billion words, the chance that
any two share one is 3%. The contexts of one word are told apart by 40 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from fixedcut.llm.rows import row_key, staged

CONTEXTS = 256
CONCENTRATION = 1.0
BURN_IN, SAMPLES = 3, 3
#: Texts are counted together until they hold so many bytes or documents.
CHUNK_BYTES, CHUNK_DOCS = 12 << 20, 1 << 15
#: Pairs of words that a task gathers before it deals them out by second word.
HELD_PAIRS = 2_000_000
#: Customers up to this number of a word are seated singly; later ones come in
#: parties of a sixteenth of those seated, for whom the odds change little.
SINGLY = 64

#: The first bits of a word's hash, 13 of 64, are the number of its block.
BLOCK_BITS = 13
#: Texts are read and scored once for each part of the blocks.
PARTS = 3

#: In these, context is the ending of the word before and before its hash.
COUNT = np.dtype([("context", "u1"), ("n", "<i8")])
USE = np.dtype([("doc", "<u2"), ("context", "u1"), ("before", "<u4"), ("n", "<u4")])
SEATS = np.dtype([("context", "u1"), ("n", "<i8"), ("tables", "<i8", SAMPLES)])
#: A word of a block, and how many items of the block's other columns are its own.
HEAD = np.dtype([("word", "<i8"), ("items", "<u4"), ("context", "u1")])
#: How often a word was seen after another, and its share of the texts it is in.
SEEN = np.dtype([("n", "<u4"), ("share", "<f4")])
#: The count of a word and its weight as a context.
OWN = np.dtype([("word", "<i8"), ("n", "<i8"), ("weight", "<f8")])
#: Tokens, known tokens, base score and score of a document.
SUMS = np.dtype([("doc", "<u2"), ("tokens", "<u4"), ("known", "<u4"), ("base", "<f8"), ("score", "<f8")])
#: In place of a chunk's number, these mark what the model knows of a block.
ENDINGS, PAIRS = -2, -1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, as sorted hashes, and their endings; and
    of each token the document, the word and the word before. The empty word
    ends each text and comes before the next one's first word."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    doc = np.repeat(np.arange(len(texts), dtype=np.int64), pc.list_value_length(lists).to_numpy())
    tokens = lists.flatten()
    told = pc.not_equal(tokens, "")
    found = tokens.filter(told).dictionary_encode()
    words = found.dictionary.cast(pa.binary()).to_pylist() + [b""]
    doc = doc[told.to_numpy(zero_copy_only=False)]
    ends = np.cumsum(np.bincount(doc, minlength=len(texts)) + 1) - 1
    word = np.full(len(doc) + len(texts), len(words) - 1, np.int64)
    inside = np.ones(len(word), bool)
    inside[ends] = False
    word[inside] = found.indices.to_numpy()
    endings = np.array([1 + crc32(w[-3:]) % (CONTEXTS - 1) for w in words], np.int64)
    endings[-1] = 0
    doc = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(ends, prepend=-1))
    hashes = np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64).view(np.int64)
    order = np.argsort(hashes)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    word = place[word]
    return hashes[order], endings[order], doc, word, np.r_[place[-1], word[:-1]]


def _uses(texts: pa.Array, part: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, as hashes; their uses (document, word
    before, times) sorted by word; and where each word's uses begin. Given a
    part, words of other parts have no uses."""
    hashes, endings, doc, word, before = _tokens(texts)
    if part is not None:
        own = (_block(hashes) % PARTS == part)[word]
        doc, word, before = doc[own], word[own], before[own]
    # Below 2**63, as a chunk of many documents has few words.
    key, times = np.unique((word * len(texts) + doc) * len(hashes) + before, return_counts=True)
    key, before = np.divmod(key, len(hashes))
    word, doc = np.divmod(key, len(texts))
    uses = np.empty(len(key), USE)
    uses["doc"], uses["n"] = doc, times
    uses["context"], uses["before"] = endings[before], hashes[before] & 0xFFFFFFFF
    return hashes, uses, np.searchsorted(word, np.arange(len(hashes) + 1))


def _block(words: np.ndarray) -> np.ndarray:
    return words >> (64 - BLOCK_BITS)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Texts with the column before them, in chunks of bounded size. A text
    beyond that size is a chunk of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = min(max(int(np.searchsorted(sizes, done + CHUNK_BYTES, side="right")), start + 1), start + CHUNK_DOCS)
            yield batch.column(0).slice(start, end - start), batch.column(1).slice(start, end - start)
            start = end


def _packed(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Runs of an array as binary values."""
    offsets = pa.array((starts * rows.itemsize).astype(np.int32)).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(rows).tobytes())])


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The items of a binary column, and the value each is from."""
    if not len(column):
        return np.empty(0, kind), np.empty(0, np.int64)
    _, offsets, data = column.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    rows = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(kind)
    return rows, np.repeat(np.arange(len(column)), np.diff(offsets) // kind.itemsize)


def _in_blocks(words: np.ndarray, items: np.ndarray, contexts: np.ndarray | int = 0) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """A row per block of some sorted words: its number, its words with how many
    items each has, and where the items of each row begin."""
    block = _block(words)
    first = _runs(block)
    heads = np.empty(len(words), HEAD)
    heads["word"], heads["items"], heads["context"] = words, items, contexts
    bounds = np.r_[first, len(words)]
    return pa.array(block[first].astype(np.int32)), _packed(heads, bounds), np.r_[0, np.cumsum(items, dtype=np.int64)][bounds]


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per chunk of texts and block, with the words that followed each."""
    for _, texts in _chunks(batches):
        words, endings, _, word, before = _tokens(texts)
        key, times = np.unique(before * len(words) + word, return_counts=True)
        first, after = np.divmod(key, len(words))
        seen = np.empty(len(key), SEEN)
        seen["n"], seen["share"] = times, (np.bincount(word, minlength=len(words)) / len(word))[after]
        block, heads, starts = _in_blocks(words, np.bincount(first, minlength=len(words)), endings)
        yield pa.RecordBatch.from_arrays([block, heads, _packed(words[after], starts), _packed(seen, starts)], ["block", "heads", "after", "seen"])


def _runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    changed = np.ones(len(sorted_columns[0]), bool)
    changed[1:] = np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0)
    return np.flatnonzero(changed)


def _small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, as a row holds a whole block of words."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield batch.slice(start, 1024)


def _by_block(batches: Iterable[pa.RecordBatch], merge) -> Iterator[pa.RecordBatch]:
    """``merge`` of the rows of whole blocks, which come sorted by block. That of
    a batch's last block, merged too, waits for the rest of that block."""
    last = None
    for batch in _small(batches):
        merged = merge(batch if last is None else pa.concat_batches([last, batch]))
        last = merged[-1:]
        if merged.num_rows > 1:
            yield merged[:-1]
    if last is not None:
        yield last


def _merge_followers(rows: pa.RecordBatch) -> pa.RecordBatch:
    heads = _unpacked(rows.column(1), HEAD)[0]
    after, seen = _unpacked(rows.column(2), np.dtype("<i8"))[0], _unpacked(rows.column(3), SEEN)[0]
    of = np.repeat(np.arange(len(heads)), heads["items"])
    order = np.lexsort((after, heads["word"][of]))
    of, after, seen = of[order], after[order], seen[order]
    word = heads["word"][of]
    start = _runs(word, after)
    merged = np.empty(len(start), SEEN)
    merged["n"] = np.add.reduceat(seen["n"], start, dtype=np.int64)
    merged["share"] = np.maximum.reduceat(seen["share"], start)
    first = _runs(word[start])
    block, heads, starts = _in_blocks(word[start][first], np.diff(first, append=len(start)), heads["context"][of[start][first]])
    return pa.RecordBatch.from_arrays([block, heads, _packed(after[start], starts), _packed(merged, starts)], schema=rows.schema)


def restaurant(n: np.ndarray, share: np.ndarray, of: np.ndarray, contexts: int, rng: np.random.Generator):
    """Seats of the words seen in each of some contexts: their tables, the
    bonus that being seen there gives each, and the weight of each context.

    ``n`` counts a word in context ``of``; ``share`` is about its chance in the
    parent. The discount is that of the context's own words seen once and twice.
    """
    once, twice, kinds = (np.bincount(of[met], minlength=contexts) for met in (n == 1, n == 2, n > 0))
    discount = np.clip((once + 3) / (once + 2 * twice + 4), 0.05, 0.95)
    tables, again = np.ones(len(n), np.int64), np.flatnonzero(n > 1)
    opening = (CONCENTRATION + discount * kinds)[of[again]] * share[again]
    tables[again] = seat(n[again].astype(np.int64), opening, discount[of[again]], rng)
    spare = CONCENTRATION + discount * np.bincount(of, tables, contexts)
    bonus = (n - discount[of] * tables) / spare[of]
    return tables, bonus, spare / (CONCENTRATION + np.bincount(of, n, contexts))


def _seat_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seat the followers of each word. Gives rows with the count of each word
    and its weight as a context, and rows of pairs in the blocks of the words
    that followed: the word before, its tables there and its bonus."""
    rng, held = np.random.default_rng([2, TaskContext.get().partitionId()]), []
    names = ["block", "heads", "contexts", "befores", "tables", "bonus", "own", "tokens"]

    def dealt() -> pa.RecordBatch:
        word, *columns = (np.concatenate(c) for c in zip(*held))
        held.clear()
        order = np.argsort(word, kind="stable")
        word = word[order]
        first = _runs(word)
        block, heads, starts = _in_blocks(word[first], np.diff(first, append=len(word)))
        columns = [_packed(c[order], starts) for c in columns]
        return pa.RecordBatch.from_arrays([block, heads, *columns, pa.nulls(len(block), pa.binary()), pa.array(np.zeros(len(block), np.int64))], names)

    for batch in _by_block(batches, _merge_followers):
        heads, row = _unpacked(batch.column(1), HEAD)
        after, seen = _unpacked(batch.column(2), np.dtype("<i8"))[0], _unpacked(batch.column(3), SEEN)[0]
        of = np.repeat(np.arange(len(heads)), heads["items"])
        tables, bonus, weight = restaurant(seen["n"], seen["share"], of, len(heads), rng)
        held.append((after, heads["context"][of], (heads["word"] & 0xFFFFFFFF).astype("<u4")[of], tables, bonus.astype("<f4")))
        own = np.empty(len(heads), OWN)
        own["word"], own["n"], own["weight"] = heads["word"], np.bincount(of, seen["n"], len(heads)), np.log10(weight)
        tokens = np.bincount(row, own["n"], batch.num_rows).astype(np.int64)
        none = [pa.nulls(batch.num_rows, pa.binary())] * 5
        yield pa.RecordBatch.from_arrays([batch.column(0), *none, _packed(own, np.searchsorted(row, np.arange(batch.num_rows + 1))), pa.array(tokens)], names)
        if sum(len(word) for word, *_ in held) > HELD_PAIRS:
            yield dealt()
    if held:
        yield dealt()


def _merge_tables(rows: pa.RecordBatch) -> pa.RecordBatch:
    heads = _unpacked(rows.column(1), HEAD)[0]
    word = np.repeat(heads["word"], heads["items"])
    contexts, tables = _unpacked(rows.column(2), np.dtype("u1"))[0], _unpacked(rows.column(3), np.dtype("<i8"))[0]
    order = np.lexsort((contexts, word))
    word, contexts = word[order], contexts[order]
    start = _runs(word, contexts)
    first = _runs(word[start])
    block, heads, starts = _in_blocks(word[start][first], np.diff(first, append=len(start)))
    return pa.RecordBatch.from_arrays([block, heads, _packed(contexts[start], starts), _packed(np.add.reduceat(tables[order], start), starts)], schema=rows.schema)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per word: the tables that it has in the restaurants of each ending."""
    for batch in _by_block(batches, _merge_tables):
        heads = _unpacked(batch.column(1), HEAD)[0]
        contexts, tables = _unpacked(batch.column(2), np.dtype("u1"))[0], _unpacked(batch.column(3), np.dtype("<i8"))[0]
        counts = np.empty(len(contexts), COUNT)
        counts["context"], counts["n"] = contexts, tables
        yield pa.RecordBatch.from_arrays([pa.array(heads["word"]), _packed(counts, np.r_[0, np.cumsum(heads["items"], dtype=np.int64)])], ["word", "counts"])


def _place(word: np.ndarray, contexts: np.ndarray, befores: np.ndarray) -> np.ndarray:
    """A number per use or pair that tells the word and the word before."""
    return (word.astype(np.int64) << 40) | (contexts.astype(np.int64) << 32) | befores


def seat(customers: np.ndarray, new: np.ndarray, discount: float | np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by the customers of each word, seated one after another.

    ``new`` is the weight of a new table. A customer joins one of t tables
    that n others share with weight n - discount * t.
    """
    order = np.argsort(-customers, kind="stable")
    customers, new, discount = customers[order], new[order], np.broadcast_to(discount, len(order))[order]
    tables, seated = (customers > 0).astype(np.int64), 1
    while active := int(np.searchsorted(-customers, -seated)):
        weight = np.maximum(new[:active], 1e-300)
        odds = weight / (weight + np.maximum(seated - discount[:active] * tables[:active], 1e-9))
        party = seated // 16 if seated >= SINGLY else 1
        if party == 1:
            tables[:active] += rng.random(active) < odds
        else:
            tables[:active] += rng.binomial(np.minimum(party, customers[:active] - seated), odds)
        seated += party
    back = np.empty_like(tables)
    back[order] = tables
    return back


@dataclass(frozen=True)
class Totals:
    """What restaurants share: customers and tables per context and sample,
    the same of the parent, discounts of both levels, and the vocabulary."""

    customers: np.ndarray
    tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray
    discounts: tuple[float, float]
    words: int
    tokens: int

    def fallback(self) -> np.ndarray:
        """Per context and sample, the weight of the parent's opinion."""
        return (CONCENTRATION + self.discounts[0] * self.tables) / (CONCENTRATION + self.customers)[:, None]

    def parent(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The parent's chance of words, given their customers and tables."""
        spare = (CONCENTRATION + self.discounts[1] * self.parent_tables) / (self.words + 1)
        return (customers - self.discounts[1] * tables + spare) / (CONCENTRATION + self.parent_customers)


def _sweeps(totals: Totals, seed: int):
    """Burn-in and samples over the words of each batch, all else held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        low, high = totals.discounts
        opening = CONCENTRATION + low * totals.tables[:, 0]
        for batch in batches:
            rows, word = _unpacked(batch.column(1), COUNT)
            out = np.empty(len(rows), SEATS)
            out["context"], out["n"] = rows["context"], rows["n"]
            tables, parents = np.ones(len(rows), np.int64), np.ones(batch.num_rows, np.int64)
            kept = np.empty((batch.num_rows, SAMPLES), np.int64)
            spare = np.full(batch.num_rows, (CONCENTRATION + high * totals.parent_tables[0]) / (totals.words + 1))
            for sweep in range(BURN_IN + SAMPLES):
                sent = np.bincount(word, tables, batch.num_rows)
                chance = (sent - high * parents + spare) / (CONCENTRATION + totals.parent_customers[0])
                tables = seat(rows["n"], opening[rows["context"]] * chance[word], low, rng)
                parents = seat(np.bincount(word, tables, batch.num_rows).astype(np.int64), spare, high, rng)
                if sweep >= BURN_IN:
                    out["tables"][:, sweep - BURN_IN], kept[:, sweep - BURN_IN] = tables, parents
            starts = np.searchsorted(word, np.arange(batch.num_rows + 1))
            each = _packed(np.ascontiguousarray(kept), np.arange(batch.num_rows + 1) * SAMPLES)
            yield pa.RecordBatch.from_arrays([batch.column(0), _packed(out, starts), each], ["word", "seats", "parents"])

    return run


def _tally(kind: np.dtype):
    """Totals of a table of counts or seats, a row per context and partition:
    tokens, pairs, pairs seen once and twice, tables per sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((CONTEXTS + 1, 4 + SAMPLES), np.int64)
        for batch in batches:
            rows, word = _unpacked(batch.column(1), kind)
            whole = np.bincount(word, rows["n"], batch.num_rows)
            for of, at, n in ((rows["context"], slice(CONTEXTS), rows["n"]), (np.zeros(len(whole), int), CONTEXTS, whole)):
                columns = [n, np.ones(len(n)), n == 1, n == 2]
                found = np.stack([np.bincount(of, c, CONTEXTS) for c in columns], axis=1)
                sums[at, :4] += (found if at != CONTEXTS else found[0]).astype(np.int64)
            if kind is SEATS:
                for s in range(SAMPLES):
                    sums[:CONTEXTS, 4 + s] += np.bincount(rows["context"], rows["tables"][:, s], CONTEXTS).astype(np.int64)
                sums[CONTEXTS, 4:] += _unpacked(batch.column(2), np.dtype("<i8"))[0].reshape(-1, SAMPLES).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(CONTEXTS + 1), pa.int32()), *map(pa.array, sums.T)], ["context", *_TALLIED])

    return run


_TALLIED = [f"v{i}" for i in range(4 + SAMPLES)]


def totals_of(table: DataFrame) -> Totals:
    """The totals of a table of counts (where each pair has one table) or of
    sampled seats."""
    seated = "seats" in table.columns
    schema = "context int, " + ", ".join(f"{c} long" for c in _TALLIED)
    rows = table.mapInArrow(_tally(SEATS if seated else COUNT), schema).groupBy("context").agg(*(F.sum(c) for c in _TALLIED)).collect()
    sums = np.zeros((CONTEXTS + 1, len(_TALLIED)), np.int64)
    for context, *values in rows:
        sums[context] = values
    own, root = sums[:CONTEXTS], sums[CONTEXTS]
    tables = own[:, 4:] if seated else np.repeat(own[:, 1:2], SAMPLES, axis=1)
    once, twice = own[:, 2:4].sum(axis=0)
    discounts = tuple(min(0.95, max(0.05, a / max(a + 2 * b, 1))) for a, b in ((once, twice), (root[2], root[3])))
    parent = root[4:] if seated else np.full(SAMPLES, root[1])
    return Totals(own[:, 0], tables, tables.sum(axis=0), parent, discounts, int(root[1]), int(root[0]))


def _dealt(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block", *order)


def train(texts: DataFrame) -> tuple[DataFrame, DataFrame, Totals]:
    """A model of ``texts`` (two columns, the second the text): rows of blocks
    with the count of each word, its weight as a context and its bonus after
    each word that it was seen after; a row per word with its tables in the
    restaurant of each ending for every sample; and the totals."""
    follow = _dealt(texts.mapInArrow(_follow, "block int, heads binary, after binary, seen binary"))
    pairs = "block int, heads binary, contexts binary, befores binary, tables binary, bonus binary, own binary, tokens long"
    words = staged(follow.mapInArrow(_seat_followers, pairs), "word-pairs", free_shuffles=True)
    tables = _dealt(words.where("heads is not null").select("block", "heads", "contexts", "tables"))
    counts = staged(tables.mapInArrow(_count, "word long, counts binary"), "word-counts", free_shuffles=True)
    schema = "word long, seats binary, parents binary"
    totals = totals_of(counts.mapInArrow(_sweeps(totals_of(counts), 0), schema))
    # The second time, with the totals that the first found.
    seats = staged(counts.mapInArrow(_sweeps(totals, 1), schema), "seats")
    tokens = words.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    return words.drop("tables", "tokens"), seats, replace(totals_of(seats), tokens=tokens)


def chances(seats: DataFrame, totals: Totals) -> DataFrame:
    """Rows of blocks with the chance of each word after each ending that it was
    seen after (values), and where all endings meet, per sample (extra)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fallback = totals.fallback()
        for batch in batches:
            rows, word = _unpacked(batch.column(1), SEATS)
            parents = _unpacked(batch.column(2), np.dtype("<i8"))[0].reshape(-1, SAMPLES)
            sent = np.stack([np.bincount(word, rows["tables"][:, s], batch.num_rows) for s in range(SAMPLES)], axis=1)
            parent = totals.parent(sent, parents)
            own = (rows["n"][:, None] - totals.discounts[0] * rows["tables"]) / (CONCENTRATION + totals.customers[rows["context"]])[:, None]
            p = (own + fallback[rows["context"]] * parent[word]).mean(axis=1).astype("<f4")
            words = batch.column(0).to_numpy()
            block, heads, starts = _in_blocks(words, np.bincount(word, minlength=len(words)))
            other = _packed(parent.astype("<f4"), np.r_[_runs(_block(words)), len(words)] * SAMPLES)
            yield pa.RecordBatch.from_arrays([block, heads, _packed(rows["context"], starts), _packed(p, starts), other], ["block", "heads", "contexts", "values", "extra"])

    return seats.mapInArrow(run, "block int, heads binary, contexts binary, values binary, extra binary")


def _split(kind: pa.DataType, part: int):
    """A row per chunk and block of the part with the uses of its words, and one
    per chunk with the ids of its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        names = ["block", "chunk", "heads", "contexts", "befores", "values", "extra", "ids"]
        for number, (ids, texts) in enumerate(_chunks(batches)):
            chunk = (task << 32) + number
            words, uses, starts = _uses(texts, part)
            items = np.diff(starts)
            block, heads, starts = _in_blocks(words[items > 0], items[items > 0])
            columns = [_packed(uses[name], starts) for name in ("context", "before", "doc", "n")]
            yield pa.RecordBatch.from_arrays([block, pa.array(np.full(len(block), chunk)), heads, *columns, pa.nulls(len(block), pa.list_(kind))], names)
            none = [pa.nulls(1, pa.binary())] * 5
            yield pa.RecordBatch.from_arrays([pa.array([(task + number) % (1 << BLOCK_BITS - 1)], pa.int32()), pa.array([chunk]), *none, pa.array([ids.to_pylist()], pa.list_(kind))], names)

    return run


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and where."""
    at = np.searchsorted(keys, wanted)
    met = at < len(keys)
    met[met] = keys[at[met]] == wanted[met]
    return met, at[met]


def _score(totals: Totals, kind: pa.DataType):
    """Sums per document over the words of a partition, packed in a row per
    chunk, and the ids of the documents of some chunks. What the model knows of
    a block comes before the uses of its words."""
    unknown = totals.parent(np.zeros((1, SAMPLES)), np.zeros((1, SAMPLES)))
    names = ["chunk", "sums", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fallback, sums = totals.fallback(), {}

        def flushed() -> Iterator[pa.RecordBatch]:
            for chunk, found in sums.items():
                docs = np.flatnonzero(found[:, 0])
                packed = np.empty(len(docs), SUMS)
                packed["doc"] = docs
                for i, name in enumerate(SUMS.names[1:]):
                    packed[name] = found[docs, i]
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([packed.tobytes()]), pa.array([[]], pa.list_(kind))], names)
            sums.clear()

        model = None
        for batch in _small(batches):
            named = batch.filter(pc.greater(pc.list_value_length(batch.column(7)), 0))
            if named.num_rows:
                yield pa.RecordBatch.from_arrays([named.column(1), pa.array([b""] * named.num_rows), pa.array(named.column(7).to_pylist(), pa.list_(kind))], names)
            batch = batch.select(list(range(7)))
            if model is not None:
                batch = pa.concat_batches([model, batch])
            block, chunk = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            # What is known of the last block serves its uses in the next batch, too.
            model = batch.filter(pa.array((block == block[-1]) & (chunk < 0)))

            def items(where: np.ndarray, *kinds: str | np.dtype) -> tuple[np.ndarray, ...]:
                """The words of some rows, the row of each, and the other columns."""
                rows = batch.filter(pa.array(where))
                heads, row = _unpacked(rows.column(2), HEAD)
                return heads, row, *(_unpacked(rows.column(3 + i), np.dtype(k))[0] for i, k in enumerate(kinds) if k)

            heads, _, contexts, chance, other = items(chunk == ENDINGS, "u1", "", "<f4", "<f4")
            order = np.argsort(heads["word"], kind="stable")
            known = heads["word"][order]
            parent = np.concatenate([other.reshape(-1, SAMPLES)[order], unknown])

            def numbered(heads: np.ndarray) -> np.ndarray:
                """The number of each item's word among those known; unknown ones share the last."""
                met, at = _found(known, heads["word"])
                number = np.full(len(heads), len(known))
                number[met] = at
                return np.repeat(number, heads["items"])

            endings = numbered(heads) * CONTEXTS + contexts
            ending_order = np.argsort(endings, kind="stable")
            heads, _, contexts, befores, bonus, own = items(chunk == PAIRS, "u1", "<u4", "<f4", OWN)
            pairs = _place(numbered(heads), contexts, befores)
            pair_order = np.argsort(pairs, kind="stable")
            counted, weight = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
            at = np.searchsorted(known, own["word"])
            counted[at], weight[at] = own["n"], own["weight"]

            heads, row, contexts, befores, doc, n = items(chunk >= 0, "u1", "<u4", "<u2", "<u4")
            word, of_use = numbered(heads), np.repeat(chunk[chunk >= 0][row], heads["items"])
            p = np.einsum("ij,ij->i", fallback[contexts], parent[word]) / SAMPLES
            met, at = _found(endings[ending_order], word * CONTEXTS + contexts)
            p[met] = chance[ending_order][at]
            met, at = _found(pairs[pair_order], _place(word, contexts, befores))
            p[met] += bonus[pair_order][at]
            c = counted[word]
            values = np.stack([n, n * (c > 0), n * np.log10((c + 1) / (totals.tokens + totals.words + 1)), n * (np.log10(p) + weight[word])], axis=1)
            order = np.argsort(of_use, kind="stable")
            cuts = np.r_[_runs(of_use[order]), len(order)]
            for a, b in zip(cuts, cuts[1:]):
                rows = order[a:b]
                found = sums.setdefault(int(of_use[rows[0]]), np.zeros((0, 4)))
                if (more := int(doc[rows].max()) + 1 - len(found)) > 0:
                    found = np.concatenate([found, np.zeros((more, 4))])
                found += np.stack([np.bincount(doc[rows], values[rows, i], len(found)) for i in range(4)], axis=1)
                sums[int(of_use[rows[0]])] = found
            if sum(map(len, sums.values())) > 1_000_000:
                yield from flushed()
        yield from flushed()

    return run


def _scored(kind: pa.DataType):
    """The documents of a chunk, whose words were scored in several tasks."""

    def run(parts: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(parts["sums"].to_pylist()), SUMS)
        ids = pa.array([i for own in parts["ids"].to_pylist() for i in own], kind)
        tokens, known, base, score = (np.bincount(found["doc"], found[name], len(ids)) for name in SUMS.names[1:])
        columns = [*ids.flatten(), *(pa.array(c.astype(np.int64)) for c in (tokens, known)), *(pa.array(c.astype(np.float64)) for c in (base, score))]
        return pa.table(columns, ["doc_id", "row", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, words: DataFrame, seats: DataFrame, totals: Totals) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score (unigrams with one added to each
    count) and score (log10 of the model's probability) of every row of
    ``docs`` (doc_id, text). A word never seen counts as one more word."""
    spark = docs.sparkSession
    docs = docs.select(F.struct("doc_id", row_key().alias("row")).alias("id"), "text")
    kind = docs.schema["id"].dataType.simpleString()
    arrow = docs.select("id").limit(0).toArrow().schema.field(0).type
    tasks = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // PARTS)
    model = chances(seats, totals).withColumn("chunk", F.lit(ENDINGS).cast("long")).unionByName(
        words.withColumnsRenamed({"bonus": "values", "own": "extra"}).withColumn("chunk", F.lit(PAIRS).cast("long")), allowMissingColumns=True
    )
    schema = f"doc_id {docs.schema['id'].dataType['doc_id'].dataType.simpleString()}, row long, n_tokens long, n_known long, base_score double, score double"
    sums = []
    for part in range(PARTS):
        uses = docs.mapInArrow(_split(arrow, part), f"block int, chunk long, heads binary, contexts binary, befores binary, values binary, extra binary, ids array<{kind}>")
        rows = uses.unionByName(model.where(F.pmod("block", F.lit(PARTS)) == part), allowMissingColumns=True)
        # Runs of null arrays are slow to hand to Python (each row passes over the run anew); empty ones are not.
        rows = rows.withColumn("ids", F.coalesce("ids", F.array().cast(f"array<{kind}>")))
        met = rows.repartition(tasks, "block").sortWithinPartitions("block", "chunk")
        found = met.mapInArrow(_score(totals, arrow), f"chunk long, sums binary, ids array<{kind}>")
        sums.append(staged(found.groupBy("chunk").applyInArrow(_scored(arrow), schema), "part-scores", free_shuffles=True))
    # Every copy of a row has its sums in each part, whatever order the rows were read in.
    names = ["n_tokens", "n_known", "base_score", "score"]
    whole = reduce(DataFrame.unionByName, sums).groupBy("doc_id", "row").agg((F.count("*") / PARTS).cast("int").alias("copies"), *(F.sum(c).alias(c) for c in names))
    each = [(F.col(c) / F.col("copies")).cast(whole.schema[c].dataType).alias(c) for c in names]
    return whole.select("doc_id", *each, F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("col")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from six in seven of them.

    Null texts count as empty, that is, as an end alone. Repeated rows stay.
    Perplexity is 10 to the power of -score / n_tokens.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    words, seats, totals = train(docs.where(~held_out))
    scores = score_texts(docs, words, seats, totals)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
