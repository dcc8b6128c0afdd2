"""Score texts with a hierarchical Pitman-Yor language model.

Every context has a restaurant whose dishes are words and whose customers are
that context's training tokens.  A context is the whole previous word (the end
of a text at the start of the next).  Each table of a context restaurant sends one customer to the
parent that all contexts share; the parent is a Dirichlet restaurant (discount
zero) over all known words and one unseen word, so its seating cancels out of
its probabilities.

Seating is sampled by Gibbs sweeps.  In each sweep every customer stands up once
and sits down again, given everybody else.  Customers of one dish sit down in batches,
at most doubling the dish's customers each, with the probabilities at the start of
the batch.  The tables of the sweeps after the burn-in are averaged.

Pairs of a word and its context are dealt to a grid: the word gives the row and the
context the column.  A frequent word so spreads over a whole row and a frequent
context over a whole column.  The cells sweep in parallel.  After each sweep they add
up the tables of the words and contexts that several cells hold.  What never changes is
kept once; between sweeps travel only the seats of pairs with two customers or more, as a
lone customer always has a table of its own.

Texts are packed into blocks, and the words of all blocks are numbered together, as
small numbers take far less room than names.  Each block asks the cells for its pairs
once; a cell keeps which of its pairs each block asked for, so the tokens of a text
never travel between cells.  Shuffle files are removed as soon as a step is stored.
"""

from __future__ import annotations

import hashlib
import math
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.text import id_text, read_table, stored

#: The token that ends each text, and the context of its first word; no word is empty.
END = ""
DISCOUNT = 0.7
STRENGTH = 10.0
#: A sweep seats all customers anew, in so many random groups, one after the other.
GROUPS = 4
#: Sweeps before the first that counts, and sweeps that are averaged.
BURN_IN = 2
SAMPLES = 3
BLOCK_BYTES = 16 << 20
#: Texts are split into words so many bytes at a time.
PIECE_BYTES = 1 << 20

_CODEC = pa.Codec("zstd", 1)
#: Spark's setting to remove the shuffle files of a query when it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PACKED = "block string, part int, names binary, texts binary"
_NUMBERS = "block string, part int, numbers binary"
_ASKED = "block string, cell int, words binary, contexts binary, pairs binary, counts binary"
_OPENED = ("cell int, names binary, n_contexts int, pairs binary, customers binary, own binary, learnt long, "
           "blocks array<string>, places array<binary>")
_SEATS = "cell int, names binary, own binary, owner binary, seated binary, opened binary, tables long"
_SUMS = "cell int, part int, sums binary, shared binary, types long"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(array: np.ndarray) -> bytes:
    """Compress an array, its bytes ordered by significance and without those that are zero in all numbers: small numbers then take little room."""
    raw = np.ascontiguousarray(array)
    used = (int(raw.view(f"u{raw.itemsize}").max(initial=0)).bit_length() + 7) // 8
    planes = raw.view(np.uint8).reshape(-1, raw.itemsize)
    packed = b"".join(planes[:, i].tobytes() for i in range(used))
    return len(raw).to_bytes(8, "little") + bytes([used]) + _CODEC.compress(packed, asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    length, used = int.from_bytes(data[:8], "little"), data[8]
    array = np.zeros(length, kind)
    planes = np.frombuffer(_CODEC.decompress(data[9:], length * used), np.uint8).reshape(used, length)
    for i in range(used):
        array.view(np.uint8).reshape(length, -1)[:, i] = planes[i]
    return array


def _pack_sorted(array: np.ndarray) -> bytes:
    """Pack ascending numbers as their steps, which are smaller."""
    return _pack(np.diff(array, prepend=array.dtype.type(0)))


def _unpack_sorted(data: bytes, kind: str) -> np.ndarray:
    return np.cumsum(_unpack(data, kind), dtype=kind)


def _held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def _names(words: list[bytes]) -> np.ndarray:
    """63 bits that stand for each word."""
    return np.frombuffer(b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in words), "<u8") >> np.uint64(1)


@dataclass(frozen=True)
class Grid:
    """Cells that hold (word, context) pairs.  A name is twice its word's number, plus one where the word is a dish."""

    rows: int
    columns: int

    def cell(self, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        return (word % self.rows * self.columns + context % self.columns).astype(np.int64)

    def part(self, names: np.ndarray) -> np.ndarray:
        """Where a name's sums are added up: some cell of its own row or column."""
        bits = names >> 1
        return np.where(names & 1, self.cell(bits, bits // self.rows), self.cell(bits // self.columns, bits))

    def dealt(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The names' order by part, and the parts in that order."""
        part = self.part(names)
        # numpy sorts short numbers much faster
        order = np.argsort(part.astype(np.uint16) if self.rows * self.columns <= 1 << 16 else part, kind="stable")
        return order, part[order]


def _tokens(texts: pa.Array) -> pa.Array:
    """The words of each text, A-Z in lower case, and its end; Arrow's ASCII white space is the six characters that part words."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(pc.ascii_lower(texts), "").cast(pa.large_string()))
    line_end, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    # what follows the last white space is the empty string: the end
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, nothing), trimmed, pc.binary_join_element_wise(trimmed, line_end, nothing)))


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Pack texts into blocks: one row of texts, and one row of names for each part of the vocabulary."""
    ids, lengths, tokens, size = [], [], [], 0

    def packed() -> pa.RecordBatch:
        coded = pa.chunked_array(tokens).dictionary_encode().combine_chunks()
        tokens.clear()
        names = _names(coded.dictionary.cast(pa.large_binary()).to_pylist())
        part = (names % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((names, part))
        place = np.empty(len(order), "<u4")
        place[order] = np.arange(len(order))
        # words are numbered as they first come, so frequent words have small numbers; spelled ids keep nulls apart from every number
        texts = [_pack(coded.indices.to_numpy().astype("<u4")), _pack(np.concatenate(lengths).astype("<u4")), _pack(place),
                 len(place).to_bytes(8, "little") + coded.dictionary.index(END).as_py().to_bytes(8, "little"), zlib.compress(repr(ids).encode(), 1)]
        block = uuid.uuid4().hex
        rows = [(block, -1, None, b"".join(len(t).to_bytes(8, "little") for t in texts) + b"".join(texts))]
        rows += [(block, int(part[some[0]]), _pack_sorted(names[some]), None) for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.binary(), pa.binary()))],
                                          ["block", "part", "names", "texts"])

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        doc_ids, first = batch["doc_id"].to_pylist(), 0
        while first < len(doc_ids):
            last = min(len(doc_ids), first + 1 + int(np.searchsorted(np.cumsum(sizes[first:]), min(BLOCK_BYTES - size, PIECE_BYTES))))
            some = _tokens(batch["text"][first:last])
            ids += [None if i is None else int(i) for i in doc_ids[first:last]]
            lengths.append(pc.list_value_length(some).to_numpy())
            tokens.append(some.flatten())
            size += int(sizes[first:last].sum())
            first = last
            if size >= BLOCK_BYTES:
                yield packed()
                ids, lengths, tokens, size = [], [], [], 0
                pa.default_memory_pool().release_unused()
    if ids:
        yield packed()


def _numbered(rows: pd.DataFrame) -> pd.DataFrame:
    """Number one part of the vocabulary in the order of names, and tell each block the numbers of its words."""
    names = [_unpack_sorted(n, "<u8") for n in rows["names"]]
    numbers = np.unique(np.concatenate(names), return_inverse=True)[1]
    ends = np.cumsum([len(n) for n in names])[:-1]
    return pd.DataFrame({"block": rows["block"].values, "part": rows["part"].values, "numbers": [_pack_sorted(n) for n in np.split(numbers, ends)]})


class _Block:
    """One block, unpacked: its texts' tokens as places among its pairs, which are ordered by cell, word and context."""

    def __init__(self, rows: pd.DataFrame, grid: Grid):
        data = rows.loc[rows["texts"].notna(), "texts"].iloc[0]
        at = 40 + np.cumsum([0, *(int.from_bytes(data[i:i + 8], "little") for i in range(0, 40, 8))])
        flat, lengths, place, heads, ids = (data[a:b] for a, b in zip(at, at[1:]))
        self.ids = [None if i == "None" else int(i) for i in zlib.decompress(ids).decode()[1:-1].split(", ")]
        self.held, self.lengths = np.array([_held_out(i) for i in self.ids]), _unpack(lengths, "<u4").astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        parts = grid.rows * grid.columns
        numbers = np.concatenate([_unpack_sorted(n, "<i8") * parts + p for p, n in rows[rows["numbers"].notna()].sort_values("part")[["part", "numbers"]].values])
        self.names, rank = np.unique(numbers, return_inverse=True)
        rank, flat, n = rank[_unpack(place, "<u4")], _unpack(flat, "<u4"), len(self.names)
        # cell, word and context in one number
        keys = ((grid.cell(self.names, 0) * n + np.arange(n)) * n)[rank][flat]
        of_context = (grid.cell(0, self.names) * n * n + np.arange(n))[rank]
        keys[1:] += of_context[flat[:-1]]
        keys[self.starts[1:]] += of_context[int.from_bytes(heads[8:], "little")] - of_context[flat[self.starts[1:] - 1]]
        keys[0] += of_context[int.from_bytes(heads[8:], "little")]
        keys, self.pair = np.unique(keys, return_inverse=True)
        rest, self.context = np.divmod(keys, n)
        self.cell, self.word = np.divmod(rest, n)


def _asked(rows: pd.DataFrame, grid: Grid) -> pd.DataFrame:
    """A block's pairs and their training counts, one row for each cell."""
    block = _Block(rows, grid)
    learnt = np.bincount(block.pair[~np.repeat(block.held, block.lengths)], minlength=len(block.cell))
    out = []
    for some in np.split(np.arange(len(block.cell)), np.flatnonzero(np.diff(block.cell)) + 1):
        words, w = np.unique(block.word[some], return_inverse=True)
        contexts, c = np.unique(block.context[some], return_inverse=True)
        out.append((rows["block"].iloc[0], int(block.cell[some[0]]), _pack_sorted(block.names[words]), _pack_sorted(block.names[contexts]),
                    _pack_sorted(w * len(contexts) + c), _pack(learnt[some].astype("<u4"))))
    return pd.DataFrame(out, columns=["block", "cell", "words", "contexts", "pairs", "counts"])


def _gather(asked: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The words and contexts of one cell, and each block's pairs as word number times contexts plus context number."""
    words, contexts = ([_unpack_sorted(n, "<i8") for n in asked[c]] for c in ("words", "contexts"))
    all_words, all_contexts = np.unique(np.concatenate(words)), np.unique(np.concatenate(contexts))
    pairs = []
    for w, c, packed in zip(words, contexts, asked["pairs"]):
        word, context = np.divmod(_unpack_sorted(packed, "<i8"), len(c))
        pairs.append(np.searchsorted(all_words, w)[word] * len(all_contexts) + np.searchsorted(all_contexts, c)[context])
    return all_words, all_contexts, pairs


def _per_name(word: np.ndarray, context: np.ndarray, values: np.ndarray, names: int, contexts: int) -> np.ndarray:
    """Sums of the pairs' values for each context, then for each word."""
    return np.concatenate([np.bincount(context, values, contexts), np.bincount(word, values, names - contexts)]).astype("<i8")


def _opened(asked: pd.DataFrame) -> pd.DataFrame:
    """The pairs of one cell and their customers, nobody seated yet, and the places of the pairs that each block asked for."""
    words, contexts, pairs = _gather(asked)
    keys, index = np.unique(np.concatenate(pairs), return_inverse=True)
    customers = np.bincount(index, np.concatenate([_unpack(c, "<u4") for c in asked["counts"]]), len(keys)).astype("<i8")
    names = np.concatenate([contexts << 1, words << 1 | 1])
    own = _per_name(*np.divmod(keys, len(contexts)), customers, len(names), len(contexts))
    places = np.split(index, np.cumsum([len(p) for p in pairs])[:-1])
    return pd.DataFrame({"cell": [int(asked["cell"].iloc[0])], "names": [_pack_sorted(names)], "n_contexts": [len(contexts)], "pairs": [_pack_sorted(keys)],
                         "customers": [_pack(customers)], "own": [_pack(own)], "learnt": [int(customers.sum())],
                         "blocks": [asked["block"].tolist()], "places": [[_pack_sorted(p) for p in places]]})


def _summed(cells: DataFrame, grid: Grid) -> DataFrame:
    """For the names that each cell lists, the sums of ``own`` over all cells, and whether other cells list them too."""

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell, names, own in zip(batch["cell"], batch["names"], batch["own"]):
                names, own = _unpack_sorted(names, "<i8"), _unpack(own, "<i8")
                order, part = grid.dealt(names)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                some = zip(part[starts], np.split(order, starts[1:]))
                yield pd.DataFrame([(cell, int(k), _pack_sorted(names[i]), _pack(own[i])) for k, i in some], columns=["cell", "part", "names", "own"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        names = [_unpack_sorted(n, "<i8") for n in rows["names"]]
        found, index, holders = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
        sums = np.bincount(index, np.concatenate([_unpack(v, "<i8") for v in rows["own"]])).astype("<i8")
        ends = np.cumsum([len(n) for n in names])[:-1]
        types = np.zeros(len(rows), np.int64)
        types[0] = np.count_nonzero(sums[(found & 1).astype(bool)])
        return pd.DataFrame({"cell": rows["cell"].values, "part": rows["part"].values, "sums": [_pack(s) for s in np.split(sums[index], ends)],
                             "shared": [_pack(s) for s in np.split((holders[index] > 1).astype("u1"), ends)], "types": types})

    return cells.select("cell", "names", "own").mapInPandas(dealt, "cell int, part int, names binary, own binary").groupBy("part").applyInPandas(added, _SUMS)


def _joined(names: np.ndarray, counted: pd.DataFrame, grid: Grid, **kinds: str) -> list[np.ndarray]:
    """Columns of what was added up for one cell, in the order of its names."""
    order, counted = grid.dealt(names)[0], counted.sort_values("part")
    joined = [np.zeros(len(names), kind) for kind in kinds.values()]
    for (column, kind), values in zip(kinds.items(), joined):
        if len(names):
            values[order] = np.concatenate([_unpack(s, kind) for s in counted[column]])
    return joined


class _Cell:
    """One cell's fixed part, unpacked."""

    def __init__(self, fixed: pd.DataFrame, grid: Grid):
        row, counts = next(fixed[fixed["pairs"].notna()].itertuples()), fixed[fixed["sums"].notna()]
        self.names, self.contexts = _unpack_sorted(row.names, "<i8"), int(row.n_contexts)
        self.pairs, self.customers = _unpack_sorted(row.pairs, "<i8"), _unpack(row.customers, "<i8")
        self.totals, self.shared = _joined(self.names, counts, grid, sums="<i8", shared="?")
        self.word, self.context = np.divmod(self.pairs, self.contexts)
        self.several = np.flatnonzero(self.customers > 1)
        self.lone = _per_name(self.word, self.context, self.customers == 1, len(self.names), self.contexts)

    def tables(self, opened: np.ndarray, times: int = 1) -> np.ndarray:
        """Tables of every name, if the pairs with several customers have opened so many; the others have one each time."""
        return times * self.lone + _per_name(self.word[self.several], self.context[self.several], opened, len(self.names), self.contexts)


def seat(rng: np.random.Generator, owner: np.ndarray, seated: np.ndarray, adding: np.ndarray, fresh_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seat ``adding`` customers per dish at its tables or at new ones, which follow the dish's tables.

    Table ``k`` serves dish ``owner[k]`` (ascending) to ``seated[k]`` customers.  A
    customer joins a table with weight customers minus discount, and opens one
    with weight ``fresh_weight`` of the dish.
    """
    dish, done = np.arange(len(adding)), []
    while len(dish):
        tables = np.bincount(owner, minlength=len(dish))
        count = np.bincount(owner, seated, minlength=len(dish))
        weight = count - DISCOUNT * tables
        batch = np.minimum(adding, np.maximum(1, count.astype(np.int64)))
        fresh = rng.binomial(batch, fresh_weight / (fresh_weight + weight))
        joining = batch - fresh
        ends = np.cumsum(seated - DISCOUNT)
        last = np.cumsum(tables)
        first = last - tables
        crowds = np.flatnonzero(joining > 1000)
        few = np.where(joining > 1000, 0, joining)
        who = np.repeat(np.arange(len(dish)), few)
        low = np.where(first > 0, ends[np.maximum(first, 1) - 1], 0) if len(ends) else np.zeros(len(dish))
        at = np.searchsorted(ends, low[who] + rng.random(len(who)) * weight[who], "right")
        seated = seated + np.bincount(np.clip(at, first[who], last[who] - 1), minlength=len(seated))
        for d in crowds:
            share = np.diff(ends[first[d]:last[d]], prepend=low[d])
            seated[first[d]:last[d]] += rng.multinomial(joining[d], share / share.sum())
        owner = np.concatenate([owner, np.repeat(np.arange(len(dish)), fresh)])
        seated = np.concatenate([seated, np.ones(fresh.sum(), np.int64)])
        order = np.argsort(owner, kind="stable")
        owner, seated, adding = owner[order], seated[order], adding - batch
        # dishes whose customers all sit take no part in the next batch
        waiting = adding > 0
        stays = waiting[owner]
        done.append((dish[owner[~stays]], seated[~stays]))
        owner, seated = (np.cumsum(waiting) - 1)[owner[stays]], seated[stays]
        dish, adding, fresh_weight = dish[waiting], adding[waiting], fresh_weight[waiting]
    owner, seated = (np.concatenate([np.zeros(0, np.int64), *some]) for some in zip(*done)) if done else (owner, seated)
    order = np.argsort(owner, kind="stable")
    return owner[order], seated[order]


def _swept(fixed: pd.DataFrame, moving: pd.DataFrame, sweep: int, grid: Grid, all_tables: int, types: int) -> pd.DataFrame:
    """One Gibbs sweep over a cell, given the tables of the sweep before.

    Sweep 0 seats everybody for the first time.  The last sweep returns its sums over all sweeps that count.
    """
    cell = _Cell(fixed, grid)
    rng = np.random.default_rng([int(fixed["cell"].iloc[0]), sweep])
    word, context, dishes = cell.word[cell.several], cell.context[cell.several], len(cell.several)
    if sweep:
        before = next(moving[moving["owner"].notna()].itertuples())
        owner, seated, opened = _unpack_sorted(before.owner, "<i8"), _unpack(before.seated, "<i8"), _unpack(before.opened, "<i8")
        elsewhere = np.zeros(len(cell.names), np.int64)
        elsewhere[cell.shared] = _joined(cell.names[cell.shared], moving[moving["sums"].notna()], grid, sums="<i8")[0] - _unpack(before.own, "<i8")
        staying = seated
        for group in range(GROUPS):
            stand = rng.binomial(staying, 1 / (GROUPS - group))
            adding = np.bincount(owner, stand, dishes).astype(np.int64)
            left = seated > stand
            owner, seated, staying = owner[left], (seated - stand)[left], (staying - stand)[left]
            tables = elsewhere + cell.tables(np.bincount(owner, minlength=dishes))
            prior = (tables[cell.contexts:] + 0.5) / (all_tables + 0.5 * (types + 1))
            old = np.bincount(owner, minlength=dishes)
            owner, seated = seat(rng, owner, seated, adding, (STRENGTH + DISCOUNT * tables[context]) * prior[word])
            # a dish's new tables follow its old ones, and nobody at them has to stand up again
            now = np.bincount(owner, minlength=dishes)
            first = np.cumsum(now) - now
            was = np.arange(len(owner)) - first[owner] < old[owner]
            moved = np.zeros(len(owner), np.int64)
            moved[was] = staying
            staying = moved
    else:
        opened = np.zeros(dishes, np.int64)
        prior = (cell.totals[cell.contexts:] + 0.5) / (all_tables + 0.5 * (types + 1))
        owner, seated = seat(rng, np.zeros(0, np.int64), np.zeros(0, np.int64), cell.customers[cell.several],
                             (STRENGTH + DISCOUNT * cell.totals[context] ** DISCOUNT) * prior[word])
    now = np.bincount(owner, minlength=dishes)
    if sweep > BURN_IN:
        opened = opened + now
    own = cell.tables(opened, SAMPLES) if sweep == BURN_IN + SAMPLES else cell.tables(now)
    return pd.DataFrame({
        "cell": fixed["cell"].values[:1], "names": [_pack_sorted(cell.names[cell.shared])], "own": [_pack(own[cell.shared])], "owner": [_pack_sorted(owner)],
        "seated": [_pack(seated)], "opened": [_pack(opened)], "tables": [int(own[:cell.contexts].sum())]})


def _answers(fixed: pd.DataFrame, learnt: pd.DataFrame, grid: Grid, all_tables: float, types: int) -> pd.DataFrame:
    """For each pair that a block asked for: the model's log10 probability and the word's training count."""
    cell = _Cell(fixed, grid)
    asked = next(fixed[fixed["pairs"].notna()].itertuples())
    opened = _unpack(learnt.loc[learnt["owner"].notna(), "opened"].iloc[0], "<i8")
    tables = cell.tables(opened, SAMPLES)
    tables[cell.shared] = _joined(cell.names[cell.shared], learnt[learnt["sums"].notna()], grid, sums="<i8")[0]
    of_context, of_word = np.split(tables / SAMPLES, [cell.contexts])
    customers, count = np.split(cell.totals, [cell.contexts])
    of_pair = (cell.customers > 0).astype(float)
    of_pair[cell.several] = opened / SAMPLES
    seated = (cell.customers - DISCOUNT * of_pair) / (STRENGTH + customers[cell.context])
    back_off = (STRENGTH + DISCOUNT * of_context) / (STRENGTH + customers)
    prior = (of_word + 0.5) / (all_tables + 0.5 * (types + 1))
    chance = np.log10(seated + back_off[cell.context] * prior[cell.word]).astype("<f4")
    known = count[cell.word].astype("<u4")
    places = [_unpack_sorted(p, "<i8") for p in asked.places]
    return pd.DataFrame({"block": asked.blocks, "cell": int(asked.cell), "chances": [_pack(chance[p]) for p in places], "known": [_pack(known[p]) for p in places]})


def _scored(rows: pd.DataFrame, answers: pd.DataFrame, grid: Grid, learnt: int, types: int) -> pd.DataFrame:
    """Add up the answers for each text of a block."""
    block, answers = _Block(rows, grid), answers.sort_values("cell")
    chance = np.concatenate([_unpack(c, "<f4") for c in answers["chances"]]).astype(float)
    known = np.concatenate([_unpack(c, "<u4") for c in answers["known"]]).astype(float)
    base = np.log10((known + 0.5) / (learnt + 0.5 * (types + 1)))
    return pd.DataFrame({
        "doc_id": pd.array(block.ids, "Int64"), "held_out": block.held, "n_tokens": block.lengths,
        "n_known": np.add.reduceat((known > 0)[block.pair].astype(np.int64), block.starts), "train_tokens": learnt,
        "base_score": np.add.reduceat(base[block.pair], block.starts), "score": np.add.reduceat(chance[block.pair], block.starts),
    })


def _kept(df: DataFrame) -> DataFrame:
    """Store a step's result and remove its shuffle files, which nothing reads again."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP, None)
    conf.set(_CLEAN_UP, "true")
    try:
        return stored(df, "language-model")
    finally:
        if before is None:
            conf.unset(_CLEAN_UP)
        else:
            conf.set(_CLEAN_UP, before)


def score_texts(documents: DataFrame, cells: int | None = None) -> DataFrame:
    """Learn from four fifths of the texts and score all of them.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.  A text
    is held out of learning if the CRC-32 of its id's digits leaves 1 modulo 5; a null
    id is never held out.  A null text counts as empty, which is one token: its end.
    Repeated rows are learnt and scored as often as they come.  ``score`` is the
    model's log10 probability of the text, ``base_score`` that of smoothed word
    frequencies; 10 ** (-score / n_tokens) is the perplexity.  If no text is there to
    learn from, every token counts as unseen.
    """
    texts = documents.select(id_text("doc_id"), "text")
    if cells is None:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        cells = max(1, -(-size // BLOCK_BYTES))
    columns = math.isqrt(cells)
    grid = Grid(-(-cells // columns), columns)
    packed = _kept(texts.mapInArrow(lambda b: _blocks(b, grid.rows * grid.columns), _PACKED))
    numbers = _kept(packed.where("part >= 0").select("block", "part", "names").groupBy("part").applyInPandas(_numbered, _NUMBERS))
    blocks = packed.where("part < 0").select("block", "part", "texts").unionByName(numbers, allowMissingColumns=True)
    opened = _kept(blocks.groupBy("block").applyInPandas(lambda b: _asked(b, grid), _ASKED).groupBy("cell").applyInPandas(_opened, _OPENED))
    counts = _kept(_summed(opened, grid))
    learnt, types = opened.agg(F.sum("learnt")).first()[0] or 0, counts.agg(F.sum("types")).first()[0] or 0
    # what no sweep changes; the last step also needs what each block asked for
    fixed = opened.drop("own", "learnt").unionByName(counts.drop("types"), allowMissingColumns=True)

    def swept(sweep: int, tables: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        return lambda cell, moving: _swept(cell, moving, sweep, grid, tables, types)

    moving, tables = opened.select("cell").limit(0), learnt
    for sweep in range(1 + BURN_IN + SAMPLES):
        seats = _kept(fixed.drop("blocks", "places").groupBy("cell").cogroup(moving.groupBy("cell")).applyInPandas(swept(sweep, tables), _SEATS))
        tables = seats.agg(F.sum("tables")).first()[0] or 0
        moving = seats.drop("names").unionByName(_kept(_summed(seats, grid)).drop("shared", "types"), allowMissingColumns=True)
    answers = fixed.groupBy("cell").cogroup(moving.groupBy("cell")).applyInPandas(
        lambda c, m: _answers(c, m, grid, tables / SAMPLES, types), "block string, cell int, chances binary, known binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(lambda b, a: _scored(b, a, grid, learnt, types), _SCORES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the model learnt from the documents not held out."""
    return score_texts(read_table(spark, folder, "documents"))
