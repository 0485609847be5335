"""A hierarchical Pitman-Yor language model over a corpus.

The two words before a word are its context. Each context is a restaurant whose
customers are the words that followed it and whose tables are customers of the
restaurant of the last word alone. Its tables in turn are customers of one that
all words share, which falls back on a uniform distribution. Restaurants and
their totals are rows of distributed tables, as many as the corpus has contexts.

Seating is sampled by Gibbs. With one gamma variable for each restaurant, the
numbers of tables of different words are independent given the parent, so all
entries of a level are drawn in parallel and meet only in their totals.
Probabilities come from table counts averaged over the draws of the last pass.

Documents are read once. A block of them keeps its own numbering of word
triples, asks the model once for each triple, and sums over its tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recondeck.llm.common import saved
from recondeck.session import work_dir

#: Discount and strength of the contexts' restaurants and of the one all words share.
DISCOUNT, STRENGTH, PARENT_DISCOUNT, PARENT_STRENGTH = 0.85, 20.0, 0.6, 1.0
#: What names a restaurant at each level.
LEVELS = (("older", "before"), ("before",), ())
#: Passes over all levels, and draws of each entry in a pass.
PASSES, SWEEPS = 2, 4
#: Tokens in a block. Counts up to EXACT are seated from exact weights.
BLOCK, EXACT = 1_500_000, 24
END = b""


class Numbering(dict):
    """Numbers new words as they are looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) runs without ASCII white space, then one end."""
    return [*text.lower().split(), END]


def _blocks(docs: DataFrame, path: str) -> None:
    """Write a table to `path` with two kinds of rows: one for each block, with its
    documents and their triples' numbers one after the other, and one for each of a
    block's triples, with its words' hashes and its training count."""
    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
                        ("sizes", pa.list_(pa.int64())), ("triples", pa.binary()), ("number", pa.int32()),
                        ("older", pa.int64()), ("before", pa.int64()), ("word", pa.int64()), ("count", pa.int64())])

    def rows(block: int, **columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        columns["block"] = np.full(n, block)
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                           for f in schema], schema=schema)

    def close(block: int, code: dict[bytes, int], ids: list, held: list, texts: list) -> Iterator[pa.RecordBatch]:
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in code], "uint64").view("int64")
        end, words = code[END], np.int64(len(code))
        now = np.concatenate(texts).astype("int64")
        sizes = np.array([len(t) for t in texts])
        code.clear()  # sorting the triples needs the room
        texts.clear()
        # Every document closes with an end, so the word before its first one is an end too.
        before = np.r_[end, now[:-1]]
        older = np.r_[end, before[:-1]]
        older[np.r_[0, np.cumsum(sizes)[:-1]]] = end
        pairs, pair = np.unique(before * words + older, return_inverse=True)
        triples, number = np.unique(pair * words + now, return_inverse=True)
        training = np.repeat(~np.array(held), sizes)
        counts = np.bincount(number[training], minlength=len(triples))
        planes = number.astype("<i4").view("u1").reshape(-1, 4).T  # all lowest bytes first: they compress better apart
        yield rows(block, doc_ids=[ids], held=[held], sizes=[sizes], triples=[pa.compress(planes.tobytes(), "zstd", asbytes=True)])
        for at in range(0, len(triples), 100_000):
            some = triples[at:at + 100_000]
            context = pairs[some // words]
            yield rows(block, number=np.arange(at, at + len(some)), older=hashes[context % words],
                       before=hashes[context // words], word=hashes[some % words], count=counts[at:at + len(some)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 20, 0
        code = Numbering()
        ids, held, texts = [], [], []
        for batch in batches:
            for i, h, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "held", "text"))):
                words = tokens(text)
                texts.append(np.fromiter(map(code.__getitem__, words), "int32", len(words)))
                ids.append(i)
                held.append(h)
                size += len(words)
                if size >= BLOCK:
                    yield from close(block, code, ids, held, texts)
                    block, size, code, ids, held, texts = block + 1, 0, Numbering(), [], [], []
        if ids:
            yield from close(block, code, ids, held, texts)

    docs.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


BLOCK_SCHEMA = ("block long, doc_ids array<long>, held array<boolean>, sizes array<long>, triples binary, number int, "
                "older long, before long, word long, count long")


def stirling(size: int, discount: float) -> np.ndarray:
    """[c, t]: the summed weights of seating c customers at t tables."""
    s = np.zeros((size + 1, size + 1))
    s[1, 1] = 1
    for c in range(1, size):
        s[c + 1, 1:] = s[c, :-1] + (c - discount * np.arange(1, size + 1)) * s[c, 1:]
    return s


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables for each count of customers, where each new table has that
    weight. Up to EXACT customers the draw is exact. For more, the largest table
    stands apart and the others are Poisson with the mean that solves for the
    number of customers."""
    out = np.minimum(customers, 1).astype("float64")
    table = stirling(EXACT, discount)
    some = np.flatnonzero((customers > 1) & (customers <= EXACT))
    for c in range(2, EXACT + 1):
        at = some[customers[some] == c]
        if len(at):
            t = np.arange(1, c + 1)
            log = np.log(table[c, 1:c + 1]) + np.log(weight[at])[:, None] * t
            p = np.exp(log - log.max(1, keepdims=True)).cumsum(1)
            out[at] = 1 + (p < rng.random(len(at))[:, None] * p[:, -1:]).sum(1)
    at = np.flatnonzero(customers > EXACT)
    if len(at):
        n, x = customers[at].astype("float64"), weight[at]
        low, high = np.full(len(at), -200.0), np.zeros(len(at))
        for _ in range(40):  # x (1 - y) y^(discount - 1) = n
            mid = (low + high) / 2
            over = np.log(x) + np.log(-np.expm1(mid)) + (discount - 1) * mid > np.log(n)
            low, high = np.where(over, mid, low), np.where(over, high, mid)
        out[at] = np.minimum(n, 1 + rng.poisson(x * -np.expm1(discount * low) / discount))
    return out


def settings(context: tuple[str, ...]) -> tuple[float, float]:
    """Discount and strength of a level's restaurants."""
    return (DISCOUNT, STRENGTH) if context else (PARENT_DISCOUNT, PARENT_STRENGTH)


def with_totals(rows: DataFrame, entries: DataFrame, context: tuple[str, ...]) -> DataFrame:
    """`rows` with all customers and tables of their restaurants in `entries`."""
    totals = entries.groupBy(*context).agg(F.sum("customers").alias("all_customers"), F.sum("mean").alias("all_tables"))
    return rows.join(totals, list(context)) if context else rows.crossJoin(F.broadcast(totals))


def with_parent(rows: DataFrame, parent: DataFrame | None, context: tuple[str, ...], uniform: float) -> DataFrame:
    """`rows` with the probability `p` of their words one level up, and how often
    training has each word (`known`)."""
    if parent is None:
        return rows.withColumns({"p": F.lit(uniform), "known": F.col("count")})
    return rows.join(parent, [*context[1:], "word"])


def probabilities(levels: list[DataFrame], uniform: float) -> list[DataFrame | None]:
    """For each level its entries' probabilities `p`, and None for the uniform one."""
    found: list[DataFrame | None] = [None]
    for context, entries in reversed(list(zip(LEVELS[-len(levels):], levels))):
        discount, strength = settings(context)
        rows = with_totals(with_parent(entries, found[0], context, uniform), entries, context)
        p = (F.col("customers") - discount * F.col("mean") + (strength + discount * F.col("all_tables")) * F.col("p")) / (
            strength + F.col("all_customers"))
        found.insert(0, rows.select(*context, "word", "known", p.alias("p")))
    return found


def gamma(context: tuple[str, ...], shape: Column, seed: int) -> Column:
    """A gamma variable that all entries of a restaurant share, by Wilson and
    Hilferty's cube of a normal one; shapes here are over 20, or the corpus is tiny."""
    a, b = ((F.pmod(F.xxhash64(*context, F.lit(2 * seed + i)), F.lit(1 << 52)) + 0.5) / float(1 << 52) for i in (0, 1))
    normal = F.sqrt(-2 * F.log(a)) * F.cos(2 * np.pi * b)
    return shape * F.pow(F.greatest(1 - 1 / (9 * shape) + normal / (3 * F.sqrt(shape)), F.lit(0.01)), 3)


def seat(entries: DataFrame, old: DataFrame, parent: DataFrame | None, context: tuple[str, ...], uniform: float,
         seed: int) -> DataFrame:
    """`entries` with the `tables` of one draw and their `mean` over all draws, given
    the level's `old` seating and the parent's probabilities. Words with one
    customer have one table, so only the others are drawn."""
    discount, strength = settings(context)
    columns = [*context, "word", "count", "customers"]
    many = with_totals(with_parent(entries.where("customers > 1"), parent, context, uniform), old, context)
    weight = discount * gamma(context, strength / discount + F.col("all_tables"), seed) * F.col("p")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rng = np.random.default_rng([seed, *(int(batch[c][0].as_py()) % (1 << 63) for c in (*context, "word"))])
            n, x = batch["customers"].to_numpy(), batch["weight"].to_numpy()
            draws = [draw_tables(n, x, discount, rng) for _ in range(SWEEPS)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(draws[-1].astype("int64")),
                                              pa.array(np.mean(draws, 0))], names=[*columns, "tables", "mean"])

    drawn = many.select(*columns, weight.alias("weight")).mapInArrow(
        run, ", ".join(f"{c} long" for c in [*columns, "tables"]) + ", mean double")
    return one_table(entries.where("customers < 2")).select(drawn.columns).union(saved(drawn, "lm-seated"))


def one_table(entries: DataFrame) -> DataFrame:
    """Every word that has customers at one table."""
    tables = F.least("customers", F.lit(1))
    return entries.withColumns({"tables": tables, "mean": tables.cast("double")})


def customers_above(entries: DataFrame, context: tuple[str, ...]) -> DataFrame:
    """The entries one level up: each table is a customer there."""
    return saved(entries.groupBy(*context[1:], "word").agg(
        F.sum("count").alias("count"), F.sum("tables").alias("customers")), "lm-level")


def train(triples: DataFrame) -> tuple[list[DataFrame], float]:
    """The seated entries of each level, and the uniform probability of a word.

    `triples` has a row for each triple and its training `count`, which is 0 for
    those that only occur elsewhere; so every level has all entries to be asked for."""
    counted = triples.withColumn("customers", F.col("count"))
    levels = [one_table(counted)]
    for context in LEVELS[:-1]:
        levels.append(one_table(customers_above(levels[-1], context)))
    uniform = 1 / (levels[-1].where("count > 0").count() + 1)
    for seed in range(PASSES):
        parents = probabilities(levels[1:], uniform)
        entries = counted
        for i, context in enumerate(LEVELS):
            levels[i] = seat(entries, levels[i], parents[i], context, uniform, seed)
            if context:
                entries = customers_above(levels[i], context)
    return levels, uniform


def score_documents(docs: DataFrame, held: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score for each
    row of `docs`, after learning from the rows for which `held` is false.

    `score` is the model's log10 probability of the whole text and its end;
    `base_score` that of single tokens with half a count added to each. Words that
    training lacks count as one unknown word in both. A null text is empty, with
    its end as the only token. Words are told apart by 64-bit hashes."""
    path = work_dir(docs.sparkSession, "lm-blocks")
    _blocks(docs.select("doc_id", held.alias("held"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")), path)
    stored = lambda: docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path)
    asked = stored().where("word is not null").select("block", "number", "older", "before", "word", "count")
    triples = saved(asked.groupBy("older", "before", "word").agg(F.sum("count").alias("count")), "lm-triples")
    levels, uniform = train(triples)
    count, distinct = levels[-1].agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["number"].to_numpy())
        known, logs = (answers[c].to_numpy()[order].astype("float64") for c in ("known", "log"))
        base = np.log10((known + 0.5) / (count + 0.5 * (distinct + 1)))
        ids, held_out, sizes = (texts[c].combine_chunks().flatten() for c in ("doc_ids", "held", "sizes"))
        starts = np.r_[0, np.cumsum(sizes.to_numpy())]
        planes = np.frombuffer(pa.decompress(texts["triples"][0].as_buffer(), int(starts[-1]) * 4, "zstd"), "u1")
        at = np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4")[:, 0]
        total = lambda v: pa.array(np.add.reduceat(v[at], starts[:-1]))
        return pa.Table.from_arrays([ids, held_out, sizes, total((known > 0).astype("int64")), pa.array(
            np.full(len(ids), int(count))), total(base), total(logs)], names=NAMES)

    answers = asked.drop("count").join(probabilities(levels, uniform)[0], ["older", "before", "word"]).select(
        "block", "number", "known", F.log10("p").cast("float").alias("log"))
    texts = stored().where("triples is not null").select("block", "doc_ids", "held", "sizes", "triples")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCHEMA)


SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")
NAMES = [x.split()[0] for x in SCHEMA.split(", ")]
