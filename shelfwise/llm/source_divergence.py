"""How far the vocabulary of each source lies from other sources and from its language.

Terms are counted on packed bytes. A term of up to 8 bytes is one 64-bit number, one of up
to 16 is two; these are radix-sorted, and equal neighbours counted. Longer terms lie in
buckets of doubling width and are sorted as bytes. Each task adds up its own documents, so
a frequent term costs one row for every task and source. Rows then meet by term, where its
sources are few, however large they are. All shares are whole numbers of billionths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfwise.llm.storage import Workspace, ready
from shelfwise.llm.words import text_bytes
from shelfwise.sources.tables import read_table

LEAST_DOCUMENTS = 3
MOST_TERMS = 200
#: Bytes of text sorted at once, and counts a task holds before it passes them on.
SLICE = 1 << 21
HELD = 1 << 20
ROWS = 1 << 16
CELLS = 1 << 20
_IN_TERM = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: Language and source of a group as one number; the language is in the upper half.
GROUP_BITS = 32


def _sorted_by_digits(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Radix sort: reorder ``order`` by ``values``, stable, 16 bits at a time from the lowest."""
    for shift in range(0, 64, 16):
        digit = (values >> np.uint64(shift)).astype(np.uint16)
        if len(digit) and (digit != digit[0]).any():
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def add_up(groups: np.ndarray, terms: np.ndarray, counts: np.ndarray, docs: np.ndarray,
           rows: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Sum ``counts`` and ``docs`` of equal terms in a group. ``terms`` holds one or two numbers a
    term, or byte strings. With ``rows`` (ascending), each row's term counts once in ``docs``."""
    if not len(groups):
        return groups, terms, counts, docs
    order = np.arange(len(groups))
    if terms.dtype.kind == "S":
        order = np.argsort(terms[:, 0], kind="stable")
    else:
        for column in terms.T[::-1]:
            order = _sorted_by_digits(column, order)
    order = _sorted_by_digits(groups, order)
    groups, terms = groups[order], terms[order]
    new = np.append(True, (groups[1:] != groups[:-1]) | (terms[1:] != terms[:-1]).any(1))
    if rows is None:
        docs = docs[order]
    else:
        docs = (new | np.append(True, rows[order][1:] != rows[order][:-1])).astype(np.int64)
    at = np.flatnonzero(new)
    return groups[at], terms[at], np.add.reduceat(counts[order], at), np.add.reduceat(docs, at)


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(width, which terms, their packed form) for each width that occurs."""
    width = 8
    while len(starts):
        chosen = np.flatnonzero((lengths <= width) & ((lengths > width // 2) | (width == 8)))
        for part in np.array_split(chosen, len(chosen) * width // (8 * SLICE) + 1):
            if len(part):
                padded = np.append(data, np.zeros(width, np.uint8))
                cut = np.lib.stride_tricks.sliding_window_view(padded, width)[starts[part]]
                cut[np.arange(width) >= lengths[part, None]] = 0
                yield width, part, cut.view(">u8").astype(np.uint64) if width <= 16 else cut.view(f"S{width}")
        if width >= lengths.max():
            break
        width *= 2


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> dict[int, list[tuple[np.ndarray, ...]]]:
    """Count the terms of texts, given as bytes and row offsets, by group: tables as of ``add_up`` by width."""
    found: dict[int, list[tuple[np.ndarray, ...]]] = {}
    first = 0
    while first < len(groups):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        last = min(last, len(groups))
        at, end, pieces = int(offsets[first]), int(offsets[last]), {}
        while at < end:
            stop = min(at + SLICE, end)
            while stop < end and _IN_TERM[data[stop]]:
                # Only a text longer than a slice is cut, between terms.
                inside = _IN_TERM[data[stop:stop + SLICE]]
                stop += len(inside) if inside.all() else int(np.argmin(inside))
            part = _LOWER[data[at:stop]]
            inside = np.zeros(len(part) + 2, bool)
            inside[1:-1] = _IN_TERM[part]
            edge = inside[1:] != inside[:-1]
            breaks = offsets[first + 1:last] - at
            breaks = breaks[(breaks > 0) & (breaks < len(part))]
            begins, ends = edge & inside[1:], edge & inside[:-1]
            begins[breaks], ends[breaks] = inside[breaks + 1], inside[breaks]
            starts, lengths = np.flatnonzero(begins), np.flatnonzero(ends) - np.flatnonzero(begins)
            rows = np.searchsorted(offsets[first:last + 1], starts + at, "right") - 1 + first
            for width, chosen, terms in _packed(part, starts, lengths):
                ones = np.ones(len(chosen), np.int64)
                pieces.setdefault(width, []).append(add_up(groups[rows[chosen]], terms, ones, ones, rows[chosen]))
            at = stop
        for width, tables in pieces.items():
            if last - first == 1 and len(tables) > 1:
                groups_, terms, counts, docs = add_up(*map(np.concatenate, zip(*tables, strict=True)))
                tables = [(groups_, terms, counts, np.minimum(docs, 1))]
            found.setdefault(width, []).extend(tables)
        first = last
    return found


def _count_task(batches: Iterator[pa.RecordBatch], codes) -> Iterator[pa.RecordBatch]:
    held, size = {}, 0

    def passed_on():
        for width, tables in held.items():
            groups, terms, counts, docs = add_up(*map(np.concatenate, zip(*tables, strict=True)))
            for k in range(0, len(groups), ROWS):
                part = slice(k, k + ROWS)
                short = terms[part].view(np.int64) if width <= 16 else np.zeros((len(terms[part]), 1), np.int64)
                long = pa.nulls(len(short), pa.binary()) if width <= 16 else pa.array(terms[part, 0].tolist(), pa.binary())
                second = short[:, 1] if short.shape[1] > 1 else np.zeros(len(short), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ascontiguousarray(x)) for x in (groups[part].view(np.int64), short[:, 0], second)]
                    + [long, pa.array(counts[part]), pa.array(docs[part])], ["group", "first", "second", "long", "n", "docs"])

    for batch in batches:
        pairs = zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)
        groups = np.array([codes.value[pair] for pair in pairs], np.uint64)
        for width, tables in count_terms(*text_bytes(batch["text"]), groups).items():
            held.setdefault(width, []).extend(tables)
            size += sum(len(t[0]) for t in tables)
        if size > HELD:
            yield from passed_on()
            held, size = {}, 0
    yield from passed_on()


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(10 ** 9 * (counts + 1) / total)``, by long division, so that nothing overflows."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + step
    return whole + 1


def _tables(batches: Iterator[pa.RecordBatch], groups) -> Iterator[tuple]:
    """(language, terms, their counts by source, shares by source, shares in the language)"""
    for batch in batches:
        langs = batch["lang"].to_numpy()
        for lang in np.unique(langs).tolist():
            _, sources, totals, size = groups.value[lang]
            chosen = np.flatnonzero(langs == lang)
            for part in np.array_split(chosen, len(chosen) * len(sources) // CELLS + 1):
                rows = batch.take(pa.array(part))
                lists = rows["sources"]
                counts = np.zeros((len(rows), len(sources)), np.int64)
                at = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
                counts[at, lists.flatten().to_numpy()] = rows["counts"].flatten().to_numpy()
                yield lang, rows["term"], counts, shares(counts, totals + size), shares(counts.sum(1), int(totals.sum()) + size)


def _pair_task(batches: Iterator[pa.RecordBatch], groups) -> Iterator[pa.RecordBatch]:
    """Sums over this task's terms for every two sources of a language."""
    sums = {}
    for lang, _, _, share, _ in _tables(batches, groups):
        total = sums.setdefault(lang, np.zeros((share.shape[1],) * 2, np.int64))
        for other in range(share.shape[1]):
            gap = share - share[:, other, None]
            total[:, other] += (gap * gap // share[:, other, None]).sum(0)
    for lang, total in sums.items():
        name, sources, _, _ = groups.value[lang]
        one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
        names = pa.array(sources, pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(one), pa.string()), names.take(pa.array(one)), names.take(pa.array(other)), pa.array(total[one, other])],
            ["lang", "source", "item", "value"])


def _term_task(batches: Iterator[pa.RecordBatch], groups) -> Iterator[pa.RecordBatch]:
    """The terms that a source has more often than its language."""
    for lang, terms, counts, share, usual in _tables(batches, groups):
        name, sources, _, _ = groups.value[lang]
        row, source = np.nonzero((counts > 0) & (share > usual[:, None]))
        gap = share[row, source] - usual[row]
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(row), pa.string()), pa.array(sources, pa.string()).take(pa.array(source)),
             terms.take(pa.array(row)), pa.array(gap * gap // usual[row])], ["lang", "source", "item", "value"])


def _kept_terms(docs: DataFrame, groups: list[tuple[str, list[str]]]) -> DataFrame:
    """(lang, term, sources, counts) of the terms in LEAST_DOCUMENTS documents of a language or more."""
    codes = {(lang, source): k << GROUP_BITS | n for k, (lang, sources) in enumerate(groups) for n, source in enumerate(sources)}
    counted = docs.mapInArrow(partial(_count_task, codes=docs.sparkSession.sparkContext.broadcast(codes)),
                              "group long, first long, second long, long binary, n long, docs long")
    term = ["first", "second", "long"]
    # Both groupings use the one shuffle by term.
    by_source = counted.repartition(*term).groupBy(*term, "group").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    numbers = F.concat(F.hex("first"), F.when(F.col("second") != 0, F.hex("second")).otherwise(""))
    text = F.coalesce("long", F.unhex(F.regexp_replace(numbers, "(00)+$", ""))).cast("string")
    source = F.struct(F.col("group").bitwiseAND((1 << GROUP_BITS) - 1).cast("int").alias("source"), "n")
    return (by_source.groupBy(*term, F.shiftright("group", GROUP_BITS).cast("int").alias("lang"))
            .agg(F.sum("docs").alias("docs"), F.collect_list(source).alias("found")).where(F.col("docs") >= LEAST_DOCUMENTS)
            .select("lang", text.alias("term"), F.col("found.source").alias("sources"), F.col("found.n").alias("counts")))


def divergence(docs: DataFrame, work: Workspace) -> DataFrame:
    """Compare the sources of each language by the shares of their terms.

    ``docs`` needs text, lang and source; null counts as empty. Terms are runs of letters
    and non-ASCII characters, A-Z lower-cased. Returns lang, source, part, item, value and
    rank: in part ``pair`` every other source of the language with the sum of
    ``(p - q) ** 2 / q`` over all terms, p and q being the shares of a term in the two; in
    part ``term`` the MOST_TERMS terms that stand out most from the language as a whole.
    Without documents there are no rows; a source without terms is compared all the same.
    ``work`` holds the counts between the steps.

    The driver and every task hold the list of sources, and a task one number for every two
    sources of a language. The result has a row for each such pair, so it always outweighs them.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    names: dict[str, list[str]] = {}
    for row in sorted(docs.select("lang", "source").distinct().collect()):
        names.setdefault(row.lang, []).append(row.source)
    groups = list(names.items())
    kept = work.save(_kept_terms(docs, groups), "terms")
    sizes = {r.lang: r.terms for r in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    totals = [np.zeros(len(sources), np.int64) for _, sources in groups]
    for r in (kept.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", "sources")
              .agg(F.sum("counts").alias("n")).collect()):
        totals[r.lang][r.sources] = r.n
    shared = spark.sparkContext.broadcast([(*g, totals[k], sizes.get(k, 0)) for k, g in enumerate(groups)])
    schema = "lang string, source string, item string, value long"
    known = spark.createDataFrame([(lang, source) for lang, sources in groups for source in sources], "lang string, source string")
    every_pair = (known.join(known.withColumnRenamed("source", "item"), "lang").where("source <> item")
                  .select("lang", "source", "item", F.lit(0).cast("long").alias("value")))
    pairs = (kept.mapInArrow(partial(_pair_task, groups=shared), schema).unionByName(every_pair)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = kept.mapInArrow(partial(_term_task, groups=shared), schema).withColumn("rank", rank).where(F.col("rank") <= MOST_TERMS)
    return (pairs.withColumn("rank", rank).withColumn("part", F.lit("pair"))
            .unionByName(terms.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank"))


def source_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divergence of all sources of ``documents``."""
    ready(spark)
    with Workspace(spark, "source-divergence") as work:
        return work.save(divergence(read_table(spark, source_dir, "documents"), work), "result", keep=True)
