"""Exact similarity join of documents on their word n-grams, and the groups that its links form.

A document is the set of its distinct five-word shingles. Two sets whose Jaccard
similarity reaches the threshold differ in at most H elements, a number that
follows from their sizes. Shingles are hashed into segments; H differences touch
at most H segments, so a similar pair has the same subset in all others. Each
set is therefore indexed by the subsets it has in its segments. How many
segments there are is settled per band of set sizes, by cost: few segments give
few and telling signatures, but there must be more non-empty ones than H. The
smallest sets, which may differ in a single shingle, are indexed whole together
with their one-deletion neighbourhood instead. All large sets form one band, in
which each shingle is a segment of its own. Of their signatures, those with the
smallest hashes are enough: that two similar sets have none of them in common is
less likely than that two given shingles have the same 64-bit hash.

Of its signatures each set may ignore as many as it does not need to meet every
similar set, and ignores those that most sets have. Passages that many documents
share thus drop out without loss. Sets that still meet are compared in full.

Sets that share a signature form a neighbourhood around the one among them that
meets most others; neighbourhoods with the same centre are one. A task gets the
texts of a neighbourhood, or of two parts of a large one, and returns only as many
links as it takes to connect what is linked there. Most sets are linked to the
centre, which settles them. The others are compared with all sets that they are not
yet connected to, first by bitmaps that hold the parity of their hashes per bit:
where two bitmaps differ the sets do too. Pairs that these do not rule out are
compared in full.

Shingles are told apart by 64-bit hashes and sets by 128-bit hashes.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmetrics.llm import text_arrays
from cardmetrics.llm.components import connected_components
from cardmetrics.llm.documents import stored
from cardmetrics.llm.key_filter import key_filter

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
SMALLEST_BAND = 5
#: The band of all sets of more than 95 shingles.
OPEN_BAND = 5
#: The most signatures of a set in the open band, unless dissimilar sets would count as similar.
SAMPLED = 64
#: The chance that two shingles have the same hash.
NEGLIGIBLE = 2.0 ** -64
#: Shingles that a part of a neighbourhood has on average, at most.
PART_SHINGLES = 1 << 20
#: Bits per shingle of the parity bitmaps, on average and at least.
BITMAP_BITS = 8
#: Links returned in one go.
LINKS_AT_ONCE = 10_000
#: Standard deviations between the expected number of non-empty segments and the least one needed.
MARGIN = 8.0


def differences(size: int, other: int, percent: int) -> int:
    """The most elements that two sets of these sizes can differ in and still reach the similarity."""
    return (100 - percent) * (size + other) // (100 + percent)


def _top(band: int) -> int:
    return (SMALLEST_BAND + 1) * 2 ** band - 1


def segments(band: int, percent: int) -> int:
    """The fewest segments that serve every set indexed in ``band``; 0 makes each shingle a segment of its own."""
    top = _top(band)
    sizes = np.unique(np.linspace(_top(band - 1) + 1, 100 * top // percent, 40).astype(int))
    most = np.array([differences(s, top if s > top else min(top, 100 * s // percent), percent) for s in sizes])
    count = top / 4
    while count < 4 * top:
        empty = np.exp(-sizes / count)
        spread = np.sqrt(count * empty * (1 - (1 + sizes / count) * empty))
        if (count * (1 - empty) - MARGIN * spread > most + 1).all():
            return math.ceil(count)
        count *= 1.1
    return 0


def allocation(percent: int) -> tuple[int, ...]:
    """Segments per size band."""
    return (1, *(segments(band, percent) for band in range(1, OPEN_BAND)), 0)


@functools.cache
def sampling(percent: int) -> tuple[int, int]:
    """How many signatures a set in the open band has, and how many of them it may ignore.

    A similar set has each with a chance of at least ``percent``; that it has no
    more than the ignored ones is negligible.
    """
    count, share = SAMPLED, percent / 100
    while (1 - share) ** count > NEGLIGIBLE:
        count += SAMPLED
    chances = itertools.accumulate(math.comb(count, k) * share ** k * (1 - share) ** (count - k) for k in range(count))
    return count, sum(1 for _ in itertools.takewhile(lambda x: x <= NEGLIGIBLE, chances)) - 1


class Signatures(NamedTuple):
    values: np.ndarray
    spare: int


def signatures(shingles: np.ndarray, percent: int, allocated: tuple[int, ...]) -> list[Signatures]:
    """Signatures of a set of ascending hashes in its own size band and, if it can reach there, the one below.

    ``spare`` is how many of them may be ignored.
    """
    size, found = shingles.size, []
    home = min(OPEN_BAND, max(0, math.ceil(math.log2((size + 1) / (SMALLEST_BAND + 1)))))
    for band in range(max(0, home - 1), home + 1):
        top = _top(band)
        if band < home and 100 * top < percent * size:
            continue
        largest = 100 * size // percent
        most = differences(size, top if band < home else largest if band == OPEN_BAND else min(top, largest), percent)
        if band == 0:
            whole = shingles.sum(dtype=np.uint64)
            near = whole - shingles if most else shingles[:0]
            found.append(Signatures(text_arrays.mix(np.append(near, whole)), 0))
            continue
        subsets = shingles
        parts = np.uint64(allocated[band])
        if parts:
            segment = ((shingles >> np.uint64(32)) * parts) >> np.uint64(32)
            start = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
            subsets = np.add.reduceat(shingles, start) + segment[start]
        values, spare = text_arrays.mix(subsets + np.uint64(band)), max(0, subsets.size - most - 1)
        count, ignored = sampling(percent)
        if band == OPEN_BAND and values.size > count:
            values, spare = np.partition(values, count)[:count], ignored
        found.append(Signatures(values, spare))
    return found


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    found = text_arrays.words(texts, fold_case=True)
    for start, stop in zip(found.bounds, found.bounds[1:]):
        shingles = text_arrays.ngrams(found.hashes[start:stop], size)
        shingles.sort()
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])] if shingles.size else shingles


def _set_id(shingles: np.ndarray) -> bytes | None:
    """128 bits that tell sets apart; null for the empty set."""
    if not shingles.size:
        return None
    return np.array([shingles.sum(dtype=np.uint64), (shingles * shingles).sum(dtype=np.uint64)]).tobytes()


def _owner(set_id: bytes) -> int:
    return int.from_bytes(set_id[:8], "little", signed=True)


def _per_document(make: Callable, schema: pa.Schema) -> Callable:
    """A function over Arrow batches of ``_texts``; ``make`` turns a ``doc_id``, a ``digest`` and their set into rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for whole in batches:
            for batch, text in text_arrays.slices(whole, whole.column("text")):
                keys = zip(batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist(), _sets(text, SHINGLE_WORDS))
                rows = [row for doc_id, digest, shingles in keys for row in make(doc_id, digest, shingles, seen)]
                yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind)
                                                  for k, kind in enumerate(schema.types)], schema=schema)
    return run


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (of the text), ``n_shingles``, ``set_id`` and ``owner`` of every row.

    Documents with equal sets have equal ``set_id``; ``owner`` is its first half.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("owner", pa.int64())])

    def make(doc_id, digest, shingles, seen):
        set_id = _set_id(shingles)
        yield doc_id, digest, shingles.size, set_id, set_id and _owner(set_id)

    return _texts(docs).mapInArrow(_per_document(make, schema), "doc_id long, digest long, n_shingles long, set_id binary, owner long")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("digest"))


def _first_row() -> F.Column:
    """The smallest ``doc_id``, nulls last, with a ``digest`` that it has, as a doc_id may have several texts."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"))


def _row_hash() -> F.Column:
    return F.xxhash64("doc_id", "digest")


def _same_row(a: DataFrame, b: DataFrame) -> F.Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["digest"] == b["digest"])


def _signatures(docs: DataFrame, percent: int) -> DataFrame:
    """Signatures of every set with ``owner``, the first half of its ``set_id``, and ``spare``.

    ``spare`` is twice the number that may be ignored, plus one in the lower of
    a set's two size bands. Equal sets are reduced to one in each task.
    """
    allocated = allocation(percent)
    names = ["signature", "owner", "spare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for whole in batches:
            for _, text in text_arrays.slices(whole, whole.column("text")):
                values, owners, spares, sizes = [], [], [], []
                for shingles in _sets(text, SHINGLE_WORDS):
                    set_id = _set_id(shingles)
                    if set_id is None or set_id in seen:
                        continue
                    seen.add(set_id)
                    for lower, found in enumerate(reversed(signatures(shingles, percent, allocated))):
                        values.append(found.values)
                        owners.append(_owner(set_id))
                        spares.append(2 * found.spare + lower)
                        sizes.append(found.values.size)
                if values:
                    columns = np.concatenate(values).view(np.int64), np.repeat(owners, sizes), np.repeat(spares, sizes)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    return _texts(docs).mapInArrow(run, "signature long, owner long, spare long")


#: Signatures with more owners than this count as equally common.
COMMON = 1 << 16


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose signature has several owners, from rows sorted by signature and owner, with their number.

    Only the rows of one signature are held back until they are complete or
    ``COMMON`` many, so memory does not grow with the most common signature.
    """
    def counted(rows: np.ndarray, more: bool) -> Iterator[pa.RecordBatch]:
        start = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
        sizes = np.diff(start, append=rows.shape[1])
        owners = np.minimum(sizes, COMMON)
        if more:
            owners[0] = COMMON
        kept = np.repeat(owners > 1, sizes)
        yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (*rows, np.repeat(owners, sizes))],
                                         ["signature", "owner", "spare", "owners"])

    held, more = np.empty((3, 0), np.int64), False
    for batch in batches:
        rows = np.concatenate([held, np.stack([x.to_numpy() for x in batch.columns])], axis=1)
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        if last:
            yield from counted(rows[:, :last], more)
            more = False
        held = rows[:, last:]
        if held.shape[1] > COMMON:
            yield from counted(held[:, :-1], True)
            held, more = held[:, -1:], True
    if held.size:
        yield from counted(held, more)


def _meetings(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``signature``, ``set_id`` and ``n_shingles`` of the sets that meet others there, and how many each has ``met`` in all."""
    shared = (_signatures(docs, percent).repartition("signature").sortWithinPartitions("signature", "owner", "spare")
              .mapInArrow(_shared, "signature long, owner long, spare long, owners long"))
    by_use = Window.partitionBy("owner", "spare").orderBy(F.desc("owners"), "signature")
    kept = stored(shared.withColumn("use", F.row_number().over(by_use)).where("use > shiftright(spare, 1)")
                  .select("signature", "owner").distinct(), "ngram_join")
    # Similar sets mostly meet many times over; of the signatures with the same owners one is enough.
    owned = kept.groupBy("signature").agg(F.count("*").alias("owners"), F.bit_xor("owner").alias("all"),
                                          F.bit_xor(F.xxhash64("owner")).alias("mixed"))
    telling = owned.where("owners > 1").groupBy("owners", "all", "mixed").agg(F.min("signature").alias("signature"))
    kept = stored(kept.join(telling.select("signature", "owners"), "signature"), "ngram_join")
    met = kept.groupBy("owner").agg(F.sum("owners").alias("met"))
    owners = members.select("set_id", "owner", "n_shingles").join(met, "owner").distinct()
    return stored(kept.join(owners, "owner").select("signature", "set_id", "n_shingles", "met"), "ngram_join")


def _with_texts(sets: DataFrame, docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``sets`` with the ``text`` of one document that has the set ``set_id``.

    Texts take a fraction of the room of their shingles' hashes.
    """
    ids = stored(members.join(sets.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id")
                 .agg(_first_row().alias("first")).select("set_id", "first.doc_id", "first.digest"), "ngram_join")
    row = {"id": F.coalesce("doc_id", F.lit(0)), "unnamed": F.col("doc_id").isNull()}
    texts = (_texts(docs).where(key_filter(ids.select(_row_hash()))(_row_hash())).withColumns(row)
             .groupBy(*row, "digest").agg(F.first("text").alias("text")))
    return sets.join(ids.withColumns(row), "set_id").join(texts, [*row, "digest"])


def _neighbourhoods(meetings: DataFrame, part_shingles: int) -> DataFrame:
    """``centre``, ``low``, ``high``, ``set_id`` and ``part`` of the sets to be compared with each other.

    A neighbourhood of more than ``part_shingles`` is cut into parts, and any two
    of them, ``low`` and ``high``, meet once. The centre is with all of them.
    """
    first = meetings.groupBy("signature").agg(F.max(F.struct("met", "set_id")).alias("first"))
    near = stored(meetings.join(first, "signature").select(F.col("first.set_id").alias("centre"), "set_id", "n_shingles").distinct(), "ngram_join")
    large = near.groupBy("centre").agg(F.ceil(F.sum("n_shingles") / part_shingles).alias("parts")).where("parts > 1")
    return (near.join(large, "centre", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.expr("pmod(xxhash64(set_id), parts)"))
            .withColumn("pair", F.explode(F.expr("""
                if(set_id = centre,
                   flatten(transform(sequence(0L, parts - 1), x -> transform(sequence(x, parts - 1), y -> struct(x as low, y as high)))),
                   transform(sequence(0L, parts - 1), x -> struct(least(x, part) as low, greatest(x, part) as high)))""")))
            .select("centre", "pair.low", "pair.high", "set_id", "part"))


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits per set: for each value of its hashes' lowest bits, whether an odd number of them has it."""
    length = 1 << max(6, (BITMAP_BITS * sum(x.size for x in sets) // len(sets)).bit_length())
    found = np.empty((len(sets), length // 64), np.uint64)
    for row, shingles in zip(found, sets):
        places = (shingles & np.uint64(length - 1)).astype(np.int64)
        row[:] = np.packbits((np.bincount(places, minlength=length) & 1).astype(np.uint8)).view(np.uint64)
    return found


def connecting_links(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar ``sets``, given by place, that connect all those which similar pairs connect.

    The first set is compared with all others. If there are two ``parts``, of the
    others only those of different parts are compared.
    """
    label, links = np.arange(len(sets)), []

    def compare(one: int, others: np.ndarray) -> None:
        for other in others.tolist():
            if label[one] != label[other]:
                a, b = sets[one], sets[other]
                common = np.intersect1d(a, b, assume_unique=True).size
                if 100 * common >= percent * (a.size + b.size - common):
                    links.append((one, other))
                    label[label == label[other]] = label[one]

    compare(0, np.arange(1, len(sets)))
    if len(sets) < 3 or (label == label[0]).all():
        return links
    sizes, bitmaps, one_part = np.array([x.size for x in sets]), _bitmaps(sets), (parts[1:] == parts[1]).all()
    waiting = np.arange(len(sets)) > 0
    for one in np.flatnonzero(label != np.bincount(label).argmax()).tolist():
        waiting[one] = False
        others = np.flatnonzero(waiting & (label != label[one]) & (one_part | (parts != parts[one]))
                                & (100 * np.minimum(sizes, sizes[one]) >= percent * np.maximum(sizes, sizes[one])))
        apart = np.bitwise_count(bitmaps[others] ^ bitmaps[one]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[one])
        compare(one, others[near][np.argsort(apart[near])])
    return links


def _links(docs: DataFrame, members: DataFrame, meetings: DataFrame, percent: int, part_shingles: int) -> DataFrame:
    """Links ``a`` and ``b`` between similar sets that connect all those which similar pairs connect."""
    schema, key = pa.schema([("a", pa.binary()), ("b", pa.binary())]), ["centre", "low", "high"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for whole in batches:
            for batch, text in text_arrays.slices(whole, whole.column("text")):
                yield from zip(zip(*(batch.column(x).to_pylist() for x in key)), batch.column("set_id").to_pylist(),
                               batch.column("part").to_pylist(), _sets(text, SHINGLE_WORDS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, group in itertools.groupby(rows(batches), key=lambda row: row[0]):
            _, ids, parts, sets = zip(*group)
            found += [(ids[a], ids[b]) for a, b in connecting_links(sets, np.array(parts), percent)]
            if len(found) >= LINKS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], schema=schema)

    return (_with_texts(_neighbourhoods(meetings, part_shingles), docs, members).select(*key, "set_id", "part", "text").repartition(*key)
            .sortWithinPartitions(*key, F.col("set_id") != F.col("centre")).mapInArrow(run, "a binary, b binary"))


def _grouped(docs: DataFrame, percent: int, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """The rows of ``shingle_sets`` with their ``component``, null for those without words."""
    members = stored(shingle_sets(docs), "ngram_join")
    links = stored(_links(docs, members, _meetings(docs, members, percent), percent, part_shingles), "ngram_join")
    labels = connected_components(links, "ngram_join").withColumnRenamed("node", "set_id")
    return members.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def similar_groups(docs: DataFrame, percent: int = THRESHOLD_PERCENT, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between similar documents. Letters A-Z count as a-z. A document of fewer than
    five words has its whole sequence as its only shingle; one without words, or
    with a null text, has none and stands alone. Repeated rows are linked like
    other equal texts. A null ``doc_id`` never names a group unless all its
    members have none. ``part_shingles`` is how much a task compares at once.
    """
    grouped = _grouped(docs, percent, part_shingles)
    names = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(names, "component", "left")
            .select("doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row of each group of similar documents, unchanged: one with the smallest ``doc_id``, nulls last.

    Rows are told apart by ``doc_id`` and text, so a repeated or null ``doc_id``
    neither saves a copy nor takes another text along. Rows without words all stay.
    """
    rows = stored(_grouped(docs, percent).where("component is not null").groupBy("component", "doc_id", "digest")
                  .agg(F.count("*").alias("uses")), "ngram_join")
    first = rows.groupBy("component").agg(_first_row().alias("first"))
    chosen = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    # Only rows that go or are repeated are listed; most rows are neither and need no join.
    listed = stored(rows.join(first, "component").withColumn("chosen", chosen).where("not chosen or uses > 1")
                    .select("doc_id", "digest", "chosen"), "ngram_join")
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"))
    packed = packed.withColumn("maybe", key_filter(listed.select(_row_hash()))(_row_hash()))
    others, maybe = packed.where("not maybe"), packed.where("maybe")
    single = maybe.join(listed, _same_row(maybe, listed), "left_anti")
    repeated = stored(listed.where("chosen"), "ngram_join")
    once = maybe.join(repeated, _same_row(maybe, repeated), "left_semi").groupBy("doc_id", "digest").agg(F.first("row").alias("row"))
    return others.select("row.*").union(single.select("row.*")).union(once.select("row.*"))
