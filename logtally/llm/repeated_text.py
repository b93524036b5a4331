"""Remove every byte that lies in a string of 200 bytes found more than once in a collection.

Two suffixes that share their first 200 bytes are neighbours in the collection's suffix
order, so sorting suffixes finds all repeats. To sort only suffixes that can have an equal:

* Each 200-byte string has an anchor, its 32-byte part with the least hash. Equal strings
  have equal anchors, so strings whose anchor occurs once are unique. The strings around
  one anchor position form a fragment of at most 368 bytes.
* Equal fragments are counted, not compared. The different fragments of one anchor are
  sorted deep and shallow: by their first bytes first, and then, where those are equal, by
  a blind trie that looks only at the positions where the strings branch.
* An anchor with very many different fragments (text around a passage that countless
  documents quote) would be too large a group. Its strings are judged by hash in blocks of
  neighbours: all at once where the whole stretch occurs again or where their common part
  does not, and in smaller blocks elsewhere, down to single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logtally.llm.tables import stored
from logtally.llm.word_hashes import RollingHash, mix, slices, text_bytes

LENGTH, ANCHOR = 200, 32
SPAN = LENGTH - ANCHOR + 1
SHALLOW = 2
CROWDED = 1000
BLOCKS = (64, 8, 1)
PART = 1 << 23
PLACE = np.uint64((1 << 24) - 1)
FRAGMENT = "anchor bigint, digest bigint, doc_id bigint, version int, start bigint, n int, lead int"
BLOCK = ("anchor bigint, digest bigint, copies bigint, lead int, body binary, first int, last int, "
         "core bigint, hull bigint")


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:size], ahead[width - 1:width - 1 + size])


def fragments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, digest, row, first byte, number of strings and bytes before the anchor of every fragment."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, *[np.int64] * 4))
    rolling = RollingHash(data)
    begin = np.arange(len(data) - ANCHOR + 1)
    hashes = rolling(begin, begin + ANCHOR)
    places = (sliding_least(hashes & ~PLACE | begin.astype(np.uint64), SPAN) & PLACE).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(len(places)), "right") - 1
    whole = np.arange(len(places)) + LENGTH <= offsets[row + 1]
    fresh = np.concatenate([[True], (places[1:] != places[:-1]) | (row[1:] != row[:-1])])
    start = np.flatnonzero(fresh & whole)
    stop = np.minimum(np.append(np.flatnonzero(fresh), len(places))[np.cumsum(fresh)[start]],
                      offsets[row[start] + 1] - LENGTH + 1)
    anchor = places[start]
    shape = ((anchor - start) << 8 | (stop - start)).astype(np.uint64)
    return (hashes[anchor], mix(rolling(start, stop + LENGTH - 1) + shape), row[start], start - offsets[row[start]],
            stop - start, anchor - start)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column(2))
        for at in range(0, max(1, len(data)), PART):
            part = data[at:at + PART + LENGTH - 1]
            anchor, digest, row, start, n, lead = fragments(part, np.clip(offsets - at, 0, len(part)))
            yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)),
                                   batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                                   pa.array(start + (at if batch.num_rows == 1 else 0)), pa.array(n, pa.int32()),
                                   pa.array(lead, pa.int32())],
                                  names=[c.split()[0] for c in FRAGMENT.split(", ")])


def _read_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy wanted fragments out of their documents."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column(0))
        wanted = batch.column(1)
        row = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
        anchor, digest, copies, start, n, lead, crowded = wanted.flatten().flatten()
        start = start.to_numpy() + offsets[row]
        bodies = [data[a:b].tobytes() for a, b in zip(start, start + n.to_numpy() + LENGTH - 1)]
        yield pa.record_batch([anchor, digest, copies, n, lead, crowded, pa.array(bodies, pa.binary())],
                              names=["anchor", "digest", "copies", "n", "lead", "crowded", "body"])


def _blocks(width: int):
    """Cut the strings ``first`` to ``last`` of fragments into blocks of ``width``, counted from the anchor.

    ``core`` is a hash of the bytes that all strings of the block have in common, ``hull``
    one of all bytes they cover.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, first, last = (batch[c].to_numpy().astype(np.int64) for c in ("lead", "first", "last"))
            data, offsets = text_bytes_of(pa.chunked_array([batch["body"]]))
            low, high = (first - lead + SPAN - 1) // width, (last - lead + SPAN - 2) // width
            count = high - low + 1
            owner = np.repeat(np.arange(len(count)), count)
            block = low[owner] + np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
            begin = block * width - SPAN + 1 + lead[owner]
            first, last = np.maximum(begin, first[owner]), np.minimum(begin + width, last[owner])
            rolling, at = RollingHash(data), offsets[owner]
            core = mix(rolling(at + begin + width - 1, at + begin + LENGTH) + block.astype(np.uint64))
            shape = (block << 16 | (first - begin) << 8 | (last - begin)).astype(np.uint64)
            hull = mix(rolling(at + first, at + last + LENGTH - 1) + shape)
            kept = [batch[c].take(pa.array(owner)) for c in ("anchor", "digest", "copies", "lead", "body")]
            yield pa.record_batch([*kept, pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                                   pa.array(core.view(np.int64)), pa.array(hull.view(np.int64))],
                                  names=[c.split()[0] for c in BLOCK.split(", ")])
    return run


def _crowded_repeats(left: DataFrame) -> DataFrame:
    """Which strings of crowded fragments occur more than once: (anchor, digest, first, last)."""
    found = []
    for width in BLOCKS:
        blocks = stored(left.mapInArrow(_blocks(width), BLOCK), "blocks")
        cores = blocks.groupBy("anchor", "core").agg(F.sum("copies").alias("uses")).where("uses > 1").drop("uses")
        hulls = (blocks.groupBy("anchor", "hull").agg(F.sum("copies").alias("uses"), F.min("digest").alias("witness"))
                 .where("uses > 1").drop("uses"))
        judged = blocks.join(cores, ["anchor", "core"]).join(hulls, ["anchor", "hull"], "left")
        found.append(judged.where("witness is not null").select("anchor", "digest", "first", "last"))
        # One fragment of each repeated stretch stays, as others may share only a part of it.
        left = judged.where("witness is null or witness = digest").select(left.columns)
    return reduce(DataFrame.union, found)


def deep_shallow_groups(strings: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort equally long strings within their groups: (order, number of the run of equals), in order.

    ``strings`` holds one string per row as big-endian 8-byte words. The first words are
    sorted at once. Groups still together then repeat: skip to the first word in which any
    member differs from the first one, and sort the group by that word alone.
    """
    order = np.lexsort((*[strings[:, i] for i in reversed(range(SHALLOW))], group))
    keys = np.column_stack([group[order].astype(np.uint64), *[strings[order, i] for i in range(SHALLOW)]])
    run = np.cumsum(np.concatenate([[0], (keys[1:] != keys[:-1]).any(axis=1)]))
    live = np.arange(len(order))
    while len(live):
        sizes = np.bincount(run[live], minlength=run[-1] + 1)
        live = live[sizes[run[live]] > 1]
        if not len(live):
            break
        firsts = np.concatenate([[True], run[live][1:] != run[live][:-1]])
        member = np.cumsum(firsts) - 1
        differs = strings[order[live]] != strings[order[live[firsts][member]]]
        branch = np.where(differs.any(axis=1), differs.argmax(axis=1), strings.shape[1])
        branch = np.minimum.reduceat(branch, np.flatnonzero(firsts))[member]
        open_ = branch < strings.shape[1]
        live, member, branch = live[open_], member[open_], branch[open_]
        word = strings[order[live], branch]
        within = np.lexsort((word, member))
        order[live] = order[live][within]
        word = word[within]
        split = np.zeros(len(order), np.int64)
        split[live[1:]] = (member[1:] == member[:-1]) & (word[1:] != word[:-1])
        run = run + np.cumsum(split)
    return order, run


def _sort_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which strings of each fragment occur more than once; fragments arrive ordered by anchor."""
    held: list[pa.RecordBatch] = []

    def sort(table: pa.Table) -> pa.RecordBatch:
        anchor, copies, n = (table[c].to_numpy() for c in ("anchor", "copies", "n"))
        group = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))
        alone = np.bincount(group)[group] == 1
        data, offsets = text_bytes_of(table["body"])
        runs = np.zeros(int(n.sum()), bool)
        at = np.cumsum(n) - n
        owner = np.repeat(np.arange(len(n)), n)
        shift = np.arange(len(owner)) - at[owner]
        runs[alone[owner]] = (copies > 1)[owner][alone[owner]]
        mixed = np.flatnonzero(~alone[owner])
        edges = np.flatnonzero(np.diff(group[owner[mixed]], prepend=-1)) if len(mixed) else mixed
        for part in np.split(mixed, edges[np.flatnonzero(np.diff(edges // 100_000, prepend=0))]):
            if len(part):
                views = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
                strings = views[offsets[owner[part]] + shift[part]].view(">u8").astype(np.uint64)
                order, run = deep_shallow_groups(strings, group[owner[part]])
                runs[part[order]] = np.bincount(run, copies[owner[part[order]]])[run] > 1
        change = np.flatnonzero(np.diff(np.concatenate([[0], runs]).astype(np.int8)) == 1)
        cut = at[n > 0]
        change = np.union1d(change, cut[runs[cut]])
        stops = np.union1d(np.flatnonzero(~np.append(runs, False)), cut)
        ends = np.append(stops, len(runs))[np.searchsorted(stops, change, "right")]
        whose = owner[change]
        return pa.record_batch([table["anchor"].combine_chunks().take(pa.array(whose)),
                                table["digest"].combine_chunks().take(pa.array(whose)),
                                pa.array((change - at[whose]).astype(np.int32)), pa.array((ends - at[whose]).astype(np.int32))],
                               names=["anchor", "digest", "first", "last"])

    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        if table.nbytes > 1 << 24:
            anchor = table["anchor"].to_numpy()
            stop = int(np.searchsorted(anchor, anchor[-1]))
            if stop:
                yield sort(table.slice(0, stop).combine_chunks())
                held = table.slice(stop).to_batches()
    if held and (table := pa.Table.from_batches(held)).num_rows:
        yield sort(table.combine_chunks())


def text_bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    bodies = column.combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset:bodies.offset + len(bodies) + 1]
    return np.frombuffer(bodies.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column(1))
        kept, removed, spans, digests = [], [], [], []
        for i, found in enumerate(batch.column(2).to_pylist()):
            body = data[offsets[i]:offsets[i + 1]]
            if found:
                marks = np.zeros(len(body) + 1, np.int32)
                found = np.array([(f["first"], f["last"] + LENGTH - 1) for f in found])
                np.add.at(marks, found[:, 0], 1)
                np.add.at(marks, found[:, 1], -1)
                covered = np.cumsum(marks)[:-1] > 0
                spans.append(int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum()))
                removed.append(int(covered.sum()))
                body = body[~covered]
            else:
                spans.append(0)
                removed.append(0)
            kept.append(body.tobytes())
            digests.append(hashlib.sha256(kept[-1]).hexdigest())
        yield pa.record_batch([batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                               pa.array(spans, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.binary())],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) the bytes of strings that occur elsewhere.

    A string is 200 bytes of UTF-8; "elsewhere" is any other start in any text, the same one
    included, and strings are judged on the texts as given. Returns doc_id, n_bytes,
    n_removed, n_spans (runs removed), kept_sha256 and kept (the remaining bytes, which may
    cut a character). A null text is empty. Repeated rows repeat each other's text, so all
    of it goes. Rows are neither merged nor dropped.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"),
                        F.col("text").cast("string").alias("text"))
    cut = texts.mapInArrow(_cut, FRAGMENT)
    # Written first, so that Spark can split the fragments of a very common anchor over tasks in the join.
    anchors = stored(cut.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1").select("anchor"), "anchors")
    repeated = stored(cut.join(anchors, "anchor"), "fragments")
    distinct = stored(repeated.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "version", "start", "n", "lead")).alias("one")), "distinct")
    crowded = distinct.groupBy("anchor").agg((F.count("*") > CROWDED).alias("crowded"))
    wanted = (distinct.join(crowded, "anchor").groupBy("one.doc_id", "one.version").agg(F.collect_list(F.struct(
        "anchor", "digest", "copies", F.col("one.start").alias("start"), F.col("one.n").alias("n"),
        F.col("one.lead").alias("lead"), "crowded"))
        .alias("wanted")))
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["version"] == wanted["version"])
    once = texts.join(wanted, same).select("text", "wanted")
    strings = stored(once.mapInArrow(_read_strings, "anchor bigint, digest bigint, copies bigint, n int, lead int, "
                                     "crowded boolean, body binary"), "strings")
    sorted_ = (strings.where("not crowded").select("anchor", "digest", "copies", "n", "body").distinct()
               .repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_sort_strings, "anchor bigint, digest bigint, first int, last int"))
    crowds = strings.where("crowded").select("anchor", "digest", "copies", "lead", "body", F.lit(0).alias("first"),
                                             F.col("n").alias("last")).distinct()
    found = sorted_.union(_crowded_repeats(crowds))
    spans = (repeated.join(found, ["anchor", "digest"]).groupBy(F.col("doc_id").alias("id"), F.col("version").alias("v"))
             .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("first"),
                                          (F.col("start") + F.col("last")).alias("last"))).alias("spans")))
    return (texts.join(spans, texts["doc_id"].eqNullSafe(spans["id"]) & (texts["version"] == spans["v"]), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                        "kept_sha256 string, kept binary"))
