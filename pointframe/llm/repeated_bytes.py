"""Removing passages that earlier documents already hold, by prefix-free parsing.

A rolling hash over short byte windows sets triggers: the least hash among neighbouring windows.
Triggers depend on the text around them only, so equal passages are cut into equal phrases, and
every string of ``LENGTH`` bytes belongs to exactly one phrase.  The phrases form a dictionary in
which a text that was copied a thousand times appears once.

The parse, that is the phrases of all documents, is sorted by trigger and content: a phrase that a
document with a smaller id also has is repeated as a whole.  Different phrases can still share
strings where a copied passage begins or ends.  They then agree on the trigger and on the text on one side of
it.  For those phrases, suffix arrays of the dictionary are built, one for each range of triggers, and
neighbours with ``LENGTH`` common bytes are repeats.  Since no such string goes beyond its phrase,
the order of the phrases that follow never matters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.storage import settle, table
from pointframe.llm.tokens import mix, slices, text_bytes

LENGTH = 50                  # bytes of the shortest repeated passage
TRIGGER = 20                 # bytes of a trigger
_NEAR = LENGTH - TRIGGER + 1  # triggers within one passage
_SIDE = (LENGTH - TRIGGER) // 2
_BLOCK = 1 << 20
_PHRASES_PER_GROUP = 1_000_000
_PIECES_PER_ARRAY = 50_000
_CROWD = 20_000              # phrases with a common side whose strings Spark compares one by one
_BATCH = 32 << 20
_WHOLE = (1 << _NEAR) - 1    # marks every string of a phrase
_LEFT, _RIGHT, _CROWDED = 1, 2, 4  # sides on which a phrase needs comparing; _CROWDED times a side: it is crowded
_BASE = pow(3, 1001, 1 << 64)
_VALUES = np.random.default_rng(50).integers(1, 1 << 64, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK + LENGTH, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Phrases(NamedTuple):
    """Phrases in one block of text; ``first`` to ``last`` are where their strings begin."""

    first: np.ndarray
    last: np.ndarray
    place: np.ndarray    # where the trigger is
    trigger: np.ndarray
    content: np.ndarray
    sides: np.ndarray    # a byte for the text left of the trigger, one for that right of it


def _blocks(at: np.ndarray) -> Iterator[tuple[int, int]]:
    text = 0
    while text < len(at) - 1:
        last = max(int(np.searchsorted(at, at[text] + _BLOCK, side="right")) - 1, text + 1)
        for begin in range(int(at[text]), int(at[last]), _BLOCK):
            yield begin, min(begin + _BLOCK + LENGTH - 1, int(at[last]))
        text = last


def parse(data: np.ndarray, at: np.ndarray) -> Iterator[Phrases]:
    """Phrases of texts that lie in a row in ``data`` and begin at ``at``.

    Blocks hold whole texts or, of a text longer than a block, one part each, so that a text is
    always cut into the same phrases.
    """
    ends = at[1:]
    for begin, end in _blocks(at):
        part = data[begin:end]
        if len(part) < LENGTH:
            continue
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * _UP[:len(part)], out=sums[1:])
        n = len(part) - TRIGGER + 1
        windows = mix((sums[TRIGGER:] - sums[:n]) * _DOWN[:n])
        # the least window among the next _NEAR; its position breaks ties and tells where it is
        least = (windows & ~np.uint64(0xFFFFFF)) | np.arange(n, dtype=np.uint64)
        width = 1
        while width < _NEAR:
            step = min(width, _NEAR - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.arange(len(place))
        text = np.searchsorted(ends, starts + begin, side="right")
        whole = starts + begin + LENGTH <= ends[np.minimum(text, len(ends) - 1)]
        cut = np.ones(len(place) + 1, bool)
        cut[1:-1] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        edges = np.flatnonzero(cut)
        first, last = edges[:-1][whole[edges[:-1]]], edges[1:][whole[edges[:-1]]] - 1
        content = mix((sums[last + LENGTH] - sums[first]) * _DOWN[first] + (last - first).astype(np.uint64))
        # every string holds the trigger and, on its left or on its right, _SIDE more bytes
        at_trigger = place[first]
        left, right = np.maximum(at_trigger - _SIDE, first), np.minimum(at_trigger + TRIGGER + _SIDE, last + LENGTH)
        sides = ((mix((sums[at_trigger + TRIGGER] - sums[left]) * _DOWN[left]) >> np.uint64(56) << np.uint64(8))
                 | (mix((sums[right] - sums[at_trigger]) * _DOWN[at_trigger]) >> np.uint64(56))).astype(np.uint16)
        yield Phrases(first + begin, last + begin, at_trigger + begin, windows[at_trigger], content, sides)


def _parse_batches(groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=_BATCH):
            data, at = text_bytes(batch["text"])
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            found = [(p.trigger, p.content, p.sides, ids[np.searchsorted(at[1:], p.first, side="right")]) for p in parse(data, at)]
            if not found:
                continue
            trigger, content, sides, doc = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((doc, content, trigger))
            trigger, content, sides, doc = trigger[order], content[order], sides[order], doc[order]
            same = np.zeros(len(doc), bool)
            same[1:] = (trigger[1:] == trigger[:-1]) & (content[1:] == content[:-1])
            head = doc[np.maximum.accumulate(np.where(same, 0, np.arange(len(doc))))]
            # only the first document of this batch that has a phrase needs to be compared further
            group = (trigger % np.uint64(groups)).astype(np.int64)
            by = np.lexsort((doc, group))
            by = by[(~same | (doc > head))[by]]
            group, late = group[by], same[by]
            numbers, begins = np.unique(group, return_index=True)
            bounds = np.append(begins, len(group))
            columns = {"trigger": [], "content": [], "sides": [], "doc": [], "late_content": [], "late_doc": []}
            for a, b in zip(bounds[:-1], bounds[1:]):
                new, old = by[a:b][~late[a:b]], by[a:b][late[a:b]]
                columns["trigger"].append((trigger[new] >> np.uint64(32)).astype(np.uint32).tobytes())
                columns["content"].append(content[new].tobytes())
                columns["sides"].append(sides[new].tobytes())
                columns["doc"].append(doc[new].tobytes())
                columns["late_content"].append(content[old].tobytes())
                columns["late_doc"].append(doc[old].tobytes())
            yield pa.RecordBatch.from_pydict({"part": pa.array(numbers, pa.int64())}
                                             | {k: pa.array(v, pa.binary()) for k, v in columns.items()})

    return run


def _compare(crowd: int):
    def run(group: pa.Table) -> pa.Table:
        """Phrases that an earlier document has, and phrases to be compared further on some side."""
        read = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        trigger, content, doc = read("trigger", np.uint32), read("content", np.uint64), read("doc", np.int64)
        order = np.lexsort((doc, content, trigger))
        trigger, content, doc, sides = trigger[order], content[order], doc[order], read("sides", np.uint16)[order]
        n = len(doc)
        new_trigger = np.append(True, trigger[1:] != trigger[:-1])[:n]
        new_phrase = new_trigger | np.append(True, content[1:] != content[:-1])[:n]
        which = np.cumsum(new_trigger) - 1
        state = np.zeros(n, np.int8)
        if n:
            begins = np.flatnonzero(new_trigger)
            shared = np.minimum.reduceat(doc, begins) < np.maximum.reduceat(doc, begins)
            heads = np.flatnonzero(new_phrase & shared[which])
            for side, text in ((_LEFT, sides >> 8), (_RIGHT, sides & 255)):
                _, key, times = np.unique(which[heads] * 256 + text[heads], return_inverse=True, return_counts=True)
                state[heads] += np.where(times > crowd, side * _CROWDED, np.where(times > 1, side, 0)).astype(np.int8)[key]
        first = doc[np.maximum.accumulate(np.where(new_phrase, np.arange(n), 0))] if n else doc
        told = (~new_phrase & (doc > first)) | (state > 0)
        late = read("late_doc", np.int64)
        return pa.table({
            "id": np.concatenate([doc[told], late]),
            "phrase": np.concatenate([content[told], read("late_content", np.uint64)]).view(np.int64),
            "state": np.concatenate([state[told], np.zeros(len(late), np.int8)])})

    return run


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - begins
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _pieces(arrays: int, crowded: bool):
    """The text of phrases on the sides to be compared; of crowded ones, every string by itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = text_bytes(batch["text"])
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(ids), dtype=np.uint64), batch["phrases"].value_lengths().to_numpy(zero_copy_only=False))
            phrases, states = (x.to_numpy(zero_copy_only=False) for x in batch["phrases"].flatten().flatten())
            wanted = mix(phrases.view(np.uint64) + mix(owner))
            order = np.argsort(wanted)
            wanted, states = wanted[order], states[order]
            for p in parse(data, at):
                text = np.searchsorted(at[1:], p.first, side="right")
                keys, once = np.unique(mix(p.content + mix(text.astype(np.uint64))), return_index=True)
                found = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
                state = np.where(wanted[found] == keys, states[found], 0)
                for side, begin, end, near in (
                        (_LEFT, p.first, np.minimum(p.last, p.place - _SIDE) + 1, p.sides >> 8),
                        (_RIGHT, np.maximum(p.first, p.place - _SIDE + 1), p.last + 1, p.sides & 255)):
                    hit = once[(state & (side * _CROWDED if crowded else side) > 0) & (end > begin)[once]]
                    begin, end = begin[hit], end[hit]
                    if crowded:
                        hit, begin = np.repeat(hit, end - begin), _ranges(begin, end)
                        end = begin + 1
                    offsets = np.append(0, np.cumsum(end - begin + LENGTH - 1)).astype(np.int32)
                    part = mix(p.trigger[hit] + near[hit].astype(np.uint64) * np.uint64(4) + np.uint64(side)) % np.uint64(arrays)
                    yield pa.RecordBatch.from_pydict({
                        "part": part.view(np.int64), "id": ids[text[hit]], "phrase": p.content[hit].view(np.int64),
                        "string": (begin - p.first[hit]).astype(np.int32),
                        "piece": pa.Array.from_buffers(pa.binary(), len(hit), [
                            None, pa.py_buffer(offsets), pa.py_buffer(data[_ranges(begin, end + LENGTH - 1)])])})

    return run


def _suffix_array(group: pa.Table) -> pa.Table:
    """Sort all suffixes of at least LENGTH bytes and mark those whose first LENGTH bytes an earlier document has."""
    pieces = group["piece"].to_pylist()
    data, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(x) for x in pieces])
    begins = np.cumsum(sizes) - sizes
    suffixes = _ranges(begins, begins + sizes - LENGTH + 1)
    owner = np.repeat(np.arange(len(sizes)), sizes - LENGTH + 1)
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[suffixes].view(f"S{LENGTH}")[:, 0]
    order = np.argsort(strings)
    strings, doc = strings[order], group["id"].to_numpy()[owner[order]]
    runs = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
    least = np.repeat(np.minimum.reduceat(doc, runs), np.diff(np.append(runs, len(doc))))
    hit = order[doc > least]
    string = group["string"].to_numpy()[owner[hit]] + suffixes[hit] - begins[owner[hit]]
    marks = np.bincount(owner[hit], np.exp2(string), len(sizes)).astype(np.int64)
    return pa.table({"id": group["id"], "phrase": group["phrase"], "marks": marks}).filter(pa.array(marks > 0))


def _spans(data: np.ndarray, phrases: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Begin and end of every removed run, as rows."""
    found = [np.empty((0, 2), np.int64)]
    order = np.argsort(phrases)
    phrases, marks = phrases[order], marks[order]
    if len(phrases):
        heads = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1]))
        phrases, marks = phrases[heads], np.bitwise_or.reduceat(marks, heads)
    for p in parse(data, np.array([0, len(data)])) if len(phrases) else ():
        at = np.minimum(np.searchsorted(phrases, p.content), len(phrases) - 1)
        hit = phrases[at] == p.content
        first, last = p.first[hit], p.last[hit]
        owner = np.repeat(np.arange(len(first)), last - first + 1)
        begins = _ranges(first, last + 1)
        begins = begins[(marks[at[hit]][owner] >> (begins - first[owner])) & 1 > 0]
        if len(begins):
            gaps = np.flatnonzero(np.diff(begins) > LENGTH)
            found.append(np.stack([begins[np.append(0, gaps + 1)], begins[np.append(gaps, len(begins) - 1)] + LENGTH], axis=1))
    spans = np.concatenate(found)
    fresh = np.append(True, spans[1:, 0] > spans[:-1, 1])[:len(spans)]  # runs go on from block to block
    return np.stack([spans[fresh, 0], spans[np.append(fresh[1:], True)[:len(spans)], 1]], axis=1)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for doc_id, text, repeats in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["repeats"]):
            raw = (text or "").encode("utf-8")
            phrases, marks = (x.to_numpy() for x in repeats.values.flatten()) if repeats.is_valid else (np.empty(0, np.int64),) * 2
            spans = _spans(np.frombuffer(raw, np.uint8), phrases.view(np.uint64), marks).tolist()
            kept = b"".join(raw[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(b for b, _ in spans), len(raw)]))
            rows.append({"doc_id": doc_id, "n_bytes": len(raw), "spans": spans, "kept": kept})
        yield pa.RecordBatch.from_pylist(rows, pa.schema({
            "doc_id": pa.int64(), "n_bytes": pa.int64(), "spans": pa.list_(pa.list_(pa.int64())), "kept": pa.binary()}))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = _CROWD) -> DataFrame:
    """Cut from every text the bytes of 50-byte strings that also begin in a smaller id's text.

    Returns doc_id, n_bytes, spans (begin and end of each removed run) and kept (the bytes left,
    in which a character can be cut).  A null text is empty.  Rows with the same id do not count as
    earlier than each other; rows without an id are neither cut nor compared.  Other columns are
    not read.  Where more than ``crowd`` phrases agree on one side of a trigger, their strings are
    aggregated by Spark instead of sorted in one task; the result is the same.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * total / _NEAR / _PHRASES_PER_GROUP))
    parsed = texts.filter("doc_id is not null").mapInArrow(
        _parse_batches(groups), "part long, trigger binary, content binary, sides binary, doc binary, late_content binary, late_doc binary")
    found = settle(parsed.groupBy("part").applyInArrow(_compare(crowd), "id long, phrase long, state byte"), "repeated-phrases")

    compared, crowded = found.filter("state > 0").agg(
        F.count(F.lit(1)), F.coalesce(F.max(F.col("state") >= _CROWDED), F.lit(False))).first()
    opened = found.filter("state > 0").groupBy("id").agg(F.collect_list(F.struct("phrase", "state")).alias("phrases"))
    opened = texts.join(opened.hint("merge"), F.col("doc_id") == F.col("id")).select("doc_id", "text", "phrases")
    arrays, piece = compared // _PIECES_PER_ARRAY + 1, "part long, id long, phrase long, string int, piece binary"
    repeats = (found.filter("state = 0").select("id", "phrase", F.lit(_WHOLE).cast("long").alias("marks"))
               .unionByName(opened.mapInArrow(_pieces(arrays, False), piece).groupBy("part")
                            .applyInArrow(_suffix_array, "id long, phrase long, marks long")))
    if crowded:
        strings = settle(opened.mapInArrow(_pieces(arrays, True), piece).drop("part"), "crowded-strings")
        first = strings.groupBy("piece").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
        repeats = repeats.unionByName(strings.join(first, "piece").filter("id > first").select(
            "id", "phrase", F.expr("shiftleft(1L, string)").alias("marks")))
    repeats = repeats.groupBy("id").agg(F.collect_list(F.struct("phrase", "marks")).alias("repeats"))
    return (texts.join(repeats.hint("merge"), F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "repeats")
            .mapInArrow(_remove, "doc_id long, n_bytes long, spans array<array<long>>, kept binary"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes",
        F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0]), F.lit(0)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
