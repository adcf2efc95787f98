"""Which tokens of two tokenizers stand for the same bytes, and how often each pair meets.

Both tokenizers end a token at every single space between two words, so texts are encoded word by
word: each distinct word is encoded and aligned once, however long the texts are.

How often two tokens overlap is counted over the whole corpus, outside memory.  The pairs of a portion
of text, with the documents that hold them, are sorted by second token and put into one zstd run for
each low-order part of that token's id.  Runs of a part are merged through a heap, some at a time,
until one holds the part's totals.  As totals are in the order of the second token, its most frequent
partner is seen in passing; totals then go back over the runs, which add them up by document.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from pointframe.llm.storage import settle, table
from pointframe.llm.tokens import slices

PARTS = 16                 # by the low bits of the second token's id
FAN_IN = 64                # runs merged at a time
CHUNK_BYTES = 32 << 20     # packed records that one task adds up
KNOWN_WORDS = 200_000      # words whose alignment a task remembers from portion to portion
WORDS_AT_ONCE = 10_000     # words encoded at a time
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

# One row per document, and one per part of a portion of documents (its runs).
ENCODED = pa.schema([
    ("slice", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("groups", pa.string()), ("part", pa.int32()), ("counts", pa.binary()), ("records", pa.binary())])


def _pack(**columns: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_pydict(columns)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(run: bytes) -> list[np.ndarray]:
    return [c.to_numpy() for c in pa.ipc.open_stream(run).read_all().columns]


def _byte_level_letters() -> dict[str, int]:
    """Byte of each letter in byte-level vocabularies: printable Latin-1 characters stand for
    themselves, all other bytes for the letters from code point 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligned tokens of single words, by a byte-level tokenizer and one of pieces.

    Each known word has a number.  By number: ``sizes`` (tokens of A, of B, groups and links; -1 if the
    tokens do not give back the word), ``groups`` (text) and, up to ``ends``, the linked ``pairs``.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.first = Tokenizer.from_buffer(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters, vocabulary = _byte_level_letters(), self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            self.first_bytes[i] = bytes(map(letters.__getitem__, entry)) if set(entry) <= letters.keys() else entry.encode()
        entries = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(e[3:5], 16)]) if self.second.is_byte(i) else e.replace("▁", " ").encode()
                             for i, e in enumerate(entries)]
        self.first_length, self.second_length = (np.array(list(map(len, own))) for own in (self.first_bytes, self.second_bytes))
        # a vocabulary with entries that go on after a space could join two words in one token
        self.by_word = not any("▁" in e.lstrip("▁") for e in entries)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes, self.pairs, self.ends = np.empty((0, 4), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def words(self, text: str) -> list[str]:
        return _BETWEEN_WORDS.split(text) if self.by_word else [text]

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Numbers of the words of each text, after all new words are aligned."""
        new = [w for w in dict.fromkeys(chain.from_iterable(texts)) if w not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        for begin in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[begin:begin + WORDS_AT_ONCE])
        return [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts]

    def _learn(self, words: list[str]) -> None:
        texts = [(" " + w).encode() for w in words]  # each counts with the space before it
        first = [e.ids for e in self.first.encode_batch([" " + w for w in words], add_special_tokens=False)]
        second = self.second.encode(words, num_threads=1)
        right = np.array([b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(map(self.second_bytes.__getitem__, b)) == text
                          for a, b, text in zip(first, second, texts)])
        a, b = (np.fromiter(chain.from_iterable(compress(own, right)), np.int64) for own in (first, second))
        ends_a, ends_b = np.cumsum(self.first_length[a]), np.cumsum(self.second_length[b])
        word_ends = np.cumsum(np.where(right, list(map(len, texts)), 0))
        cuts, common = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b)
        sizes = [np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0) for ends in (ends_a, ends_b, common, cuts)]
        pairs = b[np.searchsorted(ends_b, cuts)] << 32 | a[np.searchsorted(ends_a, cuts)]

        # ids in the order in which groups are written: those of A, then those of B
        group = np.concatenate([2 * np.searchsorted(common, ends_a), 2 * np.searchsorted(common, ends_b) + 1])
        order = np.argsort(group, kind="stable")
        last = np.diff(group[order], append=-1) != 0
        signs = np.where(last, np.where(group[order] % 2, ";", "|"), ",").tolist()
        written = [f"{i}{sign}" for i, sign in zip(np.concatenate([a, b])[order].tolist(), signs)]
        stops = np.cumsum(sizes[0] + sizes[1]).tolist()
        self.groups += ["".join(written[i:j])[:-1] for i, j in zip([0, *stops], stops)]
        self.ends = np.concatenate([self.ends, np.cumsum(sizes[3]) + len(self.pairs)])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.sizes = np.concatenate([self.sizes, np.where(right, sizes, -1).T])


@lru_cache(maxsize=2)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _runs(aligner: Aligner, texts: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes]]:
    """Per part: the pairs of these texts with their counts, and the records by document."""
    place = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    word_at, times = np.unique(np.concatenate(texts) * len(texts) + place, return_counts=True)
    words, place = np.divmod(word_at, len(texts))
    n = aligner.sizes[words, 3]
    at = np.repeat(aligner.ends[words] - np.cumsum(n), n) + np.arange(n.sum())
    pair, place, times = aligner.pairs[at], np.repeat(place, n), np.repeat(times, n)
    order = np.lexsort((place, pair))
    pair, place, times = pair[order], place[order], times[order]
    first = np.flatnonzero(np.diff(pair, prepend=-1) | np.diff(place, prepend=-1))
    pair, place, times = pair[first], place[first], np.add.reduceat(times, first)
    part = pair >> 32 & PARTS - 1
    for p in np.unique(part):
        own = part == p
        one, counts = pair[own], times[own]
        heads = np.flatnonzero(np.diff(one, prepend=-1))
        yield (int(p), _pack(pair=one[heads], n=np.add.reduceat(counts, heads)),
               _pack(pair=one, place=place[own].astype(np.int32), n=counts))


def _merge(key: tuple, runs: pa.Table) -> pa.Table:
    """One run of all pairs in ``runs`` with their counts added up."""
    sorted_runs = [zip(*(c.tolist() for c in _unpack(run))) for run in runs["counts"].to_pylist()]
    merged = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*sorted_runs), itemgetter(0))]
    pair, n = np.array(merged, np.int64).reshape(-1, 2).T
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "run": pa.array([key[1].as_py()], pa.int64()),
                     "counts": pa.array([_pack(pair=pair.copy(), n=n.copy())], pa.binary())})


def _totals(runs: DataFrame, n: int) -> DataFrame:
    """One run per part, merged from at most ``n`` runs of it (columns part, run and counts)."""
    while n > 1:
        n = -(-n // FAN_IN)
        group = F.pmod(F.xxhash64("run"), F.lit(n)).cast("long")
        runs = settle(runs.withColumn("run", group).groupBy("part", "run").applyInArrow(
            _merge, "part int, run long, counts binary"), "pair-totals")
    return runs


def _add_up(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """Per document: the totals of its links, and its links of a second token's most frequent pair."""
    found = []
    if len(runs):
        pairs, counts = _unpack(totals["counts"][0].as_py())
        heads = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        top = np.repeat(np.maximum.reduceat(counts, heads), np.diff(heads, append=len(pairs)))
        for one, records in zip(runs["slice"].to_pylist(), runs["records"]):
            pair, place, n = _unpack(records.as_py())
            at = np.searchsorted(pairs, pair)
            best, total = np.zeros((2, place.max() + 1), np.int64)
            np.add.at(best, place, n * (counts[at] == top[at]))
            np.add.at(total, place, n * counts[at])
            places = np.unique(place)
            found.append(pa.table({"slice": np.full(len(places), one), "place": places,
                                   "n_best": best[places], "count_sum": total[places]}))
    empty = pa.table({"slice": pa.array([], pa.int64()), "place": pa.array([], pa.int32()),
                      "n_best": pa.array([], pa.int64()), "count_sum": pa.array([], pa.int64())})
    return pa.concat_tables([empty, *found])


def align(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
          digest: bool = False) -> DataFrame:
    """Aligned tokens of every document and how usual its token pairs are in the corpus.

    ``byte_level_file`` is a byte-level vocabulary for ``tokenizers`` (A), ``piece_file`` a model for
    ``sentencepiece`` (B); both are read on the driver and sent along.  Tokens of A and B are linked
    where their bytes overlap.  Returns, per document:

    * n_a, n_b: tokens; n_groups: stretches between bytes where tokens of both end
    * groups: ``a1,a2|b1;a3|b2,b3``, the ids of each stretch (with ``digest`` their SHA-256 in hex)
    * n_links; n_best: those whose pair is the most frequent one of its B token, ties included
    * count_sum: over all links, how many links of the corpus join the same two tokens

    A text has no tokens, and zeros in all columns, if it is null or empty or if either tokenizer does
    not give back its bytes.  Repeated rows count, and are returned, as often as given.  Other columns
    are not read.
    """
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        files = a.read(), b.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for number, part in enumerate(slices(batches)):
            if len(aligner.known) > KNOWN_WORDS:
                aligner.forget()
            this = TaskContext.get().partitionId() << 32 | number
            texts = aligner.numbers([aligner.words(text) if text else [] for text in part["text"].to_pylist()])
            rows = []
            for place, (doc_id, words) in enumerate(zip(part["doc_id"].to_pylist(), texts)):
                sizes = aligner.sizes[words]
                if (sizes < 0).any():
                    words, sizes = words[:0], sizes[:0]
                    texts[place] = words
                n_a, n_b, n_groups, _ = sizes.sum(axis=0).tolist()
                rows.append({"slice": this, "place": place, "doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                             "groups": ";".join(map(aligner.groups.__getitem__, words.tolist()))})
            if any(map(len, texts)):
                rows += [{"slice": this, "part": p, "counts": counts, "records": records}
                         for p, counts, records in _runs(aligner, texts)]
            yield pa.RecordBatch.from_pylist(rows, ENCODED)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    encoded = texts.mapInArrow(encode, from_arrow_schema(ENCODED))
    if digest:
        encoded = encoded.withColumn("groups", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(F.col("groups")))
    encoded = settle(encoded, "aligned-tokens")

    runs = encoded.filter("part is not null")
    n, size = runs.agg(F.count_distinct("slice"), F.sum(F.length("records"))).first()
    chunks = 1 + (size or 0) // (PARTS * CHUNK_BYTES)
    totals = _totals(runs.select("part", F.col("slice").alias("run"), "counts"), n)
    all_chunks = F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))
    everywhere = totals.select("part", "counts", F.explode(all_chunks).alias("chunk"))
    added = (runs.select("part", "slice", "records", F.pmod(F.xxhash64("slice"), F.lit(chunks)).cast("long").alias("chunk"))
             .groupBy("part", "chunk").cogroup(everywhere.groupBy("part", "chunk"))
             .applyInArrow(_add_up, "slice long, place int, n_best long, count_sum long")
             .groupBy("slice", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (encoded.filter("part is null").join(added, ["slice", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
                    F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum")))


def align_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of all documents between a byte-level and a piece vocabulary.

    The vocabulary files lie in ``tokenizer_dir``, by default the folder that the environment variable
    TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align(table(spark, root, "documents"), f"{folder}/{BYTE_LEVEL_FILE}", f"{folder}/{PIECE_FILE}", digest=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
