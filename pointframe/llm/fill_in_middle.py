"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

The cuts and the form of a document follow from its id alone, so reruns agree.  The work is done in
place on one buffer per text: marks are inserted at the cuts, then two neighbouring segments change
places by three reversals.  The same rotation, with the segments named the other way round, restores
the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.storage import table
from pointframe.llm.tokens import slices

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
SEED = 42
CHANGED, SUFFIX_FIRST = 50, 80   # percent of documents cut at all; percent of those with the suffix first
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
FILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: a word with the white space before it, or white space at the end."""
    if not text:
        return np.empty(0, np.int64)
    space = _SPACE[np.frombuffer(text, np.uint8)]
    last = ~space
    last[:-1] &= space[1:]
    last[-1] = True
    return np.flatnonzero(last) + 1


def _reverse(part: np.ndarray) -> None:
    part[:] = part[::-1].copy()


def exchange(text: bytearray, begin: int, middle: int) -> None:
    """Let the segments ``begin`` to ``middle`` and ``middle`` to the end change places."""
    whole = np.frombuffer(text, np.uint8)[begin:]
    _reverse(whole[:middle - begin])
    _reverse(whole[middle - begin:])
    _reverse(whole)


def _length(text: bytes) -> int:
    """Code points of valid UTF-8: every byte but continuation bytes starts one."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def fill(text: bytes, doc_id: int | None, seed: int = SEED) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, code points of prefix and middle, and the changed text of one document."""
    ends = np.concatenate([[0], unit_ends(text)])
    first, second, changed, order = _draws(doc_id, seed)
    if not text or changed % 100 >= CHANGED or any(mark in text for mark in (PREFIX, MIDDLE, SUFFIX)):
        return len(ends) - 1, "plain", None, None, text
    begin, end = sorted((int(ends[first % len(ends)]), int(ends[second % len(ends)])))
    out = bytearray(text)
    for at, mark in ((end, SUFFIX), (begin, MIDDLE), (0, PREFIX)):
        out[at:at] = mark
    middle_at, suffix_at = begin + len(PREFIX), end + len(PREFIX) + len(MIDDLE)
    form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
    exchange(out, 0 if form == "spm" else middle_at, suffix_at)
    return len(ends) - 1, form, _length(text[:begin]), _length(text[begin:end]), bytes(out)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`fill` made ``output`` from."""
    if form == "plain":
        return output
    text = bytearray(output)
    if form == "spm":
        exchange(text, 0, text.index(PREFIX))
    else:
        exchange(text, text.index(SUFFIX), text.index(MIDDLE))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = text.index(mark)
        del text[at:at + len(mark)]
    return bytes(text)


def _strings(texts: list[bytes]) -> pa.Array:
    return pa.array(texts, pa.binary()).cast(pa.string())


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """Every document as a training text, with columns doc_id, n, form, prefix_chars, middle_chars and output.

    ``n`` counts the units (words with the white space before them) at whose ends a text may be cut.
    ``form`` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain' (unchanged).
    Texts that are null or empty, or hold one of the marks themselves, stay plain; null gives an empty
    output.  Equal rows give equal results; a null id draws like any other value.  Other columns are
    not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = [fill((text or "").encode(), doc_id, seed)
                    for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist())]
            n, form, prefix, middle, output = zip(*made)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), _strings(output)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, FILLED)


def with_restored(filled: DataFrame) -> DataFrame:
    """``filled`` with the column ``restored``: the text rebuilt from columns output and form alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "output"):
            texts = [restore(output.encode(), form)
                     for output, form in zip(part["output"].to_pylist(), part["form"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*part.columns, _strings(texts)], [*part.schema.names, "restored"])

    return filled.mapInArrow(run, FILLED + ", restored string")


def fill_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as fill-in-the-middle texts, as digests of the text made and of the text restored."""
    done = with_restored(fill_in_middle(table(spark, root, "documents")))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
