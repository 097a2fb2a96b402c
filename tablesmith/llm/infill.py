"""Fill-in-middle training texts: the middle of a document moved to its end, and back.

A text is cut into prefix, middle and suffix between tokens (words with the white space before them),
at places that a digest of the document's id decides. Texts of a batch are handled together as one
run of bytes: a difference array holds where the displacement of the bytes changes, its running sum
gives every byte its displacement, and one scatter writes all outputs. Restoring a text finds the
markers and gathers the bytes from where they were put.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.words import column
from tablesmith.sources import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Bytes of text that are rearranged at a time; a longer text is handled alone.
CHUNK = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[list(b"PSM")] = True


def _chunks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The rows of each chunk, their UTF-8 bytes, and where each text begins in them (and the last
    ends). A null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, "right")) - 1)
        yield slice(at, upto), data[offsets[at]:offsets[upto]], offsets[at:upto + 1] - offsets[at]
        at = upto


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of a chunk: an array of texts from their bytes."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _displacements(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The shift of each of ``size`` bytes, where segment i begins at ``starts[i]`` and moves by ``shifts[i]``."""
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, starts, np.diff(shifts, prepend=0))
    return np.cumsum(changes[:-1])


def _markers(data: np.ndarray) -> np.ndarray:
    """Where the three markers stand. They can't overlap one another."""
    return np.flatnonzero((data[:-2] == ord("<")) & _LETTER[data[1:-1]] & (data[2:] == ord(">"))) if len(data) > 2 else np.zeros(0, np.int64)


def _rearrange(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray], fim: int, spm: int) -> dict[str, pa.Array]:
    start, end = offsets[:-1], offsets[1:]
    space = _SPACE[data]
    last = ~space & np.append(space[1:], True)[:len(data)]
    last[end[end > start] - 1] = True
    ends = np.concatenate([[0], np.flatnonzero(last) + 1])
    before = np.searchsorted(ends[1:], offsets, "right")  # tokens before each text
    n = np.diff(before)
    one, two = draws[0] % (n + 1), draws[1] % (n + 1)
    cuts = [np.where(k > 0, ends[before[:-1] + k], start) for k in (np.minimum(one, two), np.maximum(one, two))]

    found = _markers(data)
    owner = np.searchsorted(offsets, found, "right") - 1
    marked = np.zeros(len(n), bool)
    marked[owner[found + 2 < end[owner]]] = True
    plain = (end == start) | marked | (draws[2] % 100 >= fim)
    suffix_first = ~plain & (draws[3] % 100 < spm)

    out = np.concatenate([[0], np.cumsum(end - start + np.where(plain, 0, 9))])
    head, body, tail = cuts[0] - start, cuts[1] - cuts[0], end - cuts[1]
    to = out[:-1]
    # where prefix, middle and suffix begin in the output; the marker stands right before each
    places = np.stack([
        np.where(suffix_first, to + 6 + tail, to + 3), to + 9 + head + tail, np.where(suffix_first, to + 3, to + 6 + head)], 1)
    starts = np.stack([start, *cuts], 1)
    shifts = np.where(plain[:, None], (to - start)[:, None], places - starts)
    moved = np.empty(out[-1], np.uint8)
    moved[np.arange(len(data)) + _displacements(starts.ravel(), shifts.ravel(), len(data))] = data
    for part, marker in enumerate((PREFIX, MIDDLE, SUFFIX)):
        moved[(places[~plain, part] - 3)[:, None] + np.arange(3)] = np.frombuffer(marker, np.uint8)

    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    return {
        "n": pa.array(n, pa.int64()), "form": pa.array(np.where(plain, PLAIN, np.where(suffix_first, SPM, PSM)), pa.string()),
        "prefix_chars": pa.array(points[cuts[0]] - points[start], pa.int64(), mask=plain),
        "middle_chars": pa.array(points[cuts[1]] - points[cuts[0]], pa.int64(), mask=plain),
        "output": _texts(moved, out).cast(pa.string())}


def _put_back(data: np.ndarray, offsets: np.ndarray, forms: np.ndarray) -> pa.Array:
    start, end = offsets[:-1], offsets[1:]
    plain = forms == PLAIN
    found = _markers(data)
    found = found[~plain[np.searchsorted(offsets, found, "right") - 1]]
    if len(found) != 3 * int((~plain).sum()):
        raise ValueError("a rearranged text must hold each marker once")
    first, second, third = found.reshape(-1, 3).T
    suffix_first = forms[~plain] == SPM
    stop = end[~plain]
    # where prefix, middle and suffix stand, and how long the first two are
    prefix = np.where(suffix_first, second, first) + 3
    suffix = np.where(suffix_first, first, second) + 3
    head = np.where(suffix_first, third, second) - prefix
    size = end - start - np.where(plain, 0, 9)
    out = np.concatenate([[0], np.cumsum(size)])
    to = out[:-1][~plain]
    starts, shifts = (np.repeat(each[:, None], 3, 1) for each in (out[:-1], start - out[:-1]))
    starts[~plain] = np.stack([to, to + head, to + head + stop - third - 3], 1)
    shifts[~plain] = np.stack([prefix, third + 3, suffix], 1) - starts[~plain]
    return _texts(data[np.arange(out[-1]) + _displacements(starts.ravel(), shifts.ravel(), int(out[-1]))], out)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, fim_percent: int = 50, spm_percent: int = 80,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``fim_percent`` of the texts are rearranged, ``spm_percent`` of those with the suffix first
    (``spm``), the others with the prefix first (``psm``); the rest is ``plain``, as are empty texts and
    those that already hold a marker. A null text counts as empty, a null id draws like an empty one,
    and rows that share an id are cut by the same draws.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(column(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearranged(text: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        numbers = [each.to_numpy(zero_copy_only=False) for each in (a, b, c, d)]
        parts = [_rearrange(data, offsets, [x[rows] for x in numbers], fim_percent, spm_percent)
                 for rows, data, offsets in _chunks(text)]
        names = ("n", "form", "prefix_chars", "middle_chars", "output")
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays(
            [pa.concat_arrays([pa.array([], kind), *(part[name] for part in parts)]) for name, kind in zip(names, kinds)], names)

    return docs.select(column(id_col), rearranged(column(text_col), *draws).alias("_f")).select(column(id_col), "_f.*")


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of, from its form."""
    @F.arrow_udf("string")
    def restored(output: pa.Array, form: pa.Array) -> pa.Array:
        forms = form.to_numpy(zero_copy_only=False)
        parts = [_put_back(data, offsets, forms[rows]).cast(pa.string()) for rows, data, offsets in _chunks(output)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return restored(output, form)


def document_infill(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how it was rearranged, and digests of the output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, root, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
