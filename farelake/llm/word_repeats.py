"""Removal of passages of many words that an earlier document has.

Anchors are the runs of words at the places of a difference cover: residues modulo a
period among which every difference occurs.  Wherever two equal windows begin, one of
these places is common to both within a period.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.repeats import Search, find_repeats, keyed, repeated
from farelake.llm.textblocks import Words, text_slices

PERIOD = 31
COVER = np.isin(np.arange(PERIOD), [0, 1, 3, 8, 12, 18])


def _search(width: int) -> Search:
    core = width - PERIOD + 1
    if core < 1:
        raise ValueError(f"passages have at least {PERIOD} words")

    def items(data, offsets):
        words = Words(data, offsets)
        return words.hashes(), words.first

    def anchors(hasher, values, first):
        lengths = np.diff(first)
        within = np.arange(len(values)) - np.repeat(first[:-1], lengths)
        left = np.repeat(lengths, lengths) - within
        return np.flatnonzero(COVER[within % PERIOD] & (left >= core) & (np.repeat(lengths, lengths) >= width))

    return Search(width, core, PERIOD - 1, True, items, anchors)


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", passage_words: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (words joined by blanks) for every row of ``docs``.

    A word goes if it lies in a run of ``passage_words`` words that also starts in a
    document with a smaller doc_id.  Runs are judged as the texts were.  Words are runs of
    anything but ASCII white space, told apart by 64-bit hashes; a null text has none.
    Repeated rows keep the same words, since their ids are equal; a missing id counts as
    the largest.  Other columns are ignored.
    """
    search, rows = _search(passage_words), keyed(docs, doc_id, text)

    def cut(batches):
        for batch, data, offsets in text_slices(batches):
            words = Words(data, offsets)
            gone = repeated(batch, words.first, search)
            removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
            raw, kept = data.tobytes(), []
            for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                piece = raw[offsets[i]: offsets[i + 1]]
                if removed[i]:
                    at = np.arange(a, b)[~gone[a:b]]
                    kept.append(b" ".join([raw[x:y] for x, y in zip(words.starts[at].tolist(), words.ends[at].tolist())]))
                else:
                    kept.append(b" ".join(piece.split()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts()), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    found = rows.join(find_repeats(rows, search), "key", "left")
    return found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


