"""Template-based license detection. A text matches only where it contains a template's required words verbatim.

The markup follows the SPDX license list. ``<<beginOptional>> ... <<endOptional>>`` marks an optional region and
may be nested. ``<<var;match="one phrase|another">>`` matches any of the listed phrases, ``match=".+"`` matches one or
more arbitrary words, and ``match=".*"`` matches zero or more. Wildcards are non-greedy and unbounded: they extend to
the nearest position where the rest of the template matches. Words are runs of ASCII letters, digits and non-ASCII
characters, with ASCII letters lowercased, so punctuation and layout are ignored.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import distinct, ranges, run_starts, to_list_array
from starloom.llm.frames import select_id_and_text
from starloom.llm.license_templates import TEMPLATES
from starloom.llm.words import WordSpans, find_words, lowercase_ascii, slice_batches

_WILDCARDS = {".+": range(1, sys.maxsize), ".*": range(sys.maxsize)}
_EPSILON = range(1)
_MATCHES_TYPE = "array<struct<label: string, start: long, end: long, score: double>>"


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )


def _words(texts: pa.Array) -> WordSpans:
    return find_words(lowercase_ascii(texts), _is_word_byte)


def _is_wildcard(symbol: np.uint64 | range) -> bool:
    return isinstance(symbol, range) and symbol != _EPSILON


class Automaton:
    """A template compiled to an NFA. States are in template order, and the last is the accepting state.

    Each state lists its incoming edges as ``(source, symbol)``. A symbol is a word hash or a range of words to skip.
    """

    def __init__(self, markup: str):
        self.edges: list[list[tuple[int, np.uint64 | range]]] = [[]]
        state, optional_stack = 0, []
        for segment in re.split(r"(<<.*?>>)", markup):
            if segment == "<<beginOptional>>":
                optional_stack.append(state)
            elif segment == "<<endOptional>>" and optional_stack:
                state = self._add((state, _EPSILON), (optional_stack.pop(), _EPSILON))
            elif var_match := re.fullmatch(r'<<var;.*match="(.*)">>', segment):
                state = self._add_replaceable(state, var_match[1])
            elif segment.startswith("<<"):
                raise ValueError(f"unexpected markup {segment}")
            else:
                state = self._add_wording(state, segment)
        if optional_stack:
            raise ValueError("an optional region is not closed")
        self.openers, self.most_words = self._measure()

    def _add(self, *edges: tuple[int, np.uint64 | range]) -> int:
        self.edges.append(list(edges))
        return len(self.edges) - 1

    def _add_wording(self, state: int, text: str) -> int:
        for word_hash in _words(pa.array([text])).hashes():
            state = self._add((state, word_hash))
        return state

    def _add_replaceable(self, state: int, pattern: str) -> int:
        if pattern in _WILDCARDS:
            return self._add((state, _WILDCARDS[pattern]))
        return self._add(
            *(
                (self._add_wording(state, phrase), _EPSILON)
                for phrase in pattern.split("|")
            )
        )

    def _measure(self) -> tuple[list[np.uint64], int]:
        """Return the word hashes that can start a match and the maximum number of literal words in a match."""
        start_closure = {0}
        first_words = []
        max_words = [0]
        for state, edges in enumerate(self.edges[1:], 1):
            max_words.append(
                max(
                    max_words[source] + (not isinstance(symbol, range))
                    for source, symbol in edges
                )
            )
            for symbol in (
                symbol for source, symbol in edges if source in start_closure
            ):
                if not isinstance(symbol, range):
                    first_words.append(symbol)
                elif symbol == _EPSILON:
                    start_closure.add(state)
                else:
                    raise ValueError("a template must begin with fixed wording")
        if len(self.edges) - 1 in start_closure:
            raise ValueError("a template needs mandatory wording")
        return first_words, max_words[-1]

    def _viable(self, hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each state, return the positions from which the rest of the template matches, in ascending order.

        Each position is shifted by the index of its text, so the end of one text differs from the start of the next.
        """
        padded_hashes = np.insert(hashes, offsets[1:], 0)
        padded_offsets = offsets + np.arange(len(offsets))
        viable = [np.empty(0, np.int64)] * (len(self.edges) - 1) + [
            np.arange(len(padded_hashes))
        ]
        for state in reversed(range(len(self.edges))):
            for source, symbol in self.edges[state] if len(viable[state]) else ():
                positions = viable[state]
                if _is_wildcard(symbol):
                    last = np.append(-1, positions)[
                        np.searchsorted(positions, padded_offsets[1:])
                    ]
                    positions = ranges(
                        padded_offsets[:-1],
                        np.maximum(last - symbol.start + 1 - padded_offsets[:-1], 0),
                    )
                elif not isinstance(symbol, range):
                    positions = positions[padded_hashes[positions - 1] == symbol] - 1
                viable[source] = distinct(np.concatenate((viable[source], positions)))
        return viable

    def run(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Match all texts at once and return the best match per start as rows of ``start, end, literal word count``.

        An NFA thread is such a row plus its text's end offset. When threads converge, the highest count is kept.
        """
        starts = np.flatnonzero(
            np.logical_or.reduce([hashes == word_hash for word_hash in self.openers])
        )
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        threads = {
            0: np.column_stack((starts, starts, np.zeros_like(starts), text_ends))
        }
        viable = None
        for state, edges in enumerate(self.edges):
            incoming = []
            for source, symbol in (edge for edge in edges if edge[0] in threads):
                if _is_wildcard(symbol):
                    viable = viable or self._viable(hashes, offsets)
                    incoming.append(
                        _skip_words(
                            threads[source], symbol.start, viable[state], offsets
                        )
                    )
                else:
                    incoming.append(_advance_threads(threads[source], symbol, hashes))
            if any(map(len, incoming)):
                merged = np.concatenate(incoming)
                # The end of one text is the start of the next, so group by position plus text end to tell them apart.
                threads[state] = _select_best_threads(
                    merged, merged[:, 1] + merged[:, 3]
                )
        accepted = threads.get(len(self.edges) - 1, threads[0][:0])
        return _select_best_threads(accepted, accepted[:, 0])[:, :3]


def _advance_threads(
    threads: np.ndarray, symbol: np.uint64 | range, hashes: np.ndarray
) -> np.ndarray:
    if isinstance(symbol, range):
        return threads
    advanced = threads[hashes.take(threads[:, 1], mode="clip") == symbol] + (0, 1, 1, 0)
    return advanced[advanced[:, 1] <= advanced[:, 3]]


def _skip_words(
    threads: np.ndarray, min_words: int, viable: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Advance each thread by at least ``min_words`` words, to the nearest ``viable`` position in the same text."""
    text_idx = np.searchsorted(offsets, threads[:, 0], "right") - 1
    advanced = threads.copy()
    advanced[:, 1] = (
        np.append(viable, sys.maxsize)[
            np.searchsorted(viable, threads[:, 1] + text_idx + min_words)
        ]
        - text_idx
    )
    return advanced[advanced[:, 1] <= advanced[:, 3]]


def _select_best_threads(threads: np.ndarray, group_keys: np.ndarray) -> np.ndarray:
    """Return the thread with the most literal words in each group, breaking ties by shortest span."""
    order = np.lexsort((threads[:, 1] - threads[:, 0], -threads[:, 2], group_keys))
    return threads[order[run_starts(group_keys[order])]]


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """``doc_id, n_words, matches``: where each text is accepted by any of the ``(label, markup)`` templates.

    A match has its ``label``, the number of its first word as ``start``, the ``end`` after its last, and as
    ``score`` the share of the template's fixed wording, optional regions included, that the text has. Matches come
    in order of start, then of template, and may overlap. The scan is one pass without a shuffle.

    Every row gives one row, whatever its id. A null or empty text has no words and no matches. Texts of any
    length are scanned whole. Other columns are ignored. An empty table gives no rows.
    """
    if not templates:
        raise ValueError("no templates to scan for")
    labels = [label for label, _ in templates]
    automata = [Automaton(markup) for _, markup in templates]
    max_words = np.array([automaton.most_words for automaton in automata])

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _words(batch["text"])
            hashes = words.hashes()
            template_matches = [
                automaton.run(hashes, words.bounds) for automaton in automata
            ]
            starts, ends, n_literals = np.concatenate(template_matches).T
            template_idx = np.repeat(
                np.arange(len(template_matches)),
                [len(rows) for rows in template_matches],
            )
            offsets = words.bounds[np.searchsorted(words.bounds, starts, "right") - 1]
            fields = [
                pa.array(labels).take(template_idx),
                starts - offsets,
                ends - offsets,
                n_literals / max_words[template_idx],
            ]
            order = np.argsort(starts, kind="stable")
            matches = pa.StructArray.from_arrays(
                fields, ["label", "start", "end", "score"]
            ).take(order)
            doc_matches = to_list_array(
                matches, np.searchsorted(starts[order], words.bounds)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts(),
                    "matches": doc_matches,
                }
            )

    return select_id_and_text(docs).mapInArrow(
        scan_batches, f"doc_id long, n_words long, matches {_MATCHES_TYPE}"
    )
