"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc that determines it. States then differ only in their remaining input
and output, so words share suffixes as well as prefixes. The automaton is stored as a single integer array,
which all Python workers on a machine memory-map from the same file.
"""

import io
from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from tillhouse.llm.ragged import Ragged, lengths_to_offsets

# End-of-word arc label. This byte never occurs in valid UTF-8.
_END_LABEL = 0xFF
_NUM_LABELS = 256

_Entry = tuple[bytes, tuple[int, ...]]


def compile_transducer(outputs: Mapping[str, Sequence[int]]) -> bytes:
    """Compile a mapping of words to token ids into the binary format that :class:`Transducer` memory-maps."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            group = list(group)
            output_prefix = commonprefix([ids for _, ids in group])
            target = (
                0
                if label == _END_LABEL
                else build_state(group, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(
            (word.encode() + bytes([_END_LABEL]), tuple(ids))
            for word, ids in outputs.items()
        ),
        0,
        0,
    )
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    emissions = [ids for arcs in states for _, _, ids in arcs]
    offsets = lengths_to_offsets(np.array([len(ids) for ids in emissions])).tolist()
    packed = [
        start,
        len(keys),
        *keys,
        *targets,
        *offsets,
        *(token for ids in emissions for token in ids),
    ]
    buffer = io.BytesIO()
    np.save(buffer, np.array(packed, np.int32))
    return buffer.getvalue()


class Transducer:
    """A compiled transducer, memory-mapped from ``path``."""

    def __init__(self, path: str):
        packed = np.asarray(np.load(path, mmap_mode="r"))
        self._start, self.arcs = map(int, packed[:2])
        self._keys, self._targets, offsets, ids = np.split(
            packed[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1]
        )
        self._emissions = Ragged(ids, offsets)

    def translate(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return an in-vocabulary mask and token ids for UTF-8 encoded ``words``, advancing all by one arc per step."""
        lengths = words.lengths
        labels = np.insert(words.values, words.bounds[1:], _END_LABEL)
        traversed_arcs = np.zeros(len(labels), np.int64)
        is_known = np.zeros(len(words), bool)
        active_words = np.arange(len(words) if self.arcs else 0)
        position = words.bounds[active_words] + active_words
        state = np.full(len(active_words), self._start, np.int32)
        while len(active_words):
            label = labels[position]
            key = state * _NUM_LABELS + label
            traversed_arcs[position] = arc = np.searchsorted(self._keys[:-1], key)
            has_arc = self._keys[arc] == key
            is_known[active_words[has_arc & (label == _END_LABEL)]] = True
            can_advance = has_arc & (label != _END_LABEL)
            active_words = active_words[can_advance]
            position = position[can_advance] + 1
            state = self._targets[arc[can_advance]]
        paths = Ragged(
            traversed_arcs[np.repeat(is_known, lengths + 1)],
            lengths_to_offsets((lengths + 1) * is_known),
        )
        return is_known, paths.expand(self._emissions)
