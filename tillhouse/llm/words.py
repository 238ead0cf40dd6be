"""Split a batch of texts into dictionary-encoded words."""

import string

import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.ragged import Ragged, lengths_to_offsets

_WORD_BYTES = frozenset((string.ascii_letters + string.digits).encode()) | frozenset(
    range(128, 256)
)
_NON_WORD_TO_SPACE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
)


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, Ragged]:
    """Split on ASCII whitespace. Return the distinct words and each text as a list of word indices."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    return words.dictionary, Ragged(
        words.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
    )


def utf8_bytes(texts: pa.StringArray) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    _, offsets, data = texts.buffers()
    data = data or pa.py_buffer(b"")
    byte_values = pa.Array.from_buffers(pa.uint8(), data.size, [None, data])
    byte_lists = pa.Array.from_buffers(
        pa.list_(pa.uint8()),
        len(texts),
        [None, offsets],
        0,
        texts.offset,
        [byte_values],
    )
    return Ragged.from_arrow(byte_lists)


def split_terms(texts: pa.StringArray) -> tuple[pa.StringArray, Ragged]:
    """Like :func:`split_words`, but lowercase A-Z and split on every non-alphanumeric ASCII character."""
    text_bytes = utf8_bytes(texts)
    normalized = text_bytes.values.tobytes().translate(_NON_WORD_TO_SPACE).lower()
    offsets = pa.py_buffer(text_bytes.bounds.astype("int32"))
    return split_words(
        pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(normalized))
    )
