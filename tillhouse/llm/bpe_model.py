"""A BPE model with an end-of-word suffix, loaded from a ``tokenizers`` JSON file."""

import heapq
import json
import re
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from tillhouse.llm.ragged import Ragged, lengths_to_offsets
from tillhouse.llm.words import split_words, utf8_bytes

# Words of up to this many bytes use the vectorised merge; longer ones are merged individually with a heap.
SHORT_WORD_BYTES = 48

# The normalisation and pre-tokenization a file must declare. They guarantee that no word spans whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin letters and common punctuation: already normalised, with the same categories and lowercase forms in every
# Unicode version. The dotted capital I is excluded because it lowercases to two characters.
_SIMPLE_TEXT_PATTERN = r"^[!-~\x{A1}-\x{12F}\x{131}-\x{24F}\x{2010}-\x{2027}]*$"
_WORD_SPACING_REPLACEMENT = WORD_PATTERN, r"\0 "


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if it is visible, otherwise the next unused one from U+0100."""
    substitutes = map(chr, count(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if not (
        definition["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and definition["decoder"] is None
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "normalized")
        )
        and not any(
            regex.search(rf"\s|^(?:{WORD_PATTERN})$", token["content"])
            for token in added_tokens
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE that drops white space and has no decoder is supported"
        )


class BpeModel:
    """Pre-tokenizes texts into words, encodes words as token ids and decodes ids back to text."""

    def __init__(self, content: bytes):
        definition = json.loads(content)
        _check_supported(definition)
        model = definition["model"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = np.array(
            [vocab[symbol] for symbol in _bytes_to_unicode()], np.int32
        )
        self._final_ids = np.array(
            [vocab[symbol + word_suffix] for symbol in _bytes_to_unicode()], np.int32
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = [vocab[left] << 32 | vocab[right] for left, right in merges]
        self._pairs = pd.Index(pairs, np.int64)
        self._ranks = dict(zip(pairs, count()))
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        # Special tokens are treated as words. WORD_PATTERN would split them, so no regular word can collide with one.
        self._special_ids = special_tokens
        self._special = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(WORD_PATTERN), "removed", invert=True
        )

    def words(self, texts: pa.StringArray) -> tuple[pa.StringArray, Ragged]:
        """Return the distinct normalised words of ``texts``, and each text as a list of indices into them."""
        chunks, chunk_indices = split_words(texts)
        spaced = pc.utf8_lower(chunks)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(spaced))
        spaced = pc.replace_with_mask(
            spaced,
            has_non_alpha,
            pc.replace_substring_regex(
                spaced.filter(has_non_alpha), *_WORD_SPACING_REPLACEMENT
            ),
        )
        is_simple = pc.and_not(
            pc.match_substring_regex(chunks, _SIMPLE_TEXT_PATTERN),
            pc.match_substring_regex(chunks, self._special),
        )
        fallback_chunks = [
            " ".join(self._words_of(chunk))
            for chunk in chunks.filter(pc.invert(is_simple)).tolist()
        ]
        words, word_indices = split_words(
            pc.replace_with_mask(
                spaced, pc.invert(is_simple), pa.array(fallback_chunks, "string")
            )
        )
        return words, chunk_indices.expand(word_indices)

    def _words_of(self, chunk: str) -> list[str]:
        """Split arbitrary text into words using the Unicode tables of the ``tokenizers`` library."""
        words = []
        for index, part in enumerate(re.split(f"({self._special})", chunk)):
            if index % 2:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return words

    def merge(self, words: pa.StringArray) -> Ragged:
        """Encode each word's bytes as token ids by merging the leftmost lowest-rank pair until no merge applies."""
        word_bytes = utf8_bytes(words)
        symbols = Ragged(self._inner_ids[word_bytes.values], word_bytes.bounds)
        symbols.values[word_bytes.bounds[1:] - 1] = self._final_ids[
            word_bytes.values[word_bytes.bounds[1:] - 1]
        ]
        is_special = pc.is_in(words, pa.array(self._special_ids, pa.string())).to_numpy(
            zero_copy_only=False
        )
        needs_fallback = is_special | (word_bytes.lengths > SHORT_WORD_BYTES)
        fallback_ids = [
            (
                [self._special_ids[words[index].as_py()]]
                if is_special[index]
                else self._merge_long(
                    symbols.values[
                        symbols.bounds[index] : symbols.bounds[index + 1]
                    ].tolist()
                )
            )
            for index in np.flatnonzero(needs_fallback)
        ]
        in_short_word = np.repeat(~needs_fallback, word_bytes.lengths)
        merged = self._merge_short(
            symbols.values[in_short_word], symbols.owners[in_short_word], len(words)
        )
        return merged.replace(
            np.flatnonzero(needs_fallback), Ragged.from_lists(fallback_ids)
        )

    def _merge_short(
        self, symbols: np.ndarray, word_indices: np.ndarray, num_words: int
    ) -> Ragged:
        """Apply one merge to every unfinished word per pass. ``ranks[i]`` is the merge rank of symbols i and i + 1."""
        no_rank = len(self._pairs)
        ranks = np.full(len(symbols), no_rank)
        stale = np.arange(len(symbols))
        finished_symbols = [symbols[:0]]
        finished_word_indices = [word_indices[:0]]
        while len(symbols):
            ranks[stale] = no_rank
            stale = stale[(stale >= 0) & (stale < len(symbols) - 1)]
            stale = stale[word_indices[stale] == word_indices[stale + 1]]
            new_ranks = self._pairs.get_indexer(
                symbols[stale].astype(np.int64) << 32 | symbols[stale + 1]
            )
            ranks[stale] = np.where(new_ranks < 0, no_rank, new_ranks)

            word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(symbols)), word_starts
            )
            unfinished = best_merges >> 32 < no_rank
            active_mask = np.repeat(
                unfinished, np.diff(word_starts, append=len(symbols))
            )
            finished_symbols.append(symbols[~active_mask])
            finished_word_indices.append(word_indices[~active_mask])

            left = best_merges[unfinished] & 0xFFFFFFFF
            symbols[left] = self._merged[ranks[left]]
            ranks[left] = -1
            active_mask[left + 1] = False
            symbols = symbols[active_mask]
            word_indices = word_indices[active_mask]
            ranks = ranks[active_mask]
            changed = np.flatnonzero(ranks < 0)
            stale = np.concatenate([changed - 1, changed])
        return Ragged.from_owners(
            np.concatenate(finished_symbols),
            np.concatenate(finished_word_indices),
            num_words,
        )

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or symbols[left] is None or next_index[left] == end:
                return None
            return self._ranks.get(symbols[left] << 32 | symbols[next_index[left]])

        heap = sorted(
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if rank != get_pair_rank(left):
                continue
            right = next_index[left]
            symbols[left], symbols[right] = int(self._merged[rank]), None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for neighbour in prev_index[left], left:
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [symbol for symbol in symbols if symbol is not None]

    def spell(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids into space-separated tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), " "
        )
