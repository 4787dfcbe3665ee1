"""A wrapper around ``tokenizers`` that adds fast batch encoding and merges the token ids of adjacent chunks."""

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.corpus import to_list_array
from tillhouse.llm.word_memory import WordEncodingCache
from tillhouse.llm.words import concat_ranges

# A word end is a space or line feed after a non-whitespace character. Tokenization restarts at this boundary.
# These four bytes are the second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace.
UNICODE_SPACE_BYTES = b"\xc2\x9a\x80\x81"
WORD_END_PATTERN = re.compile(
    rb"(?<=[^\x00-\x20])(?<![%s].)[ \n]" % UNICODE_SPACE_BYTES, re.DOTALL
)

# Limit the batch size, because the tokenizer's Encoding objects take far more memory than the ids alone.
WORDS_PER_CALL = 2048

# Minimum number of bytes initially re-encoded on each side of a chunk boundary.
INITIAL_SEARCH_BYTES = 12

_PROBE_TEXT = "It's 12 o'clock,  Zoë!\n\n A\tb  c \n"


class Codec:
    """Encodes without special tokens, truncation or padding. The tokenizer must split its input at word ends."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )
        self._memory = WordEncodingCache(
            self._encode_words, max(self._tokenizer.get_vocab().values(), default=0)
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " and ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT]).encode()
        if self.encode([probe])[0].tolist() != self._encode_directly(probe):
            raise ValueError(
                "this tokenizer does not start afresh at word ends, so its chunks cannot be reused"
            )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, running the BPE merges once per distinct word."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _find_word_ends(np.frombuffer(data + b"\0", np.uint8))
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids, starts, counts = self._memory.ids_of(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_offsets = np.append(0, np.cumsum(counts[word_indices]))[
            np.searchsorted(bounds, text_offsets)
        ]
        return np.split(
            ids[concat_ranges(starts[word_indices], counts[word_indices])],
            token_offsets[1:],
        )[:-1]

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping out-of-vocabulary ids."""
        ids = sequences.flatten().to_numpy()
        if (
            self._tokenizer.decoder is None
            and (ids.view(np.uint32) < len(self._tokens)).all()
        ):
            # Without a decoder, the library just joins tokens with spaces. Arrow does that several times faster.
            tokens = self._tokens.take(ids)
            if not tokens.null_count:
                return pc.binary_join(
                    to_list_array(tokens, sequences.value_lengths().to_numpy()), " "
                )
        id_lists = [sequence.values.to_numpy().tolist() for sequence in sequences]
        return pa.array(
            self._tokenizer.decode_batch(id_lists, skip_special_tokens=False),
            pa.string(),
        )

    def stitch(
        self, text: bytes, ends: Sequence[int], parts: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Merge the token ids of consecutive, independently encoded parts into the encoding of ``text``."""
        if len(parts) == 1:
            return parts[0]
        ids = parts[0].tolist()
        for boundary, end, part in zip(ends, ends[1:], parts[1:]):
            self._append(ids, part.tolist(), text, boundary, end)
        return np.array(ids, np.int32)

    def _append(
        self, ids: list[int], next_ids: list[int], text: bytes, boundary: int, end: int
    ) -> None:
        """Extend the ``ids`` of ``text[:boundary]`` in place with ``next_ids``, the ids of ``text[boundary:end]``.

        Re-encodes a window around the boundary, widening it until both ends match the ids that it replaces.
        """
        radius = INITIAL_SEARCH_BYTES
        while True:
            match = WORD_END_PATTERN.search(text, boundary + radius, end)
            start = _find_word_end_before(text, boundary - radius)
            stop = match.start() if match else end
            left = self._encode_directly(text[start:boundary])
            right = self._encode_directly(text[boundary:stop])
            window_ids = self._encode_directly(text[start:stop])
            prefix_len = len(ids) - len(left)
            left_matches = start == 0 or (
                ids[prefix_len:] == left and window_ids[:1] == left[:1]
            )
            right_matches = stop == end or (
                next_ids[: len(right)] == right and window_ids[-1:] == right[-1:]
            )
            if left_matches and right_matches:
                ids[prefix_len:] = window_ids + next_ids[len(right) :]
                return
            radius *= 2

    def _encode_directly(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _encode_words(
        self, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words.slice(start, WORDS_PER_CALL)
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )


@lru_cache(maxsize=1)
def codec_for(definition: str) -> Codec:
    """Return the codec for a tokenizer's JSON definition, cached per process."""
    return Codec(definition)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions where ``WORD_END_PATTERN`` matches."""
    is_word_end = (data == ord(" ")) | (data == ord("\n"))
    is_word_end[1:] &= data[:-1] > ord(" ")
    for byte in UNICODE_SPACE_BYTES:
        is_word_end[2:] &= data[:-2] != byte
    return is_word_end


def _find_word_end_before(text: bytes, offset: int) -> int:
    """Return the position of a nearby word end before ``offset``, falling back to the start of the text."""
    distance = INITIAL_SEARCH_BYTES
    while offset > distance:
        if match := WORD_END_PATTERN.search(text, offset - distance, offset):
            return match.start()
        distance *= 2
    return 0
