"""Byte-level BPE codec for encoding text, joining encoded segments and decoding token ids."""

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from clipwise.llm.text.arrays import lengths_to_offsets, to_list_array

# The byte-level BPE pre-tokenization pattern without its whitespace lookahead, which overflows
# the regex engine on long runs. ``Codec.encode`` splits whitespace runs itself.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
# Characters with the Unicode White_Space property.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_SPACE_RUN = re.compile(f"{_SPACE}{_SPACE}+")


class Codec:
    """BPE codec whose ids match the tokenizers library without added special tokens or padding.

    Merges are delegated to tiktoken, which is several times faster and gives identical results for
    every vocabulary that :meth:`from_file` accepts.
    """

    def __init__(self, ranks: dict[bytes, int], special_tokens: dict[str, int]) -> None:
        self._ranks = ranks
        self._specials = special_tokens
        self._size = max([*ranks.values(), *special_tokens.values()]) + 1
        self.id_type = np.min_scalar_type(self._size - 1)
        special_patterns = sorted(map(re.escape, special_tokens), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")

    @classmethod
    def from_file(cls, path: str) -> "Codec":
        """Load a byte-level BPE from a JSON file in the tokenizers library's format."""
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        if not _is_standard_byte_bpe(spec) or not _merges_follow_ids(spec, spec_json):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        byte_decoder = _build_byte_alphabet()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        return cls(ranks, special_tokens)

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, mapping special token strings to their reserved ids."""
        ids = []
        for position, part in enumerate(self._special.split(text)):
            if position % 2:
                ids.append(self._specials[part])
            else:
                for span in _split_whitespace_runs(part):
                    ids += self._merger.encode_ordinary(span)
        return ids

    def join(self, segments: Sequence[np.ndarray]) -> list[int]:
        """Combine separately encoded segments into the token ids of the full text.

        Segments may be split at any character boundary. A window around each boundary is
        re-encoded, growing by one word on each side until the ids stop changing. No token spans
        the start of a word, so the result is exact.
        """
        ids, result, consumed = np.concatenate(segments).tolist(), [], 0
        is_word_start = self._opens_word
        for boundary in np.cumsum(
            [len(segment) for segment in segments[:-1]], dtype=int
        ).tolist():
            if boundary <= consumed:
                continue
            result += ids[consumed:boundary]
            start, consumed, converged = len(result), boundary, False
            while not converged:
                start = next(
                    (i for i in range(start - 1, 0, -1) if is_word_start[result[i]]), 0
                )
                end = next(
                    (i for i in range(consumed + 1, len(ids)) if is_word_start[ids[i]]),
                    len(ids),
                )
                window = result[start:] + ids[consumed:end]
                reencoded = self.encode(self._merger.decode(window))
                result[start:], consumed, converged = (
                    reencoded,
                    end,
                    reencoded == window,
                )
        return result + ids[consumed:]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, skipping unknown ids and replacing invalid UTF-8."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < self._size), ids, self._size)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        byte_strings = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "codec",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._specials,
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        id_to_token |= {rank: token.encode() for token, rank in self._specials.items()}
        return pa.array(
            [id_to_token.get(rank, b"") for rank in range(self._size + 1)], pa.binary()
        )

    @cached_property
    def _opens_word(self) -> list[bool]:
        """Whether each token starts with a space followed by a letter or digit, indexed by id."""
        decoded_tokens = (
            token.decode(errors="replace") for token in self._tokens.to_pylist()
        )
        return [text[:1] == " " and text[1:2].isalnum() for text in decoded_tokens]


def _split_whitespace_runs(text: str) -> Iterator[str]:
    """Split before the last character of each whitespace run, keeping it with the text after it."""
    start = 0
    for match in _SPACE_RUN.finditer(text):
        if match.end() < len(text):
            yield text[start : match.end() - 1]
            start = match.end() - 1
    yield text[start:]


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the non-printable bytes they represent in vocabulary files."""
    non_printable = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printable, 256))


def _is_standard_byte_bpe(spec: dict) -> bool:
    """Check for a BPE with only standard pre-tokenization and no word starts in special tokens."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not spec["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(r"[^\w\s]\S*", token["content"])
            and not any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in spec["added_tokens"]
        )
    )


def _merges_follow_ids(spec: dict, spec_json: str) -> bool:
    """Check that merging in token id order is equivalent to applying the merge rules.

    Merged token ids must be ascending, and every ordinary token must encode to a single token.
    """
    vocabulary = spec["model"]["vocab"]
    model = Tokenizer.from_str(spec_json).model
    merged_ids = [
        vocabulary["".join(rule).replace(" ", "")] for rule in spec["model"]["merges"]
    ]
    ordinary_tokens = vocabulary.keys() - {
        token["content"] for token in spec["added_tokens"]
    }
    return merged_ids == sorted(merged_ids) and all(
        len(model.tokenize(token)) == 1 for token in ordinary_tokens
    )
