"""Token ids of whole texts, as the ``tokenizers`` library gives them for a tokenizer file.

Word-level BPE vocabularies with an end-of-word mark are also encoded here by
``tiktoken``, about three times as fast: each word gets a final NUL byte that
stands for the mark.  Only texts of common Latin characters take that way; the
library itself encodes the rest, and all texts for other kinds of tokenizers.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

END = "</w>"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same split for the characters that _UNUSUAL lets through.
_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\s\w]|_)+")
#: Control and non-Latin characters, dotted capital I, NUL, and what may start a special token.
_UNUSUAL = re.compile(r"[^\t-\r\x20-\x7e\xa0-įı-ɏ‐-‧€]|<\|")


def tokenizer_text(path: str | None = None) -> str:
    """The content of a tokenizer file, by default word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts without special tokens."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.fast = None
        spec = json.loads(content)
        model, before = spec["model"], json.dumps(spec["pre_tokenizer"])
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if model.get("end_of_word_suffix") == END and json.dumps(_SPLIT) in before and steps == ["NFC", "Replace", "Lowercase"]:
            byte, ranks = _byte_of(), {}
            special = {t["content"] for t in spec["added_tokens"]}
            for token, rank in model["vocab"].items():
                if token not in special:
                    last = token.endswith(END) and token != END
                    ranks[bytes(byte[c] for c in (token[:-len(END)] if last else token)) + b"\0" * last] = rank
            if len(ranks) == len(model["vocab"].keys() - special):
                self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if self.fast is None or _UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        words = _WORDS.findall(text.lower())
        return np.array(self.fast.encode_ordinary("\0".join(words) + "\0") if words else [], "<u4")
