"""Byte-level BPE vocabulary loaded from a `tokenizer.json` file.

Tokens are represented internally as *symbols*, numbered in merge order: the 256 base bytes, then
one per merge. `ids` maps each symbol to its token id in the file.
"""

import json
from pathlib import Path

BYTES = 256

# Tokenizer files map these bytes to the same code points, and all others to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(BYTES)) - set(_PRINTABLE))
_UNICODE_TO_BYTE = {0x100 + index: byte for index, byte in enumerate(_UNPRINTABLE)}


class Vocabulary:
    """Holds each symbol's bytes (`spellings`) and `ids`, `special` tokens, and `tokens` by id."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special: dict[bytes, int],
    ):
        self.special = special
        self.spellings = [bytes([byte]) for byte in range(BYTES)]
        self._halves: list[tuple[int, int]] = []
        self._merged: dict[tuple[int, int], int] = {}
        symbols: dict[bytes, int | None] = {
            bytes([byte]): byte for byte in range(BYTES)
        }
        for left, right in merges:
            if left not in symbols or right not in symbols:
                raise ValueError(
                    f"{left!r} and {right!r} are merged before both have been made"
                )
            pair = symbols[left], symbols[right]
            if None in pair or not self.may_follow(*pair):
                # This merge is unreachable because earlier merges always take precedence.
                symbols.setdefault(left + right, None)
                continue
            symbols[left + right] = self._merged[pair] = len(self.spellings)
            self.spellings.append(left + right)
            self._halves.append(pair)
        self.ids = [ids[token] for token in self.spellings]
        id_to_token = {
            token_id: token for token, token_id in (*ids.items(), *special.items())
        }
        self.tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file, rejecting any setting that would change the encoding."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _unsupported_settings(config):
            raise ValueError(
                f"{path} is not plain byte-level BPE: {', '.join(unsupported)}"
            )
        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        return cls(
            {
                _token_to_bytes(token): n
                for token, n in model["vocab"].items()
                if token not in special
            },
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs],
            {token.encode(): token_id for token, token_id in special.items()},
        )

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the two symbols' concatenated bytes as exactly this pair.

        Undoes their merges in reverse order. At each step, the two symbols at the boundary must not
        have a merge that ranks before the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = len(self.spellings)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < BYTES and right < BYTES:
                return True
            if left > right:
                rank_limit = left
                left = self._halves[left - BYTES][1]
            else:
                rank_limit = right + 1
                right = self._halves[right - BYTES][0]
        return False


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _unsupported_settings(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "model": model.get("type") != "BPE" or any(map(model.get, options)),
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added_tokens": any(
            " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in config["added_tokens"]
        ),
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]
