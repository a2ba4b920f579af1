"""Chat template for rendering turns and their typed parts as text, and parsing them back.

    <s>[SYSTEM]...[/SYSTEM][INST]What is this?[IMAGE][/INST][ASSISTANT]A cat.</s>

Any other role is rendered as ``[ROLE]name[SAYS]...[/ROLE]``. Control tokens in text or role names are
escaped by inserting a backslash after their first character, even if backslashes are already there.
Escaped text therefore contains no control tokens, and removing one backslash restores the original.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import Any, NamedTuple

BOS_TOKEN = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASSISTANT]", "</s>"),
}
OTHER_ROLE_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
PLACEHOLDERS = {
    "image": "[IMAGE]",
    "audio": "[AUDIO]",
    "document": "[DOCUMENT]",
    "unknown": "[ATTACHMENT]",
}
CONTROL_TOKENS = (
    BOS_TOKEN,
    *sum(TURN_DELIMITERS.values(), ()),
    *OTHER_ROLE_DELIMITERS,
    *PLACEHOLDERS.values(),
)
LOSS_ROLE = "assistant"

_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(token[1:]) for token in CONTROL_TOKENS)}))"
)
_TO_ESCAPE = re.compile(rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}")
_ESCAPED = re.compile(rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}")
_TURN_DELIMITER_PATTERN = re.compile(
    f"({'|'.join(map(re.escape, (*sum(TURN_DELIMITERS.values(), ()), *OTHER_ROLE_DELIMITERS)))})"
)

Part = Mapping[str, Any]


def escape(text: str) -> str:
    """Escape all control tokens in ``text``."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return _ESCAPED.sub(r"\1", text)


class AttachmentTokenCosts(NamedTuple):
    """Model-specific rates for converting attachment sizes to token counts. Unknown sizes default to one unit."""

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256


class TurnWriter:
    """A visitor that flattens the parts of one turn into ``text``, ``loss_spans`` and ``attachments``."""

    def __init__(self, role: str, token_costs: AttachmentTokenCosts) -> None:
        self.role, self.expansion = role, token_costs
        self.text = ""
        self.loss_spans = []
        self.attachments = []

    def write(self, parts: Iterable[Part | None]) -> "TurnWriter":
        role_start, content_start, role_end = OTHER_ROLE_DELIMITERS
        opening, closing = TURN_DELIMITERS.get(self.role) or (
            role_start + escape(self.role) + content_start,
            role_end,
        )
        self.text = opening
        for kind, group in groupby(
            filter(None, parts), key=lambda part: part.get("type") or "text"
        ):
            # Merge adjacent text parts before escaping, so a control token can't be injected by splitting it across parts.
            for part in (
                [{"text": "".join(part.get("text") or "" for part in group)}]
                if kind == "text"
                else group
            ):
                getattr(self, f"visit_{kind}", self.visit_unknown)(part)
        self.text += closing
        return self

    def visit_text(self, part: Part) -> None:
        start = len(self.text)
        self.text += escape(part["text"])
        if self.role == LOSS_ROLE and part["text"]:
            self.loss_spans.append((start, len(self.text)))

    def visit_image(self, part: Part) -> None:
        patches_x, patches_y = (
            math.ceil(_size(part, dim) / self.expansion.patch_pixels)
            for dim in ("width", "height")
        )
        self._attach("image", part, patches_x * patches_y)

    def visit_audio(self, part: Part) -> None:
        self._attach(
            "audio",
            part,
            math.ceil(_size(part, "seconds") * self.expansion.tokens_per_second),
        )

    def visit_document(self, part: Part) -> None:
        self._attach(
            "document",
            part,
            math.ceil(_size(part, "pages")) * self.expansion.tokens_per_page,
        )

    def visit_unknown(self, part: Part) -> None:
        self._attach("unknown", part, 1)

    def _attach(self, kind: str, part: Part, n_tokens: int) -> None:
        self.attachments.append((len(self.text), kind, part.get("uri"), n_tokens))
        self.text += PLACEHOLDERS[kind]


def _size(part: Part, field: str) -> float:
    return part[field] if 0 < (part.get(field) or 0) < math.inf else 1


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn. Attachment placeholders are left in place."""
    role_by_delimiter = {
        opening: role for role, (opening, _) in TURN_DELIMITERS.items()
    }
    fragments = iter(_TURN_DELIMITER_PATTERN.split(formatted_text)[1:])
    role = ""
    for delimiter, content in zip(fragments, fragments):
        if delimiter == OTHER_ROLE_DELIMITERS[0]:
            role = unescape(content)
        elif delimiter in role_by_delimiter or delimiter == OTHER_ROLE_DELIMITERS[1]:
            yield role_by_delimiter.get(delimiter, role), unescape(content)
