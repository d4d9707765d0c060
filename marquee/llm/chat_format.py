"""Chat messages as one training text, with turns marked and control strings escaped.

A message's content is a list of typed parts. A visitor flattens them in order: text stays text,
and every image, recording or document becomes a placeholder, for which it records the attachment
and how many tokens the placeholder will expand to. Control strings inside texts and roles are
escaped reversibly, so nothing that a user writes can open or close a turn.

Every message is formatted on its own, one row per message. A conversation's text is its messages'
texts in order; ``conversation_digests`` reads it back as a stream, so a conversation of any length
needs little memory.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART_TYPE = (
    "struct<type string, text string, ref string, width int, height int, seconds double, pages int>"
)
FORMATTED_TYPE = (
    "conv_id long, turn long, formatted string, loss_start int, loss_end int, expanded_tokens long,"
    " attachments array<struct<slot:int,type:string,ref:string,tokens:long>>"
)
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any ``<|``: one backslash more between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line, without control strings."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """The role that ``escape_role`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass(frozen=True)
class TokenCosts:
    """How many tokens an attachment takes: by image patch, by second and by page."""

    patch_pixels: int = 28
    per_second: float = 25.0
    per_page: int = 600


@dataclass
class PartVisitor:
    """Flattens the parts of one message into text, placeholders and attachment records."""

    costs: TokenCosts
    pieces: list[str] = field(default_factory=list)
    plain: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict | None) -> None:
        """Dispatch on the part's type; a missing part or type counts as text."""
        part = part or {}
        kind = part.get("type") or "text"
        visitor = getattr(self, f"visit_{kind}", None)
        if visitor is None:
            raise ValueError(f"unknown content part type: {kind!r}")
        visitor(part)

    def visit_text(self, part: dict) -> None:
        self.plain.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        width, height = (math.ceil((part.get(k) or 0) / self.costs.patch_pixels) for k in ("width", "height"))
        self.attach(part, max(1, width * height))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, max(1, math.ceil((part.get("seconds") or 0) * self.costs.per_second)))

    def visit_document(self, part: dict) -> None:
        self.attach(part, max(1, (part.get("pages") or 0) * self.costs.per_page))

    def attach(self, part: dict, tokens: int) -> None:
        """Leave a placeholder and record what belongs there."""
        self.close_text()
        self.pieces.append(f"<|{part['type']}|>")
        slot = len(self.attachments)
        self.attachments.append(
            {"slot": slot, "type": part["type"], "ref": part.get("ref"), "tokens": tokens}
        )

    def close_text(self) -> None:
        """Escape adjacent texts together, so that no control string forms across parts."""
        self.pieces.append(escape("".join(self.plain)))
        self.plain.clear()

    def content(self) -> str:
        self.close_text()
        return "".join(self.pieces)


def format_message(role: str | None, parts: list[dict] | None, costs: TokenCosts) -> dict:
    """One formatted turn, the range of its text that counts for the loss, and its attachments."""
    visitor = PartVisitor(costs)
    for part in parts or []:
        visitor.visit(part)
    content = visitor.content()
    head = f"{START}{escape_role(role or '')}\n"
    learned = len(content) if role == "assistant" else 0
    return {
        "formatted": head + content + END,
        "loss_start": len(head),
        "loss_end": len(head) + learned,
        "expanded_tokens": sum(a["tokens"] for a in visitor.attachments),
        "attachments": visitor.attachments,
    }


def text_parts(messages: DataFrame) -> DataFrame:
    """Messages with a plain ``text`` as messages whose ``content`` is one text part."""
    names = re.findall(r"(\w+) (\w+)", PART_TYPE)
    values = {"type": F.lit("text"), "text": F.col("text")}
    part = F.struct(*(values.get(n, F.lit(None)).cast(t).alias(n) for n, t in names))
    return messages.select("conv_id", "turn", "role", F.array(part).alias("content"))


def format_chat(messages: DataFrame, costs: TokenCosts = TokenCosts()) -> DataFrame:
    """Format ``messages`` (``conv_id``, ``turn``, ``role``, ``content`` parts), one row each.

    ``formatted`` is the turn's text; code points ``loss_start`` to ``loss_end`` of it are what an
    assistant is trained to say. Null texts, parts, contents and roles count as empty; repeated
    rows stay; an unknown part type is an error; an empty table gives an empty result.
    """

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            rows = [
                {"conv_id": m["conv_id"], "turn": m["turn"]} | format_message(m["role"], m["content"], costs)
                for m in table.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=FORMATTED_ARROW)

    cut = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "content")
    return cut.mapInArrow(batches, FORMATTED_TYPE)


FORMATTED_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("formatted", pa.string()),
        ("loss_start", pa.int32()),
        ("loss_end", pa.int32()),
        ("expanded_tokens", pa.int64()),
        (
            "attachments",
            pa.list_(
                pa.struct(
                    [("slot", pa.int32()), ("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]
                )
            ),
        ),
    ]
)


class TurnReader:
    """Reads turns back from formatted text that arrives in pieces."""

    def __init__(self) -> None:
        self.rest = ""

    def feed(self, piece: str) -> Iterator[tuple[str, str]]:
        """The role and text of each turn that ``piece`` completes."""
        self.rest += piece
        end = 0
        for turn in TURN.finditer(self.rest):
            if turn.start() != end:
                raise ValueError("text between turns")
            end = turn.end()
            yield unescape_role(turn[1]), unescape(turn[2])
        self.rest = self.rest[end:]


@dataclass
class Digest:
    """Running digests of one conversation."""

    conv_id: int
    reader: TurnReader = field(default_factory=TurnReader)
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0
    turns: hashlib._Hash = field(default_factory=hashlib.sha256)
    loss: hashlib._Hash = field(default_factory=hashlib.sha256)

    def add(self, formatted: str, start: int, end: int) -> None:
        self.formatted_chars += len(formatted)
        for role, text in self.reader.feed(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[start:end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())

    def row(self) -> tuple:
        if self.reader.rest:
            raise ValueError("unfinished turn")
        return (
            self.conv_id,
            self.n_turns,
            self.turns.hexdigest(),
            self.loss_chars,
            self.loss.hexdigest(),
            self.formatted_chars,
        )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read each formatted conversation back and return its size and digests, one row each.

    Messages are taken by ``turn``, those without one last, and equal turns by their text; those
    without a conversation id make up one conversation. The sorted messages stream through the task,
    so no conversation is held in memory.
    """

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(DIGESTS_ARROW)
        arrays = [pa.array(c, f.type) for c, f in zip(columns, DIGESTS_ARROW, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, schema=DIGESTS_ARROW)

    def digests(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: Digest | None = None
        for table in tables:
            done = []
            for conv_id, text, start, end in zip(*(c.to_pylist() for c in table.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Digest(conv_id)
                current.add(text, start, end)
            yield batch(done)
        if current is not None:
            yield batch([current.row()])

    return (
        formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(
            digests,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
            " formatted_chars long",
        )
    )


DIGESTS_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)
