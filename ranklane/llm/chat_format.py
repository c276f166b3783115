"""Chat records of many layouts as training texts with a loss mask.

A record is JSON. The nested paths of its fields are hashed to a fingerprint,
which selects the declared layout that says where turns, roles and texts lie.
The turns are then written between marks. Marks inside a text are escaped, so
that a formatted text reads back to the very turns it was made from.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType


@dataclass(frozen=True)
class Layout:
    """Where records of one kind keep their turns: in the list ``turns``, or in one field per role."""

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    #: Other names of roles.
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        return {f"{self.turns}[].{f}" for f in (self.role, self.text)} if self.turns else {f for f, _ in self.fields}

    def read(self, record: dict) -> list[tuple[str, str]]:
        """Roles and texts in order; what is null or missing is empty."""
        if not self.turns:
            return [(role, _text(record.get(f))) for f, role in self.fields]
        rows = [(_text(t.get(self.role)), _text(t.get(self.text))) for t in record[self.turns]]
        return [(self.roles.get(role, role), text) for role, text in rows]


LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("conversations", "conversations", "from", "value", roles={"human": "user", "gpt": "assistant"}),
    Layout("dialog", "dialog", "speaker", "utterance"),
    Layout("prompt", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("instruction", fields=(("instruction", "user"), ("output", "assistant"))),
    Layout("system_instruction", fields=(("system", "system"), ("instruction", "user"), ("output", "assistant"))),
)


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def field_paths(record: object, above: str = "") -> set[str]:
    """The nested paths of a record's fields, such as ``messages[].role``; an empty list is a path of its own."""
    if isinstance(record, dict):
        return {p for k, v in record.items() for p in field_paths(v, f"{above}.{k}" if above else k)}
    if isinstance(record, list) and record:
        return {p for v in record for p in field_paths(v, f"{above}[]")}
    return {f"{above}[]" if isinstance(record, list) else above}


def fingerprint(paths: set[str]) -> str:
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


class Layouts:
    """Layouts by the fingerprint of their paths. Paths that no layout uses, such as an id, don't count."""

    def __init__(self, layouts: Sequence[Layout]):
        self.used = {p for x in layouts for p in x.paths()} | {f"{x.turns}[]" for x in layouts if x.turns}
        self.by_print = {fingerprint(x.paths()): x for x in layouts}
        for x in layouts:
            if x.turns:  # a list may be empty, or its roles or texts may all be missing
                self.by_print |= {fingerprint({p}): x for p in (*x.paths(), f"{x.turns}[]")}

    def find(self, record: object) -> Layout | None:
        return self.by_print.get(fingerprint(field_paths(record) & self.used)) if isinstance(record, dict) else None


@dataclass(frozen=True)
class Template:
    """Marks before and after a turn's text. Each opens with a control string that texts can't contain unescaped."""

    opening: str = "###"
    closing: str = "</turn>"

    @property
    def _marks(self) -> str:
        return f"({re.escape(self.opening)}|{re.escape(self.closing)})"

    def escape(self, text: str) -> str:
        """One more backslash before each control string."""
        return re.sub(rf"(\\*){self._marks}", r"\\\1\2", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"\\(\\*){self._marks}", r"\1\2", text)

    def write(self, turns: Sequence[tuple[str, str]], learned: str) -> tuple[str, list[tuple[int, int]]]:
        """The formatted text, and where the texts of the role ``learned`` begin and end in it."""
        parts, spans, at = [], [], 0
        for role, text in turns:
            head = f"{self.opening} {self.escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}:\n"
            body = self.escape(text)
            if role == learned:
                spans.append((at + len(head), at + len(head) + len(body)))
            parts += [head, body, tail := f"\n{self.closing}\n"]
            at += len(head) + len(body) + len(tail)
        return "".join(parts), spans

    def read(self, text: str) -> list[tuple[str, str]]:
        """The turns of a formatted text."""
        turns, at, tail = [], 0, f"\n{self.closing}\n"
        while at < len(text):
            line = text.index("\n", at)
            end = text.index(tail, line + 1)
            role = self.unescape(text[at + len(self.opening) + 1 : line - 1])
            turns.append((re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role), self.unescape(text[line + 1 : end])))
            at = end + len(tail)
        return turns


_TURNS = ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))
_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def format_chats(df: DataFrame, record: str = "record", keep: Sequence[str] = ("conv_id",), layouts: Sequence[Layout] = LAYOUTS, template: Template = Template(), learned: str = "assistant") -> DataFrame:
    """``keep``, ``layout`` (its name), ``formatted`` and ``loss``, the spans of code points that a model learns from.

    Records that are null, no JSON object or of no known layout stay, with null in
    these three columns. A conversation without turns is an empty text. Repeated
    records are formatted each; an empty table stays empty.
    """
    names = [*keep, "layout", "formatted", "loss"]
    schema = StructType([*[StructField(c, df.schema[c].dataType) for c in keep], StructField("layout", StringType()), StructField("formatted", StringType()), StructField("loss", _SPANS)])
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def one(known: Layouts, raw: str | None) -> tuple:
        try:
            layout = known.find(found := json.loads(raw or "null"))
        except ValueError:
            layout = None
        return (layout.name, *template.write(layout.read(found), learned)) if layout else (None, None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Layouts(layouts)
        for batch in batches:
            done = [one(known, raw.as_py()) for raw in batch.column(len(keep))]
            made = [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.string()), pa.array([d[2] and [dict(zip(("start", "end"), s)) for s in d[2]] if d[2] is not None else None for d in done], spans)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], names=names)

    return df.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(record).cast("string").alias("record")).mapInArrow(run, schema)


def read_chats(df: DataFrame, keep: Sequence[str] = ("conv_id",), template: Template = Template()) -> DataFrame:
    """``keep``, the ``turns`` that formatted texts hold, and ``learned``, the texts under their loss mask; both unescaped."""
    schema = StructType([*[StructField(c, df.schema[c].dataType) for c in keep], StructField("turns", _TURNS), StructField("learned", ArrayType(StringType()))])
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = (batch.column(len(keep) + i).to_pylist() for i in range(2))
            read = [t if t is None else [dict(zip(("role", "text"), x)) for x in template.read(t)] for t in texts]
            learned = [t if t is None else [template.unescape(t[s["start"] : s["end"]]) for s in own] for t, own in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(read, turns), pa.array(learned, pa.list_(pa.string()))], names=schema.fieldNames())

    return df.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], "formatted", "loss").mapInArrow(run, schema)
