"""Helpers for labelled text spans. Offsets are zero-based code point indices, and a span's end is exclusive."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, transform

from granary.llm.batches import make_text_udf

SPANS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _replace_spans_in_text(text: str, spans: list[dict], replacement: str) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [
                text[cursor : span["start"]],
                replacement.format(kind=span["kind"]),
            ]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with ``replacement``, filling in any ``{kind}`` placeholder. Overlapping spans are merged."""

    def replace_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [
                _replace_spans_in_text(text, spans or [], replacement)
                for text, spans in rows
            ],
            pa.string(),
        )

    return make_text_udf(replace_batch, "string")(text, spans)


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listing(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )
