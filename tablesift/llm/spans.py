"""Find pattern matches with their places in a text, by SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesift.llm.columns import let


def _starts(gaps: Column, found: Column) -> Column:
    """Where each match starts: the lengths of all gaps and matches before."""
    step = lambda acc, x: F.struct((acc["at"] + x["gap"] + x["len"]).alias("at"),
                                   F.array_append(acc["starts"], acc["at"] + x["gap"]).alias("starts"))
    lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                         lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("len")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(lengths, begin, step, lambda acc: acc["starts"])


def find_spans(text: Column, kind: str, pattern: str, valid=None) -> Column:
    """The leftmost non-overlapping matches of `pattern`, those for which
    `valid(value)` holds, as structs `start`, `end` (code points, end
    exclusive), `kind`, `value`.  A null text has none."""
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    place = lambda found: F.when(F.size(found) > 0, F.zip_with(
        _starts(F.split(text, pattern), found), found,
        lambda s, m: F.struct(s.alias("start"), (s + F.length(m)).alias("end"), F.lit(kind).alias("kind"),
                              m.alias("value")))).otherwise(none)
    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    spans = F.coalesce(spans, none)
    return F.filter(spans, lambda s: valid(s["value"])) if valid else spans


def span_list(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == F.lit(kind))).cast("long")


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of `others`."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def replace_spans(text: Column, spans: Column, by) -> Column:
    """The text with `by(span)` in place of each span.  The spans are sorted;
    one that begins inside an earlier one only extends it."""
    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        put = F.when(s["start"] >= acc["at"], F.concat(gap, by(s))).otherwise(F.lit(""))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.array_append(acc["parts"], put).alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, begin, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
