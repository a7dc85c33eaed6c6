"""Find personal data by labelling functions whose reliability is estimated.

Patterns propose spans.  Three labellers vote on each: its format, a gazetteer
of known prefixes and endings, and the words before it.  No labeller is
trusted as such: expectation maximisation estimates from the votes alone how
often each is right, which gives every span a probability.  With these soft
labels a naive Bayes classifier is trained on the spans' shape and
surroundings, and it decides about spans beyond the fixed patterns.  Texts are
handled by SQL functions only; the driver sees a table of vote patterns.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.llm.spans import apart_from, find_spans
from tablesift.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
LOCAL = r"[A-Za-z0-9._%+-]"
# A match starts where a run of its first characters does, or right after the
# previous match; this keeps long runs linear.
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Phone numbers without a country code, social security numbers and bank
# accounts: the classifier decides about them.
OTHER = (r"(?<![0-9A-Za-z+(-])(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
         r"|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})(?![0-9A-Za-z-])")

# Gazetteers: common top-level domains, calling codes, and countries with IBANs.
DOMAINS = "com org net edu gov io info de fr es it nl uk at ch be eu us ca mx ar br"
CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 46 47 48 49 52 54 55 61 81 86 91"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
# Words before a span that speak for and against personal data.
CUES = r"(?i)\b(phone|tel|telefon|teléfono|téléphone|call|fax|mail|e-mail|contact|card|karte|carte|tarjeta|iban|ssn|ip)\b"
COUNTER_CUES = r"(?i)\b(version|isbn|issn|order|invoice|article|page|figure|part|serial)\b"

BUCKETS = 256


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    n = F.length(digits)

    def digit(i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
        return d - F.when(d > 9, F.lit(9)).otherwise(F.lit(0))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda total, i: total + digit(i)) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """Matches of the fixed patterns by kind as listed, then by start."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.concat(
        find_spans(text, "email", EMAIL),
        find_spans(text, "ip", IP, lambda v: v.rlike(rf"^{part}(?:\.{part}){{3}}$")),
        find_spans(text, "card", CARD, lambda v: F.length(_digits(v)).between(16, 19) & luhn(_digits(v))),
        find_spans(text, "phone", PHONE, lambda v: F.length(_digits(v)).between(8, 15)))


def votes(span: Column, before: Column) -> Column:
    """Votes of the labellers: 1 for, -1 against, 0 without an opinion."""
    kind, value, digits = span["kind"], span["value"], _digits(span["value"])
    one_of = lambda x, words: F.when(x.isin(words.split()), F.lit(1)).otherwise(F.lit(-1))
    form = (F.when(kind == "other", F.when(value.rlike(r"^\(?[01]|^[0-9]{3}-00|^\(?(\d)\1\1"), F.lit(-1))
                   .otherwise(F.lit(1)))
            .otherwise(F.lit(1)))
    listed = (F.when(kind == "email", one_of(F.lower(F.substring_index(value, ".", -1)), DOMAINS))
              .when(kind == "ip", F.when(value.rlike(r"^(0|10|127|169\.254|192\.168|22[4-9]|2[3-5][0-9])\."), F.lit(-1))
                    .otherwise(F.lit(1)))
              .when(kind == "card", one_of(F.substring(digits, 1, 1), "3 4 5 6"))
              .when(kind == "phone", F.when(value.rlike(rf"^\+({'|'.join(CALLING_CODES.split())})"), F.lit(1))
                    .otherwise(F.lit(-1)))
              .when(value.rlike("^[A-Z]"), one_of(F.substring(value, 1, 2), IBAN_COUNTRIES))
              .otherwise(F.lit(0)))
    context = F.when(before.rlike(CUES), F.lit(1)).when(before.rlike(COUNTER_CUES), F.lit(-1)).otherwise(F.lit(0))
    return F.array(form, listed, context)


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with these votes is personal data.

    `patterns` counts the spans per vote pattern.  Starts from the majority of
    the votes and alternates between the labellers' reliabilities and the
    spans' probabilities."""
    belief = {v: min(0.9, max(0.1, 0.5 + 0.2 * sum(v))) for v in patterns}
    for _ in range(rounds):
        says = [defaultdict(lambda: [0.1, 0.1]) for _ in next(iter(patterns), ())]
        sums = [1.0, 1.0]
        for v, n in patterns.items():
            for y, p in enumerate((1 - belief[v], belief[v])):
                sums[y] += n * p
                for table, vote in zip(says, v, strict=True):
                    table[vote][y] += n * p
        for v in patterns:
            odds = math.log(sums[1] / sums[0]) + sum(
                math.log(table[vote][1] / sums[1]) - math.log(table[vote][0] / sums[0])
                for table, vote in zip(says, v, strict=True))
            belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def _features(value: Column, before: Column, after: Column) -> Column:
    """Buckets of the span's shape and of the words around it."""
    shape = F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), "[A-Za-z]+", "a")
    parts = (shape, F.regexp_extract(before, r"(\S*)\s*$", 1), F.regexp_extract(after, r"^\s*(\S*)", 1))
    return F.array(*[F.pmod(F.xxhash64(p), F.lit(BUCKETS)).cast("int") + i * BUCKETS for i, p in enumerate(parts)])


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every document.

    Returns per row `id`, `base` (spans of the fixed patterns) and `spans`: the
    base ones, then those of kind `other` that the classifier accepts.  Null and
    empty texts have none."""
    checkpoint_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))

    def described(s: Column) -> Column:
        before = F.substring(whole, F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40)))
        after = F.substring(whole, s["end"] + 1, F.lit(40))
        return F.struct(s.alias("span"), votes(s, before).alias("votes"),
                        _features(s["value"], before, after).alias("features"))

    scanned = (docs.select(F.col(doc_id).alias("id"), F.col(text), base_spans(whole).alias("base"),
                           find_spans(whole, "other", OTHER).alias("other"))
               .select("id", "base", F.transform(F.concat("base", apart_from(F.col("other"), F.col("base"))), described)
                       .alias("found")).checkpoint())
    found = scanned.select(F.explode("found").alias("f")).select("f.votes", "f.features")
    # 27 vote patterns at most.
    belief = estimate_reliability({tuple(r["votes"]): r["count"] for r in found.groupBy("votes").count().collect()})
    if not belief:
        return scanned.select("id", "base", F.col("base").alias("spans"))

    known = F.create_map(*[F.lit(x) for v, p in belief.items() for x in (",".join(map(str, v)), p)])
    soft = known[F.array_join(F.col("votes").cast("array<string>"), ",")]
    # One row per feature bucket at most.
    sums = (found.select(soft.alias("p"), F.explode("features").alias("bucket"))
            .groupBy("bucket").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect())
    yes, no = ({r["bucket"]: r[c] for r in sums} for c in ("yes", "no"))
    n = 3
    all_yes, all_no = sum(yes.values()) / n, sum(no.values()) / n
    weights = [math.log((yes.get(b, 0) + 0.5) / (all_yes + 0.5 * BUCKETS))
               - math.log((no.get(b, 0) + 0.5) / (all_no + 0.5 * BUCKETS)) for b in range(n * BUCKETS)]
    prior = math.log((all_yes + 1) / (all_no + 1))
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    odds = lambda f: F.aggregate(f["features"], F.lit(prior), lambda total, b: total + F.get(table, b))
    accepted = F.filter("found", lambda f: (f["span"]["kind"] == "other") & (odds(f) > 0))
    return scanned.select("id", "base", F.concat("base", F.transform(accepted, lambda f: f["span"])).alias("spans"))
