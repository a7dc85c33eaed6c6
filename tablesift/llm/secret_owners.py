"""Find credentials, and tell copied examples from live ones by who has them.

Every candidate's value is hashed and counted over the whole corpus: in how
many repositories and with how many owners does it occur?  A key that many
owners have comes from a manual or a sample file.  One that a single owner has
looks live.  Only SQL functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.llm.columns import pack
from tablesift.llm.spans import apart_from, find_spans, replace_spans
from tablesift.session import checkpoint_root

KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs of 20 characters in all, and of 24 hexadecimal digits.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
# Other tokens count only if they look random and belong to few owners.
TOKEN = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+"


def base_spans(text: Column) -> Column:
    """Matches of the fixed patterns by start, then by kind as listed."""
    found = F.concat(
        find_spans(text, "assign", ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 6),
        find_spans(text, "access", ACCESS), find_spans(text, "hex", HEX))
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    placed = F.sort_array(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["value"].alias("value"))))
    return F.transform(placed, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"]))


def _random_looking(value: Column) -> Column:
    """Capitals, small letters and at least four digits, well mixed."""
    return (value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("([0-9][^0-9]*){4}")
            & (F.size(F.array_distinct(F.split(value, ""))) >= 14))


def secret_value(span: Column) -> Column:
    """The credential itself, without the name that it is assigned to."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 2)).otherwise(span["value"])


def find_secrets(docs: DataFrame, repository: Column, owner: Column, copied_from: int = 3, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Credentials of every document.

    Returns per row `id`, `text_hash`, `base` (spans of the fixed patterns) and
    `spans`: the base ones and other random-looking tokens, each with
    `n_repositories`, `n_owners` and `live`.  A value of `copied_from` or more
    owners is a copied example and not live; other tokens are reported only if
    live.  Null and empty texts have no spans; a null repository or owner counts
    as one of its own."""
    checkpoint_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    scanned = (docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"),
                           F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                           F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                           base_spans(whole).alias("base"), find_spans(whole, "token", TOKEN, _random_looking)
                           .alias("tokens"))
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    candidates = (scanned.select("row", "repository", "owner",
                                 F.explode(F.concat("base", apart_from(F.col("tokens"), F.col("base")))).alias("span"))
                  .withColumn("secret", F.sha2(secret_value(F.col("span")), 256)))
    spread = (candidates.select("secret", "owner", "repository").distinct()
              .groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("secret").agg(F.sum("n").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners")))
    live = F.col("n_owners") < copied_from
    judged = (candidates.join(spread, "secret").where(live | (F.col("span.kind") != "token"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "span.start", "span.end", "span.kind", "span.value", "n_repositories", "n_owners",
                  live.alias("live")))).alias("spans")))
    none = F.array().cast(judged.schema["spans"].dataType)
    return (scanned.join(judged, "row", "left")
            .select("id", "text_hash", "base", F.coalesce("spans", none).alias("spans")))


def mask_secrets(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with live credentials and copied examples masked, each by
    its own mark; other texts and all other columns stay as they are."""
    marks = (found.where(F.size("spans") > 0).dropDuplicates(["id", "text_hash"])
             .select(F.struct("id", "text_hash", "spans").alias("found")))
    own = F.col("doc")[text]
    joined = pack(docs).join(marks, F.col("doc")[doc_id].eqNullSafe(F.col("found.id"))
                             & (F.xxhash64(own) == F.col("found.text_hash")), "left")
    mark = lambda s: F.when(s["live"], F.lit("[SECRET]")).otherwise(F.lit("[EXAMPLE KEY]"))
    masked = F.when(F.col("found").isNull(), own).otherwise(replace_spans(own, F.col("found.spans"), mark))
    return joined.select(*[(masked if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])
