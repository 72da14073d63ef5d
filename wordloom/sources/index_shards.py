"""Lines of earlier inverted-index outputs: ``word TAB postings ordinal``.

Two layouts exist. ``docs``: the documents separated by runs of blanks
(``  d1 d2 N``). ``postings``: items ``doc #tf`` joined by ``, `` with a
trailing comma (`` d1 #3, d2 #1,  N``). Every line ends with a blank and the
ordinal. A document name may hold blanks in the postings layout (the item is
split at its last `` #``); in the docs layout a blank always separates names.
Parsing is done with built-in string and higher-order functions, one pass
per line, and malformed lines are set aside with the layout they claimed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ITEM = r"(?s)\A(.+) #([0-9]+)\z"
_BODY = r"(?s)\A(.*) ([0-9]+)\z"


def _parsed(index_shards: DataFrame) -> DataFrame:
    raw = F.col("raw")
    tabs = F.length(raw) - F.length(F.regexp_replace(raw, "\t", ""))
    word = F.substring_index(raw, "\t", 1)
    body = F.substring_index(raw, "\t", -1)
    shape_ok = (tabs == 1) & (word != "") & body.rlike(_BODY)
    rest = F.regexp_extract(body, _BODY, 1)
    ordinal = F.regexp_extract(body, _BODY, 2).try_cast("bigint")

    doc_names = F.filter(F.split(rest, " +"), lambda d: d != "")
    docs_items = F.transform(doc_names, lambda d: F.struct(d.alias("doc"), F.lit(None).cast("bigint").alias("tf")))

    trimmed = F.regexp_replace(F.regexp_replace(rest, r"\A +| +\z", ""), r",\z", "")
    raw_items = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ", "))
    postings_items = F.transform(
        raw_items,
        lambda it: F.struct(
            F.when(it.rlike(_ITEM), F.regexp_extract(it, _ITEM, 1)).alias("doc"),
            F.when(it.rlike(_ITEM), F.regexp_extract(it, _ITEM, 2).try_cast("bigint")).alias("tf"),
        ),
    )
    layout = F.col("layout")
    items = F.when(layout == "docs", docs_items).when(layout == "postings", postings_items)
    staged = index_shards.select(
        "shard_id", "line_no", "raw", "layout", word.alias("word"), ordinal.alias("ordinal"),
        F.when(shape_ok, items).alias("items"),
    )
    valid = (
        F.col("items").isNotNull()
        & (F.size("items") > 0)
        & F.forall("items", lambda it: it["doc"].isNotNull() & ((layout == "docs") | it["tf"].isNotNull()))
        & F.col("ordinal").isNotNull()
    )
    return staged.withColumn("valid", F.coalesce(valid, F.lit(False)))


def read_index(index_shards: DataFrame) -> DataFrame:
    """Posting entries of well-formed index lines, repeats kept.

    Columns: shard_id, line_no, word (as stored), doc, tf (null in the docs
    layout), ordinal.
    """
    good = _parsed(index_shards).where("valid")
    return good.select("shard_id", "line_no", "word", "layout", F.inline("items"), "ordinal").select(
        "shard_id", "line_no", "word", "doc", "tf", "ordinal", "layout"
    )


def index_quarantine(index_shards: DataFrame) -> DataFrame:
    """Malformed index lines: shard_id, line_no, raw, layout."""
    return _parsed(index_shards).where(~F.col("valid")).select("shard_id", "line_no", "raw", "layout")
