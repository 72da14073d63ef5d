"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, documents, folder of tables). Its result is
written as a table, which the next stage reads, so a failed run can resume from
the last complete one and no stage depends on another's executors.

The stages drop documents that don't resemble wanted ones, all but one of each
group of near copies, and passages found in several places; they then mix the
sources to target weights, repeating or leaving out documents, and encode what
is in the mix. All but the last return the columns they were given. Decisions go
back to the rows they were made for by what those hold, so ids may be missing or
shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import importance, mixing, repeated_passages, simhash, trie_bpe
from wordloom.llm.columns import row_key
from wordloom.llm.queries import read_documents, vocabulary, wanted_labels
from wordloom.session import work_path


ROW = ["__row", "__row_check"]


def _with_key(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with a key of the given columns, the same in every run."""
    return docs.select("*", *[k.alias(name) for k, name in zip(row_key(*[F.col(f"`{c}`") for c in columns]), ROW)])


def _repeated(keyed: DataFrame, decided: DataFrame) -> DataFrame:
    """Each row as often as ``copies`` says; rows equal in every column share out their sum."""
    per_row = decided.groupBy(*ROW).agg(
        F.sum("copies").cast("int").alias("__all"), F.min("copies").cast("int").alias("__least"), F.max("copies").cast("int").alias("__most")
    )

    def repeat(rows: DataFrame, times: str) -> DataFrame:
        return rows.select(*keyed.columns, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*keyed.columns)

    even = repeat(keyed.join(per_row.where("__most > 0 and __least = __most"), ROW), "__most")
    uneven = per_row.where("__least < __most")
    if uneven.isEmpty():
        return even
    return even.union(repeat(keyed.join(uneven, ROW).dropDuplicates(ROW), "__all"))


def keep_wanted(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that importance resampling draws."""
    keyed = _with_key(docs, docs.columns)
    drawn = importance.resample(keyed, importance.fit(docs, wanted_labels(spark, root)), carry=ROW)
    return _repeated(keyed, drawn.withColumn("copies", F.col("kept").cast("int"))).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; repeated rows once."""
    keyed = _with_key(docs, ["doc_id", "text"])
    # In the order of ids, missing ones last; the key decides between texts that share an id.
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", *ROW)
    found = simhash.near_copies(keyed.select(place.alias("place"), "text"), shingle=3, max_distance=2, id_col="place")
    others = found.where("place <> component_id").select("place.*").select(*ROW)
    return keyed.join(others, ROW, "left_anti").dropDuplicates(ROW).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 35 or more words that are found elsewhere."""
    cut = repeated_passages.remove_repeated_passages(docs, window=35)
    whole = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*[whole.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources repeats it."""
    keyed = _with_key(docs, docs.columns)
    return _repeated(keyed, mixing.mix(keyed, carry=ROW)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) of every document in the mix."""
    encoded = trie_bpe.encode(docs, vocabulary("byte_bpe_50k.json"))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("importance resampling", keep_wanted),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents of a folder of tables."""
    docs = read_documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"pipeline-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
