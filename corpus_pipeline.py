"""From raw documents to token ids: filter, remove repeats, mix the sources, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last return
the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from farelake.llm import bpe, line_dedup, mixing, quality_rules, shingle_join
from farelake.llm.jobs import read_table, tokenizer_file
from farelake.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without lines that repeat earlier ones."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Copies of which no line was left have no words any more; they go too.
    """
    return shingle_join.first_of_each_group(docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """In an order in which every stretch has the target mix of sources."""
    return mixing.in_mixed_order(docs)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``docs`` has such a column already."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With the place of each text in the mix, which files alone don't keep, and its token ids.

    ``text`` is what the ids decode to.  The new columns are ``position`` and ``token_ids``,
    with underscores behind them if ``docs`` has columns of these names.  The ids are
    stored before they are decoded, so that no task needs two Python workers at once.
    """
    columns, position, ids = docs.columns, free_name(docs, "position"), free_name(docs, "token_ids")
    encoded = bpe.encode(mixing.with_written_position(docs, position), tokenizer_file(), ids=ids)
    decoded = free_name(encoded, "decoded")
    encoded = materialize(encoded.drop("text"), "encoded-texts").orderBy(position)
    texts = bpe.decode(encoded, tokenizer_file(), ids=ids, text=decoded)
    return texts.select(*(F.col(decoded).alias(c) if c == "text" else F.col(f"`{c}`") for c in columns), position, ids)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
