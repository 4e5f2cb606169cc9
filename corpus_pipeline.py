"""Turn raw documents into a mixed, tokenised training corpus, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes it as Parquet
in the shared folder and gives the reread table to the next stage. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.bpe import encode_texts
from ordermart.llm.jaccard_join import near_duplicates
from ordermart.llm.mixing import mix_sources, small_side
from ordermart.llm.quality import judge_quality
from ordermart.llm.repeated_bytes import remove_repeated_bytes
from ordermart.session import cut_lineage, output_dir

#: A passage of so many bytes, or of so many words however short, may stand in one place only.
#: The bytes also find passages in scripts that put no spaces between words.
PASSAGE_BYTES, PASSAGE_WORDS = 256, 50


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk or toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judge_quality(docs, labels).where("_quality.keep").drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    extra = cut_lineage(near_duplicates(docs).where("not kept").select("doc_id"))
    return docs.join(small_side(extra), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that occur more than once; documents stay, if only with what is left."""
    cut = remove_repeated_bytes(docs, PASSAGE_BYTES, whole_characters=True, n_words=PASSAGE_WORDS)
    text = F.col("_cut.kept").cast("string")
    return cut.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight, in the order of the mix's shuffled shards."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (mix_sources(docs).repartitionByRange(parts, "_mix.shard", "_mix.place")
            .sortWithinPartitions("_mix.shard", "_mix.place").drop("_mix"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, packed as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", reject_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``sf_dir``; returns the tokenised mix."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
