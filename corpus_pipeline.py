"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, documents, tables_dir) and returns the documents it
keeps or changes, with their columns; the last returns packed token pieces.
Stages are written as Parquet in the session's shared folder, so a stage that
fails is repeated from its predecessor's result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.language_id import UNKNOWN, identify_languages
from driftwood.llm.line_dedup import drop_repeated_lines
from driftwood.llm.packing import pack_documents
from driftwood.llm.simhash_dedup import drop_near_duplicates
from driftwood.llm.source_mix import apply_mix, mix_sources
from driftwood.llm.tables import materialise, read_documents

# Least share of known n-grams for a text to count as being in a known language.
MIN_LANGUAGE_SCORE = 0.2
# Texts of fewer characters hold too little to be judged by and stay, unless they have no letter.
JUDGED_CHARS = 20
# What the stages read; any other column of the documents only travels along.
READ_COLUMNS = ["doc_id", "text", "lang", "source"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def own_columns_kept(stage: Stage) -> Stage:
    """Keep the documents' other columns in one struct meanwhile, so no name of theirs meets one of the stage."""
    @wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in READ_COLUMNS]
        packed = docs.select(*READ_COLUMNS, F.struct(F.lit(True), *[F.col(f"`{c}`") for c in others]).alias("others"))
        done = stage(spark, packed, tables_dir)
        return done.select(*[F.col(f"others.`{c}`") if c in others else F.col(c) for c in docs.columns])
    return kept


@own_columns_kept
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; texts without letters go."""
    found = identify_languages(docs, docs)
    judged = F.char_length("text") >= JUDGED_CHARS
    known = (F.col("lang_pred") != UNKNOWN) & (~judged | (F.col("score") >= MIN_LANGUAGE_SCORE))
    return found.where(known)


@own_columns_kept
def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines found in several documents stay in the first only."""
    return drop_repeated_lines(docs)


@own_columns_kept
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@own_columns_kept
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated, cut or left out to meet the sources' target weights."""
    return apply_mix(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
