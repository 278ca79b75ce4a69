"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage
before it kept; ``run`` writes every stage's result as Parquet in the shared
checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.language import UNKNOWN, fit_language_model, predict_languages
from matchform.llm.line_dedup import drop_shared_lines
from matchform.llm.mixing import mix_sources, mixed_texts
from matchform.llm.packing import pack_documents
from matchform.llm.queries import END_ID, tokenizer_path
from matchform.llm.simhash import near_duplicates
from matchform.llm.text import whole_row
from matchform.session import materialize


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed.row``, with the text and its length renewed."""
    renewed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return changed.select(*[renewed[c].alias(c) if c in renewed else F.col(f"row.`{c}`") for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a text or a letter, and fills a missing ``lang`` with the predicted one.

    If no document has a ``lang``, there is nothing to learn from, and it stays null.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = predict_languages(docs, model).filter(F.col("lang_pred") != UNKNOWN)
    filled = {"lang": F.coalesce("row.lang", "lang_pred")}
    return known.select(*[filled.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out long lines that many documents share; documents stay, also if nothing is left."""
    return _with_text(docs, drop_shared_lines(docs))


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents as ``row``, under a ``doc_id`` of their own, since theirs can be missing or repeated.

    Stored, so that a number always means the same row.
    """
    return materialize(docs.select(F.monotonically_increasing_id().alias("doc_id"), whole_row(docs)), "numbered")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the first in the table.

    Documents count as such by their text alone, whether their ``doc_id`` is null,
    repeated or unique.
    """
    numbered = _numbered(docs)
    groups = near_duplicates(numbered.select("doc_id", F.col("row.text").alias("text")))
    return numbered.join(groups.filter("doc_id = component_id"), "doc_id", "left_semi").select("row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings the sources to their target weights; documents can recur or be cut.

    Rows with a null or repeated ``doc_id`` are documents of their own.
    """
    numbered = _numbered(docs).select("doc_id", "row.text", "row.source", "row")
    mixed = mixed_texts(numbered, mix_sources(numbered))
    return _with_text(docs, mixed.select("text", "row.row"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences ready for training, one row per piece of a document."""
    return pack_documents(docs, tokenizer_path(), END_ID)


STAGES = [
    ("language identification", identify_language),
    ("line dedup", remove_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
