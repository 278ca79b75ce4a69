"""Jobs over the text and vector tables: ``(spark, data_dir) -> DataFrame``.

Each job runs one operator over a whole table and reduces its output to ids,
counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.collocations import find_collocations
from matchform.llm.language import fit_language_model, held_out, predict_languages
from matchform.llm.licenses import find_licenses, license_templates
from matchform.llm.line_dedup import drop_shared_lines
from matchform.llm.metric_tree import top_k_inner_products
from matchform.llm.mixing import mix_sources
from matchform.llm.packing import pack_documents
from matchform.llm.private_data import KINDS, count_kind, find_private_data, span_list
from matchform.llm.simhash import near_duplicates
from matchform.llm.suffix_dedup import drop_repeated_strings
from matchform.llm.toxicity import fit_toxicity_model, score_toxicity
from matchform.llm.vector_codes import codebook_digest, encode_vectors
from matchform.llm.vector_dedup import near_duplicate_vectors
from matchform.session import materialize

# Id 2 ends a document in the packed sequences.
END_ID = 2
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines go because other documents share them, and what is left."""
    cleaned = drop_shared_lines(_table(spark, data_dir, "documents"), min_chars=40, min_docs=5)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_k_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes that go because 400-byte strings repeat, and what is left."""
    cut = drop_repeated_strings(_table(spark, data_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.9)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes."""
    mix = mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints and the groups they link."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw a fifth of them."""
    docs = _table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out("doc_id")))
    return predict_languages(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of a document lies in the packed training sequences."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_path(), END_ID, length=4096)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in each document."""
    found = find_private_data(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return find_licenses(_table(spark, data_dir, "documents"), license_templates(spark))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_collocations(_table(spark, data_dir, "documents"), max_words=3, min_count=10, top=2000)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-part codes of all vectors, and how much each vector and each label loses by them."""
    coded, books = encode_vectors(_table(spark, data_dir, "embeddings"), parts=8, entries=16, rounds=6)
    coded = materialize(coded.select("vec_id", "code", "error", F.col("row.label").alias("label")), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, by a model that never saw the labels of a fifth of them."""
    docs = _table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _table(spark, data_dir, "labels").filter(~held_out("doc_id")))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
