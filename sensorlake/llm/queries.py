"""Each operator applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import near_copies as near_copies_of
from sensorlake.llm import html_text, id_files, mixing, packing, quality, repeats, simhash, url_rules
from sensorlake.plans.tables import table
from sensorlake.session import checkpoint_root, scratch_path


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that large sources weigh less."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL.

    A page is named by the document it shows: the number that ends its path.
    The page counts as bad if that document is labelled toxic or of low quality.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    labels = table(spark, folder, "labels")
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality"))
    shown = F.regexp_extract(url_rules.path_of(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    outcomes = (
        pages.select("url", shown.alias("_shown"))
        .where("_shown != ''")
        .select("url", F.col("_shown").cast("long").alias("doc_id"))
        .join(labels.select("doc_id", bad.alias("bad")).where("bad is not null"), "doc_id")
        .select("url", "bad")
    )
    return url_rules.judge_urls(pages, outcomes)


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a verdict for every document."""
    return quality.judge_quality(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def filed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, written to id files and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-ids")
    id_files.write_id_files(table(spark, folder, "documents"), path, tokenizer)
    read = id_files.read_id_files(spark, path, tokenizer)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    cut = repeats.find_repeats(table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    checkpoint_root(spark)
    return near_copies_of.near_copy_classes(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def linked_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the component of near ones that it belongs to."""
    checkpoint_root(spark)
    linked = simhash.linked_fingerprints(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return linked.select("doc_id", digits.alias("fingerprint"), "component_id")
