"""Job entry points. Each takes ``(spark, data_dir)`` and runs one operator on a full Parquet table in ``data_dir``."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    credentials,
    decontamination,
    quality,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from tillhouse.llm.bpe import LexiconTokenizer
from tillhouse.llm.content_archive import ContentArchive
from tillhouse.llm.html_text import extract_text
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.positional_index import PositionalIndex
from tillhouse.llm.vocabularies import resolve_tokenizer_path
from tillhouse.storage import create_scratch_folder, scratch_scope

QUALITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
ENCODING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
# One fold's labels are held out when training the toxicity model.
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_vocabulary_paths(tokenizer_dir: str | None = None) -> list[Path]:
    return [
        resolve_tokenizer_path(name, tokenizer_dir) for name in QUALITY_VOCABULARIES
    ]


def _sha256_of_list(values: Column, separator: str) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), separator), 256)


def warc_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, load them into a content-addressed archive, and read back each page's metadata."""
    archive_dir = archive_dir or create_scratch_folder(spark)
    with scratch_scope(spark):
        warc_dir = f"{create_scratch_folder(spark)}/warc"
        warc.write_warc(
            warc.build_page_records(read_table(spark, data_dir, "pages")), warc_dir
        )
        archive = ContentArchive.store(warc.read_warc(spark, warc_dir), archive_dir)
    digest = F.col("payload_sha1").alias("payload_digest")
    return archive.captures().select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def benchmark_contamination(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarise the matching items."""
    index_dir = index_dir or f"{create_scratch_folder(spark)}/index"
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"), index_dir)
    return decontamination.measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256_of_list(F.col("items"), ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def fertility_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's base counts, quality filter result, and fertility metrics averaged over vocabularies."""
    quality_df = quality.assess_quality(
        read_table(spark, data_dir, "documents"),
        quality_vocabulary_paths(tokenizer_dir),
    )
    num_vocabs = len(QUALITY_VOCABULARIES)
    means = [
        (sum(F.col(name)[i] for i in range(num_vocabs)) / num_vocabs).alias(name)
        for name in quality.METRIC_COLUMNS
    ]
    out_of_band = F.array_join("out_of_band", ",").alias("out_of_band")
    return quality_df.select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *means,
        out_of_band,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model without the held-out labels, then score every document."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the IDs of the matched sentences."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong credential parts, plus all spans as ``kind:start:end``."""

    def format_spans(parts: Column) -> Column:
        return F.transform(
            parts,
            lambda part: F.concat_ws(":", part["kind"], part["start"], part["end"]),
        )

    def count_parts(kind: str) -> Column:
        return (
            F.size(F.filter("parts", lambda part: part["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.credentials_by_document(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[
            count_parts(kind.name)
            for kind in credentials.CREDENTIAL_KINDS
            if not kind.needs
        ],
        _sha256_of_list(
            format_spans(F.filter("parts", lambda part: part["strong"])), ","
        ).alias("base_sha256"),
        F.array_join(format_spans(F.col("parts")), ",").alias("spans"),
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token count, token ``ids``, and SHA-256 digests of the IDs and the decoded text."""
    tokenizer = LexiconTokenizer.compile(
        docs, resolve_tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir)
    )
    return tokenizer.encode_and_decode(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_of_list(F.col("ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of both results."""
    return encode_with_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each line of every document."""
    sections = token_counts.line_sections(F.col("text"))
    vocab_path = resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    counts_df = token_counts.attribute_tokens(
        read_table(spark, data_dir, "documents"), sections, vocab_path
    )
    return counts_df.withColumn("n_tokens", F.col("n_tokens").cast("long"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster ID."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return simhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", fingerprint_hex, "component_id")
