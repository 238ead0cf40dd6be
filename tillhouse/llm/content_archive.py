"""A content-addressed WARC archive: payloads are deduplicated by SHA-256 and raw headers are stored separately."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import as_build_side
from tillhouse.llm.warc import header_field
from tillhouse.operators.joins import lookup_join
from tillhouse.storage import materialize

LOCATION_COLUMNS = ["file", "position"]

# The Base32 alphabet (RFC 4648), and the digits that Spark's conv uses for radix 32.
_BASE32 = string.ascii_lowercase + "234567"
_RADIX32 = (string.digits + string.ascii_lowercase)[:32]


def _value_or_raise(value: Column, condition: Column, *message: Column | str) -> Column:
    message_parts = [F.lit(part) if isinstance(part, str) else part for part in message]
    return F.when(condition, value).otherwise(
        F.raise_error(F.concat_ws(" ", *message_parts))
    )


def _base32_to_hex(value: Column) -> Column:
    def group_to_hex(group: Column) -> Column:
        return F.lpad(F.conv(F.rpad(group, 8, "0"), 32, 16), 10, "0")

    groups = F.regexp_extract_all(
        F.translate(value, _BASE32, _RADIX32), F.lit(".{1,8}"), 0
    )
    return F.lower(F.array_join(F.transform(groups, group_to_hex), ""))


def _verify_payload_digests(hashed_records: DataFrame) -> DataFrame:
    """Return each record's location, ``head`` and ``digest``. A mismatch with the declared digest fails the job."""
    declared = F.split(F.lower(header_field("WARC-Payload-Digest")), "[:=]")
    algorithm = F.replace(F.get("declared", 0), F.lit("-"))
    expected = F.get("declared", 1)
    digests = {
        "md5": F.md5("payload"),
        "sha1": F.sha1("payload"),
        "sha256": F.col("digest"),
    }
    actual = F.coalesce(
        *[F.when(algorithm == name, digest) for name, digest in digests.items()]
    )
    digest_matches = F.coalesce(
        (expected == actual) | _base32_to_hex(expected).startswith(actual), F.lit(True)
    )
    skip_verification = ~F.coalesce(header_field("WARC-Type"), F.lit("")).isin(
        "response", "resource"
    ) | F.decode("head", "ISO-8859-1").rlike(
        r"(?i)\n(?:WARC-Truncated|WARC-Segment-Number|Transfer-Encoding):"
    )
    message = ["the declared digest is wrong in", *map(F.col, LOCATION_COLUMNS)]
    digest = _value_or_raise(
        F.col("digest"), digest_matches | skip_verification, *message
    )
    return hashed_records.withColumn("declared", declared).select(
        *LOCATION_COLUMNS, "head", digest.alias("digest")
    )


@dataclass(frozen=True)
class ContentArchive:
    """The Parquet tables ``heads`` and ``payloads`` in ``folder`` and in the folders of ``earlier`` crawls."""

    spark: SparkSession
    folder: str
    earlier: Sequence[str] = ()

    @classmethod
    def store(
        cls, records: DataFrame, folder: str, earlier: Sequence[str] = ()
    ) -> "ContentArchive":
        """Archive records from :func:`tillhouse.llm.warc.read_warc` in a new ``folder``.

        Digests are always recomputed. A record whose declared MD5, SHA-1 or SHA-256 (hexadecimal or Base32)
        does not match its payload fails the job, unless it is truncated, segmented or chunked.
        Duplicates are identified from the ``heads`` table and dropped by location, so copies of a payload are
        never shuffled to a single task. Duplicate records each keep their headers.

        Payloads already in an ``earlier`` folder are not stored again. Only the digests in those folders are
        read, and nothing in them is modified, so a partially failed crawl cannot corrupt another.
        """
        archive = cls(records.sparkSession, folder, tuple(earlier))
        hashed_records = records.select(
            *LOCATION_COLUMNS, "head", "payload", F.sha2("payload", 256).alias("digest")
        )
        _verify_payload_digests(hashed_records).write.parquet(
            f"{folder}/heads", compression="zstd"
        )

        all_locations = locations = archive._read("heads", folder).select(
            "digest", F.struct(*LOCATION_COLUMNS).alias("place")
        )
        if earlier:
            sentinel_location = F.struct(
                F.lit("").alias("file"), F.lit(-1).cast("long").alias("position")
            )
            all_locations = locations.union(
                archive._read("payloads", *earlier).select("digest", sentinel_location)
            )
        digest_stats = all_locations.groupBy("digest").agg(
            F.min("place").alias("first"), F.count("*").alias("records")
        )
        duplicate_digests = materialize(digest_stats.filter(F.col("records") > 1))
        duplicates = lookup_join(
            locations, duplicate_digests, ["digest"], spread_by=["place"]
        ).filter(F.col("place") != F.col("first"))
        payloads = hashed_records.join(
            as_build_side(duplicates.select("place.*")), LOCATION_COLUMNS, "left_anti"
        )
        payloads.select("digest", "payload").write.parquet(
            f"{folder}/payloads", compression="zstd"
        )
        return archive

    def _read(self, table: str, *folders: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{folder}/{table}" for folder in folders])

    @property
    def heads(self) -> DataFrame:
        return self._read("heads", *self.earlier, self.folder)

    @property
    def payloads(self) -> DataFrame:
        """Return ``digest``, ``payload``, ``payload_bytes`` and ``payload_sha1``. A corrupt payload fails the read."""
        digest_matches = F.sha2("payload", 256) == F.col("digest")
        return self._read("payloads", *self.earlier, self.folder).select(
            _value_or_raise(
                F.col("digest"),
                digest_matches,
                "the payload",
                F.col("digest"),
                "is damaged",
            ).alias("digest"),
            "payload",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_sha1"),
        )

    def _with_payloads(self, heads: DataFrame) -> DataFrame:
        joined = lookup_join(
            heads, self.payloads, ["digest"], "left", spread_by=LOCATION_COLUMNS
        )
        is_valid = F.isnull("digest") | F.isnotnull("payload_bytes")
        return joined.filter(
            _value_or_raise(
                F.lit(True), is_valid, "the payload", F.col("digest"), "is missing"
            )
        )

    def records(self) -> DataFrame:
        """Return the archived records, byte for byte, with their ``file`` and ``position``."""
        return self._with_payloads(self.heads).select(
            *LOCATION_COLUMNS, "head", "payload"
        )

    def captures(self) -> DataFrame:
        """Return every response and revisit record, joined to its full payload from :attr:`payloads`.

        Also includes ``file``, ``position``, ``page_id``, ``record_type`` and ``refers_to``, the page id of the
        response a revisit references. If that record is not in the archive, ``refers_to`` and the payload are null.
        """
        metadata = self.heads.select(
            *LOCATION_COLUMNS,
            "digest",
            header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("original"),
        )
        metadata = materialize(metadata)
        responses = metadata.filter(F.col("record_type") == "response")
        revisits = metadata.filter(F.col("record_type") == "revisit").drop("digest")
        response = F.max(F.struct(F.col("page_id").alias("refers_to"), "digest")).alias(
            "response"
        )
        originals = responses.groupBy(F.col("record_id").alias("original")).agg(
            response
        )
        resolved = lookup_join(
            revisits,
            originals.select("original", "response.*"),
            ["original"],
            "left",
            spread_by=LOCATION_COLUMNS,
        )
        all_captures = responses.unionByName(
            materialize(resolved), allowMissingColumns=True
        )
        return self._with_payloads(all_captures.drop("record_id", "original"))
