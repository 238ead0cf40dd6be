"""Detect and redact credentials, including multi-part credentials. Runs entirely in the JVM.

A part is an access identifier, a secret or an endpoint. Strong parts are always reported.
Weak ones, such as a user name or a random-looking string, are common in harmless text, so they
are reported only when a complementary part is within the link distance in the same scope. A scope is a
paragraph, or a section or document of a configuration file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOC_KEY, select_keyed_texts, whole_text
from tillhouse.storage import materialize

# Maximum distance, in code points, between linked parts of a credential.
MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialKind(NamedTuple):
    """A detection rule. Matches of ``pattern`` must also match ``check``; weak kinds require a role from ``needs``."""

    name: str
    role: str | None
    pattern: str
    check: str = ""
    needs: tuple[str, ...] = ()


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_AMBIGUOUS_NAMES = "pwd|pass|passphrase|pin|auth|key|credentials?"
_USER_NAMES = (
    "user|user_?name|login|uid|account|account_?name|(?:client|app|access_?key)_?id"
)
_HOST_NAMES = "host|host_?name|server|endpoint"
_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"

CREDENTIAL_KINDS = (
    CredentialKind(
        "assign",
        SECRET,
        f"(?i:{_SECRET_NAMES}){_ASSIGNMENT}{_VALUE}+",
        check=f"^[A-Za-z_]++(?>{_ASSIGNMENT}){_VALUE}{{6}}",
    ),
    CredentialKind("access", IDENTIFIER, _ACCESS_KEY),
    CredentialKind("hex", SECRET, _HEX),
    CredentialKind(
        "weak_assign",
        SECRET,
        f"(?i:{_SECRET_NAMES}){_ASSIGNMENT}{_VALUE}{{3,5}}(?!{_VALUE})|(?<![A-Za-z])(?i:{_AMBIGUOUS_NAMES}){_ASSIGNMENT}{_VALUE}{{4,}}",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    CredentialKind(
        "opaque",
        SECRET,
        r"""(?<![^\s"'(,;:=])(?!/)[A-Za-z0-9+/_-]{20,}={0,2}""",
        check="^(?=.*[a-z])(?=.*[A-Z]).*[0-9]",
        needs=(IDENTIFIER,),
    ),
    CredentialKind(
        "url_password",
        SECRET,
        r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]{1,128}(?=@)",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    CredentialKind(
        "user",
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:{_USER_NAMES}){_ASSIGNMENT}[A-Za-z0-9@_.-]{{2,}}|(?<=://)[^\s:/@]{{1,64}}(?=:[^\s:/@]{{1,128}}@)",
        needs=(SECRET,),
    ),
    CredentialKind(
        "endpoint",
        ENDPOINT,
        rf"(?<=://)(?![^\s/@]{{1,200}}@){_HOST}|(?<=@)(?<=://[^\s/@]{{1,200}}@){_HOST}"
        rf"|(?<![A-Za-z])(?i:{_HOST_NAMES})(?>{_ASSIGNMENT})(?![A-Za-z0-9+:]{{1,32}}://){_HOST}",
        needs=(SECRET,),
    ),
)
_SCOPE_END = CredentialKind(
    "scope_end", None, r"\n(?=[ \t\r]*\n|---|\[[\w .-]{1,64}\]\r?\n)"
)

# Prefilter: a text can only have a reported part if it contains a strong part, a named value or a URL with a password.
_CREDENTIAL_NAMES = "|".join([_SECRET_NAMES, _AMBIGUOUS_NAMES, _USER_NAMES])
_PREFILTER_PATTERN = rf"""(?i:{_CREDENTIAL_NAMES})["']?\x20*[:=]|://[^\s/@]{{1,200}}@"""

_CHUNK_CHARS = 256


def _may_contain_credentials(text: Column) -> Column:
    matches_prefilter = (text.contains(":") | text.contains("=")) & text.rlike(
        _PREFILTER_PATTERN
    )
    return (
        matches_prefilter
        | (text.contains("AKIA") & text.rlike(_ACCESS_KEY))
        | text.rlike(_HEX)
    )


def _match_lengths_and_deltas(kind_index: int, kind: CredentialKind) -> Column:
    """Return each match's length and its end offset relative to the end of the previous match."""

    def build_match_struct(gap: Column, match: Column) -> Column:
        return F.struct(
            F.lit(kind_index).alias("kind"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("length"),
            match.rlike(kind.check).alias("valid"),
        )

    return F.zip_with(
        F.split("text", kind.pattern),
        F.regexp_extract_all("text", F.lit(kind.pattern), 0),
        build_match_struct,
    )


def _parts(docs: DataFrame) -> DataFrame:
    """Return the ``doc``, ``scope``, ``kind`` index, ``start`` and ``end`` of every candidate part."""
    candidate_docs = select_keyed_texts(docs).filter(
        _may_contain_credentials(F.col("text"))
    )
    match_structs = F.concat(
        *[
            _match_lengths_and_deltas(kind_index, kind)
            for kind_index, kind in enumerate((*CREDENTIAL_KINDS, _SCOPE_END))
        ]
    )
    matches = candidate_docs.select(
        F.struct(*DOC_KEY).alias("doc"), F.posexplode(match_structs)
    ).select("doc", "pos", "col.*")
    # Deduplicate before the shuffle, so each window below sees the matches of a single copy of the text.
    matches = matches.filter(F.isnotnull("length")).distinct().repartition("doc")
    end = F.sum("advance").over(Window.partitionBy("doc", "kind").orderBy("pos"))
    spans = matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    is_scope_end = F.col("kind") == len(CREDENTIAL_KINDS)
    scoped_spans = spans.withColumn(
        "scope",
        F.count_if(is_scope_end).over(Window.partitionBy("doc").orderBy("start")),
    )
    return scoped_spans.filter(F.col("valid") & ~is_scope_end).select(
        "doc", "scope", "kind", "start", "end"
    )


def _lookup_by_kind(values: list[Column]) -> Column:
    return F.array(*values)[F.col("kind")]


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return one row per reported credential part in each distinct document.

    Columns: ``DOC_KEY``, ``kind``, ``role``, ``start`` and ``end`` (code points, end exclusive), ``strong``,
    and ``linked_roles``, the other roles found within ``max_distance``. Matches of one kind are leftmost and
    non-overlapping; matches of different kinds may overlap. Null and empty texts have no parts, duplicate rows
    are treated as one, and empty input returns no rows.
    """
    if max_distance < 1:
        raise ValueError("reach must be positive")
    parts = materialize(_parts(docs)).withColumn(
        "role", _lookup_by_kind([F.lit(kind.role) for kind in CREDENTIAL_KINDS])
    )

    def explode_bins(margin: int) -> Column:
        first_bin = F.floor((F.col("start") - margin) / max_distance)
        last_bin = F.floor((F.col("end") + margin) / max_distance)
        return F.explode(F.sequence(first_bin, last_bin)).alias("stretch")

    # Binned range join: parts are compared only within an offset bin, and each bin can hold only a few parts.
    left = parts.select("*", explode_bins(max_distance)).alias("own")
    right = parts.select("*", explode_bins(0)).alias("other")
    key_conditions = [
        F.col(f"own.{key}") == F.col(f"other.{key}")
        for key in ("doc", "scope", "stretch")
    ]
    distance = F.greatest("own.start", "other.start") - F.least("own.end", "other.end")
    pairs = left.join(
        right,
        [
            *key_conditions,
            F.col("own.role") != F.col("other.role"),
            distance <= max_distance,
        ],
        "left",
    )
    linked = pairs.groupBy(
        "own.doc", "own.kind", "own.role", "own.start", "own.end"
    ).agg(F.sort_array(F.collect_set("other.role")).alias("linked_roles"))
    required_roles = _lookup_by_kind(
        [
            F.array(*map(F.lit, kind.needs)).cast("array<string>")
            for kind in CREDENTIAL_KINDS
        ]
    )
    return linked.filter(
        (F.size(required_roles) == 0) | F.arrays_overlap(required_roles, "linked_roles")
    ).select(
        "doc.*",
        _lookup_by_kind([F.lit(kind.name) for kind in CREDENTIAL_KINDS]).alias("kind"),
        "role",
        "start",
        "end",
        (F.size(required_roles) == 0).alias("strong"),
        "linked_roles",
    )


def credentials_by_document(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return ``doc_id`` and ``parts`` for each input row. Parts are sorted by start, then ``CREDENTIAL_KINDS`` order."""
    rank = F.array_position(
        F.array(*[F.lit(kind.name) for kind in CREDENTIAL_KINDS]), F.col("kind")
    ).alias("rank")
    part = F.struct("start", rank, "end", "kind", "role", "strong", "linked_roles")
    doc_key = F.struct(*DOC_KEY).alias("doc")
    parts_by_doc = (
        find_credentials(docs, max_distance)
        .groupBy(doc_key)
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
    )
    joined = select_keyed_texts(docs).select(doc_key).join(parts_by_doc, "doc", "left")
    return joined.select("doc.doc_id", F.coalesce("parts", F.array()).alias("parts"))


def _unredacted_spans(parts: DataFrame) -> DataFrame:
    """Merge overlapping parts per ``doc`` and return the ``gaps`` before them and the start of the text's ``tail``."""
    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = parts.select(F.struct(*DOC_KEY).alias("doc"), "start", "end")
    spans = spans.withColumn("covered", F.max("end").over(preceding_rows))
    gap = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    starts_new_span = F.isnull("covered") | (F.col("start") > F.col("covered"))
    gaps = F.sort_array(F.collect_list(F.when(starts_new_span, gap)))
    return spans.groupBy("doc").agg(gaps.alias("gaps"), F.max("end").alias("tail"))


def _chunked_substring(start: Column, end: Column) -> Column:
    """Extract a substring from the chunks in ``pages``. A plain ``substr`` would rescan the text from the start."""
    chunk_indices = F.sequence(
        F.floor(start / _CHUNK_CHARS), F.floor(end / _CHUNK_CHARS)
    )
    chunks = F.transform(chunk_indices, lambda index: F.get("pages", index.cast("int")))
    return F.substr(F.array_join(chunks, ""), start % _CHUNK_CHARS + 1, end - start)


def redact_credentials(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    max_distance: int = MAX_LINK_DISTANCE,
    length_column: str | None = None,
) -> DataFrame:
    """Return ``docs`` with each contiguous span of reported parts in ``text`` replaced by ``placeholder``.

    For redacted rows, ``length_column`` is set to the new text length. Other rows, including those with null
    text, are unchanged. Only documents that may contain a credential are shuffled.
    """
    is_candidate = _may_contain_credentials(whole_text(F.col("text")))
    candidate_docs = materialize(
        docs.filter(is_candidate).withColumn("text", F.col("text").cast("string"))
    )
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    chunked_docs = select_keyed_texts(
        candidate_docs, F.struct("*").alias("row")
    ).select(F.struct(*DOC_KEY).alias("doc"), chunks.alias("pages"), "row")
    gap_texts = F.transform(
        "gaps", lambda gap: _chunked_substring(gap["start"], gap["end"])
    )
    segments = F.array_append(
        gap_texts, _chunked_substring(F.col("tail"), F.size("pages") * _CHUNK_CHARS)
    )
    joined = chunked_docs.join(
        _unredacted_spans(find_credentials(candidate_docs, max_distance)), "doc", "left"
    )
    redacted_texts = joined.select(
        "row", F.array_join(segments, placeholder).alias("text")
    )
    redacted_row = F.col("row").withField("text", F.col("text"))
    if length_column:
        redacted_row = redacted_row.withField(
            length_column, F.length("text").cast("long")
        )
    output_row = F.when(F.isnull("text"), F.col("row")).otherwise(redacted_row)
    return docs.filter(~is_candidate).union(
        redacted_texts.select(F.inline(F.array(output_row)))
    )
