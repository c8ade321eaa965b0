"""Detect and redact credentials by linking their parts, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
distinctive enough to report on their own. Weak candidates, such as short passwords, usernames and
addresses, are reported only if a complementary part occurs nearby in the same scope (a paragraph
or a section of a configuration file).

Candidates are exploded into rows and paired with an interval join, which shuffles only those rows.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import exclusive_running_sum, sanitize_text, bind_once
from daybook.scratch import materialize

MAX_LINK_DISTANCE = 200
PLACEHOLDER = "<redacted>"
SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"

_MIN_STRONG_VALUE_LENGTH = 6
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one kind of credential part. Matches are leftmost, non-overlapping and end with `value_group`."""

    name: str
    role: str
    pattern: str | None
    value_group: int = 0
    strong: bool = False
    # Random strings and text before an @ are common near addresses, so an endpoint alone does not confirm them.
    needs_identifier: bool = False


# Patterns for credential parts. Spans with the same start offset are listed in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        True,
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    # An assignment whose value is too short for a strong match.
    CredentialPattern("short", SECRET, None),
    CredentialPattern(
        "passcode",
        SECRET,
        rf"""(?i)(?<![a-z])(pwd|pass|passphrase|pin){_ASSIGNMENT_PATTERN}([^\s"';,<]+)""",
        2,
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        r"(?<![\w+/.-])(?=[\w+/-]{30})(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])(?=[\w+/-]*[0-9])[\w+/-]+={0,2}",
        needs_identifier=True,
    ),
    CredentialPattern(
        "userinfo", SECRET, r"(?<=:)[^\s:@/<]++(?=@\w)", needs_identifier=True
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        r"(?<=://)[\w.-]++(?=:[^\s:@/]++@)|\b(?:ASIA[A-Z0-9]{16}|AC[0-9a-f]{32})\b",
    ),
    CredentialPattern(
        "login",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(user(?:_?name)?|login|uid|(?:user|client|account|app|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        2,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(host(?:name)?|server){_ASSIGNMENT_PATTERN}([\w.-]+(?::\d+)?)",
        2,
    ),
    CredentialPattern(
        "address",
        ENDPOINT,
        r"""\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b)""",
    ),
    # An empty line, a [section] heading or a --- line.
    CredentialPattern(
        "boundary", BOUNDARY, r"\n(?=[\x20\t\r]*+\n|\[[^\[\]\n]++\]\r?\n|---)"
    ),
)
STRONG_KINDS = tuple(kind.name for kind in CREDENTIAL_PATTERNS if kind.strong)
_KIND_INDEX = {kind.name: index for index, kind in enumerate(CREDENTIAL_PATTERNS)}


def find_secrets(documents: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a `spans` column, sorted by start offset and then in `CREDENTIAL_PATTERNS` order. Spans may overlap.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `value_start` that skips any
    leading key name, and a `linked` flag for a complementary part within `reach` code points.
    Empty and null texts have no spans, and duplicate rows get identical spans.
    """
    span = F.struct("start", "number", "kind", "end", "value_start", "linked")
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda x: x.dropFields("number")
    )
    spans_by_key = (
        _find_reportable_matches(documents, reach)
        .groupBy("key")
        .agg(sorted_spans.alias("spans"))
    )
    spans = F.coalesce("spans", F.array()).alias("spans")
    return (
        _with_row_key(documents.drop("spans"))
        .join(spans_by_key, "key", "left")
        .select("document.*", spans)
    )


def redact_secrets(
    documents: DataFrame,
    reach: int = MAX_LINK_DISTANCE,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span's value in `text` with `placeholder`, merging adjacent or overlapping values.

    If given, `length_column` is set to the new length of each redacted text. No rows are dropped,
    other columns and texts are unchanged, and null text stays null.
    """
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("value_start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.struct(
        F.zeroifnull("covered").alias("start"), F.col("value_start").alias("end")
    )
    gaps = F.sort_array(
        F.collect_list(
            F.when(F.isnull("covered") | (F.col("covered") < F.col("value_start")), gap)
        )
    )
    unredacted_ranges = (
        _find_reportable_matches(documents, reach)
        .withColumn("covered", F.max("end").over(preceding_rows))
        .groupBy("key")
        .agg(gaps.alias("gaps"), F.max("end").alias("tail_start"))
    )
    text = F.col("document.text")
    tail = F.struct(
        F.col("tail_start").alias("start"), F.length(text).cast("long").alias("end")
    )
    redacted = F.when(
        F.isnotnull("gaps"),
        F.array_join(
            _extract_substrings(text, F.array_append("gaps", tail)), placeholder
        ),
    )
    replacements = {"text": F.col("redacted"), length_column: F.length("redacted")}

    def build_output_column(name: str) -> Column:
        original = F.col("document")[name]
        return (
            F.coalesce(replacements[name], original)
            if name in replacements
            else original
        ).alias(name)

    joined = _with_row_key(documents).join(
        materialize(unredacted_ranges, "redactions"), "key", "left"
    )
    return joined.withColumn("redacted", redacted).select(
        *map(build_output_column, documents.columns)
    )


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract substrings in linear time. UTF-32 allows random access; UTF-8 would be rescanned from the start."""

    def extract_span(utf32: Column, span: Column) -> Column:
        start = (span["start"] * 4 + 1).cast("int")
        length = ((span["end"] - span["start"]) * 4).cast("int")
        # Prepend a byte order mark so the decoder does not strip one that is part of the text.
        return F.decode(
            F.concat(F.lit(b"\0\0\xfe\xff"), F.substr(utf32, start, length)), "UTF-32"
        )

    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )


def _with_row_key(documents: DataFrame) -> DataFrame:
    """Pair each document with a join key. The key's text hash distinguishes rows with duplicate or null ids."""
    key = F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash"))
    return documents.select(key.alias("key"), F.struct("*").alias("document"))


def _kind_has_attributes(**attributes: object) -> Column:
    return F.col("kind").isin(
        [
            kind.name
            for kind in CREDENTIAL_PATTERNS
            if attributes.items() <= vars(kind).items()
        ]
    )


def _find_matches(kind: CredentialPattern, text: Column) -> Column:
    """Return each match's pattern index (`number`), its `length`, and the lengths of its `value` and preceding `gap`."""
    full_matches, values = (
        F.regexp_extract_all(text, F.lit(kind.pattern), group)
        for group in (0, kind.value_group)
    )
    segments = F.arrays_zip(
        F.split(text, kind.pattern).alias("gap"),
        full_matches.alias("whole"),
        values.alias("value"),
    )

    def measure_segment(segment: Column) -> Column:
        gap_length, length, value_length = (
            F.length(segment[name]) for name in ("gap", "whole", "value")
        )
        kind_index = F.lit(_KIND_INDEX[kind.name])
        if kind.name == "assign":
            kind_index = F.when(
                value_length < _MIN_STRONG_VALUE_LENGTH, _KIND_INDEX["short"]
            ).otherwise(kind_index)
        return F.struct(
            kind_index.alias("number"),
            gap_length.alias("gap"),
            length.alias("length"),
            value_length.alias("value"),
        )

    return F.when(text.rlike(kind.pattern), F.transform(segments, measure_segment))


def _parts(documents: DataFrame) -> DataFrame:
    """Return all candidates with their offsets and `scope`, for texts with a strong match or a possible secret."""
    regex_kinds = [kind for kind in CREDENTIAL_PATTERNS if kind.pattern]
    text = F.col("document.text").cast("string")
    prefilter = reduce(
        or_,
        [
            text.rlike(kind.pattern)
            for kind in regex_kinds
            if kind.strong or kind.role == SECRET
        ],
    )
    start = exclusive_running_sum(
        F.col("gap") + F.col("length"), ["key", "search"], ["nth"]
    ) + F.col("gap")
    return (
        _with_row_key(documents)
        .filter(prefilter)
        .select(
            "key",
            F.posexplode(
                F.array(*[_find_matches(kind, text) for kind in regex_kinds])
            ).alias("search", "matches"),
        )
        .select("key", "search", F.posexplode("matches").alias("nth", "match"))
        .select("key", "search", "nth", "match.*")
        .filter(F.isnotnull("length"))
        .distinct()
        .repartition("key")
        .withColumns(
            {"start": start, "kind": F.lit(list(_KIND_INDEX))[F.col("number")]}
        )
        .withColumn("end", F.col("start") + F.col("length"))
        .withColumn(
            "scope",
            exclusive_running_sum(
                _kind_has_attributes(role=BOUNDARY).cast("int"),
                ["key"],
                ["start", "number"],
            ),
        )
        .filter(~_kind_has_attributes(role=BOUNDARY))
        .select(
            "key",
            "scope",
            "kind",
            "number",
            "start",
            "end",
            (F.col("end") - F.col("value")).alias("value_start"),
        )
    )


def _find_reportable_matches(documents: DataFrame, reach: int) -> DataFrame:
    """Return all strong matches, plus weak matches that are `linked` to a complementary part.

    The interval join uses bins of `reach` code points. Each bin holds few candidates, so the join
    stays linear even if a text is one long list of passwords.
    """
    candidates = materialize(_parts(documents), "parts")

    def explode_bins(df: DataFrame, alias: str, margin: int) -> DataFrame:
        first_bin, last_bin = (
            F.floor(offset / max(reach, 1))
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        can_link_any = _kind_has_attributes(role=IDENTIFIER) | _kind_has_attributes(
            role=SECRET, needs_identifier=False
        )
        candidate = F.struct("number", "start", "end", can_link_any.alias("fits_any"))
        return df.select(
            "key",
            "scope",
            F.explode(F.sequence(first_bin, last_bin)).alias("cell"),
            candidate.alias(alias),
        )

    secrets = explode_bins(
        candidates.filter(_kind_has_attributes(role=SECRET)), "secret", reach
    )
    non_secrets = explode_bins(
        candidates.filter(~_kind_has_attributes(role=SECRET)), "other", 0
    )
    distance = F.greatest(
        F.col("secret.start") - F.col("other.end"),
        F.col("other.start") - F.col("secret.end"),
    )
    linked = (
        secrets.join(non_secrets, ["key", "scope", "cell"])
        .filter(
            distance.between(0, reach)
            & (F.col("secret.fits_any") | F.col("other.fits_any"))
        )
        .select("key", F.inline(F.array("secret", "other")))
        .select("key", "number", "start", F.lit(True).alias("linked"))
        .distinct()
    )
    return (
        candidates.join(linked, ["key", "number", "start"], "left")
        .withColumn("linked", F.isnotnull("linked"))
        .filter(F.col("linked") | _kind_has_attributes(strong=True))
    )
