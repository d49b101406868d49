"""Replace PII in texts with surrogates. Only the mentions are shuffled to assign surrogates consistently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    length,
    regexp_extract_all,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
    zip_with,
)

from terracut.llm.pii.entities import PiiDetector, canonicalize_entity
from terracut.llm.pii.names import GIVEN_NAMES, NameLists
from terracut.llm.pii.surrogates import assign_surrogates, match_mention_format
from terracut.llm.rows import original, unwrap_rows, wrap_rows
from terracut.operators.joins import prepare_lookup_table
from terracut.sources.scratch import materialize

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def _detect_mentions(texts: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return the ``names``, ``mentions`` and preceding ``gaps`` (as lengths) of each distinct text containing PII."""
    # The explode stops the optimizer from evaluating the regex a second time for the filter.
    matches = explode(array(regexp_extract_all("text", detector.pattern(), 0)))
    pii_texts = texts.select("digest", "text", matches.alias("mentions")).filter(
        "size(mentions) > 0"
    )
    pii_texts = pii_texts.withColumn("names", detector.names_in(col("mentions")))
    pattern = detector.pattern(col("names"))
    mentions = when(
        size("names") > 0, regexp_extract_all("text", pattern, 0)
    ).otherwise(col("mentions"))
    gaps = transform(split("text", pattern), lambda gap: length(gap))
    return materialize(
        pii_texts.select(
            "digest", "names", mentions.alias("mentions"), gaps.alias("gaps")
        ).distinct()
    )


def _build_replacements(
    findings: DataFrame, detector: PiiDetector, key: bytes, given_names: NameLists
) -> DataFrame:
    """Build the ordered ``edits`` for each text ``digest``: each mention's ``replacement`` and its new ``span``."""
    mentions = findings.selectExpr(
        "digest",
        "posexplode(zip_with(mentions, gaps, (m, g) -> (m, g))) AS (number, pair)",
    )
    parsed = mentions.filter("pair.m IS NOT NULL").withColumn(
        "parsed", detector.parse(col("pair.m"))
    )
    parts = (
        parsed.selectExpr("*", "posexplode(parsed.parts) AS (place, part)")
        .selectExpr(
            "digest", "number", "pair.g AS gap", "parsed.kind", "place", "part.*"
        )
        .withColumn("entity", canonicalize_entity(col("type"), col("value")))
        .transform(materialize)
    )
    surrogates = prepare_lookup_table(
        assign_surrogates(parts.filter("type IS NOT NULL"), key, given_names)
    )
    new_value = match_mention_format(col("type"), col("value"), col("surrogate"))
    replaced = (
        parts.join(surrogates, ["type", "entity"])
        .withColumn("value", new_value)
        .drop("surrogate")
    )
    edits = (
        replaced.unionByName(parts.filter("type IS NULL"))
        .repartition("digest")
        .groupBy("digest", "number", "gap", "kind")
        .agg(
            expr(
                "concat_ws('', sort_array(collect_list(struct(place, value))).value) AS replacement"
            )
        )
    )
    end = F.sum(col("gap") + length("replacement")).over(
        Window.partitionBy("digest").orderBy("number")
    )
    edit = "struct(number, replacement, struct(kind, end - length(replacement) AS start, end) AS span)"
    return (
        edits.withColumn("end", end)
        .groupBy("digest")
        .agg(expr(f"sort_array(collect_list({edit})) AS edits"))
    )


def replace_personal_data(
    documents: DataFrame,
    key: str | bytes,
    given_names: NameLists = GIVEN_NAMES,
    text_column: str = "text",
) -> DataFrame:
    """Pseudonymize names, email and IP addresses, phone, card, account and national ID numbers, and secrets.

    Entities map one-to-one to surrogates across the corpus, regardless of the case or punctuation of
    their mentions. Once a name is detected in a text, its standalone occurrences in that text are also
    replaced. Surrogates preserve format, script and gender, and have valid check digits. Protect ``key``
    as carefully as the data itself: it also appears in Spark query plans and event logs.

    Returns every input row with its updated text and a ``surrogates`` column holding the ``kind``,
    ``start`` and ``end`` of each replacement, as zero-based code point offsets into that text. Null,
    empty and PII-free texts are unchanged. Duplicate rows produce identical output. Other columns pass
    through, except an existing ``surrogates`` column. Empty input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text = original(text_column).cast("string")
    detector = PiiDetector(given_names)
    rows = wrap_rows(documents).withColumn("digest", unhex(sha2(text, 256)))
    findings = _detect_mentions(rows.withColumn("text", text), detector)
    edits = _build_replacements(
        findings, detector, key.encode() if isinstance(key, str) else key, given_names
    )
    joined = rows.join(
        prepare_lookup_table(edits.join(findings.select("digest", "names"), "digest")),
        "digest",
        "left",
    )

    gaps = split(text, detector.pattern(col("names")))
    segments = zip_with(
        gaps,
        "edits.replacement",
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    output_columns = {
        text_column: when(isnull("edits"), text).otherwise(concat_ws("", segments)),
        "surrogates": coalesce("edits.span", array().cast(_SPANS_TYPE)),
    }
    return unwrap_rows(joined, output_columns)
