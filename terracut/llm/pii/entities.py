"""Detect PII in text with regular expressions.

A *mention* is a match of one of the patterns below. Its capture groups are its *parts*: each is either
a typed entity or context that is preserved, such as a title, an initial or a country code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from terracut.llm.pii.names import PARTICLES, TITLES, NameLists

NAME_TYPES = ("given_name", "surname")

# Types whose spaces and punctuation are only formatting and are ignored when matching mentions to an entity.
NUMBER_TYPES = ("phone", "card", "national_id", "iban")

_ALPHANUMERIC = r"[\p{L}\p{N}]"
# A lowercase word that is neither part of a longer token nor a label. Mentions never start with one.
_PLAIN_WORD = r"\p{Ll}++(?:,|\.?\s(?! {0,3}[:=]))"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_CAPITALISED = r"(?:Ma?c|O['’])?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_NAME_PREFIX = rf" (?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_ADDITIONAL_NAME = (
    (None, f"(?:{_NAME_PREFIX}(?={_CAPITALISED}))?"),
    ("name", f"(?:(?<=[ .]){_CAPITALISED})?"),
)
_HEXTET = r"\p{XDigit}{1,4}+"
# Require a digit, since a match without one is more likely a qualified name in source code.
_IPV6 = rf"(?<!:)(?=[a-fA-F:]{{0,38}}+\d)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})"
_SECRET_LABEL = r"""(?i:(?:api|access|secret)[_-]?key|secret|token|password|passwd)["']? {0,4}[:=] {0,4}["']?"""
# Unquoted values must contain a digit to distinguish them from prose and variable names.
_SECRET = r"""(?<=["'])(?=[^\s"']*?\p{Alnum})[^\s"']{6,}+|(?=[A-Za-z_+/=-]*+\d)[\w+/=-]{8,}+"""


@dataclass(frozen=True)
class MentionPattern:
    """The pattern for one kind of mention, as an entity type (``None`` for context) and a regex per part."""

    kind: str
    parts: tuple[tuple[str | None, str], ...]

    def pattern(self, capturing: bool = False) -> str:
        return "".join(
            f"({pattern})" if capturing else f"(?:{pattern})"
            for _, pattern in self.parts
        )


def _build_simple_pattern(kind: str, pattern: str, prefix: str = "") -> MentionPattern:
    return MentionPattern(kind, ((None, prefix), (kind, pattern)))


_TEXT_PATTERNS = (
    _build_simple_pattern(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    _build_simple_pattern("secret", _SECRET, _SECRET_LABEL),
    _build_simple_pattern(
        "secret", r"[A-Za-z0-9]{16,}+", "AKIA|gh[pousr]_|sk-|[sr]k_live_"
    ),
    _build_simple_pattern("secret", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", "eyJ"),
    _build_simple_pattern(
        "secret",
        r"[A-Za-z0-9][A-Za-z0-9+/=\s]{31,}+",
        r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----\s{1,8}",
    ),
    _build_simple_pattern("ipv6_address", _IPV6),
)

_NUMERIC_PATTERNS = (
    _build_simple_pattern(
        "iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
    ),
    _build_simple_pattern(
        "ip_address", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"
    ),
    _build_simple_pattern(
        "card", r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    _build_simple_pattern("national_id", r"\d{3}-\d{2}-\d{4}"),
    _build_simple_pattern(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}", r"(?:\+?1[ .-]?)?"
    ),
    _build_simple_pattern(
        "phone", r"\(?\d(?:[ .-]?\d|\) ?\d){6,11}", r"\+\d{1,3}[ .-]|\+\d"
    ),
)


class PiiDetector:
    """A regex-based PII detector. People are recognised by a title or a known given name."""

    def __init__(self, given_names: NameLists):
        given = (
            "|".join(map(re.escape, chain.from_iterable(given_names.values())))
            or "(?!)"
        )
        title = rf"(?:{'|'.join(TITLES)})\.?"
        any_name = ("name", _CAPITALISED)
        with_given_name = (
            (None, f"(?:{title} ){{0,3}}"),
            ("name", given),
            (None, _NAME_PREFIX),
            any_name,
        )
        with_title = (
            (None, f"(?:{title} ){{0,2}}{title}{_NAME_PREFIX}"),
            any_name,
            *_ADDITIONAL_NAME,
        )
        person_patterns = tuple(
            MentionPattern("person", (*parts, *_ADDITIONAL_NAME))
            for parts in (with_given_name, with_title)
        )
        self._forms = (
            *_TEXT_PATTERNS,
            *_NUMERIC_PATTERNS,
            *person_patterns,
            MentionPattern("person", (("name", ".+"),)),
        )
        self._given_name = rf"\A(?:{given})\z"

        def any_of(patterns: tuple[MentionPattern, ...]) -> str:
            return "|".join(mention_pattern.pattern() for mention_pattern in patterns)

        # The lookaheads skip entire groups of patterns for ordinary words.
        self._alternatives = (
            rf"(?!{_PLAIN_WORD})(?:{any_of(_TEXT_PATTERNS)}|(?=[\d+(]|[A-Z]{{2}}\d)(?:{any_of(_NUMERIC_PATTERNS)})"
            rf"|(?=\p{{Lu}}\S{{1,30}}+{_NAME_PREFIX}\p{{Lu}})(?:{any_of(person_patterns)}))"
        )

    def pattern(self, standalone_names: Column | None = None) -> Column:
        """Return a regex matching any mention. ``standalone_names`` is an array of names that also match alone."""
        alternatives = concat_ws(
            "|",
            lit(self._alternatives),
            *([] if standalone_names is None else [standalone_names]),
        )
        return concat(
            lit(f"(?<!{_ALPHANUMERIC})(?:"), alternatives, lit(f")(?!{_ALPHANUMERIC})")
        )

    def _type(self, part_type: str | None, value: Column) -> Column:
        """Resolve a part's entity type. Names are classified by lookup, not position, so all mentions agree."""
        if part_type != "name":
            return lit(part_type).cast("string")
        return when(value.rlike(self._given_name), "given_name").when(
            value != "", "surname"
        )

    def parse(self, mention: Column) -> Column:
        """Parse a mention into its ``kind`` and ``parts``, each with a ``type`` and ``value``."""

        def try_parse(mention_pattern: MentionPattern) -> Column:
            regex = rf"\A{mention_pattern.pattern(capturing=True)}\z"
            values = [
                regexp_extract(mention, regex, group + 1)
                for group in range(len(mention_pattern.parts))
            ]
            types = [
                self._type(part_type, value)
                for (part_type, _), value in zip(mention_pattern.parts, values)
            ]
            parts = arrays_zip(array(types).alias("type"), array(values).alias("value"))
            return when(
                mention.rlike(regex),
                struct(lit(mention_pattern.kind).alias("kind"), parts.alias("parts")),
            )

        return coalesce(*map(try_parse, self._forms))

    def names_in(self, mentions: Column) -> Column:
        """Extract the distinct given names and surnames from an array of mentions."""
        parts = flatten(
            transform(mentions, lambda mention: self.parse(mention)["parts"])
        )
        return array_distinct(
            F.filter(parts, lambda part: part["type"].isin(*NAME_TYPES))["value"]
        )


def canonicalize_entity(entity_type: Column, value: Column) -> Column:
    """Normalize an entity value by lowercasing it and, for ``NUMBER_TYPES``, removing separators."""
    return lower(
        when(
            entity_type.isin(*NUMBER_TYPES), regexp_replace(value, r"\W", "")
        ).otherwise(value)
    )
